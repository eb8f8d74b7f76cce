"""Tests for warehouse tables, scratch storage and state merges, including crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, rows_of
from touchline.operators.stored_state import (
    PARTS_PER_MERGE,
    UpsertTable,
    AppendTable,
    StoredState,
    AggregateTable,
)
from touchline.operators.table_build import TableBuild
from touchline.plans import linking_sql, reports, reports_sql, scoring, validation
from touchline.plans.dataset import Dataset
from touchline.sources import files
from touchline.sources.batch_log import BatchLog
from touchline.sources.scratch import (
    keeps_only_result,
    get_scratch_root,
    stage,
    temporary_staging,
)
from touchline.sources.tables import create_literal_df
from touchline.sources.warehouse import IfExists, Warehouse

TABLES = {
    "match_exact_name": linking_sql.EXACT_NAME_LINKS,
    "match_initial_team": linking_sql.INITIAL_AND_TEAM_LINKS,
    "claimed_links_two_rounds": linking_sql.CLAIMED_AFTER_TWO,
    "match_initial": linking_sql.INITIAL_LINKS,
    "claimed_links_three_rounds": linking_sql.CLAIMED_AFTER_THREE,
    "match_last_name": linking_sql.LAST_NAME_LINKS,
    "unscoped_links": linking_sql.UNSCOPED_LINKS,
    "player_summary": linking_sql.PLAYER_SUMMARY,
}


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the warehouse with an empty catalog, like a new session."""

    def open_warehouse() -> Warehouse:
        open_warehouse.count += 1
        return Warehouse(
            spark, str(tmp_path), f"{tmp_path.name}_{open_warehouse.count}"
        )

    open_warehouse.count = 0
    return open_warehouse


def build(spark, data_dir, warehouse, build_id):
    data = Dataset(spark, data_dir)
    return TableBuild(data.events, data.games, data.roster, warehouse, build_id)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def changes(spark, *rows):
    return create_literal_df(spark, rows, "id bigint, version int, value string")


def test_if_exists_modes_apply_across_sessions(spark, reopen):
    assert reopen().save("numbers", spark.range(3), IfExists.REFUSE)
    assert not reopen().save("numbers", spark.range(4), IfExists.SKIP)
    with pytest.raises(FileExistsError):
        reopen().save("numbers", spark.range(5), IfExists.REFUSE)
    assert reopen().read("numbers").count() == 3
    warehouse = reopen()
    assert warehouse.save("numbers", spark.range(6))
    assert spark.table(warehouse.sql_name("numbers")).count() == 6


def test_partial_write_is_not_treated_as_a_table(spark, reopen, tmp_path):
    uncommitted_dir = tmp_path / "numbers" / "v0-unfinished"
    uncommitted_dir.mkdir(parents=True)
    (tmp_path / "numbers" / "_record-0.json").write_text('{"vers')
    (uncommitted_dir / "part-0.parquet").write_text("made-up remains of a crash")
    with pytest.raises(FileNotFoundError):
        reopen().read("numbers")
    assert reopen().save("numbers", spark.range(2), IfExists.SKIP)
    assert reopen().read("numbers").count() == 2
    assert reopen().unused_folders("numbers") == [f"file:{uncommitted_dir}"]


def test_warehouse_deletes_only_versions_it_wrote(spark, reopen, tmp_path):
    for num_rows in (1, 2):
        reopen().save("numbers", spark.range(num_rows))
    existing_files = list_parquet_files(tmp_path)
    warehouse = reopen()
    for num_rows in range(3, 7):
        previous_df = warehouse.read("numbers")
        warehouse.save("numbers", spark.range(num_rows))
        assert previous_df.count() == num_rows - 1
    assert existing_files <= list_parquet_files(tmp_path)
    unused_dirs = warehouse.unused_folders("numbers")
    assert [spark.read.parquet(path).count() for path in unused_dirs] == [1, 2, 5]


def test_warehouses_in_one_session_are_isolated(spark, tmp_path):
    warehouses = [Warehouse(spark, str(tmp_path / name)) for name in ("a", "b c", "d")]
    for num_rows, (warehouse, mode) in enumerate(zip(warehouses, IfExists), 3):
        assert warehouse.save("t", spark.range(num_rows), mode)
    for num_rows, warehouse in enumerate(warehouses, 3):
        reopened = Warehouse(spark, warehouse.folder)
        assert reopened.database == warehouse.database
        assert (
            reopened.read("t").count()
            == spark.table(warehouse.sql_name("t")).count()
            == num_rows
        )
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(spark, str(tmp_path / "e"), warehouses[0].database)


def test_failed_overwrite_leaves_table_unchanged(spark, reopen):
    warehouse = reopen()
    failing_df = spark.range(9).selectExpr(
        "bigint(raise_error('made-up failure')) AS id"
    )
    for num_rows in (3, 4):
        warehouse.save("numbers", spark.range(num_rows))
        with pytest.raises(SparkRuntimeException, match="made-up failure"):
            warehouse.save("numbers", failing_df)
        assert reopen().read("numbers").count() == num_rows
        assert spark.table(warehouse.sql_name("numbers")).count() == num_rows
    doubled_df = warehouse.publish(
        "numbers", warehouse.read("numbers").selectExpr("2 * id AS id")
    )
    assert rows_of(doubled_df) == [(0,), (2,), (4,), (6,)]


def test_overwriting_partitioned_table_removes_old_partitions(spark, reopen, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for seasons in ([2019, 2020], [2020, None]):
        df = create_literal_df(
            spark, [(year, "x") for year in seasons], "season int, text string"
        )
        stored_df = reopen().publish("split", df, ["season"])
    assert rows_of(stored_df) == [(None, "x"), (2020, "x")]
    warehouse = reopen()
    assert (
        warehouse.read("split").count()
        == spark.table(warehouse.sql_name("split")).count()
        == 2
    )


def test_build_resumes_and_rebuilds_tables_from_other_builds(
    spark, reopen, tiny_dir, awkward_dir
):
    table_names = list(TABLES)
    assert build(spark, tiny_dir, reopen(), "monday").run() == table_names
    assert (
        build(spark, awkward_dir, reopen(), "tuesday").run(through=table_names[2])
        == table_names[:3]
    )
    assert build(spark, awkward_dir, reopen(), "tuesday").run() == table_names[3:]
    assert build(spark, awkward_dir, reopen(), "tuesday").run() == []
    warehouse = reopen()
    for name, statement in TABLES.items():
        assert assert_matches_sql(warehouse.read(name), statement, awkward_dir) > 0


@pytest.mark.usefixtures("shared_linkage")
def test_each_event_is_written_once_to_clean_or_quarantine_table(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        validation.validate_events(spark, awkward_dir, str(tmp_path))
    view_names = map(
        Warehouse(spark, str(tmp_path)).sql_name, ["clean_events", "quarantined_events"]
    )
    clean_df, quarantine_df = map(spark.table, view_names)
    assert_matches_sql(
        clean_df.union(quarantine_df.drop("status")), "FROM match_events", awkward_dir
    )


@pytest.mark.usefixtures("shared_linkage")
def test_reports_and_attributed_events_are_written_to_output(
    spark, awkward_dir, tmp_path
):
    reports.run_all_reports(spark, awkward_dir, str(tmp_path))
    saved_df = spark.read.parquet(
        Warehouse(spark, str(tmp_path)).path("unmatched_players")
    )
    assert_matches_sql(saved_df, reports_sql.UNMATCHED_PLAYERS, awkward_dir)
    scoring.events_with_roster_ids(spark, awkward_dir, str(tmp_path))
    assert len(list((tmp_path / "events_with_roster_ids").glob("*/season=*"))) == 4


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_has_no_local_fallback_on_a_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_staging_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(1))
    with temporary_staging():
        temp_file = stage(outer_df).inputFiles()[0]
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file)
    assert stage(outer_df).count() == 1


def test_keeps_only_result_deletes_intermediate_files(spark):
    @keeps_only_result
    def job():
        staged_dfs.append(stage(spark.range(3)))
        return staged_dfs[0]

    staged_dfs = []
    assert job().count() == 3 and not files.exists(spark, staged_dfs[0].inputFiles()[0])


def test_batch_log_overwrites_replayed_batch(spark):
    log = BatchLog(spark, "log", "id bigint")
    assert log.before(0).isEmpty()
    for batch_id, num_rows in [(0, 1), (1, 5), (1, 2)]:
        log.write(batch_id, spark.range(num_rows))
    assert rows_of(log.read()) == [(0, 0), (0, 1), (1, 1)]
    assert rows_of(log.before(1)) == [(0,)]


def test_upsert_ignores_older_versions(spark, tmp_path):
    state = StoredState(spark, str(tmp_path), rows=UpsertTable(["id"], ["version"]))
    for rows in [
        [(1, 5, "new"), (9, 5, "a"), (None, 1, "b")],
        [(1, 4, "old"), (None, 2, None)],
    ]:
        with state.change():
            state.add("rows", changes(spark, *rows))
    assert rows_of(state.read("rows")) == [(None, 2, None), (1, 5, "new"), (9, 5, "a")]


def test_multi_table_commit_is_atomic(spark, tmp_path):
    def append_to_both_tables(batch_id, should_fail=False):
        state = StoredState(
            spark,
            str(tmp_path),
            one=AppendTable(),
            other=AppendTable(split_by=["version"]),
        )
        with state.change(batch=batch_id):
            state.add("one", changes(spark, (batch_id, 0, "x")))
            if should_fail:
                raise OSError("stopped")
            state.add("other", changes(spark, (batch_id, 0, "y")))
        return state

    state = append_to_both_tables(0)
    with pytest.raises(OSError):
        append_to_both_tables(1, should_fail=True)
    assert (
        state.includes(0) and not state.includes(1) and state.read("one").count() == 1
    )
    append_to_both_tables(1)
    assert (
        rows_of(state.read("one"), "id")
        == rows_of(state.read("other"), "id")
        == [(0,), (1,)]
    )


def test_compaction_merges_small_parts_and_skips_large_part(spark, tmp_path):
    state = StoredState(spark, str(tmp_path), sums=AggregateTable(["id"], ["n"]))
    num_batches = 3 * PARTS_PER_MERGE
    for num_rows in [100_000] + [1] * num_batches:
        with state.change():
            state.add(
                "sums",
                spark.range(num_rows, numPartitions=1).selectExpr("id", "1L AS n"),
            )
        if num_rows > 1:
            large_part_files = list_parquet_files(tmp_path)
    assert (
        large_part_files
        and set(tmp_path.glob("sums/v0-*/*.parquet")) == large_part_files
    )
    assert len(list(tmp_path.glob("sums/*"))) <= PARTS_PER_MERGE + 2
    filtered_df = state.read("sums", lambda df: df.filter(F.col("id") < 2))
    assert rows_of(filtered_df) == [(0, num_batches + 1), (1, 1)]


def test_job_preserves_parts_from_previous_runs(spark, tmp_path):
    def run_job(*batch_sizes):
        state = StoredState(spark, str(tmp_path), rows=AppendTable())
        for num_rows in batch_sizes:
            with state.change(afresh=True):
                state.add("rows", spark.range(num_rows))
        return state

    run_job(1)
    existing_files = list_parquet_files(tmp_path)
    state = run_job(2, 3, 4, 5)
    assert (
        existing_files <= list_parquet_files(tmp_path)
        and state.read("rows").count() == 5
    )
    assert [spark.read.parquet(path).count() for path in state.unused_folders()] == [
        1,
        4,
    ]
