"""Test reading CSV feeds. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from tests.support import rows_of, table
from tests.worlds import make_roster_df
from touchline.operators.feeds import FeedFormat, load_games
from touchline.operators.quality import split_roster
from touchline.operators.type_inference import infer_types
from touchline.plans.loading import EXPORT_FORMATS
from touchline.sources.csv_files import read_csv, unpack_archive
from touchline.sources.schemas import GAMES_SCHEMA
from touchline.sources.tables import create_literal_df

HEADER = ",".join(GAMES_SCHEMA.names)
ARCHIVE_SCHEMA = "file_name string, line_no int, line_text string"


def test_malformed_field_becomes_null_without_dropping_row(spark, tmp_path):
    lines = [
        HEADER,
        'a,2021-03-06,NA,2020," Nord,by",,1,2,2021-03-28 02:30:00,surplus',
        "",
        "   ",
        "b,2021-02-30,L,71+2,x,y,1.5,3000000000,2021-03-06 15:0",
        "#c,unknown",
        ",,,",
    ]
    (tmp_path / "games.csv").write_text("\n".join(lines))
    assert rows_of(read_csv(spark, str(tmp_path), GAMES_SCHEMA)) == [
        (None,) * 9,
        ("#c", *[None] * 8),
        (
            "a",
            date(2021, 3, 6),
            "NA",
            2020,
            " Nord,by",
            None,
            1,
            2,
            datetime(2021, 3, 28, 2, 30),
        ),
        ("b", None, "L", None, "x", "y", None, None, None),
    ]


def test_infers_schema_and_forwards_reader_options(spark, tmp_path):
    (tmp_path / "x.csv").write_text("n;day;note\n1;2021-03-06;NA\n2;2021-03-07;7\n")
    df = read_csv(spark, str(tmp_path), sep=";")
    assert df.dtypes == [("n", "int"), ("day", "date"), ("note", "string")]
    assert rows_of(df) == [(1, date(2021, 3, 6), "NA"), (2, date(2021, 3, 7), "7")]


def test_archive_round_trips_across_multiple_partitions(spark, tmp_path):
    lines = [HEADER, "", HEADER, *[f"g{i}" for i in range(200)], "g0", " \t "]
    archive_df = create_literal_df(
        spark, [("one.csv", *line) for line in enumerate(lines, 1)], ARCHIVE_SCHEMA
    )
    unpack_archive(archive_df.repartition(7), GAMES_SCHEMA, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 7
    game_ids = [
        row.id_odsp for row in read_csv(spark, str(tmp_path), GAMES_SCHEMA).collect()
    ]
    assert sorted(game_ids) == sorted(["id_odsp", *lines[3:]])


def test_parsing_by_header_matches_parsing_by_position(spark, tmp_path):
    lines = [
        "a,2021,L,2020.0,x,y, 1,+2,2021-03-06",
        "b,2021-03-06,L,71+2,x,y,1,3000000000,2021-03-06 15:0",
        "c,2021-3-6,L,2020,x,y,1,2,2021-03-28 02:30:00",
    ]
    (tmp_path / "games.csv").write_text("\n".join([HEADER.upper(), *lines]))
    by_header_df = FeedFormat(by_header=True).read(spark, str(tmp_path), GAMES_SCHEMA)
    assert by_header_df.schema == GAMES_SCHEMA
    assert rows_of(by_header_df) == rows_of(
        FeedFormat().read(spark, str(tmp_path), GAMES_SCHEMA)
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id_odsp,home_goals,away_goals\na,1,0")
    (tmp_path / "two.csv").write_text("id_odsp,away_goals,home_goals\nb,0,3")
    with pytest.raises(Exception, match="header does not conform"):
        FeedFormat(by_header=True).read(spark, str(tmp_path), GAMES_SCHEMA).select(
            "home_goals"
        ).collect()


def test_export_round_trip_preserves_whitespace_and_special_characters(spark, tmp_path):
    texts = [" padded ", 'a "quote"\tand a tab', "two\nlines", "back\\slash", "NA", "#"]
    received_at = datetime(2021, 3, 28, 2, 30, 0, 250)
    rows = [
        {"id_odsp": text, "league": "", "received_at": received_at} for text in texts
    ]
    games_df = table(spark, GAMES_SCHEMA, rows)
    export_format = EXPORT_FORMATS["match_events"]
    export_format.write(games_df, str(tmp_path / "out"))
    loaded_df = export_format.read(spark, str(tmp_path / "out"), GAMES_SCHEMA)
    expected = [(text, None, received_at) for text in sorted(texts)]
    assert rows_of(loaded_df, "id_odsp", "league", "received_at") == expected


@pytest.mark.parametrize("feed", ["match_events", "games"])
def test_large_single_partition_export_is_read_as_multiple_partitions(
    spark, tmp_path, feed
):
    games_df = spark.range(300_000, numPartitions=1).selectExpr(
        "concat('a\\n', id) AS id_odsp"
    )
    export_format = EXPORT_FORMATS[feed]
    output_dir = str(tmp_path / "out")
    export_format.write(games_df, output_dir)
    loaded_df = export_format.read(spark, output_dir, games_df.schema).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in loaded_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) <= 200_000


def test_loading_replaces_existing_view(spark, tmp_path):
    for game_id in ("old", "new"):
        (tmp_path / game_id).write_text(f"{HEADER}\n{game_id}\n")
        load_games(spark, str(tmp_path / game_id), view="loaded")
    assert rows_of(spark.sql("SELECT id_odsp FROM loaded")) == [("new",)]


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = [
        ("int", "-2147483648", "+7"),
        ("int", "1", None),
        ("bigint", "2147483648", "1"),
        ("double", "9223372036854775808", "1"),
        ("double", "1e3", ".5"),
        ("date", "2020-02-29", None),
        ("timestamp", "2021-03-06", "2021-03-06 15:04:05"),
        ("string", "2021-02-29", "2021-03-06"),
        ("string", "2021-03-06", "1"),
        ("string", "NA", "1"),
        ("string", None, None),
    ]
    expected, *rows = zip(*cases)
    schema = ", ".join(f"c{i} string" for i in range(len(cases)))
    raw_df = create_literal_df(spark, rows, schema)
    inferred_types = rows_of(infer_types(raw_df), "column_no", "inferred_type")
    assert inferred_types == list(enumerate(expected, 1))


def test_quarantines_roster_rows_with_missing_or_conflicting_ids(spark):
    roster_df = make_roster_df(
        spark, (1, "Same"), (1, "same"), (2, "One"), (2, "Other"), (None, "Lost")
    )
    valid_df, quarantined_df = split_roster(roster_df)
    assert rows_of(valid_df, "id", "name") == [(1, "same")]
    assert rows_of(quarantined_df, "name", "reason") == [
        ("lost", "id_missing"),
        ("one", "id_repeated"),
        ("other", "id_repeated"),
    ]
