"""Test jobs against their reference SQL queries on sample, edge-case and empty input."""

import pytest

from tests.job_catalog import JOBS_WITH_SQL
from tests.support import assert_matches_sql
from touchline.cli import available_jobs

pytestmark = pytest.mark.usefixtures("shared_linkage")

parametrize_jobs_with_sql = pytest.mark.parametrize(
    "job", JOBS_WITH_SQL, ids=lambda job: job.__name__
)
parametrize_jobs_without_sql = pytest.mark.parametrize(
    "job",
    [job for job in available_jobs().values() if job not in JOBS_WITH_SQL],
    ids=lambda job: job.__name__,
)


@parametrize_jobs_with_sql
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert (
        assert_matches_sql(job(spark, sample_dir), JOBS_WITH_SQL[job], sample_dir) > 0
    )


@parametrize_jobs_with_sql
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), JOBS_WITH_SQL[job], awkward_dir)


@parametrize_jobs_with_sql
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), JOBS_WITH_SQL[job], empty_dir)


@parametrize_jobs_without_sql
def test_jobs_without_sql_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, job
):
    edge_case_df = job(spark, awkward_dir)
    empty_df = job(spark, empty_dir)
    assert edge_case_df.collect()
    assert empty_df.collect() == []
