"""Run each document job on synthetic input containing invalid UTF-8."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df
from tests.support import rows_of
from touchline.llm import jobs

DOCUMENT_JOBS = [
    jobs.document_sketches,
    jobs.simhash_groups,
    jobs.temperature_mix,
    jobs.token_shard_digests,
    jobs.token_count_trees,
    jobs.line_dedup_digests,
    jobs.toxicity_scores,
    jobs.length_bucket_batches,
    jobs.language_model_scores,
]


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("damaged")
    df = make_documents_df(
        spark, [(1, "a line of more than forty code points, cut off. "), (2, "b")]
    )
    df = df.withColumn(
        "text", F.concat("text", F.unhex(F.lit("FF20E282")).cast("string"))
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    df.selectExpr("doc_id", "int(doc_id % 2) AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_invalid_utf8_does_not_drop_documents(spark, damaged_dir, job):
    assert [row[0] for row in rows_of(job(spark, damaged_dir))] == [1, 2]
