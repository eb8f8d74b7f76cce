"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the input tables, and processes
the full output of the previous stage. All but the last preserve the schema of ``documents``.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.length_buckets import pack_by_length
from touchline.llm.line_dedup import drop_repeated_lines
from touchline.llm.mixing import plan_mix
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.toxicity import drop_toxic
from touchline.session import build_session
from touchline.sources.scratch import keeps_only_result
from touchline.sources.tables import read_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` flags as toxic for their language."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping each in one document."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking SimHashes within a Hamming distance of two."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones within the same token budget."""
    return plan_mix(docs).rows()


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence to a slot in a length-bucketed batch."""
    return pack_by_length(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the batches")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
