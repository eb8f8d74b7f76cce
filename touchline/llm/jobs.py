"""Jobs that run each operator with its default settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import fingerprints
from touchline.llm.language_model import train_language_model
from touchline.llm.length_buckets import pack_by_length
from touchline.llm.line_dedup import deduplicate_lines
from touchline.llm.mixing import plan_mix
from touchline.llm.neighbours import nearest_neighbours
from touchline.llm.simhash import near_duplicate_groups
from touchline.llm.texts import text_or_empty
from touchline.llm.token_counts import count_tokens
from touchline.llm.token_shards import write_token_shards
from touchline.llm.toxicity import score_toxicity
from touchline.sources.scratch import new_scratch_path
from touchline.sources.tables import read_table

END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3
QUERY_ID_MODULUS = 50


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold-scaled sketch of each document."""
    return _read_documents(spark, data_dir).select(
        "doc_id", fingerprints.sketch().alias("sketch")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, using the corpus size as the token budget."""
    mix = plan_mix(_read_documents(spark, data_dir))
    return mix.draws().withColumn("exponent", F.lit(mix.exponent))


def token_shard_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards to ``output`` and read back each document's offset and checksum."""
    output_dir = output or new_scratch_path(spark, "token-shards")
    stored_df = write_token_shards(
        _read_documents(spark, data_dir), output_dir, END_OF_DOCUMENT_ID
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_count_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the tree used to update it after edits."""
    return count_tokens(_read_documents(spark, data_dir))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dropped line count and the SHA-256 of its deduplicated text."""
    kept_sha256 = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    deduplicated_df = deduplicate_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out.

    ``predicted`` uses a fixed global threshold, while ``rejected`` uses a per-language threshold.
    """
    held_out = _assign_fold(4) == 2
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(_read_documents(spark, data_dir), train_labels_df).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all vectors for each ID that is a multiple of 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every sequence in the corpus to a bucket, batch and slot."""
    return pack_by_length(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 10% holdout."""
    held_out = _assign_fold(10) == 0
    model = train_language_model(_read_documents(spark, data_dir), held_out=held_out)
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long")
    return model.score().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold by hashing its ID. Null IDs go to fold 0."""
    return F.crc32(text_or_empty(F.col("doc_id").cast("string"))) % n_folds
