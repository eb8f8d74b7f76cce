"""Document fingerprints as FracMinHash (scaled) sketches, using only Spark SQL functions.

A sketch is the sorted set of a text's shingle hashes that fall in the lowest ``fraction`` of the
hash range. Whether a shingle is sampled does not depend on its document, so sketches grow with
text length, merge by union, and estimate containment even between a paragraph and a book.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.lookups import skew_aware_lookup
from touchline.llm.texts import text_or_empty
from touchline.sources.scratch import stage

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def sketch(
    text: Column | str = "text",
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Compute the sketch of a whole text as an array of hashes, ignoring case and spacing.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null or blank text
    yields an empty sketch, as may a text with fewer than about ``3 / fraction`` words.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise ValueError("fraction must be in (0, 1] and shingle_words at least 1")
    max_hash = F.lit(int(fraction * 2**63) - 1)

    def sample_hashes(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = [F.get(words, start + offset) for offset in range(shingle_words)]
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        sampled = F.filter(
            F.transform(starts, hash_shingle), lambda value: value <= max_hash
        )
        return F.when(
            F.size(words) > 0, F.sort_array(F.array_distinct(sampled))
        ).otherwise(F.array())

    return _evaluate_once(
        F.array_remove(F.split(F.lower(text_or_empty(text)), r"\s+"), ""), sample_hashes
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    An empty ``query`` carries no information: it scores 1 against an empty sketch and 0 otherwise.
    """
    ratio = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sketches score 1."""
    total_size = F.size(left) + F.size(right)
    return _evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda n_shared: F.coalesce(
            F.try_divide(n_shared, total_size - n_shared), F.lit(1.0)
        ),
    )


def corpus_sketch(sketches: DataFrame) -> DataFrame:
    """Aggregate ``sketch`` into one row per ``hash``, with its document frequency ``n_texts``."""
    hashes = sketches.select(F.explode("sketch").alias("hash"))
    return hashes.groupBy("hash").agg(F.count("*").alias("n_texts"))


def containment_in_corpus(
    documents: DataFrame, corpus: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Estimate the fraction of each document's shingles that occur anywhere in ``corpus``.

    Returns ``doc_id, n_hashes, n_shared, containment`` for each input row, including duplicates
    and rows with a null id. ``containment`` is 0 for an empty sketch.
    """
    sketch_col = sketch(fraction=fraction).alias("sketch")
    doc_sketches = stage(
        documents.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", sketch_col
        )
    )
    corpus_hashes = corpus_sketch(stage(corpus.select(sketch_col)))
    shared_hashes = stage(
        corpus_sketch(doc_sketches).join(corpus_hashes, "hash", "semi")
    )
    doc_hashes = doc_sketches.select(
        "row", "doc_id", F.explode_outer("sketch").alias("hash")
    )
    counts_df = (
        skew_aware_lookup(doc_hashes, shared_hashes, "hash", "n_texts")
        .groupBy("row", "doc_id")
        .agg(F.count("hash").alias("n_hashes"), F.count("n_texts").alias("n_shared"))
    )
    ratio = F.coalesce(F.try_divide("n_shared", "n_hashes"), F.lit(0.0))
    return counts_df.drop("row").withColumn("containment", ratio)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return F.transform(F.array(value), func)[0]
