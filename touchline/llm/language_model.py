"""Score documents with a GRU language model trained on the whole corpus.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text.
The most frequent words each get their own network symbol. Rarer words are grouped into classes by
rank, each spanning twice as many ranks as the previous one, and split their class's probability
according to their exact counts. The last class holds all out-of-vocabulary (OOV) words plus one
unknown word. Its size is unbounded, so it stays in a table.

Training is data-parallel and runs in a few phases. In each phase, every task trains a replica of
the network on its partition of that phase's documents, and Spark averages the replicas' weights.
Each training document belongs to exactly one phase.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import texts
from touchline.llm.gru import END_SYMBOL, Gru, GruShape
from touchline.llm.optimizer import Adam
from touchline.sources.scratch import stage

SMOOTHING = 0.1

# Measured in sixteenths of the documents. Early phases are short to limit replica divergence.
_PHASE_BOUNDARIES = (0, 1, 4, 16)
_MAX_VOCAB_WORD_BYTES = 64
_ENCODED_SCHEMA = (
    "symbols binary, unlisted array<binary>, n_tokens long, n_known long, count_log double, "
    "mass_log double"
)
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""


@dataclass(frozen=True)
class Vocabulary:
    """The end token followed by the frequent training words in rank order, plus corpus totals."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, word_counts_df: DataFrame, shape: GruShape) -> Vocabulary:
        """Build a vocabulary that fits in all classes but the last (by default, 393,216 words)."""
        # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
        histogram = (
            word_counts_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        counts, n_words = (column.to_numpy() for column in histogram.columns)
        capacity = shape.shortlist << (shape.single_classes - 1)
        count_cutoff = int(counts[np.cumsum(n_words) >= capacity].max(initial=0))
        word_len = F.length("word")
        in_vocab = (
            (F.col("n") > count_cutoff) & (word_len <= _MAX_VOCAB_WORD_BYTES)
        ) | (word_len == 0)
        top_words = (
            word_counts_df.filter(in_vocab)
            .withColumn("is_word", word_len > 0)
            .toArrow()
        )
        if not top_words.num_rows:
            top_words = pa.table({"word": [_END_TOKEN], "n": [0], "is_word": [False]})
        top_words = top_words.sort_by(
            [("is_word", "ascending"), ("n", "descending"), ("word", "ascending")]
        )
        ranks = np.arange(top_words.num_rows)
        rank_buckets = np.log2(np.maximum(ranks // shape.shortlist, 1)).astype(int)
        symbols = np.append(
            np.minimum(ranks, shape.shortlist) + rank_buckets, shape.symbols - 1
        )
        return cls(
            words=top_words["word"].combine_chunks().cast(pa.large_binary()),
            counts=top_words["n"].to_numpy(),
            symbols=symbols.astype(np.min_scalar_type(shape.symbols)),
            n_tokens=int(counts @ n_words),
            n_distinct=int(n_words.sum()),
        )

    @property
    def mass(self) -> float:
        """The total smoothed count of all training words and the unknown word."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def symbol_masses(self) -> np.ndarray:
        """Return the total smoothed count of the words mapped to each symbol."""
        vocab_masses = self.counts + SMOOTHING
        oov_mass = max(self.mass - vocab_masses.sum(), SMOOTHING)
        return np.bincount(self.symbols, np.append(vocab_masses, oov_mass))

    def encode(self, batch: pa.Array) -> pa.Array:
        """Encode each text as its symbols, OOV words, token counts and summed log10 counts."""
        words, offsets = _split_batch_words(batch)
        vocab_idx = pc.index_in(words, self.words)
        # OOV words rank after all vocabulary words.
        ranks = np.insert(
            vocab_idx.fill_null(len(self.words)).to_numpy(), offsets[1:], END_SYMBOL
        )
        offsets = offsets + np.arange(len(offsets))

        def sum_per_text(per_token: np.ndarray) -> np.ndarray:
            return np.add.reduceat(per_token, offsets[:-1])

        symbols = self.symbols[ranks]
        n_oov = sum_per_text(ranks == len(self.words))
        oov_words = words.filter(vocab_idx.is_null()).cast(pa.binary()).combine_chunks()
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)
        fields = {
            "symbols": texts.to_binary_array(symbols, offsets * symbols.itemsize).cast(
                pa.binary()
            ),
            "unlisted": pa.ListArray.from_arrays(
                np.int32(texts.lengths_to_offsets(n_oov)), oov_words
            ),
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets) - n_oov - (self.counts[END_SYMBOL] == 0),
            "count_log": sum_per_text(log_counts[ranks]),
            "mass_log": sum_per_text(
                np.log10(np.maximum(self.symbol_masses(), SMOOTHING))[symbols]
            ),
        }
        return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the counts of all training tokens and the encoded corpus."""

    network: Gru
    vocabulary: Vocabulary
    word_counts: DataFrame
    corpus: DataFrame

    def score(self, documents: DataFrame | None = None) -> DataFrame:
        """Compute each text's log10 probability, carrying the hidden state through the whole text.

        If ``documents`` is omitted, scores the corpus, including held-out rows. Returns one row per
        input row, including duplicates and null IDs, with ``doc_id``, ``n_tokens``, ``n_known``
        (tokens seen in training), ``base_score`` (the smoothed unigram baseline), and the model's
        ``score`` and ``perplexity``. A null or empty text is scored as a single end token.
        """
        encoded_df = (
            self.corpus
            if documents is None
            else _encode_documents(documents, self.vocabulary)
        )
        get_network = texts.share(encoded_df.sparkSession, self.network)
        symbol_dtype = self.vocabulary.symbols.dtype

        def score_batch(batch: pa.Array) -> pa.Array:
            data, offsets = texts.to_bytes_and_offsets(batch)
            return pa.array(
                get_network().log_likelihoods(
                    data.view(symbol_dtype), offsets // symbol_dtype.itemsize
                )
            )

        symbol_log = F.arrow_udf(score_batch, "double")("symbols") / log(10)
        scored_df = encoded_df.withColumn("symbol_log", symbol_log).drop(
            "symbols", "unlisted"
        )
        scored_df = scored_df.join(
            _aggregate_oov_counts(encoded_df, self.word_counts), "row", "left"
        )
        count_log = F.col("count_log") + F.zeroifnull("more_log")
        score = F.col("symbol_log") + count_log - F.col("mass_log")
        return scored_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
            (count_log - log10(self.vocabulary.mass) * F.col("n_tokens")).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def train_language_model(
    documents: DataFrame,
    shape: GruShape = GruShape(),
    learning_rate: float = 0.01,
    seed: int = 0,
    held_out: Column | None = None,
) -> LanguageModel:
    """Count the tokens in all rows that are not ``held_out``, then train on them for one epoch.

    Rows are not deduplicated. With no training rows, the model knows only the end token and the
    unknown word. The weights depend slightly on the partitioning; the counts do not.
    """
    is_train = F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    df = documents.filter(is_train).select(texts.text_or_empty().alias("text"))
    batch_counts_df = df.mapInArrow(_count_words, "word binary, n long")
    # Batches are already aggregated, so partial aggregation before the shuffle would gain nothing.
    word_counts_df = stage(
        batch_counts_df.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))
    )
    vocabulary = Vocabulary.of(word_counts_df, shape)

    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_PHASE_BOUNDARIES[-1])
    )
    df = documents.select("doc_id", "text", F.when(is_train, hash_bucket).alias("lot"))
    corpus_df = _encode_documents(df, vocabulary, "lot")
    network = Gru(shape, vocabulary.symbol_masses(), seed)
    for phase, (start, end) in enumerate(pairwise(_PHASE_BOUNDARIES)):
        phase_df = corpus_df.filter(F.col("lot").between(start, end - 1)).select(
            "symbols"
        )
        _train_phase(
            phase_df, network, vocabulary.symbols.dtype, learning_rate / (1 + phase / 2)
        )
    return LanguageModel(network, vocabulary, word_counts_df, corpus_df)


def _encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, *passthrough_cols: str
) -> DataFrame:
    """Apply ``Vocabulary.encode`` and materialize the result to avoid tokenizing the text again."""
    get_vocabulary = texts.share(documents.sparkSession, vocabulary)

    def encode(batch: pa.Array) -> pa.Array:
        return get_vocabulary().encode(batch)

    encoded = F.arrow_udf(encode, _ENCODED_SCHEMA)(texts.text_or_empty()).alias(
        "encoded"
    )
    encoded_df = documents.select("doc_id", encoded, *passthrough_cols).select(
        "doc_id", "encoded.*", *passthrough_cols
    )
    return stage(encoded_df.withColumn("row", F.monotonically_increasing_id()))


def _train_phase(
    encoded_df: DataFrame, network: Gru, symbol_dtype: np.dtype, learning_rate: float
) -> None:
    """Train one replica per task and update ``network`` to their token-weighted average."""
    get_network = texts.share(encoded_df.sparkSession, network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = copy.deepcopy(get_network())
        optimizer = Adam(replica.weights.values(), epsilon=1e-4)
        n_tokens = 0
        for batch in batches:
            symbols = texts.to_bytes_and_offsets(batch["symbols"])[0].view(symbol_dtype)
            n_tokens += len(symbols)
            for gradients in replica.gradients(symbols):
                optimizer.step(
                    gradients, learning_rate / (1 + optimizer.steps / 100) ** 0.5
                )
        if n_tokens:
            yield pa.record_batch(
                {"n_tokens": [n_tokens], "weights": [replica.flat_weights()]}
            )

    replicas_df = encoded_df.mapInArrow(
        train_partition, "n_tokens long, weights array<float>"
    )
    weights_df = replicas_df.select(
        "n_tokens", F.posexplode("weights").alias("place", "weight")
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("n_tokens")) / F.sum(
        "n_tokens"
    )
    mean_weights = (
        weights_df.groupBy("place").agg(weighted_mean.alias("mean")).toArrow()
    )
    if mean_weights.num_rows:
        network.set_flat_weights(mean_weights.sort_by("place")["mean"].to_numpy())


def _split_batch_words(batch: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return all words in a batch as one array, so they share a hash table, plus text offsets."""
    words, offsets = zip(
        *(texts.split_lowercase_words(batch[rows]) for rows in texts.slices(batch))
    )
    return pa.chunked_array(words), texts.lengths_to_offsets(
        np.concatenate(list(map(np.diff, offsets)))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = _split_batch_words(batch["text"])[0].value_counts().flatten()
        yield pa.record_batch({"word": words.cast(pa.binary()), "n": counts})
        yield pa.record_batch({"word": [_END_TOKEN], "n": [batch.num_rows]})


def _aggregate_oov_counts(
    encoded_df: DataFrame, word_counts_df: DataFrame
) -> DataFrame:
    """Per row, count OOV words seen in training and sum the log10 smoothed counts of all OOV words.

    Frequent training words are in the vocabulary and never reach this join. Both sides come
    directly from a shuffle, so Spark's skew join handling can split any word that is a hot key
    only in the scored documents.
    """
    oov_words_df = encoded_df.select("row", F.explode("unlisted").alias("word"))
    smoothed_count = F.coalesce("n", F.lit(0)) + SMOOTHING
    return (
        oov_words_df.join(word_counts_df, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(smoothed_count)).alias("more_log"),
        )
    )
