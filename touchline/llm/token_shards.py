"""A tokenized corpus stored as wavelet matrices, which can be decoded or queried in place.

``<folder>/shards`` holds one compressed file per shard: a Parquet row with its document ids and
lengths, bit planes and rank counts. Spark commits the files, so a failed task leaves no partial
output. ``<folder>/parts`` records each write partition's start offset in the global token stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import texts
from touchline.llm.tokenizing import PieceEncoder, broadcast_encoder
from touchline.llm.wavelet_matrix import WaveletMatrix

SHARD_TOKENS = 2 << 20

_SHARD_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "planes binary, ranks binary"
)
_OCCURRENCE_BATCH_SIZE = 1 << 16


def write_token_shards(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each full text, append ``end_id``, and write the token ids by ascending ``doc_id``.

    ``folder`` must be a new location. A shard holds whole documents and is closed once it reaches
    ``shard_tokens``. A null or empty text is stored as just ``end_id``. Every row is written: null
    ids sort first, and duplicate ids are ordered by text hash. Empty input produces no shards.
    """
    spark = documents.sparkSession
    input_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        texts.text_or_empty().alias("text"),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    build_shards = partial(
        _shards,
        encoder=broadcast_encoder(spark, tokenizer),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    shards = (
        input_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    (
        shards.withColumn("part", F.spark_partition_id())
        .write.options(maxRecordsPerFile=1, **{"parquet.enable.dictionary": "false"})
        .parquet(f"{folder}/shards", compression="zstd")
    )
    shard_sizes = spark.read.schema("part int, n_tokens long").parquet(
        f"{folder}/shards"
    )
    partition_sizes = shard_sizes.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    part_start = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    partition_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for ``write_token_shards`` output. Positions are zero-based global token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        shards = spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            f"{folder}/shards"
        )
        partition_offsets = spark.read.schema("part int, part_start long").parquet(
            f"{folder}/parts"
        )
        with_offsets = shards.join(F.broadcast(partition_offsets), "part")
        self._shards = with_offsets.withColumn(
            "start", F.col("part_start") + F.col("start")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, with ``ids`` packed as little-endian uint32."""

        def unpack_documents(shard: _Shard) -> Iterator[list]:
            ids = texts.to_binary_array(
                shard.matrix.unpack().astype("<u4"), 4 * shard.offsets
            )
            starts = shard.start + shard.offsets[:-1]
            yield [shard.doc_ids, starts, np.diff(shard.offsets), ids.cast(pa.binary())]

        return _query_shards(
            self._shards,
            unpack_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, occurrences`` for each id, using two rank queries per bit plane."""
        unique_ids = np.unique(np.array(token_ids, np.int64))
        shard_counts = _query_shards(
            self._shards,
            lambda shard: [[unique_ids, shard.matrix.count(unique_ids)]],
            "token_id long, n long",
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> Iterator[list]:
            total = int(shard.matrix.count(np.array([token_id]))[0])
            for batch_start in range(0, total, _OCCURRENCE_BATCH_SIZE):
                occurrence_indices = np.arange(
                    batch_start, min(batch_start + _OCCURRENCE_BATCH_SIZE, total)
                )
                yield shard.describe(shard.matrix.select(token_id, occurrence_indices))

        return _query_shards(
            self._shards, find_occurrences, "position long, doc_id long, offset long"
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return ``position, doc_id, offset, token_id`` for ``[start, end)``, read in place."""

        def read_range(shard: _Shard) -> Iterator[list]:
            local_end = min(end - shard.start, shard.matrix.length)
            for batch_start in range(
                max(start - shard.start, 0), local_end, _OCCURRENCE_BATCH_SIZE
            ):
                positions = np.arange(
                    batch_start, min(batch_start + _OCCURRENCE_BATCH_SIZE, local_end)
                )
                yield [*shard.describe(positions), shard.matrix.access(positions)]

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        schema = "position long, doc_id long, offset long, token_id long"
        return _query_shards(self._shards.filter(overlaps), read_range, schema)


class _Shard:
    def __init__(self, row: pa.RecordBatch):
        self.start = row["start"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.offsets = texts.lengths_to_offsets(row["doc_lengths"].flatten().to_numpy())
        length, planes, ranks = (
            row[name][0].as_py() for name in ("n_tokens", "planes", "ranks")
        )
        self.matrix = WaveletMatrix(length, planes, ranks)

    def describe(self, positions: np.ndarray) -> list:
        """Map shard-local positions to global positions, document ids and in-document offsets."""
        doc_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return [
            self.start + positions,
            self.doc_ids.take(doc_indices),
            positions - self.offsets[doc_indices],
        ]


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], Iterable[list]], schema: str
) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(",")]

    def run_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                for columns in query_fn(_Shard(batch.slice(row_index, 1))):
                    yield pa.record_batch(columns, names=column_names)

    return shards.mapInArrow(run_query, schema)


def _shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], PieceEncoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one partition's documents into shards, with ``start`` relative to the partition."""
    start, buffered_tokens, buffer = 0, 0, []
    for encoded in _encode_batches(batches, encoder, end_id):
        while encoded.num_rows:
            cumulative_tokens = buffered_tokens + np.cumsum(
                encoded["length"].to_numpy()
            )
            n_rows = min(
                np.searchsorted(cumulative_tokens, shard_tokens) + 1, encoded.num_rows
            )
            buffer.append(encoded[:n_rows])
            buffered_tokens = int(cumulative_tokens[n_rows - 1])
            encoded = encoded[n_rows:]
            if buffered_tokens >= shard_tokens:
                yield _pack_shard(pa.concat_batches(buffer), start)
                start = start + buffered_tokens
                buffered_tokens = 0
                buffer = []
    if buffer:
        yield _pack_shard(pa.concat_batches(buffer), start)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], PieceEncoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in texts.slices(batch["text"]):
            pieces = encoder().encode(batch["text"][row_slice])
            lengths = pieces.tokens_per_text()
            ids = np.insert(pieces.ids(), np.cumsum(lengths), end_id)
            ids_per_text = pa.LargeListArray.from_arrays(
                texts.lengths_to_offsets(lengths + 1), ids
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "length": lengths + 1,
                    "ids": ids_per_text,
                }
            )


def _pack_shard(encoded: pa.RecordBatch, start: int) -> pa.RecordBatch:
    ids = encoded["ids"].flatten().to_numpy()
    planes, ranks = WaveletMatrix.pack(ids)
    list_offsets = [0, encoded.num_rows]
    return pa.record_batch(
        {
            "start": [start],
            "n_tokens": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays(list_offsets, encoded["doc_id"]),
            "doc_lengths": pa.ListArray.from_arrays(list_offsets, encoded["length"]),
            "planes": [planes],
            "ranks": [ranks],
        }
    )
