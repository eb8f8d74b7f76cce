"""Line-level deduplication across documents, backed by an index supporting inserts and deletes.

A line's key is a 128-bit digest of the line after trimming ASCII whitespace and lowercasing A-Z.
Exact tables record the documents that contain each key and the document count per key. Sharded
cuckoo filters store only the repeated keys, at two to five bytes each, so nearly all lines are
ruled out without a join. Every filter hit is verified against the exact counts, so false positives
never affect the result.

The index neither stores nor modifies text. After documents are deleted from it, deduplicating the
remaining documents again retains the lines that are no longer repeated.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import texts
from touchline.llm.cuckoo_filter import CuckooFilter
from touchline.llm.lookups import skew_aware_lookup
from touchline.sources import files
from touchline.sources.scratch import stage

MIN_SHARDS = 8
KEYS_PER_SHARD = 250_000
MAX_BROADCAST_BYTES = 32 << 20
PROBES_PER_TASK = 1_000_000

_REFERENCES_SCHEMA = "doc_id long, key binary"
_FILTERS_SCHEMA = "shard long, packed binary"
_INDEX_TABLES = ("references", "counts", "filters")
# The first four bytes of a key select its shard; the last eight are its cuckoo filter hash.
_KEY_DTYPE = np.dtype([("shard", ">u4"), ("spare", "u4"), ("hash", "<u8")])


@dataclass(frozen=True)
class RepeatRule:
    """Thresholds for treating a line as repeated.

    The normalized line must have at least ``min_chars`` code points and appear in at least
    ``min_documents`` documents.
    """

    min_chars: int = 40
    min_documents: int = 5


def deduplicate_lines(
    documents: DataFrame, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Build an index over ``documents`` and deduplicate them; see ``LineIndex.deduplicate``."""
    index = LineIndex.build(documents, rule)
    return index.deduplicate(documents, index.references)


def drop_repeated_lines(
    documents: DataFrame, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Remove repeated lines from ``text`` and update ``n_chars``, keeping all rows and columns."""
    other_columns = [name for name in documents.columns if name.lower() != "text"]
    packed = documents.select(
        "doc_id",
        "text",
        F.struct(*map(_quote_identifier, other_columns)).alias("others"),
    )
    cleaned = deduplicate_lines(packed, rule).select("others.*", "text")
    if "n_chars" in other_columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*map(_quote_identifier, documents.columns))


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index.

    Rows that share a ``doc_id`` count as one document, and rows with a null id are not indexed.
    Each update extends the query plans of the two exact tables; ``save`` followed by ``load``
    truncates that lineage.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    rule: RepeatRule

    @classmethod
    def build(cls, documents: DataFrame, rule: RepeatRule = RepeatRule()) -> LineIndex:
        """Build an index over the lines of ``documents``."""
        references = stage(_extract_line_references(documents, rule))
        return cls._with_new_filters(references, stage(_count(references)), rule)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load an index written by ``save``."""
        settings_json = files.read_marker(spark, f"{folder}/settings.json")
        if not settings_json:
            raise FileNotFoundError(f"no complete line index at {folder}")
        settings = json.loads(settings_json)
        tables = [spark.read.parquet(f"{folder}/{name}") for name in _INDEX_TABLES]
        return cls(*tables, settings["shards"], RepeatRule(**settings["rule"]))

    def save(self, folder: str) -> None:
        """Write the index to a new folder. It cannot be loaded until the write is complete."""
        for name in _INDEX_TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = json.dumps({"shards": self.shards, "rule": asdict(self.rule)})
        files.write_marker(
            self.counts.sparkSession, f"{folder}/settings.json", settings
        )

    def insert(self, documents: DataFrame) -> LineIndex:
        """Add documents without rereading previously indexed text. Inserts are idempotent."""
        added = stage(_extract_line_references(documents, self.rule))
        return self._recounted(self.references.unionByName(added), added)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove the documents listed in the ``doc_id`` column. Unknown ids are ignored."""
        deleted_ids = stage(doc_ids.select("doc_id").distinct())
        removed = self.references.join(deleted_ids, "doc_id", "semi")
        return self._recounted(
            self.references.join(deleted_ids, "doc_id", "anti"), removed
        )

    def deduplicate(
        self, documents: DataFrame, references: DataFrame | None = None
    ) -> DataFrame:
        """Drop each repeated line everywhere except in the highest-id document that contains it.

        Returns each row with the updated ``text``, the original line count ``n_lines`` and
        ``n_dropped``, overwriting any existing columns with those names. Null or empty text counts
        as one empty line and is left unchanged, as is the text of a row with a null id. Pass
        ``references`` to avoid rehashing documents that were just indexed.
        """
        line_refs = (
            _extract_line_references(documents, self.rule)
            if references is None
            else references
        )
        repeated = _filter_repeated(self.counts, self.rule)
        verified = skew_aware_lookup(
            stage(self._probe(line_refs)), repeated, "key", "n_docs"
        )
        keys_to_drop = stage(
            verified.filter(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id")
            .agg(F.collect_set("key").alias("keys"))
        )
        # Never broadcast: key lists grow with the corpus and expand to 10x their on-disk size.
        rows = documents.select("doc_id", F.struct("*").alias("row"))
        rows = rows.join(keys_to_drop.hint("merge"), "doc_id", "left")
        text = F.col("row.text")
        has_duplicates = F.col("keys").isNotNull()
        cleaned = _remove_lines(F.when(has_duplicates, text), F.col("keys"), self.rule)
        rows = rows.withColumn("cut", cleaned)
        n_dropped = F.col("cut.n_dropped")
        n_lines = F.size(F.split(texts.text_or_empty(text), "\n")).cast("long")
        row = (
            F.col("row")
            .withField("text", F.when(n_dropped > 0, F.col("cut.text")).otherwise(text))
            .withField("n_lines", n_lines)
            .withField("n_dropped", n_dropped)
        )
        return rows.select(row.alias("row")).select("row.*")

    @classmethod
    def _with_new_filters(
        cls, references: DataFrame, counts: DataFrame, rule: RepeatRule
    ):
        repeated = _filter_repeated(counts, rule)
        shards = max(MIN_SHARDS, repeated.count() // KEYS_PER_SHARD)
        return cls(
            references, counts, stage(_build_filters(repeated, shards)), shards, rule
        )

    def _recounted(self, references: DataFrame, changed_refs: DataFrame) -> LineIndex:
        """Recount the changed keys and update the filters for those that cross the threshold."""
        changed_keys = stage(changed_refs.select("key").distinct())
        updated_counts = stage(_count(references.join(changed_keys, "key", "semi")))
        counts = self.counts.join(changed_keys, "key", "anti").unionByName(
            updated_counts
        )
        repeated = _filter_repeated(counts, self.rule)
        if repeated.count() > 4 * KEYS_PER_SHARD * self.shards:
            return self._with_new_filters(references, counts, self.rule)

        repeated_before = _filter_repeated(self.counts, self.rule).join(
            changed_keys, "key", "semi"
        )
        repeated_after = _filter_repeated(updated_counts, self.rule)
        deltas = (
            repeated_before.select("key", F.lit(-1).alias("move"))
            .union(repeated_after.select("key", F.lit(1)))
            .groupBy(_shard_column(self.shards), "key")
            .agg(F.sum("move").alias("move"))
            .filter(F.col("move") != 0)
        )
        cogrouped = deltas.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        filters = stage(cogrouped.applyInArrow(_update_filter, _FILTERS_SCHEMA))
        rebuild_shards = filters.filter(F.col("packed").isNull()).select("shard")
        rebuild_keys = repeated.select("key", _shard_column(self.shards)).join(
            rebuild_shards, "shard", "semi"
        )
        filters = stage(
            filters.dropna().union(_build_filters(rebuild_keys, self.shards))
        )
        return replace(self, references=references, counts=counts, filters=filters)

    def _probe(self, references: DataFrame) -> DataFrame:
        """Return references that hit the filters, using a join if too large to broadcast."""
        shards = self.shards
        filter_bytes = self.filters.agg(F.sum(F.length("packed"))).first()[0] or 0
        if filter_bytes <= MAX_BROADCAST_BYTES:
            filters = {
                shard: CuckooFilter(packed) for shard, packed in self.filters.collect()
            }
            get_filters = texts.share(references.sparkSession, filters)
            return references.mapInArrow(
                partial(_probe_filters, filters=get_filters, shards=shards),
                _REFERENCES_SCHEMA,
            )

        # Salt each shard by doc_id in proportion to its probe count, so hot keys are split too.
        probes = stage(references.select("doc_id", "key", _shard_column(shards)))
        n_salts = F.ceil(F.count("*") / PROBES_PER_TASK).alias("n_lanes")
        salt_counts = stage(probes.groupBy("shard").agg(n_salts))
        salt = F.pmod(F.xxhash64("doc_id"), "n_lanes")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
        probes = skew_aware_lookup(probes, salt_counts, "shard", "n_lanes").withColumn(
            "lane", salt
        )
        replicated_filters = stage(self.filters.join(salt_counts, "shard")).withColumn(
            "lane", all_salts
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            replicated_filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_shard_filter, _REFERENCES_SCHEMA)


def _extract_line_references(documents: DataFrame, rule: RepeatRule) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in texts.slices(batch["text"])
        ):
            lines = pc.split_pattern(chunk["text"], "\n")
            line_indices, keys = _compute_line_keys(lines.flatten(), rule)
            doc_ids = chunk["doc_id"].take(
                lines.value_parent_indices().take(line_indices)
            )
            references = pa.table(
                {"doc_id": doc_ids, "key": pa.array(keys, pa.binary())}
            )
            yield from references.group_by(["doc_id", "key"], False).aggregate(
                []
            ).to_batches()

    rows = documents.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(hash_lines, _REFERENCES_SCHEMA)


def _compute_line_keys(
    lines: pa.Array, rule: RepeatRule
) -> tuple[np.ndarray, list[bytes]]:
    """Return the indices and keys of the lines that meet the minimum length."""
    trimmed = pc.ascii_trim_whitespace(lines)
    line_indices = np.flatnonzero(pc.utf8_length(trimmed).to_numpy() >= rule.min_chars)
    normalized = pc.ascii_lower(trimmed.take(line_indices)).cast(pa.large_binary())
    digests = (
        blake2b(line, digest_size=16)
        for line in normalized.to_numpy(zero_copy_only=False)
    )
    return line_indices, [digest.digest() for digest in digests]


def _remove_lines(text: Column, keys: Column, rule: RepeatRule) -> Column:
    def clean_slice(batch: pa.Array, keys_to_drop: pa.Array) -> pa.Array:
        lines = pc.split_pattern(batch, "\n")
        row_indices = lines.value_parent_indices().to_numpy()
        line_indices, line_keys = _compute_line_keys(lines.flatten(), rule)
        drop_sets = [set(row_keys or ()) for row_keys in keys_to_drop.to_pylist()]
        drop_mask = np.zeros(len(row_indices), bool)
        drop_mask[line_indices] = [
            key in drop_sets[row]
            for row, key in zip(row_indices[line_indices].tolist(), line_keys)
        ]
        offsets = texts.lengths_to_offsets(
            np.bincount(row_indices[~drop_mask], minlength=len(batch))
        )
        retained_lines = pa.LargeListArray.from_arrays(
            offsets, lines.flatten().filter(~drop_mask)
        )
        n_dropped = pa.array(np.bincount(row_indices[drop_mask], minlength=len(batch)))
        cleaned_text = pc.binary_join(retained_lines, pa.scalar("\n", batch.type))
        return pa.StructArray.from_arrays(
            [cleaned_text, n_dropped], ["text", "n_dropped"]
        )

    def clean_batch(batch: pa.Array, keys_to_drop: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                clean_slice(batch[row_slice], keys_to_drop[row_slice])
                for row_slice in texts.slices(batch)
            ]
        )

    return F.arrow_udf(clean_batch, "text string, n_dropped long")(
        texts.text_or_empty(text), keys
    )


def _count(references: DataFrame) -> DataFrame:
    by_key = references.distinct().groupBy("key")
    return by_key.agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))


def _filter_repeated(counts: DataFrame, rule: RepeatRule) -> DataFrame:
    return counts.filter(F.col("n_docs") >= rule.min_documents)


def _shard_column(shards: int) -> Column:
    return (
        F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % shards
    ).alias("shard")


def _unpack_keys(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    contiguous = keys.combine_chunks() if isinstance(keys, pa.ChunkedArray) else keys
    return texts.to_bytes_and_offsets(contiguous)[0].view(_KEY_DTYPE)


def _build_filters(keys: DataFrame, shards: int) -> DataFrame:
    def build_shard_filter(shard_keys: pa.Table) -> pa.Table:
        packed = CuckooFilter.of(_unpack_keys(shard_keys["key"])["hash"]).to_bytes()
        return pa.table({"shard": shard_keys["shard"][:1], "packed": [packed]})

    return (
        keys.select("key", _shard_column(shards))
        .groupBy("shard")
        .applyInArrow(build_shard_filter, _FILTERS_SCHEMA)
    )


def _update_filter(shard: tuple, moves: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply deletes and inserts to a shard's filter. ``packed`` is null if it needs a rebuild."""
    packed = None
    if stored.num_rows:
        hashes = _unpack_keys(moves["key"])["hash"]
        is_insert = moves["move"].to_numpy() > 0
        shard_filter = CuckooFilter(stored["packed"][0].as_py())
        shard_filter.delete(hashes[~is_insert])
        packed = (
            shard_filter.to_bytes() if shard_filter.insert(hashes[is_insert]) else None
        )
    return pa.table(
        {"shard": [shard[0].as_py()], "packed": pa.array([packed], pa.binary())}
    )


def _probe_filters(
    batches: Iterator[pa.RecordBatch],
    filters: Callable[[], dict[int, CuckooFilter]],
    shards: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _unpack_keys(batch["key"])
        shard_ids = keys["shard"] % shards
        hit_mask = np.zeros(batch.num_rows, bool)
        for shard, shard_filter in filters().items():
            row_indices = np.flatnonzero(shard_ids == shard)
            hit_mask[row_indices] = shard_filter.contains(keys["hash"][row_indices])
        yield batch.filter(hit_mask)


def _probe_shard_filter(probes: pa.Table, stored: pa.Table) -> pa.Table:
    probes = probes.select(["doc_id", "key"])
    if not stored.num_rows:
        return probes[:0]
    shard_filter = CuckooFilter(stored["packed"][0].as_py())
    return probes.filter(shard_filter.contains(_unpack_keys(probes["key"])["hash"]))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
