"""Incremental token counts that track edits without re-encoding entire texts.

Each document has a segment tree whose leaves are short runs of pre-tokens, and every node stores
the code point and token counts of its subtree. An edit locates its leaves by the code point sums,
re-encodes only those leaves, and updates their ancestors. The root always equals a full recount.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import texts
from touchline.llm.tokenizing import PieceEncoder, EncodedPieces, broadcast_encoder

LEAF_PIECES = 8
MAX_LEAF_PIECES = 4 * LEAF_PIECES

_EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
_TOKEN_COUNTS_SCHEMA = (
    "doc_id long, text string, n_tokens long, tokens_before long, reencoded_chars long, "
    "char_sums array<int>, token_sums array<int>"
)


def count_tokens(
    documents: DataFrame, edits: Column | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens in each full text and build its segment tree, then apply any ``edits``.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``text``,
    ``n_tokens``, ``tokens_before`` (the count before the edits), ``reencoded_chars`` (the code
    points re-encoded for them), and the tree as ``char_sums`` and ``token_sums``. A null text is
    treated as empty and has no tokens. Persist the result and pass it to ``apply_edits`` when the
    texts change.
    """
    return _compute_token_counts(
        documents, [], F.lit(None) if edits is None else edits, tokenizer
    )


def apply_edits(
    token_counts: DataFrame, edits: Column, tokenizer: str | None = None
) -> DataFrame:
    """Apply edits to the output of ``count_tokens``, updating its texts, counts and trees.

    ``edits`` is an array of ``(start, length, replacement)`` in zero-based code points. Edits apply
    sequentially, each to the result of the previous one. Spans are clamped to the text, a null
    length or replacement is treated as empty, and an edit with a null start is skipped. Raises an
    error if a tree no longer matches the length of its text.
    """
    return _compute_token_counts(
        token_counts, ["char_sums", "token_sums"], edits, tokenizer
    )


class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> SegmentTree:
        """Build a tree from leaf counts, padded with empty leaves to a power of two."""
        return cls(_build_sum_heap(leaf_chars), _build_sum_heap(leaf_tokens))

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position``, clamped to the text, and its start offset."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Distribute new pieces over leaves ``first`` to ``last``; rebuild the tree on overflow."""
        n_leaves = last - first + 1
        if len(chars) > n_leaves * MAX_LEAF_PIECES:
            self._regrow(first, last, chars, tokens)
            return
        for sums, piece_counts in ((self.chars, chars), (self.tokens, tokens)):
            sums[first : last + 1] = _sum_pieces_per_leaf(piece_counts, n_leaves)
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2

    def _regrow(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        nodes = list(zip(self.chars, self.tokens))
        new_leaves = zip(
            *(
                _sum_pieces_per_leaf(counts, len(chars) // LEAF_PIECES)
                for counts in (chars, tokens)
            )
        )
        leaves = [
            leaf
            for leaf in (
                *nodes[len(nodes) // 2 : first],
                *new_leaves,
                *nodes[last + 1 :],
            )
            if leaf[0]
        ]
        self.chars, self.tokens = (_build_sum_heap(list(sums)) for sums in zip(*leaves))


class _Document:
    """Mutable state of a text and its segment tree while edits are applied."""

    def __init__(self, text: str, tree: SegmentTree, edits: list[dict | None] | None):
        if tree.chars[1] != len(text):
            raise ValueError(
                "a text was changed without its tree; count its tokens afresh"
            )
        self.text, self.tree = text, tree
        self.edits = [
            edit for edit in edits or () if edit and edit["start"] is not None
        ]
        self.tokens_before = tree.tokens[1]
        self.reencoded_chars = 0

    def splice(self, edit_index: int) -> tuple[int, int, str]:
        """Apply one edit to the text, and return the affected leaf range and its new text.

        A leaf boundary depends on the code point on either side of it. The range therefore includes
        the leaves one code point before and after the edit, so its outer boundaries remain valid.
        """
        edit = self.edits[edit_index]
        start = min(max(edit["start"], 0), len(self.text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(self.text))
        first_leaf, region_start = self.tree.leaf_at(start - 1)
        last_leaf, last_leaf_start = self.tree.leaf_at(end)
        region_end = last_leaf_start + self.tree.chars[last_leaf]
        region = (
            self.text[region_start:start]
            + (edit["replacement"] or "")
            + self.text[end:region_end]
        )
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.reencoded_chars += len(region)
        return first_leaf, last_leaf, region


def _compute_token_counts(
    df: DataFrame, tree_columns: list[str], edits: Column, tokenizer: str | None
) -> DataFrame:
    input_df = df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(texts.text_or_empty()).alias("text"),
        edits.cast(_EDITS_TYPE).alias("edits"),
        *tree_columns,
    )
    encoder = broadcast_encoder(df.sparkSession, tokenizer)
    return input_df.mapInArrow(
        partial(_apply_edits_to_batches, encoder=encoder), _TOKEN_COUNTS_SCHEMA
    )


def _apply_edits_to_batches(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], PieceEncoder]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in texts.slices(batch["text"])
    ):
        if "char_sums" in chunk.schema.names:
            trees = map(
                SegmentTree,
                _to_python_lists(chunk["char_sums"]),
                _to_python_lists(chunk["token_sums"]),
            )
        else:
            trees = _build_trees(encoder().encode(chunk["text"]))
        documents = list(
            map(_Document, chunk["text"].to_pylist(), trees, chunk["edits"].to_pylist())
        )
        _apply_edits_in_rounds(documents, encoder())
        sums_type = pa.list_(pa.int32())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": [document.text for document in documents],
                "n_tokens": [document.tree.tokens[1] for document in documents],
                "tokens_before": [document.tokens_before for document in documents],
                "reencoded_chars": [document.reencoded_chars for document in documents],
                "char_sums": pa.array(
                    [document.tree.chars for document in documents], sums_type
                ),
                "token_sums": pa.array(
                    [document.tree.tokens for document in documents], sums_type
                ),
            }
        )


def _apply_edits_in_rounds(documents: list[_Document], encoder: PieceEncoder) -> None:
    """Apply the nth edit of every document in round n, with one batched encoder call per round."""
    for edit_index in count():
        documents = [
            document for document in documents if edit_index < len(document.edits)
        ]
        if not documents:
            return
        first_leaves, last_leaves, regions = zip(
            *(document.splice(edit_index) for document in documents)
        )
        pieces = encoder.encode(pa.array(regions))
        chars = _split_by_offsets(pieces.char_counts(), pieces.text_offsets)
        tokens = _split_by_offsets(pieces.token_counts, pieces.text_offsets)
        for document, *leaf_update in zip(
            documents, first_leaves, last_leaves, chars, tokens
        ):
            document.tree.replace(*leaf_update)


def _build_trees(pieces: EncodedPieces) -> Iterator[SegmentTree]:
    n_leaves = -(-np.diff(pieces.text_offsets) // LEAF_PIECES)
    relative_starts = LEAF_PIECES * texts.concat_ranges(
        np.zeros_like(n_leaves), n_leaves
    )
    leaf_starts = np.repeat(pieces.text_offsets[:-1], n_leaves) + relative_starts
    leaf_offsets = np.append(leaf_starts, pieces.text_offsets[-1])
    chars, tokens = (
        _split_by_offsets(
            texts.segment_sums(piece_counts, leaf_offsets),
            texts.lengths_to_offsets(n_leaves),
        )
        for piece_counts in (pieces.char_counts(), pieces.token_counts)
    )
    return map(SegmentTree.over, chars, tokens)


def _build_sum_heap(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _sum_pieces_per_leaf(piece_counts: list[int], n_leaves: int) -> list[int]:
    boundaries = [len(piece_counts) * leaf // n_leaves for leaf in range(n_leaves + 1)]
    return [sum(piece_counts[start:end]) for start, end in pairwise(boundaries)]


def _split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    flat_values = values.tolist()
    return [flat_values[start:end] for start, end in pairwise(offsets.tolist())]


def _to_python_lists(column: pa.ListArray) -> list[list[int]]:
    return _split_by_offsets(
        column.flatten().to_numpy(),
        texts.lengths_to_offsets(column.value_lengths().to_numpy()),
    )
