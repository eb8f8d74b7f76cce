"""A convolutional text classifier in NumPy, based on Kim's sentence classifier (2014).

Each word vector is the sum of two embeddings, looked up by the hash of the word and the hash of its
prefix, so that unseen forms of a known stem also contribute. Filters of several widths are convolved
over the full text, and their max-pooled activations feed a logistic output layer.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm import texts
from touchline.llm.optimizer import Adam

_ASCII_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_WORD_BYTES = texts.make_byte_mask(_ASCII_ALPHANUMERIC + bytes(range(128, 256)))
_STEM_BYTES = 4
_WINDOW_BLOCK_SIZE = 1 << 12
# Smooth each hash's label odds by adding this many pseudo-examples at the base rate.
_PRIOR_PSEUDO_COUNT = 8


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_texts: int = 2
    batch_texts: int = 32
    epochs: int = 2
    min_steps: int = 300
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


def hash_words(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return 32-bit word and stem hashes per distinct word, dictionary indices, and text offsets."""
    words, offsets = texts.split_words(pc.utf8_lower(batch), _WORD_BYTES)
    words = words.dictionary_encode()
    stems = pc.binary_slice(words.dictionary, 0, _STEM_BYTES)
    hashes = np.column_stack([texts.xxh64(words.dictionary, 1), texts.xxh64(stems, 2)])
    return hashes.astype(np.uint32), words.indices.to_numpy(), offsets


class TextCnn:
    """A binary classifier for examples encoded as one row of hashes per word, labeled 0 or 1.

    A hash gets an embedding if it occurs in at least ``min_texts`` examples; all others map to
    zero. The first dimension is initialized to the log odds of the label among those examples,
    which lets the filters find predictive words from a few hundred texts. Training uses
    leave-one-out odds to prevent target leakage, since the network would otherwise overfit to words
    unique to one text.
    """

    def __init__(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, settings: CnnSettings
    ):
        self.settings = settings
        self.span = max(settings.widths)
        self.base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        self.hashes, self.n_texts, self.n_positive = _count_hashes(
            examples, labels, settings.min_texts
        )

        rng = np.random.default_rng(settings.seed)
        embeddings = rng.normal(0, 0.01, (len(self.hashes) + 1, settings.dimensions))
        embeddings[:, 0] = self._log_odds(self.n_texts, self.n_positive)
        embeddings[-1] = 0
        self.embeddings = embeddings.astype(np.float32)

        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.reach = (np.arange(self.span)[:, None] < widths)[:, :, None]
        filters = rng.normal(0, 0.05, (self.span, len(widths), settings.dimensions))
        filters[:, :, 0] += 1 / widths
        self.filters = (filters * self.reach).astype(np.float32)
        self.filter_bias = rng.uniform(-2, 0, len(widths)).astype(np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.output_bias = np.array([_logit(self.base_rate)], np.float32)

    def train(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Train on the examples passed to the constructor.

        Unless both classes are present, training is skipped and every text scores the base rate.
        """
        settings = self.settings
        if len(np.unique(labels)) < 2:
            return
        optimizer = Adam(
            [self.filters, self.filter_bias, self.output, self.output_bias]
        )
        rng = np.random.default_rng(settings.seed)
        steps = max(
            settings.min_steps, settings.epochs * len(labels) // settings.batch_texts
        )
        for step in range(steps):
            batch_indices = rng.integers(len(labels), size=settings.batch_texts)
            lr_decay = 1 - step / steps
            dense_grads, rows, row_grads = self.gradients(
                [examples[i] for i in batch_indices], labels[batch_indices]
            )
            optimizer.step(dense_grads, settings.learning_rate * lr_decay)
            np.subtract.at(
                self.embeddings, rows, settings.embedding_rate * lr_decay * row_grads
            )
            self.embeddings[-1] = 0

    def scores(self, batch: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        hashes, word_indices, offsets = hash_words(batch)
        vectors = self.embeddings[self._rows(hashes)].sum(axis=1)
        vectors = np.vstack([vectors, self.embeddings[-1:]])
        word_indices, offsets, window_mask = self._padded(
            word_indices, offsets, filler=len(hashes)
        )
        text_ids = texts.offsets_to_segment_ids(offsets)
        pooled = np.zeros((len(self.output), len(batch)), np.float32)
        for block in _iter_block_slices(len(window_mask)):
            embedded = vectors.take(
                word_indices[block.start : block.stop + self.span - 1], axis=0
            )
            text_starts = np.flatnonzero(np.diff(text_ids[block], prepend=-1))
            block_max = np.maximum.reduceat(
                self._answers(embedded, window_mask[block]), text_starts, axis=1
            )
            block_text_ids = text_ids[block][text_starts]
            pooled[:, block_text_ids] = np.maximum(pooled[:, block_text_ids], block_max)
        return self._probabilities(pooled.T)

    def gradients(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> tuple:
        """Backpropagate mean log loss; return dense gradients, embedding rows and row gradients."""
        offsets = texts.lengths_to_offsets([len(example) for example in examples])
        rows = self._rows(np.concatenate(examples))
        rows, offsets, window_mask = self._padded(
            rows, offsets, filler=len(self.hashes)
        )
        embedded = sum(self.embeddings.take(column, axis=0) for column in rows.T)
        word_labels = np.repeat(labels, np.diff(offsets))[:, None]
        embedded[: len(window_mask), 0] -= self._own_part(
            rows[: len(window_mask)], word_labels
        ).sum(axis=1)
        activations = self._answers(embedded, window_mask)
        max_indices = np.array(
            [a + activations[:, a:b].argmax(1) for a, b in zip(offsets, offsets[1:])]
        )
        pooled = np.maximum(activations[np.arange(len(self.output)), max_indices], 0)

        logit_grads = ((self._probabilities(pooled) - labels) / len(labels)).astype(
            np.float32
        )
        pooled_grads = logit_grads[:, None] * self.output * (pooled > 0)
        positions = max_indices + np.arange(self.span)[:, None, None]
        filter_grads = (
            np.einsum("tf,stfd->sfd", pooled_grads, embedded[positions]) * self.reach
        )
        embedding_grads = pooled_grads[None, :, :, None] * self.filters[:, None]
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]
        return dense_grads, rows[positions], embedding_grads[..., None, :]

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.hashes, hashes)
        return np.where(
            np.append(self.hashes, 0)[rows] == hashes, rows, len(self.hashes)
        )

    def _padded(self, words: np.ndarray, offsets: np.ndarray, filler: int) -> tuple:
        """Pad each text with one window of ``filler``, and mask windows that start on padding."""
        pad_positions = np.repeat(offsets[1:], self.span)
        window_mask = np.insert(np.ones(len(words), np.float32), pad_positions, 0)
        tail_positions = np.full(self.span - 1, len(words))
        padded = np.insert(
            words, np.concatenate([pad_positions, tail_positions]), filler, axis=0
        )
        return padded, offsets + self.span * np.arange(len(offsets)), window_mask

    def _answers(self, embedded: np.ndarray, window_mask: np.ndarray) -> np.ndarray:
        windows = np.hstack(
            [embedded[shift : shift + len(window_mask)] for shift in range(self.span)]
        )
        activations = np.hstack(self.filters) @ windows.T
        activations += self.filter_bias[:, None]
        activations *= window_mask
        return activations

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (pooled @ self.output + self.output_bias).astype(float) / 2
        )

    def _own_part(self, rows: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return how much one example with this label contributes to each hash's log odds."""
        n_texts = self.n_texts[rows]
        n_positive = self.n_positive[rows]
        n_other_texts = np.maximum(n_texts - 1, 0)
        leave_one_out = self._log_odds(
            n_other_texts, np.clip(n_positive - label, 0, n_other_texts)
        )
        return self._log_odds(n_texts, n_positive) - leave_one_out

    def _log_odds(self, n_texts: np.ndarray, n_positive: np.ndarray) -> np.ndarray:
        rate = (n_positive + _PRIOR_PSEUDO_COUNT * self.base_rate) / (
            n_texts + _PRIOR_PSEUDO_COUNT
        )
        return (_logit(rate) - _logit(self.base_rate)) * (
            n_texts >= self.settings.min_texts
        )


def _count_hashes(
    examples: Sequence[np.ndarray], labels: np.ndarray, min_texts: int
) -> tuple:
    """Return hashes in at least ``min_texts`` examples, with total and positive example counts.

    Both count arrays end with a zero entry for out-of-vocabulary hashes.
    """

    def count_document_frequencies(
        example_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_hashes = [
            np.unique(examples[i], return_counts=True)[0]
            for i in np.flatnonzero(example_mask)
        ]
        return np.unique(
            np.concatenate([np.zeros(0, np.uint32), *unique_hashes]), return_counts=True
        )

    hashes, n_texts = count_document_frequencies(np.ones(len(labels), bool))
    positive_hashes, n_positive = count_document_frequencies(labels == 1)
    positive_counts = np.zeros_like(n_texts)
    positive_counts[np.searchsorted(hashes, positive_hashes)] = n_positive
    is_frequent = n_texts >= min_texts
    return (
        hashes[is_frequent],
        np.append(n_texts[is_frequent], 0),
        np.append(positive_counts[is_frequent], 0),
    )


def _iter_block_slices(length: int) -> Iterator[slice]:
    for start in range(0, length, _WINDOW_BLOCK_SIZE):
        yield slice(start, min(start + _WINDOW_BLOCK_SIZE, length))


def _logit(rate):
    return np.log(rate / (1 - rate))
