"""A conditional random field (CRF) that tags spans using word shape features.

A word's shape encodes the character classes it contains, its first and last class, and its length.
The model never sees the words themselves, so it can't memorise personal data from its training set.
Each line is one sequence. Labels use BIO encoding: 0 is outside any span, and for kind k, 2k + 1
begins a span and 2k + 2 continues it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from loanmart.llm.arrays import mix64
from loanmart.llm.crf import Trellis
from loanmart.llm.words import NON_BLANK, Words

Span = tuple[str, int, int]

# Byte-level character classes. The last one is a catch-all.
_CHAR_CLASSES = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"@",
    rb"\.",
    rb"-",
    rb"\+",
    rb":",
    rb"/",
    rb"_",
    rb",",
    rb"[()]",
    rb"[\[\]{}]",
    rb"(?s).",
)
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(_CHAR_CLASSES)
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_IS_LEADING_PUNCT = np.array([chr(byte) in "\"'<" for byte in range(256)])
_IS_TRAILING_PUNCT = np.array([chr(byte) in "\"'>.,;:!?" for byte in range(256)])
_MAX_TRAILING_PUNCT = 3

# Bit fields of a shape: classes present, first class, last class and length.
# Shape 0 is the padding at line boundaries.
_HELD = 0xFFFF
_FIRST = 0xF << 16
_LAST = 0xF << 20
_LENGTH = 0x1F << 24

# A feature is the masked shape of the current, previous or next word.
# The coarser masks provide a backoff for shapes not seen in training.
_ALPHANUMERIC_MASK = 0b111
_FEATURE_MASKS = (
    0,
    _ALPHANUMERIC_MASK,
    _HELD,
    _HELD | _FIRST | _LAST,
    _HELD | _FIRST | _LAST | _LENGTH,
)
_NEIGHBOURS = 3
_NUM_FEATURE_BUCKETS = 2**16

_LEARNING_RATE = 0.5
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class ShapeTagger:
    """A fitted CRF: emission weights by label and feature bucket, and label transition weights."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, spans: Sequence[Sequence[Span]], epochs: int
    ) -> "ShapeTagger":
        """Fit the model by maximising the likelihood of the labelled spans with AdaGrad."""
        kinds = tuple(
            sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        )
        lines = _LineFeatures(texts)
        labels = lines.labels(spans, kinds)
        n_labels = 2 * len(kinds) + 1
        buckets, slots = np.unique(lines.slots, return_inverse=True)
        weights = np.zeros((n_labels, len(buckets)))
        transitions = np.zeros((n_labels, n_labels))
        sq_grad_sums = [np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)]
        for _ in range(epochs):
            emissions = lines.emissions(weights[:, slots])
            emission_grad, transition_grad = lines.trellis.gradients(
                emissions, transitions, labels
            )
            weight_grad = np.zeros_like(weights)
            np.add.at(
                weight_grad,
                (slice(None), slots),
                lines.sum_by_shape(emission_grad)[:, :, None],
            )
            grads = weight_grad, transition_grad
            for params, grad, sq_grad_sum in zip(
                (weights, transitions), grads, sq_grad_sums
            ):
                grad -= _L2_PENALTY * params
                sq_grad_sum += grad**2
                params += _LEARNING_RATE * grad / np.sqrt(sq_grad_sum)
        full_weights = np.zeros((n_labels, _NUM_FEATURE_BUCKETS), np.float32)
        full_weights[:, buckets] = weights
        return cls(kinds, full_weights, transitions.astype(np.float32))

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans, decoded from the most likely label sequence of each line."""
        lines = _LineFeatures(texts)
        emissions = lines.emissions(self.weights[:, lines.slots])
        labels = np.zeros(len(lines.starts) + 1, np.intp)
        labels[lines.trellis.tokens] = lines.trellis.best_labels(
            emissions, self.transitions
        )

        tagged = np.flatnonzero(labels)
        kinds = (labels[tagged] - 1) // 2
        is_continuation = (labels[tagged] % 2 == 0) & (
            (labels[tagged - 1] - 1) // 2 == kinds
        )
        is_start = ~is_continuation | np.isin(tagged, lines.offsets)
        first_words = tagged[is_start]
        last_words = tagged[np.roll(is_start, -1)]
        starts = lines.words.code_points(lines.starts[first_words]).tolist()
        ends = lines.words.code_points(lines.ends[last_words]).tolist()
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_idx, kind, start, end in zip(
            lines.words.owners[first_words], kinds[is_start], starts, ends
        ):
            spans[text_idx].append((self.kinds[kind], start, end))
        return spans


class _LineFeatures:
    """Word shape features for a batch of texts, with one sequence per line.

    Attributes:
        starts, ends: the byte offsets of each word, excluding surrounding punctuation.
        slots: the hashed feature buckets, indexed by neighbour, mask and distinct shape.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words(texts, NON_BLANK)
        data = self.words.raw
        self.starts, self.ends = self.words.starts.copy(), self.words.ends.copy()
        self.starts += _IS_LEADING_PUNCT[data[self.starts]] & (
            self.ends - self.starts > 1
        )
        for _ in range(_MAX_TRAILING_PUNCT):
            self.ends -= _IS_TRAILING_PUNCT[data[self.ends - 1]] & (
                self.ends - self.starts > 1
            )
        line_ends = np.searchsorted(self.starts, np.flatnonzero(data == ord("\n")))
        self.offsets = np.union1d([0], line_ends)
        self.trellis = Trellis(self.offsets)

        shape_ids, shapes = pd.factorize(np.concatenate(([0], self._shapes(data), [0])))
        prev_ids = shape_ids[:-2].copy()
        next_ids = shape_ids[2:].copy()
        prev_ids[self.offsets[:-1]] = next_ids[self.offsets[1:] - 1] = 0
        self._seen = [
            ids[self.trellis.tokens] for ids in (shape_ids[1:-1], prev_ids, next_ids)
        ]
        feature_ids = np.arange(1, _NEIGHBOURS * len(_FEATURE_MASKS) + 1).reshape(
            _NEIGHBOURS, -1, 1
        )
        keys = (feature_ids << 32) | (shapes & np.array(_FEATURE_MASKS)[:, None])
        self.slots = mix64(keys.view(np.uint64)).view(np.int64) % _NUM_FEATURE_BUCKETS

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores from weights indexed by label, neighbour, mask and shape id."""
        shape_scores = weights.sum(axis=2)
        return sum(
            shape_scores[:, i].take(ids, axis=1) for i, ids in enumerate(self._seen)
        )

    def sum_by_shape(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token trellis values by label, neighbour and distinct shape."""
        n_shapes = self.slots.shape[-1]
        sums = [
            [np.bincount(ids, row, n_shapes) for ids in self._seen] for row in values
        ]
        return np.array(sums)

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Return BIO labels in trellis order. A word belongs to a span if they overlap."""
        starts = self.words.code_points(self.starts)
        ends = self.words.code_points(self.ends)
        labels = np.zeros(len(starts), np.intp)
        for first, last, text_spans in zip(
            self.words.offsets, self.words.offsets[1:], spans
        ):
            for kind, start, end in text_spans:
                overlaps = (starts[first:last] < end) & (ends[first:last] > start)
                span_words = first + np.flatnonzero(overlaps)
                labels[span_words] = 2 * kinds.index(kind) + 2
                labels[span_words[:1]] -= 1
        return labels[self.trellis.tokens]

    def _shapes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
        boundaries = np.column_stack((self.starts, self.ends)).ravel()
        class_bits = np.bitwise_or.reduceat(np.uint16(1) << classes, boundaries)[::2]
        first = classes[self.starts].astype(np.int64)
        last = classes[self.ends - 1].astype(np.int64)
        return (
            class_bits
            | first << 16
            | last << 20
            | np.minimum(self.ends - self.starts, 31) << 24
        )
