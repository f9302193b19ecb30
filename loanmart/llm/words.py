"""Tokenize a batch of texts and hash the words, using vectorized numpy passes over UTF-8 bytes."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanmart.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_true_runs,
)

SPACE = ord(" ")

# For n from 0 to 8, the mask that keeps the first n bytes of a little-endian integer.
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Byte translation tables that lowercase A-Z and map word separators to a space.
NON_BLANK = _build_translation_table(rb"[\x09-\x0D]")
ALPHANUMERIC = _build_translation_table(rb"[^a-z0-9\x80-\xFF]")


def join_text_bytes(
    texts: pa.Array, line_breaks: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and offsets, with `line_breaks` newlines after each."""
    suffix = b"\n" * line_breaks
    return from_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.binary()), suffix, b"")
    )


def compute_ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams may cross text boundaries."""
    ngram_hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes[:-offset] += word_hashes[offset:]
    return mix64(ngram_hashes)


class Words:
    """A batch of texts tokenized into words.

    Attributes:
        raw: the texts' bytes, as returned by `join_text_bytes`.
        data: the same bytes mapped through the translation table and padded with spaces.
        starts, ends: each word's start and end byte offsets.
        offsets: the word indices that delimit each text.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self.raw, self._text_starts = join_text_bytes(texts)
        self.data = np.frombuffer(
            self.raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        self.starts, self.ends = find_true_runs(self.data != SPACE)
        self.offsets = np.searchsorted(self.starts, self._text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def eight_bytes(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Read the eight bytes at each offset as a little-endian integer."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[byte_offsets]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.eight_bytes(self.starts) & BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_chunks)
        tail_chunks = self.eight_bytes(self.starts[word_indices] + chunk_offsets)
        tail_chunks &= BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        tail_chunks = mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(n_chunks)[:-1]
        )
        return hashes + lengths.view(np.uint64)

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within their own text."""
        text_starts = self._text_starts[
            np.searchsorted(self._text_starts, byte_offsets, "right") - 1
        ]
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        n_skipped = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, text_starts
        )
        return byte_offsets - text_starts - n_skipped
