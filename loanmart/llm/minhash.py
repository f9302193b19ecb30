"""Shingling, MinHash signatures and pairwise document comparison within small tiles."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from loanmart.llm.arrays import (
    from_binary_array,
    group_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from loanmart.llm.tasks import Columns
from loanmart.llm.words import NON_BLANK, Words, compute_ngram_hashes

PROFILE_SCHEMA = (
    "n_shingles long, fingerprint binary, signature array<long>, sketch binary"
)

# A sketch is one byte per signature coordinate, followed by a bitmap in which each shingle flips
# one bit. The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference.
_BITMAP_BITS = 512

# A term stores its coordinate index in the low byte and the MinHash value's upper bits above it.
_MAX_SIGNATURE_LENGTH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle, stored as a 64-bit hash. Words are split on
            ASCII whitespace, with A-Z lowercased. A text with fewer words yields one shingle.
        min_percent: the minimum Jaccard similarity, as a percentage.
        coordinates: the signature length (number of hash permutations).
        miss_rate: the maximum false negative rate for a pair at exactly `min_percent` similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.coordinates > _MAX_SIGNATURE_LENGTH or self.min_collisions < 1:
            raise ValueError(
                f"{self.coordinates} coordinates can't serve this similarity"
            )

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates, from the binomial distribution."""
        n, p = self.coordinates, self.min_percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingles(self, texts: pa.Array) -> Columns:
        """Return each text's sorted `shingles` as bytes."""
        return {"shingles": to_binary_array(*self._sets(texts))}

    def profile(self, texts: pa.Array) -> Columns:
        """Compute each text's `PROFILE_SCHEMA` fields. Signature terms pack coordinate and value."""
        shingles, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        non_empty_idx = np.flatnonzero(sizes)
        min_hashes = np.zeros((len(texts), self.coordinates), np.uint64)
        permuted = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(mix64(coordinates + 1) | 1):
            np.multiply(shingles, multiplier, out=permuted)
            min_hashes[non_empty_idx, coordinate] = np.minimum.reduceat(
                permuted, offsets[non_empty_idx]
            )
        terms = (min_hashes >> 8 << 8) | coordinates

        bit_idx = offsets_to_parent_indices(offsets) * _BITMAP_BITS + (
            shingles % _BITMAP_BITS
        ).view(np.int64)
        parity = (
            np.bincount(bit_idx, minlength=len(texts) * _BITMAP_BITS).astype(np.uint8)
            & 1
        )
        bitmaps = np.packbits(parity).reshape(len(texts), -1)
        sketches = np.hstack((mix64(terms).astype(np.uint8), bitmaps))
        row_offsets = np.arange(len(texts) + 1)
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "signature": to_list_array(
                terms.view(np.int64).ravel(), row_offsets * self.coordinates
            ),
            "sketch": to_binary_array(
                sketches.ravel(), row_offsets * sketches.shape[1]
            ),
        }

    def screen(self, batch: pa.RecordBatch) -> Columns:
        """Keep rows whose `sketch` has a candidate match in another `component` of their `tile`."""
        has_candidate = np.zeros(len(batch), bool)
        for left_idx, right_idx in self._candidates(
            batch, batch["component"].to_numpy()
        ):
            has_candidate[left_idx] = has_candidate[right_idx] = True
        return dict(zip(batch.column_names, batch.filter(has_candidate).columns))

    def link(self, batch: pa.RecordBatch) -> Columns:
        """Verify each tile's candidate pairs on their full `shingles`, and merge their components.

        Returns:
            An edge from each merged component (`node`) to the smallest one it joined (`parent`).
        """
        shingles, offsets = from_binary_array(batch["shingles"], np.uint64)
        shingle_sets = np.split(shingles, offsets[1:-1])
        component_ids, components = np.unique(
            batch["component"].to_numpy(), return_inverse=True
        )
        parents = np.arange(len(component_ids))
        for left_idx, right_idx in self._candidates(batch, components):
            for left, right in zip(left_idx.tolist(), right_idx.tolist()):
                roots = _find_root(parents, components[left]), _find_root(
                    parents, components[right]
                )
                if roots[0] != roots[1] and self._are_similar(
                    shingle_sets[left], shingle_sets[right]
                ):
                    parents[max(roots)] = min(roots)
            while (parents[parents] != parents).any():
                parents = parents[parents]
            components[:] = parents[components]
        is_merged = component_ids[parents] != component_ids
        return {
            "node": component_ids[is_merged],
            "parent": component_ids[parents][is_merged],
        }

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, NON_BLANK)
        # Zero-pad each text so that a short text still yields one shingle.
        pad_length = self.shingle_words - 1
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_length), 0)
        starts = words.offsets[:-1] + pad_length * np.arange(len(texts))
        counts = np.maximum(words.counts - pad_length, words.counts > 0)
        shingles = compute_ngram_hashes(hashes, self.shingle_words)[
            concat_ranges(starts, counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_idx = group_offsets(shingles, offsets_to_parent_indices(offsets))[:-1]
        return shingles[unique_idx], np.searchsorted(unique_idx, offsets)

    def _candidates(
        self, batch: pa.RecordBatch, components: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs within each tile that have enough collisions, by increasing row distance.

        `components` is re-read at each distance, so pairs merged in the meantime are skipped.
        """
        tile_offsets = group_offsets(batch["tile"].to_numpy())
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        sizes = batch["n_shingles"].to_numpy()
        sketches = from_binary_array(batch["sketch"])[0].reshape(len(batch), -1)
        signatures = np.ascontiguousarray(sketches[:, : self.coordinates])
        bitmaps = sketches[:, self.coordinates :].copy().view(np.uint64)
        active_idx = np.arange(len(batch))
        for distance in count(1):
            active_idx = active_idx[active_idx + distance < tile_ends[active_idx]]
            if not len(active_idx):
                return
            idx = active_idx[
                components[active_idx] != components[active_idx + distance]
            ]
            left_sizes = sizes[idx]
            right_sizes = sizes[idx + distance]
            hamming = np.bitwise_count(bitmaps[idx] ^ bitmaps[idx + distance]).sum(
                axis=1, dtype=int
            )
            idx = idx[
                self._allows(
                    np.maximum(hamming, np.abs(left_sizes - right_sizes)),
                    left_sizes + right_sizes,
                )
            ]
            collisions = (signatures[idx] == signatures[idx + distance]).sum(axis=1)
            idx = idx[collisions >= self.min_collisions]
            if len(idx):
                yield idx, idx + distance

    def _allows(
        self, diff_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given the symmetric difference size and summed set sizes."""
        return 100 * (total_size - diff_size) >= self.min_percent * (
            total_size + diff_size
        )

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        total_size = len(left) + len(right)
        return self._allows(total_size - 2 * intersection_size, total_size)


def _find_root(parents: np.ndarray, node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node
