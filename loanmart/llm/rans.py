"""A static range asymmetric numeral system (rANS) coder for token ids.

All blocks in a frame share one frequency table. A block interleaves its ids across several coder
states (lanes) that write to one stream of 32-bit words. Each block has a checkpoint (its lane
states and stream offset) and a checksum, so it can be decoded and verified independently.
Each step is vectorized with NumPy across all lanes of all blocks.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from loanmart.llm.arrays import lengths_to_offsets

NUM_LANES = 32
STEPS_PER_BLOCK = 512
IDS_PER_BLOCK = NUM_LANES * STEPS_PER_BLOCK

# Frequencies sum to 2**_PRECISION_BITS. States lie in [_STATE_LOWER_BOUND, 2**64).
_PRECISION_BITS = 20
_TOTAL_FREQUENCY = 2**_PRECISION_BITS
_STATE_LOWER_BOUND = 2**32


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were encoded."""


@dataclass(frozen=True)
class Frame:
    """An encoded sequence of token ids.

    Attributes:
        n_ids: the number of encoded ids.
        symbols, frequencies: the distinct ids and their normalized frequencies.
        states, block_offsets: per-block checkpoints: `NUM_LANES` states and an offset into `words`.
        checksums: the CRC-32 of each block's ids.
    """

    n_ids: int
    symbols: np.ndarray
    frequencies: np.ndarray
    states: np.ndarray
    block_offsets: np.ndarray
    checksums: np.ndarray
    words: np.ndarray

    def to_fields(self) -> dict[str, int | bytes]:
        """Serialize the frame to a dict, with arrays as little-endian bytes."""
        arrays = {
            name: getattr(self, name).astype(dtype)
            for name, dtype in ARRAY_TYPES.items()
        }
        return {"n_ids": self.n_ids} | {
            name: array.tobytes() for name, array in arrays.items()
        }

    @classmethod
    def from_fields(cls, fields: dict) -> "Frame":
        """Deserialize a frame from the output of `to_fields`."""
        arrays = {
            name: np.frombuffer(fields[name], dtype)
            for name, dtype in ARRAY_TYPES.items()
        }
        return cls(fields["n_ids"], **arrays)


# Storage dtypes of a frame's arrays.
ARRAY_TYPES = {
    "symbols": "<u4",
    "frequencies": "<u4",
    "states": "<u8",
    "block_offsets": "<i8",
    "checksums": "<u4",
    "words": "<u4",
}


def encode(ids: np.ndarray) -> Frame:
    """Encode a non-empty array of ids, using a frequency table built from those ids."""
    ids = ids.astype("<u4", copy=False)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    frequencies = _normalize_frequencies(counts[symbols])

    # Pad the last block with a symbol that spans the whole range, so it leaves states unchanged.
    pad_symbol = len(counts)
    freq_table, cum_freq_table = np.zeros((2, pad_symbol + 1), np.uint64)
    freq_table[symbols], freq_table[pad_symbol] = frequencies, _TOTAL_FREQUENCY
    cum_freq_table[symbols] = lengths_to_offsets(frequencies)[:-1]
    id_blocks = np.pad(
        ids, (0, -len(ids) % IDS_PER_BLOCK), constant_values=pad_symbol
    ).reshape(-1, STEPS_PER_BLOCK, NUM_LANES)

    states = np.full((len(id_blocks), NUM_LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(id_blocks.shape, np.uint32)
    is_emitted = np.empty(id_blocks.shape, bool)
    for step in reversed(range(STEPS_PER_BLOCK)):
        symbol = id_blocks[:, step].astype(np.intp)
        frequency = freq_table[symbol]
        needs_renorm = (states >> (64 - _PRECISION_BITS)) >= frequency
        words[:, step], is_emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), frequency
        )
        states = (quotient << _PRECISION_BITS) + remainder + cum_freq_table[symbol]

    block_offsets = lengths_to_offsets(is_emitted.sum(axis=(1, 2)))[:-1]
    stream = words[is_emitted]
    return Frame(
        len(ids),
        symbols,
        frequencies,
        states.ravel(),
        block_offsets,
        _compute_block_checksums(ids),
        stream,
    )


def decode(frame: Frame, start: int = 0, end: int | None = None) -> np.ndarray:
    """Return the ids in [`start`, `end`), decoding and verifying only the blocks that hold them."""
    end = frame.n_ids if end is None else end
    block_slice = slice(start // IDS_PER_BLOCK, -(-end // IDS_PER_BLOCK))
    freq_table = frame.frequencies.astype(np.uint64)
    cum_freq_table = lengths_to_offsets(frame.frequencies).astype(np.uint64)
    if cum_freq_table[-1] != _TOTAL_FREQUENCY:
        raise CorruptBlockError("the frequency table doesn't add up")
    slot_to_symbol_idx = np.repeat(
        np.arange(len(frame.symbols), dtype=np.int32), frame.frequencies
    )

    stream = np.append(frame.words, np.uint32(0))
    states = frame.states.reshape(-1, NUM_LANES)[block_slice]
    last_read_offsets = frame.block_offsets[block_slice, None] - 1
    id_blocks = np.empty((len(states), STEPS_PER_BLOCK, NUM_LANES), "<u4")
    for step in range(STEPS_PER_BLOCK):
        slots = states & (_TOTAL_FREQUENCY - 1)
        symbol_idx = slot_to_symbol_idx[slots.view(np.int64)].astype(np.intp)
        id_blocks[:, step] = frame.symbols[symbol_idx]
        states = (
            freq_table[symbol_idx] * (states >> _PRECISION_BITS)
            + slots
            - cum_freq_table[symbol_idx]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        read_offsets = last_read_offsets + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm,
            (states << 32) | stream.take(read_offsets, mode="clip"),
            states,
        )
        last_read_offsets = read_offsets[:, -1:]

    base_offset = block_slice.start * IDS_PER_BLOCK
    ids = id_blocks.ravel()[: frame.n_ids - base_offset]
    corrupt_blocks = np.flatnonzero(
        _compute_block_checksums(ids) != frame.checksums[block_slice]
    )
    if len(corrupt_blocks):
        raise CorruptBlockError(
            f"block {block_slice.start + corrupt_blocks[0]} fails its checksum"
        )
    return ids[start - base_offset : end - base_offset]


def _normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that are each at least 1 and sum to `_TOTAL_FREQUENCY`."""
    if len(counts) > _TOTAL_FREQUENCY:
        raise ValueError(f"a frame can hold {_TOTAL_FREQUENCY} distinct ids at most")
    frequencies = 1 + counts * (_TOTAL_FREQUENCY - len(counts)) // counts.sum()
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def _compute_block_checksums(ids: np.ndarray) -> np.ndarray:
    starts = range(0, len(ids), IDS_PER_BLOCK)
    return np.array(
        [zlib.crc32(ids[start : start + IDS_PER_BLOCK]) for start in starts], np.uint32
    )
