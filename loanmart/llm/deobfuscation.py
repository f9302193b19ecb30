"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each potentially obfuscated character has several candidate decodings, each with an edit cost.
Viterbi decoding finds the path through this lattice that minimizes edit cost plus surprisal under a
character language model. All paths converge after a few unambiguous characters, so the lattice
splits into short, independent windows. Each distinct window is decoded only once per batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanmart.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    to_binary_array,
)
from loanmart.llm.char_model import (
    BREAK,
    NUM_CONTEXTS,
    DIGIT,
    NGRAM_ORDER,
    BYTE_TO_SYMBOL,
    NUM_SYMBOLS,
    compute_ngram_ids,
    bytes_to_symbols,
)
from loanmart.llm.words import join_text_bytes

# The letters each digit or symbol can represent, and the separators used in spaced-out words.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SPACERS = " .-_*~"

# Obfuscation flags, stored above the byte's eight bits, and their edit costs in nats.
_LOOKALIKE, _SPACER, _STRETCHED, _DOUBLED = (256 << bit for bit in range(4))
_EDIT_COSTS = {_LOOKALIKE: 2.0, _SPACER: 1.0, _STRETCHED: 1.0, _DOUBLED: 6.0}

# Sentinel for a deleted byte. It never occurs in valid UTF-8.
_DROPPED = 0xFF

# Maximum distance in bytes from a lookalike to a letter, and minimum length of a spaced-out word.
_LETTER_RADIUS = 3
_MIN_SPACED_LETTERS = 3


def deobfuscate(surprisal: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return the most likely lowercase decoding of each text under a `fit_char_model` model."""
    # Pad with line breaks so that n-gram context does not leak from one text into the next.
    data, offsets = join_text_bytes(pc.utf8_lower(texts), line_breaks=NGRAM_ORDER)
    lattice = _build_lattice(surprisal, data)
    starts, ends = find_true_runs(_dilate_mask(lattice > 255, NGRAM_ORDER - 1))
    positions = concat_ranges(starts, ends - starts)
    windows = to_binary_array(
        lattice[positions], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    ngram_costs = memoryview(surprisal)
    paths = [
        _viterbi_decode(ngram_costs, memoryview(window).cast("H"))
        for window in windows.dictionary.to_pylist()
    ]

    decoded = data.copy()
    decoded[positions], _ = from_binary_array(
        pa.array(paths, pa.binary()).take(windows.indices)
    )
    decoded[offsets[1:, None] - 1 - np.arange(NGRAM_ORDER)] = _DROPPED
    keep_mask = decoded != _DROPPED
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return to_binary_array(decoded[keep_mask], offsets).cast(pa.string())


def _build_lattice(surprisal: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Tag each byte with flags for the obfuscation types that may apply to it."""
    symbols = bytes_to_symbols(data)
    is_letter = (symbols != BREAK) & (symbols < DIGIT)
    is_lookalike = _is_in_charset(data, "".join(LEET_SUBSTITUTIONS)) & _dilate_mask(
        is_letter, _LETTER_RADIUS
    )
    may_be_letter = is_letter | is_lookalike
    lattice = data.astype(np.uint16)
    lattice[is_lookalike] |= _LOOKALIKE

    starts, ends = find_true_runs(may_be_letter & (data == _shift(data, 1)))
    repeats = ends - starts
    lattice[concat_ranges(starts[repeats > 1], repeats[repeats > 1])] |= _STRETCHED
    doubled_idx = starts[repeats == 1]
    lattice[
        doubled_idx[
            surprisal[compute_ngram_ids(symbols)[doubled_idx]] > _EDIT_COSTS[_DOUBLED]
        ]
    ] |= _DOUBLED

    in_word = may_be_letter | (symbols != BREAK)
    isolated_idx = np.flatnonzero(
        may_be_letter & ~_shift(in_word, 1) & ~_shift(in_word, -1)
    )
    starts, ends = find_true_runs(
        (np.diff(isolated_idx) == 2)
        & _is_in_charset(data[isolated_idx[:-1] + 1], SPACERS)
    )
    is_spaced_word = ends - starts >= _MIN_SPACED_LETTERS - 1
    lattice[
        isolated_idx[
            concat_ranges(starts[is_spaced_word], (ends - starts)[is_spaced_word])
        ]
        + 1
    ] |= _SPACER
    return lattice


def _viterbi_decode(ngram_costs: memoryview, lattice: memoryview) -> bytes:
    """Return the lowest-cost path, one byte per cell. States are integer-coded n-gram contexts."""
    states = {0: (0.0, None)}
    for cell in lattice:
        next_states: dict[int, tuple] = {}
        for byte, edit_cost in _get_candidate_decodings(cell):
            for context, (cost, path) in states.items():
                cost += edit_cost
                if byte != _DROPPED:
                    ngram_id = context * NUM_SYMBOLS + BYTE_TO_SYMBOL[byte]
                    cost += ngram_costs[ngram_id]
                    context = ngram_id % NUM_CONTEXTS
                if context not in next_states or cost < next_states[context][0]:
                    next_states[context] = (cost, (byte, path))
        states = next_states
    _, path = min(states.values(), key=lambda state: state[0])
    reversed_bytes = bytearray()
    while path:
        byte, path = path
        reversed_bytes.append(byte)
    return bytes(reversed(reversed_bytes))


def _get_candidate_decodings(cell: int) -> list[tuple[int, float]]:
    byte = cell & 255
    candidates = [(byte, 0.0)]
    if cell & _LOOKALIKE:
        candidates += [
            (ord(letter), _EDIT_COSTS[_LOOKALIKE])
            for letter in LEET_SUBSTITUTIONS[chr(byte)]
        ]
    if deletion_flag := cell & (_SPACER | _STRETCHED | _DOUBLED):
        candidates.append((_DROPPED, _EDIT_COSTS[deletion_flag]))
    return candidates


def _is_in_charset(data: np.ndarray, charset: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in charset for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values right by `offset` positions (left if negative), filling with zeros."""
    return np.pad(values, abs(offset))[abs(offset) - offset :][: len(values)]


def _dilate_mask(mask: np.ndarray, radius: int) -> np.ndarray:
    """Mark every position within `radius` of a true value."""
    padded = np.pad(mask, radius)
    return np.logical_or.reduce(
        [padded[start : start + len(mask)] for start in range(2 * radius + 1)]
    )
