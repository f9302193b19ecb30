"""A count-based character n-gram language model, fitted on the full corpus."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanmart.llm.documents import sanitized_text
from loanmart.llm.tasks import Columns, slice_batches, map_partitions
from loanmart.llm.words import join_text_bytes

NGRAM_ORDER = 4

# Vocabulary: a word break, the 26 letters, one symbol for digits and one for non-ASCII bytes.
BREAK, DIGIT, NON_ASCII = 0, 27, 28
NUM_SYMBOLS = 29
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)

# Pseudocount weight given to the next lower-order distribution.
_SMOOTHING = 5.0


def _char_to_symbol(character: str) -> int:
    if not character.isascii():
        return NON_ASCII
    return (
        DIGIT
        if character.isdigit()
        else string.ascii_lowercase.find(character.lower()) + 1
    )


BYTE_TO_SYMBOL = bytes(_char_to_symbol(chr(byte)) for byte in range(256))


def bytes_to_symbols(data: np.ndarray) -> np.ndarray:
    """Map each byte to its vocabulary symbol."""
    return np.frombuffer(data.tobytes().translate(BYTE_TO_SYMBOL), np.uint8)


def compute_ngram_ids(symbols: np.ndarray) -> np.ndarray:
    """Return the id of the n-gram ending at each symbol, left-padding the input with `BREAK`."""
    padded = np.pad(symbols, (NGRAM_ORDER - 1, 0), constant_values=BREAK)
    ngram_ids = np.zeros(len(symbols), np.int32)
    for offset in range(NGRAM_ORDER):
        ngram_ids *= NUM_SYMBOLS
        ngram_ids += padded[offset : offset + len(symbols)]
    return ngram_ids


def fit_char_model(docs: DataFrame) -> np.ndarray:
    """Fit the model on all texts and return the surprisal, in nats, of each n-gram's last symbol.

    The table is indexed by n-gram id and has a fixed size under 3 MB. Each task emits its partial
    counts once.
    """
    partial_counts = map_partitions(
        docs.select(sanitized_text()), _count_ngrams, "gram long, n long"
    )
    ngram_ids, totals = partial_counts.groupBy("gram").sum("n").toArrow().columns
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER)
    counts[ngram_ids.to_numpy()] = totals.to_numpy()

    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0)
        probs = (order_counts + _SMOOTHING * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return -np.log(probs).astype(np.float32).ravel()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in slice_batches(batches, "text"):
        data, _ = join_text_bytes(batch["text"])
        counts += np.bincount(
            compute_ngram_ids(bytes_to_symbols(data)), minlength=len(counts)
        )
    ngram_ids = np.flatnonzero(counts)
    yield {"gram": ngram_ids, "n": counts[ngram_ids]}
