"""Find and remove benchmark passages in training text, using a suffix automaton of the test items.

The corpus is only scanned, never shuffled. A benchmark too large for one automaton is split into
shards of bounded size. Shards are built in parallel, and each requires its own scan of the corpus.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, floor, length, make_valid_utf8, struct

from loanmart.llm.arrays import lengths_to_offsets, find_true_runs, to_list_array
from loanmart.llm.documents import unwrap_rows, sanitized_text, wrap_rows
from loanmart.llm.running_totals import hashed_fraction, with_exclusive_running_total
from loanmart.llm.spans import replace_spans
from loanmart.llm.suffix_automaton import SuffixAutomaton
from loanmart.llm.tasks import Columns, map_texts
from loanmart.llm.words import ALPHANUMERIC, Words, compute_ngram_hashes
from loanmart.runtime import TempTableScope, materialize

Item = tuple[str | None, str]

WINDOW_WORDS = 10

# Benchmark characters per automaton. At this size it uses about 60 MB in each Python worker.
MAX_INDEX_CHARS = 6_000_000

# A serialized automaton is stored in chunks of this size, one per row.
_CHUNK_BYTES = 2**18

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)

# A hash table of the items' short n-grams lets the scan skip text that cannot contain a match.
_PREFILTER_WORDS = 3
_PREFILTER_SLOTS_PER_WORD = 16


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_share: float = 1.0,
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and `benchmark` (`item_id`, `text`).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. A match must be at least `window_words` long or cover at least
    `item_share` of its item.

    Rows are evaluated independently, so duplicate rows and null ids pass through. Null and empty
    texts have no words and never match. Items with a null id match but are omitted from `item_ids`.

    Returns:
        The input with these columns added or overwritten: `n_words`, `n_hit` (number of matched
        words), `spans` (contiguous runs of matched words) and the sorted `item_ids`.
    """
    overlap_df = _with_overlap(docs, benchmark, window_words, item_share, index_chars)
    field_names = overlap_df.schema["overlap"].dataType.names
    return unwrap_rows(
        overlap_df, **{name: col("overlap")[name] for name in field_names}
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_share: float = 1.0,
    max_overlap_ratio: float = 0.5,
    replacement: str = "[removed]",
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Replace the spans found by `find_benchmark_overlap` in each document's `text`.

    A document is dropped if more than `max_overlap_ratio` of its words match. Other rows and
    columns are unchanged. A replacement containing a word prevents the text on either side of a
    removed span from forming a new match.
    """
    overlap_df = _with_overlap(docs, benchmark, window_words, item_share, index_chars)
    filtered_df = overlap_df.filter(
        col("overlap.n_hit") <= max_overlap_ratio * col("overlap.n_words")
    )
    cleaned_text = replace_spans(
        make_valid_utf8("row.text"), col("overlap.spans"), replacement
    )
    return unwrap_rows(filtered_df, text=cleaned_text)


def _with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    item_share: float,
    index_chars: int,
) -> DataFrame:
    empty_spans = array().cast(_SPANS_TYPE)
    empty_item_ids = array().cast("array<string>")
    overlap_df = wrap_rows(
        docs,
        overlap=struct(empty_spans.alias("spans"), empty_item_ids.alias("item_ids")),
    )

    def scan_with_index(
        df: DataFrame, index: _BenchmarkIndex | _SerializedIndex
    ) -> DataFrame:
        prev_matches = col("overlap.spans"), col("overlap.item_ids")
        overlap = map_texts(
            index.scan, _OVERLAP_SCHEMA, sanitized_text("row.text"), *prev_matches
        )
        return df.withColumn("overlap", overlap)

    with TempTableScope() as scope:
        shards_df = _build_index_shards(
            benchmark, window_words, item_share, index_chars
        )
        stored_shards = materialize(shards_df, "shard")
        shard_ids = sorted(
            shard_id
            for (shard_id,) in stored_shards.select("shard").distinct().collect()
        )
        indexes = (
            _SerializedIndex(stored_shards.filter(col("shard") == shard_id))
            for shard_id in shard_ids
        )
        first_index = (
            next(indexes)
            if shard_ids
            else _BenchmarkIndex([], window_words, item_share)
        )
        overlap_df, checkpoint = scan_with_index(overlap_df, first_index), None
        # Materialize the corpus between scans, retaining only the latest checkpoint.
        for index in indexes:
            prev_checkpoint, checkpoint = checkpoint, materialize(overlap_df)
            if prev_checkpoint is not None:
                scope.release(prev_checkpoint)
            overlap_df = scan_with_index(checkpoint, index)
        if checkpoint is not None:
            scope.keep(checkpoint)
    return overlap_df


def _build_index_shards(
    benchmark: DataFrame, window_words: int, item_share: float, index_chars: int
) -> DataFrame:
    """Build a pickled, chunked index per `shard`. Only a shard's last item can cross the limit."""

    def build_shard(items: pa.Table) -> pa.Table:
        pairs = list(zip(items["item_id"].to_pylist(), items["text"].to_pylist()))
        serialized = cloudpickle.dumps(_BenchmarkIndex(pairs, window_words, item_share))
        starts = range(0, len(serialized), _CHUNK_BYTES)
        chunks = [serialized[start : start + _CHUNK_BYTES] for start in starts]
        shard_ids = pa.repeat(items["shard"][0], len(chunks))
        return pa.table({"start": starts, "chunk": chunks, "shard": shard_ids})

    items_df = benchmark.select(col("item_id").cast("string"), sanitized_text())
    hash_fraction = hashed_fraction(*items_df.columns)
    return (
        with_exclusive_running_total(
            items_df, length("text") + 1, hash_fraction, items_df.columns
        )
        .withColumn("shard", floor(col("total_before") / index_chars))
        .groupBy("shard")
        .applyInArrow(build_shard, "start long, chunk binary, shard long")
    )


class _SerializedIndex:
    """A pickled index that is deserialized lazily in the scan tasks, never on the driver."""

    def __init__(self, chunks_df: DataFrame) -> None:
        self._chunks = [
            chunk for _, chunk in sorted(chunks_df.select("start", "chunk").collect())
        ]
        self._index: _BenchmarkIndex | None = None

    def scan(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> Columns:
        """Deserialize the index on first use and delegate to `_BenchmarkIndex.scan`."""
        if self._index is None:
            self._index, self._chunks = cloudpickle.loads(b"".join(self._chunks)), []
        return self._index.scan(texts, spans, item_ids)


class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with an n-gram prefilter."""

    def __init__(
        self, items: Sequence[Item], window_words: int, item_share: float
    ) -> None:
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        tokens = words.hashes()
        window_sizes = np.clip(
            np.ceil(item_share * words.counts).astype(int), 1, window_words
        )
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._item_ids = [item_id for item_id, _ in items]
        self._automaton = SuffixAutomaton(sequences, window_sizes.tolist())
        self._shortest = window_sizes[words.counts > 0].min(initial=window_words)

        ngram_sizes = np.minimum(window_sizes, _PREFILTER_WORDS)[words.owners]
        self._gram_sizes = np.unique(ngram_sizes).tolist()
        slot_bits = math.ceil(math.log2(_PREFILTER_SLOTS_PER_WORD * (len(tokens) + 1)))
        self._sieve = np.zeros(2**slot_bits, bool)
        for size in self._gram_sizes:
            self._sieve[self._slots(tokens, size)[ngram_sizes == size]] = True

    def scan(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> Columns:
        """Merge this index's matches with the spans and item ids from previous scans."""
        words = Words(texts, ALPHANUMERIC)
        tokens = words.hashes()
        is_matched = np.zeros(len(tokens), bool)
        for offset, prev_spans in zip(words.offsets, spans.to_pylist()):
            for span in prev_spans:
                is_matched[offset + span["first_word"] : offset + span["end_word"]] = (
                    True
                )
        matched_ids = [set(ids) for ids in item_ids.to_pylist()]
        for offset, end_offset in self._stretches_to_walk(words, tokens):
            for start, end, item_idx in self._automaton.windows_in(
                tokens[offset:end_offset].tolist()
            ):
                is_matched[offset + start : offset + end] = True
                matched_ids[words.owners[offset]].add(self._item_ids[item_idx])
        return {
            "n_words": words.counts,
            "n_hit": np.bincount(words.owners[is_matched], minlength=len(texts)),
            "spans": _build_match_spans(words, is_matched),
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
        }

    def _slots(self, tokens: np.ndarray, ngram_size: int) -> np.ndarray:
        return compute_ngram_hashes(tokens, ngram_size).view(np.int64) & (
            len(self._sieve) - 1
        )

    def _stretches_to_walk(
        self, words: Words, tokens: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        may_match = np.zeros(len(tokens) + _PREFILTER_WORDS, bool)
        for size in self._gram_sizes:
            passes_prefilter = self._sieve[self._slots(tokens, size)]
            for offset in range(size):
                may_match[offset : offset + len(tokens)] |= passes_prefilter
        starts, ends = _find_runs_within_texts(words, may_match[: len(tokens)])
        is_long_enough = ends - starts >= self._shortest
        return zip(starts[is_long_enough].tolist(), ends[is_long_enough].tolist())


def _find_runs_within_texts(
    words: Words, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_ends = words.offsets[1:]
    starts, ends = find_true_runs(np.insert(mask, text_ends, False))
    separators_before = np.searchsorted(text_ends + np.arange(len(text_ends)), starts)
    return starts - separators_before, ends - separators_before


def _build_match_spans(words: Words, is_matched: np.ndarray) -> pa.Array:
    starts, ends = _find_runs_within_texts(words, is_matched)
    text_indices = words.owners[starts]
    fields = {
        "first_word": starts - words.offsets[text_indices],
        "end_word": ends - words.offsets[text_indices],
        "start": words.code_points(words.starts[starts]),
        "end": words.code_points(words.ends[ends - 1]),
    }
    span_counts = np.bincount(text_indices, minlength=len(words.counts))
    return to_list_array(
        pa.record_batch(fields).to_struct_array(), lengths_to_offsets(span_counts)
    )
