"""Encode texts as token ids inside Spark tasks, using a `tokenizers` vocabulary."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loanmart.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from loanmart.llm.tasks import slice_batches

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 * 2**20
_BYTES_PER_CALL = 2**15

# Tokenizing is twice as fast with this many words packed per text, each followed by the sentinel.
_WORDS_PER_TEXT = 100
_SENTINEL = "\x01"

# Each worker caches token ids for about this many bytes of distinct words, with no eviction.
_MAX_CACHE_BYTES = 12 * 2**20

# A tokenizer is assumed to ignore whitespace if it encodes this text the same whole as by word.
_PROBE_TEXT = " It's  one\tPROBE, of\r\n12 34 words:\x0b\x0cnaïve é - ! \n\n the end. "


def default_tokenizer() -> str:
    """Return the path to the word-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class SharedTokenizer:
    """A tokenizer whose vocabulary file is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices with token ids and offsets, appending the end id to each `text`."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(worker_state["definition"])
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
            yield batch, ids_with_eos, offsets + np.arange(len(offsets))


class _CachingEncoder:
    """Produces the same ids as the tokenizer, but caches them per distinct word where possible."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = self._ask(self._known)
        text_ids = self._ask(pa.array([_PROBE_TEXT]))
        word_ids = self._ask(pa.array(_PROBE_TEXT.split()))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_whitespace = any(
            token.content.split() != [token.content] for token in added_tokens
        )
        self._goes_by_words = (
            text_ids.flatten().equals(word_ids.flatten()) and not has_whitespace
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._goes_by_words:
            return from_list_array(self._ask(texts))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.flatten().dictionary_encode()
        ids, word_offsets = from_list_array(
            self._ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._known, distinct_words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        new_words = distinct_words.take(cache_misses)
        new_ids = self._ask_together(new_words)
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate((cache_hits, cache_misses))))

    def _ask_together(self, words: pa.Array) -> pa.Array:
        """Tokenize words in sentinel-delimited batches, falling back to `_ask` if ambiguous."""
        data, offsets = from_binary_array(
            pc.binary_join_element_wise(words, f" {_SENTINEL} ", "")
        )
        texts = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])
        )
        ids, _ = from_list_array(self._ask(texts.cast(pa.string())))
        sentinel_ids, _ = from_list_array(self._ask(pa.array([_SENTINEL])))
        ends = np.flatnonzero(np.isin(ids, sentinel_ids))
        if len(sentinel_ids) != 1 or len(ends) != len(words):
            return self._ask(words)
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _ask(self, texts: pa.Array) -> pa.Array:
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], "text", _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_numpy(zero_copy_only=False).tolist(),
                add_special_tokens=False,
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
        return to_list_array(np.concatenate(ids), lengths_to_offsets(lengths))
