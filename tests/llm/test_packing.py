"""Sequence packing preserves all token ids, fills windows and maintains the source mix in each."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanmart.llm.packing import assemble_windows, pack_documents
from loanmart.llm.round_robin import WeightedRoundRobin
from loanmart.llm.tokenization import default_tokenizer
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def expected_queue_order(sizes, weights, round_tokens):
    queues = np.flatnonzero(sizes)
    scheduler = WeightedRoundRobin(sizes, weights, round_tokens)
    stream = [None] * sizes.sum()
    for range_idx, _, length, offset in zip(
        *scheduler.turns(queues, 0 * queues, sizes[queues])
    ):
        assert stream[offset : offset + length] == [None] * length
        stream[offset : offset + length] = [queues[range_idx]] * length
    return stream


def test_closed_form_schedule_matches_round_robin_simulation():
    sizes = np.array([400, 37, 900])
    weights = np.array([3.0, 4.0, 1.0])
    remaining = sizes.copy()
    deficits = np.zeros(3)
    stream = []
    while remaining.any():
        deficits += 21 * weights / weights[remaining > 0].sum()
        for queue in range(3):
            emitted = min(int(deficits[queue]), remaining[queue])
            deficits[queue] -= emitted
            remaining[queue] -= emitted
            stream += [queue] * emitted
    assert expected_queue_order(sizes, weights, 21) == stream


@given(
    st.lists(st.tuples(st.integers(1, 300), st.floats(1e-9, 1)), min_size=1, max_size=6)
)
@settings(deadline=None, database=None)
def test_each_token_is_scheduled_once_for_any_weights(queues):
    sizes, weights = map(np.array, zip(*queues))
    assert Counter(expected_queue_order(sizes, weights, 16)) == dict(enumerate(sizes))


def test_segments_reconstruct_documents_and_fill_windows(strained):
    rng = random.Random(0)
    texts = [" ".join(corpus.random_words(rng, rng.randrange(40))) for _ in range(150)]
    rows = [
        (doc_id, text, rng.choice(["hot", "hot", "hot", "b", "b", "c", "d", None]))
        for doc_id, text in enumerate([*texts, *corpus.EDGE_CASE_TEXTS])
    ]
    docs = corpus.with_clashing_columns(
        strained.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    segments_df = pack_documents(
        docs, default_tokenizer(), end_id=1, window=100, most_queues=2
    )

    bytes_by_doc, stream = defaultdict(bytes), b""
    segments = segments_df.collect()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert 4 * segment.start == len(bytes_by_doc[segment.doc_id])
        assert 4 * segment.length == len(segment.ids)
        bytes_by_doc[segment.doc_id] += segment.ids
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(len(stream) // 4, 100)
        assert segment.offset + segment.length <= 100
        assert 4 * segment.doc_tokens == len(bytes_by_doc[segment.doc_id])
        stream += segment.ids
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text, _ in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(bytes_by_doc[doc_id], "<u4").tolist() == expected

    windows = sorted(assemble_windows(segments_df, pad_id=0, window=100).collect())
    assert b"".join(window.ids for window in windows) == stream + bytes(
        -len(stream) % 400
    )
    assert sum(window.n_tokens for window in windows) == len(stream) // 4


def test_windows_match_target_shares_until_a_source_is_exhausted(spark):
    rows = [
        (doc_id, "word " * (doc_id % 50), "abc"[doc_id % 3]) for doc_id in range(600)
    ]
    shares = {"a": 0.605, "b": 0.263, "c": 0.132}
    segments_df = pack_documents(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        default_tokenizer(),
        1,
        100,
        shares,
    )
    grouped = segments_df.filter("sequence_id < 80").groupBy("sequence_id", "source")
    token_counts = grouped.sum("length").collect()
    assert len(token_counts) == 240
    assert all(
        abs(tokens - 100 * shares[source]) < 2 for _, source, tokens in token_counts
    )
    for source, share in shares.items():
        assert (
            abs(
                sum(row[2] for row in token_counts if row.source == source)
                - 8000 * share
            )
            <= 2
        )


def test_many_sources_are_spread_evenly_across_windows(spark):
    rows = [(doc_id, "word " * 100, f"site {doc_id // 2}") for doc_id in range(160)]
    rows += [(160, "word " * 4000, "books"), (161, "word " * 2000, None)]
    segments = pack_documents(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), default_tokenizer(), 1, 1000
    ).collect()
    token_counts, source_sizes = Counter(), Counter()
    for segment in segments:
        token_counts[segment.sequence_id, segment.source] += segment.length
        source_sizes[segment.source] += segment.length
    assert len(source_sizes) == 82
    for window in range(source_sizes.total() // 1000):
        for source, size in source_sizes.items():
            expected_tokens = 1000 * size / source_sizes.total()
            # The first queue straddles window boundaries, which shift with the other queues' deficits.
            tolerance = 65 if source == "books" else max(2, expected_tokens / 4)
            assert abs(token_counts[window, source] - expected_tokens) <= tolerance


def test_segments_from_in_memory_table_do_not_overlap(spark):
    table = pa.table({"doc_id": range(40), "text": ["a"] * 40, "source": ["web"] * 40})
    segments = pack_documents(
        spark.createDataFrame(table), default_tokenizer(), end_id=1
    ).collect()
    assert sorted(segment.offset for segment in segments) == list(range(0, 80, 2))


def test_handles_duplicates_null_ids_empty_input_and_invalid_shares(spark):
    docs = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (None, None, None)], DOCUMENTS_SCHEMA
    )
    (window,) = assemble_windows(
        pack_documents(docs, default_tokenizer(), 1), 0
    ).collect()
    assert (window.n_tokens, window.doc_ids, window.offsets) == (
        5,
        [1, 1, None],
        [0, 2, 4],
    )
    assert (
        assemble_windows(
            pack_documents(docs.limit(0), default_tokenizer(), 1), 0
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        pack_documents(docs, default_tokenizer(), 1, shares={"a": 0})
