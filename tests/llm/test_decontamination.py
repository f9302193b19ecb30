"""Test that benchmark overlap matches a brute-force n-gram search and is removed from documents."""

import hashlib
import os
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmart.llm.decontamination import find_benchmark_overlap, decontaminate
from loanmart.llm.reports import contamination_report, read_table
from loanmart.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpus

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TOKENS = st.lists(st.integers(0, 2), max_size=12)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_contamination(texts, items):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                str(item_id)
            )
    sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield len(words), len(matched_positions), sorted(matched_ids - {"None"})


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@given(st.lists(TOKENS.filter(bool), max_size=4), st.integers(1, 5), TOKENS)
@settings(max_examples=500, deadline=None, database=None)
def test_automaton_finds_all_matching_windows(sequences, size, stream):
    sizes = [min(size, len(tokens)) for tokens in sequences]
    expected = {
        (start, start + width, sequence_index)
        for sequence_index, (tokens, width) in enumerate(zip(sequences, sizes))
        for offset in range(len(tokens) - width + 1)
        for start in range(len(stream))
        if stream[start : start + width] == tokens[offset : offset + width]
    }
    assert set(SuffixAutomaton(sequences, sizes).windows_in(stream)) == expected


@pytest.mark.parametrize("index_chars", [10**6, 500])
def test_overlap_does_not_depend_on_automaton_count(spark, index_chars):
    rng = random.Random(1)

    def make_text(count):
        return "".join(rng.choice(["a ", "B, ", "é_", "A\n"]) for _ in range(count))

    items = [(item_id, make_text(rng.randint(4, 25))) for item_id in range(30)]
    items += [(None, "la la"), (3, "x"), (40, None), (41, "..."), items[0]]
    texts = [
        *(make_text(rng.randint(0, 300)) for _ in range(60)),
        *corpus.EDGE_CASE_TEXTS,
    ]
    overlap_df = find_benchmark_overlap(
        corpus.make_documents(spark, texts),
        make_benchmark(spark, items),
        index_chars=index_chars,
    )
    rows = sorted(overlap_df.collect())
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == list(
        brute_force_contamination(texts, items)
    )


def test_report_matches_brute_force_on_sample_corpus(spark, sample_book):
    texts = [
        row.text
        for row in sorted(read_table(spark, sample_book, "documents").collect())
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in brute_force_contamination(
            texts, read_table(spark, sample_book, "benchmark").collect()
        )
    ]
    assert any(row[-1] for row in expected)
    report = sorted(contamination_report(spark, sample_book).collect())
    assert [row[1:] for row in report] == expected


def test_redacts_spans_and_drops_heavily_contaminated_documents(spark):
    contaminated = (1, "Café talk, long and idle: WHAT is two; and so on.")
    rows = [
        contaminated,
        contaminated,
        (2, "what is two then"),
        (None, "what is it"),
        (4, None),
    ]
    docs = corpus.with_clashing_columns(corpus.make_documents_with_ids(spark, rows))
    items = make_benchmark(spark, [(7, "What is two and two?")])
    cleaned = decontaminate(docs, items, item_share=0.6).collect()
    redacted = (1, "Café talk, long and idle: [removed] so on.")
    assert [row[:2] for row in cleaned] == [
        redacted,
        redacted,
        (None, "what is it"),
        (4, None),
    ]
    corpus.assert_clashing_columns_survive(cleaned)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            corpus.make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    unchanged_df = decontaminate(
        corpus.make_documents(spark, ["a"]), make_benchmark(spark, [])
    )
    assert unchanged_df.collect() == [(0, "a")]


def test_multiple_automata_leave_one_materialized_corpus_copy(spark, work_tables):
    items = [(item_id, f"item number {item_id}") for item_id in range(4)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = corpus.make_documents(spark, ["item number 0, and item number 3"])
    (row,) = find_benchmark_overlap(docs, benchmark, index_chars=1).collect()
    assert (row.n_hit, row.item_ids) == (6, ["0", "3"])
    assert len(work_tables()) == 1


def test_automata_are_built_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()

    def build_on_executor_only(sequences, window_sizes):
        if os.getpid() == driver_pid:
            raise RuntimeError("an automaton was built outside a task")
        return SuffixAutomaton(sequences, window_sizes)

    monkeypatch.setattr(
        "loanmart.llm.decontamination.SuffixAutomaton", build_on_executor_only
    )
    docs = corpus.make_documents(spark, ["one two, or three four"])
    items = make_benchmark(spark, [(1, "one two"), (2, "three four")])
    (row,) = find_benchmark_overlap(docs, items, index_chars=5).collect()
    assert (row.n_hit, row.item_ids) == (4, ["1", "2"])
