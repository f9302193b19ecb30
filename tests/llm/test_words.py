"""The vectorised helpers match their pure-Python equivalents on arbitrary text."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from loanmart.llm.hot_keys import detect_hot_keys, with_key_aggregates
from loanmart.llm.spans import replace_spans
from loanmart.llm.words import ALPHANUMERIC, Words

TEXTS = st.lists(st.text("aAb1 é😀\n\x00._", max_size=60), max_size=5)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_offsets_and_hashes_match_regex_tokenization(texts):
    matches = [
        list(re.finditer(r"[A-Za-z0-9\x80-\U0010ffff]+", text)) for text in texts
    ]
    flat_matches = [match for text_matches in matches for match in text_matches]
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:], ALPHANUMERIC)

    assert words.counts.tolist() == [len(text_matches) for text_matches in matches]
    assert words.code_points(words.starts).tolist() == [
        match.start() for match in flat_matches
    ]
    assert words.code_points(words.ends).tolist() == [
        match.end() for match in flat_matches
    ]
    tokens = [match[0].lower() for match in flat_matches]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_overlapping_and_nested_spans_are_replaced_once(spark):
    overlapping_spans = [(5, 7), (1, 4), (2, 3), (6, 8)]
    rows = [
        ("0😀23456789", overlapping_spans),
        ("ab", [(0, 2)]),
        ("ab", []),
        (None, None),
    ]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: long, end: long>>"
    )
    replaced = df.select(replace_spans(col("text"), col("spans"), "#")).collect()
    assert [row[0] for row in replaced] == ["0#4#89", "#", "ab", None]


def test_hot_key_is_detected_and_aggregated_correctly(spark):
    skewed_df = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    assert len(detect_hot_keys(skewed_df, "key").slices) == 1
    counts_df = with_key_aggregates(skewed_df, "key", {"holders": count("*")})
    assert dict(counts_df.groupBy("holders").count().collect()) == {1: 6000, 3000: 3000}
