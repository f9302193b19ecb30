"""Span replacement matches Python string slicing and stays fast on long texts."""

import random

from pyspark.sql.functions import length, lit, sequence, struct, transform

from loanmart.llm.spans import replace_spans

SPANS_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


def reference_replace_spans(text, spans):
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return "#".join([*segments, text[cursor:]])


def collect_replaced_texts(df):
    return [
        text for (text,) in df.select(replace_spans(df.text, df.spans, "#")).collect()
    ]


def test_random_span_replacement_matches_reference(spark):
    rng, rows = random.Random(0), []
    for size in (1, 2, 511, 512, 513, 1024, 3000) * 20:
        text = "".join(rng.choices("a\r\n\x00é😀\ufeff\u2028", k=size))
        starts = rng.choices([0, size - 1, *rng.choices(range(size), k=6)], k=4)
        rows.append(
            (
                text,
                [
                    (start, min(size, start + rng.choice((1, 9, 600))))
                    for start in starts
                ],
            )
        )
    assert collect_replaced_texts(spark.createDataFrame(rows, SPANS_SCHEMA)) == [
        reference_replace_spans(*row) for row in rows
    ]


def test_texts_without_spans_are_unchanged(spark):
    rows = [(None, None), (None, []), ("", []), ("a", None)]
    assert collect_replaced_texts(spark.createDataFrame(rows, SPANS_SCHEMA)) == [
        None,
        None,
        "",
        "a",
    ]


def test_handles_multi_megabyte_text_with_one_span_per_line(spark):
    num_lines = 100_000
    df = spark.createDataFrame([("é 0123456789 abcdef\n" * num_lines,)], "text string")
    spans = transform(
        sequence(lit(0), length("text") - 1, lit(20)),
        lambda offset: struct((offset + 2).alias("start"), (offset + 12).alias("end")),
    )
    assert collect_replaced_texts(df.withColumn("spans", spans)) == [
        "é # abcdef\n" * num_lines
    ]
