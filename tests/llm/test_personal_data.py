"""PII patterns match a reference implementation, and the CRF is exact and generalises.

All addresses and numbers are synthetic test data.
"""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from loanmart.llm.crf import Trellis
from loanmart.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from loanmart.llm.reports import personal_data_report
from tests.llm import corpus

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
DIGIT_TEMPLATES = {
    "phone": "(999) 999-9999",
    "id_number": "999-99-9999",
    "date": "9999-99-99",
    "sum": "9999",
}


def example(rng):
    text, spans = "", []
    for _ in range(rng.randint(1, 12)):
        kind = rng.choice([*DIGIT_TEMPLATES, *[None] * 10])
        template = DIGIT_TEMPLATES.get(kind) or rng.choice("aéQ") + "a" * rng.randint(
            0, 9
        )
        if kind in ("phone", "id_number"):
            spans.append((kind, len(text), len(text) + len(template)))
        text += re.sub("9", lambda _: str(rng.randrange(10)), template)
        text += rng.choice((" ", " ", ", ", ".\n"))
    return text, spans


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    edge_cases = [(None, None), ("a b", [None, (None, 0, 1)])]
    return spark.createDataFrame(
        [*(example(rng) for _ in range(300)), *edge_cases], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return train_tagger(labelled)


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        doubled = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(extract_digits(match)[::-1])
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(doubled)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 7, 8, 12])
    emissions = rng.normal(size=(3, 12))
    transitions = rng.normal(size=(3, 3))
    expected_labels = []
    emission_grad = np.zeros((3, 12))
    transition_grad = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        tokens = np.arange(start, end)
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        scores = emissions[paths, tokens].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        expected_labels.extend(paths[scores.argmax()])
        weights = (scores == scores.max()) - np.exp(scores) / np.exp(scores).sum()
        np.add.at(emission_grad, (paths, tokens), weights[:, None])
        np.add.at(transition_grad, (paths[:, :-1], paths[:, 1:]), weights[:, None])

    trellis = Trellis(offsets)
    labels = trellis.best_labels(emissions[:, trellis.tokens], transitions)
    assert labels.tolist() == np.array(expected_labels)[trellis.tokens].tolist()
    gradients = trellis.gradients(emissions[:, trellis.tokens], transitions, labels)
    assert np.allclose(gradients[0], emission_grad[:, trellis.tokens])
    assert np.allclose(gradients[1], transition_grad)


def test_tagger_accuracy_on_held_out_examples(tagger):
    rng = random.Random(1)
    texts, expected = zip(*(example(rng) for _ in range(500)))
    num_correct = sum(
        predicted == spans
        for predicted, spans in zip(tagger.tag(pa.array(texts)), expected)
    )
    assert num_correct >= 495


def test_pattern_spans_match_reference(spark, tagger):
    rng = random.Random(2)
    fragments = [
        *"@.+- (é\n",
        "a",
        "a@b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "4111 1111",
        "11111111",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    rows = sorted(
        find_personal_data(corpus.make_documents(spark, texts), tagger).collect()
    )
    actual = [
        [span[:3] for span in row.personal_data if span.by_pattern] for row in rows
    ]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_report_includes_tagger_and_pattern_spans(spark, labelled):
    text = "😀 call (020) 555-0100, or +1 (020) 555-0199, or me@example.org"
    (row,) = personal_data_report(
        corpus.make_documents(spark, [text]), labelled
    ).collect()
    assert row[1:5] == (1, 0, 0, 1)
    assert row.spans == "email:48:62,phone:7:21,phone:26:43"


def test_redaction_preserves_edge_case_rows_and_extra_columns(spark, tagger):
    clean_rows = [
        (None, text) for text in (*corpus.EDGE_CASE_TEXTS, "9" * 200_000 + ".1.1.1 @")
    ]
    rows = [(1, "id 123-45-6789, host 10.0.0.1.")] * 2 + clean_rows
    docs = corpus.with_clashing_columns(corpus.make_documents_with_ids(spark, rows))
    redacted = redact_personal_data(docs, tagger, "#").collect()
    assert [row[:2] for row in redacted] == [(1, "id #, host #.")] * 2 + clean_rows
    corpus.assert_clashing_columns_survive(redacted)


def test_handles_empty_input(spark, tagger):
    assert find_personal_data(corpus.make_documents(spark, []), tagger).collect() == []
    untrained = train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    assert untrained.tag(pa.array(["123-45-6789", ""])) == [[], []]
    assert tagger.tag(pa.array([""])) == [[]]
