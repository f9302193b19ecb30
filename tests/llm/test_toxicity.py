"""Obfuscated insults are deobfuscated and scored as toxic, and clean text is preserved.

The insults and their obfuscated variants are synthetic test data.
"""

import random

import pyarrow as pa
import pytest

from loanmart.llm.deobfuscation import deobfuscate
from loanmart.llm.reports import read_table, toxicity_report
from loanmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm import corpus

BENIGN_WORDS = "the good weather will keep a small garden green in 2024 and 1500 people enjoy it!".split()
INSULTS = ("idiot", "stupid", "loser")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = []
    for doc_id in range(600):
        words = rng.choices(BENIGN_WORDS, k=rng.randint(3, 80))
        words += rng.choices(INSULTS, k=2 * (doc_id % 5 == 0))
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [(1, None), (None, 1), (0, 1)]
    return train_toxicity(
        corpus.make_documents(spark, texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("the 1d10t", "the idiot"),
        ("a $tup1d 10ser!", "a stupid loser!"),
        ("the s t u p i d garden", "the stupid garden"),
        ("L.0.S.E.R", "loser"),
        ("stuuuuupid iidiot", "stupid idiot"),
        ("gooooood weather", "good weather"),
        ("1500 people keep it green in 2024!", "1500 people keep it green in 2024!"),
        ("", ""),
        ("Été 😀\n", "été 😀\n"),
    ],
)
def test_deobfuscate_returns_most_likely_text(model, disguised, plain):
    assert deobfuscate(model.surprise, pa.array([disguised])).to_pylist() == [plain]
    assert (
        deobfuscate(model.surprise, pa.array(["a", disguised, "5 b"]))[1].as_py()
        == plain
    )


def test_detects_unseen_obfuscations_anywhere_in_text(spark, model):
    toxic_texts = [
        "the 1d10t and the l o s e r",
        " ".join(BENIGN_WORDS * 100) + " stuuupid l0ser 1diot",
    ]
    clean_rows = [
        (None, text) for text in ("good people", "good people", *corpus.EDGE_CASE_TEXTS)
    ]
    docs = corpus.with_clashing_columns(
        corpus.make_documents_with_ids(spark, [*enumerate(toxic_texts), *clean_rows])
    )
    filtered_rows = drop_toxic(docs, model).collect()
    assert [row[:2] for row in filtered_rows] == clean_rows
    corpus.assert_clashing_columns_survive(filtered_rows)
    assert all(
        f"{insult} ".startswith(tuple(model.cue_weights())) for insult in INSULTS
    )


def test_held_out_recall_and_precision_on_sample_corpus(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = toxicity_report(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    outcomes = [
        (row.toxic, row.predicted) for row in scored_df.filter("held_out").collect()
    ]
    true_positives = outcomes.count((1, 1))
    # About 5% of the documents labelled toxic are junk text with no predictive features left.
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.95


def test_duplicate_doc_ids_yield_one_training_example_per_label(spark):
    duplicate_id_rows = [(0, f"zebra number {i}") for i in range(500)]
    clean_rows = [(doc_id, f"garden number {doc_id}") for doc_id in range(1, 100)]
    labels_df = spark.createDataFrame(
        [(0, 1), *((doc_id, 0) for doc_id, _ in clean_rows)], LABELS_SCHEMA
    )
    # A single toxic example is not enough evidence to select any feature.
    assert (
        train_toxicity(
            corpus.make_documents_with_ids(spark, duplicate_id_rows + clean_rows),
            labels_df,
        ).cue_weights()
        == {}
    )


def test_model_trained_on_empty_data_scores_nothing_as_toxic(spark):
    empty_docs = corpus.make_documents(spark, [])
    untrained = train_toxicity(empty_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(empty_docs, untrained).collect() == []
    scored = score_toxicity(
        corpus.make_documents(spark, ["idiot", None]), untrained
    ).collect()
    assert all(0 < row.score < 0.1 for row in scored)
