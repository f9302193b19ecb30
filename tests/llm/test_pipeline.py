"""The packed windows reflect every pipeline stage. The insults and password are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanmart.llm.tokenization import default_tokenizer
from loanmart.runtime import materialize
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = "which of these ten words is not like any of the others"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(150)]
    tables = {
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "documents": spark.createDataFrame([], DOCUMENTS_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_stages_produce_expected_output_and_preserve_schema(spark, folder):
    rng = random.Random(0)
    base_texts = ["".join(rng.choices("bcdfgh  ", k=400)) for _ in range(152)]
    clean = {doc_id: base_texts[doc_id] for doc_id in range(40, 150)} | {
        160: None,
        161: "",
        None: "x",
    }
    toxic = {doc_id: f"{base_texts[doc_id]} idiot idiot" for doc_id in range(40)}
    to_redact = {
        150: f"{base_texts[150]} {BENCHMARK_ITEM}",
        151: f"{base_texts[151]} password=hunter22",
    }
    texts = (
        clean
        | toxic
        | to_redact
        | {152: f"{base_texts[50]} again", 153: base_texts[51], 154: BENCHMARK_ITEM}
    )
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    docs = corpus.with_clashing_columns(
        spark.createDataFrame([*rows, rows[0]], DOCUMENTS_SCHEMA)
    )

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    input_dtypes = docs.dtypes
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
    expected = clean | {
        150: f"{base_texts[150]} [removed]",
        151: f"{base_texts[151]} [redacted]",
    }
    assert {row.doc_id: row.text for row in docs.collect()} == expected

    tokenizer = Tokenizer.from_file(default_tokenizer())
    end_id = corpus_pipeline.END_ID
    expected_ids = [
        [*tokenizer.encode(text or "").ids, end_id] for text in expected.values()
    ]
    windows = packing_stage(spark, docs, folder).collect()
    packed_ids = [
        np.frombuffer(window.ids, "<u4")[: window.n_tokens] for window in windows
    ]
    assert sorted(np.concatenate(packed_ids)) == sorted(np.concatenate(expected_ids))


def test_empty_corpus_yields_no_windows_and_drops_intermediate_tables(
    spark, folder, work_tables
):
    assert corpus_pipeline.run(spark, folder).collect() == []
    assert len(work_tables()) == 1
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 0
