"""Operators that write files or keep per-task counters are idempotent under task retries."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from loanmart.llm.packing import pack_documents
from loanmart.llm.secret_scan import BlobScanCache, find_secrets
from loanmart.llm.token_files import read_token_store, write_token_store
from loanmart.llm.tokenization import default_tokenizer
from tests.llm import corpus


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    # The passwords are synthetic test data.
    texts = [
        f"{' '.join(corpus.random_words(rng, 20))} password=hunter{n}"
        for n in range(30)
    ]
    return corpus.make_documents(spark, texts * 2).withColumn(
        "source", col("doc_id") % 3
    )


@pytest.fixture(scope="module")
def failing_docs(docs):
    """Return the same documents, with each task's first attempt failing after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this attempt is lost")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_packing_is_deterministic_under_retries(docs, failing_docs):
    baseline_df, retried_df = (
        pack_documents(df, default_tokenizer(), 1, 100) for df in (docs, failing_docs)
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())


def test_token_store_contains_each_document_once(spark, docs, failing_docs, tmp_path):
    def write_and_read(df, name):
        write_token_store(df, str(tmp_path / name), default_tokenizer(), end_id=2)
        return sorted(read_token_store(spark, str(tmp_path / name)).collect())

    assert write_and_read(failing_docs, "retried") == write_and_read(docs, "steady")


def test_scan_cache_records_each_blob_once(spark, docs, failing_docs, tmp_path):
    result_df = find_secrets(failing_docs, str(tmp_path))
    assert sorted(result_df.collect()) == sorted(find_secrets(docs).collect())
    assert BlobScanCache(spark, str(tmp_path)).entries().count() == 30
