"""Secret spans have exact offsets, and the cache ensures each blob is scanned once per rule.

All credentials are synthetic test data.
"""

import random
import re

from loanmart.llm.secret_scan import (
    RULES,
    BlobScanCache,
    Rule,
    find_secrets,
    redact_secrets,
)
from tests.llm import corpus


def reference_secret_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference(strained):
    rng = random.Random(0)
    fragments = [
        *' =:"é😀\n',
        "Token",
        "api_key=",
        "secret: ",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(400)]
    texts += [*corpus.EDGE_CASE_TEXTS, *[texts[0]] * 400]
    result_df = find_secrets(corpus.make_documents(strained, texts))
    spans = [row.secrets for row in sorted(result_df.collect())]
    assert spans == [reference_secret_spans(text) for text in texts]
    assert {span.kind for doc_spans in spans for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_scans_only_uncached_blob_rule_pairs(spark, tmp_path):
    cache_path = str(tmp_path / "ledger")
    keys = ("path", "commit")

    def scan(rows, rules):
        versions_df = spark.createDataFrame(
            rows, "path string, commit int, text string"
        )
        results = find_secrets(versions_df, cache_path, rules, keys).collect()
        entries = BlobScanCache(spark, cache_path).entries().collect()
        num_pairs = sum(len(entry.rule_versions) for entry in entries)
        return {
            row[:2]: [span.kind for span in row.secrets]
            for row in results
            if row.secrets
        }, num_pairs

    initial_rows = [
        ("a", 1, "token=abcdef"),
        ("b", 1, "token=abcdef"),
        ("c", 1, "pin 1234"),
    ]
    leaks = {("a", 1): ["assign"], ("b", 1): ["assign"]}
    assert scan(initial_rows, RULES) == (leaks, 2 * len(RULES))

    updated_rows = [*initial_rows, ("a", 2, "fixed"), ("moved", 2, "token=abcdef")]
    leaks[("moved", 2)] = ["assign"]
    assert scan(updated_rows, RULES) == (leaks, 3 * len(RULES))
    rules_with_pin = (*RULES, Rule("pin", "pin [0-9]{4}"))
    assert scan(updated_rows, rules_with_pin) == (
        leaks | {("c", 1): ["pin"]},
        3 * len(RULES) + 3,
    )
    assert scan(updated_rows, (*RULES, Rule("pin", "pin [0-9]{6}"))) == (
        leaks,
        3 * len(RULES) + 6,
    )


def test_redaction_preserves_edge_case_rows_and_extra_columns(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    secret_row = (1, f"é token = '{'ab12' * 8}' at db://me:madeup@host {private_key}.")
    clean_rows = [(None, text) for text in corpus.EDGE_CASE_TEXTS]
    docs = corpus.with_clashing_columns(
        corpus.make_documents_with_ids(spark, [secret_row, secret_row, *clean_rows])
    )
    redacted = redact_secrets(docs, replacement="#").collect()
    expected = [(1, "é #' at db://#@host #.")] * 2 + clean_rows
    assert sorted((row[:2] for row in redacted), key=str) == sorted(expected, key=str)
    corpus.assert_clashing_columns_survive(redacted)


def test_handles_empty_input(spark):
    assert find_secrets(corpus.make_documents(spark, [])).collect() == []
