"""Test near-duplicate groups against exact all-pairs Jaccard similarity of shingle sets."""

import random
import re
from itertools import combinations, pairwise

import pytest

from loanmart.llm.components import connected_components
from loanmart.llm.minhash import SimilarityConfig
from loanmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from loanmart.llm.reports import near_duplicates_report, read_table
from tests.llm import corpus


def brute_force_duplicate_groups(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        num_shingles = max(len(words) - shingle_size + 1, bool(words))
        shingle_sets.append(
            {tuple(words[i : i + shingle_size]) for i in range(num_shingles)}
        )
    groups = list(range(len(shingle_sets)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = groups[a], groups[b]
            groups = [min(merged) if group in merged else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, group == i) for i, group in enumerate(groups)
    ]


def test_groups_large_clusters_chains_boilerplate_and_borderline_pairs(strained):
    rng = random.Random(0)

    def make_words(count):
        return corpus.random_words(rng, count)

    base_doc, boilerplate, chain_doc, borderline = (
        make_words(100),
        make_words(60),
        make_words(80),
        make_words(11),
    )
    docs = [
        corpus.apply_random_edits(rng, base_doc, rng.randrange(10)) for _ in range(250)
    ]
    docs += [boilerplate + make_words(rng.randrange(4, 40)) for _ in range(150)]
    docs += [
        chain_doc := corpus.apply_random_edits(rng, chain_doc, 3) for _ in range(40)
    ]
    docs += [
        *[make_words(20)] * 300,
        borderline,
        borderline[:9],
        borderline[3:],
        ["X"],
        ["la", "la"],
        ["É"],
        ["é"],
    ]
    texts = [*map(" ".join, docs), *corpus.EDGE_CASE_TEXTS, *corpus.EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        corpus.make_documents(strained, texts), SimilarityConfig(2), block_docs=16
    )
    assert sorted(groups.collect()) == brute_force_duplicate_groups(texts, 2)


def test_report_matches_brute_force_on_sample_corpus(spark, sample_book):
    texts = [
        row.text
        for row in sorted(read_table(spark, sample_book, "documents").collect())
    ]
    assert sorted(
        near_duplicates_report(spark, sample_book).collect()
    ) == brute_force_duplicate_groups(texts, 2)


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(corpus.random_words(random.Random(1), 100))
    expected = [(None, text), (1, text), (3, None), (4, ""), (5, "twice")]
    rows = [*expected, (2, f"{text} more"), (5, "twice"), (1, text)]
    deduplicated_df = drop_near_duplicates(
        corpus.with_clashing_columns(corpus.make_documents_with_ids(spark, rows))
    )
    result = deduplicated_df.orderBy("doc_id").collect()
    assert [row[:2] for row in result] == expected
    corpus.assert_clashing_columns_survive(result)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus.make_documents(spark, [])).collect() == []


def test_connected_components_maps_long_chain_to_smallest_node(spark):
    nodes = random.Random(2).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in pairwise(nodes)] + [(301, 300)] * 2
    components = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert sorted(components.collect()) == [
        *((node, 0) for node in range(1, 200)),
        (301, 300),
    ]


def test_rejects_signature_too_short_for_false_negative_rate():
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityConfig(min_percent=10, coordinates=16)
