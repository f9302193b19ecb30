"""Tests that each job with a SQL definition matches the output of that reference query."""

import pytest

from loanmart.definitions import has_definition
from loanmart.jobs import JOBS
from tests.tables import assert_same_rows, run_reference_sql

pytestmark = pytest.mark.parametrize(
    "name", [name for name in JOBS if has_definition(name)]
)


def test_matches_sql_on_sample_data(spark, sample_book, name):
    assert_same_rows(
        JOBS[name](spark, sample_book), run_reference_sql(sample_book, name)
    )


def test_matches_sql_on_edge_cases_with_hot_keys(strained, awkward_book, name):
    expected = run_reference_sql(awkward_book, name)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](strained, awkward_book), expected)


def test_matches_sql_on_empty_tables(spark, empty_book, name):
    assert_same_rows(JOBS[name](spark, empty_book), run_reference_sql(empty_book, name))
