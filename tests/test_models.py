"""Tests for the models: holdout accuracy, absence of look-ahead leakage and edge-case input."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from loanmart.models.anomalies import payment_anomalies
from loanmart.models.default_risk import default_risk_model, score_loans
from loanmart.models.forecast import collections_forecast
from loanmart.models.late_instalments import (
    late_instalment_model,
    score_coming_instalments,
)
from loanmart.models.segments import borrower_segments
from loanmart.schema import TABLES
from tests.tables import (
    assert_same_rows,
    run_reference_sql,
    read_rows,
    collect_tuples,
    write_tables,
)

FEATURES = ["log_due", "paid_ratio", "log_days"]


def area_under_curve(scored):
    n_positives = scored.label.sum()
    rank_sum = scored.score.rank()[scored.label == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(scored) - n_positives)
    )


def copy_book_with_payments(source_dir, target_dir, payments):
    """Copy a loan book's stored tables, replacing its payments with the given rows."""
    tables = {table.name: read_rows(source_dir, table.name) for table in TABLES}
    tables["loan_payment"] = payments
    return write_tables(
        target_dir, **{n: [r.values() for r in rows] for n, rows in tables.items()}
    )


def copy_book_as_of(source_dir, target_dir, as_of):
    """Copy a loan book, excluding payments dated after `as_of`."""
    payments = read_rows(source_dir, "loan_payment")
    return copy_book_with_payments(
        source_dir,
        target_dir,
        [p for p in payments if (p["date_paid"] or as_of) <= as_of],
    )


@pytest.mark.parametrize(
    ("job", "facts", "learned", "highest"),
    [
        (default_risk_model, "default_labels", "score", 1),
        (late_instalment_model, "late_instalment_labels", "score", 1),
        (collections_forecast, "actual_collections", "forecast_amount", 1e12),
        (borrower_segments, "borrower_traits", "segment", 4),
    ],
    ids=["default risk", "late instalments", "forecast", "segments"],
)
def test_output_matches_reference_and_predictions_are_in_range(
    strained, odd_book, job, facts, learned, highest
):
    result_df = job(strained, odd_book)
    assert_same_rows(result_df.drop(learned), run_reference_sql(odd_book, facts))
    assert all(
        0 <= value <= highest for (value,) in collect_tuples(result_df.select(learned))
    )


def test_default_risk_meets_auc_threshold_without_leakage(spark, data_dir, tmp_path):
    book_path = str(data_dir / "sf0.1")
    model_path = str(tmp_path / "model")
    scored = default_risk_model(spark, book_path, model_path).toPandas()
    assert area_under_curve(scored) >= 0.68

    cutoff = date(2023, 6, 30)
    scores_at_cutoff = dict(
        collect_tuples(
            score_loans(
                spark, copy_book_as_of(book_path, tmp_path / "then", cutoff), model_path
            )
        )
    )
    release_dates = {
        loan["loan_id"]: loan["date_of_release"]
        for loan in read_rows(book_path, "loan_table")
    }
    early_loans = scored[
        scored.loan_id.map(release_dates) <= cutoff + timedelta(days=1)
    ]
    assert len(early_loans) > 100
    assert list(early_loans.loan_id.map(scores_at_cutoff)) == pytest.approx(
        list(early_loans.score)
    )


def test_late_instalments_are_predicted_two_weeks_ahead(spark, sample_book, tmp_path):
    model_path = str(tmp_path / "model")
    scored = late_instalment_model(spark, sample_book, model_path).toPandas()
    assert area_under_curve(scored) >= 0.78
    assert abs(scored.score.mean() - scored.label.mean()) <= 0.08

    as_of = date(2024, 9, 1)
    snapshot_path = copy_book_as_of(sample_book, tmp_path / "then", as_of)
    upcoming = score_coming_instalments(
        spark, snapshot_path, model_path, as_of=as_of
    ).toPandas()
    assert upcoming.due_date.max() == as_of + timedelta(days=14)
    backtest_scores = scored.set_index("schedule_id").score[upcoming.schedule_id]
    assert list(upcoming.score) == pytest.approx(list(backtest_scores))


def test_forecast_beats_naive_baseline_without_leakage(spark, sample_book, tmp_path):
    cutoff = date(2024, 9, 30)
    loans = run_reference_sql(sample_book, "loans_with_address").to_pylist()
    released_loans = [
        loan for loan in loans if (loan["date_of_release"] or date.max) <= cutoff
    ]
    state_by_loan = {loan["loan_id"]: loan["state"] for loan in released_loans}
    last_month_totals = Counter()
    for row in run_reference_sql(sample_book, "counted_payments").to_pylist():
        if (
            row["loan_id"] in state_by_loan
            and cutoff.replace(day=1) <= row["day"] <= cutoff
        ):
            last_month_totals[state_by_loan[row["loan_id"]]] += row["paid"]

    rows = collect_tuples(collections_forecast(spark, sample_book))
    abs_error = sum(abs(float(actual) - forecast) for _, _, actual, forecast in rows)
    assert abs_error < sum(
        abs(actual - last_month_totals[state]) for state, _, actual, _ in rows
    )

    point_in_time_df = collections_forecast(
        spark, copy_book_as_of(sample_book, tmp_path, cutoff)
    )
    assert_same_rows(
        point_in_time_df,
        [(state, month, 0, forecast) for state, month, _, forecast in rows],
    )


def test_forecast_cutoff_must_be_month_end(spark, sample_book):
    with pytest.raises(ValueError, match="month end"):
        collections_forecast(spark, sample_book, cutoff=date(2024, 9, 15))


def test_segments_are_compact_and_ordered_by_lateness(spark, sample_book):
    borrowers = borrower_segments(spark, sample_book).toPandas()
    scaled = (borrowers[FEATURES] - borrowers[FEATURES].mean()) / borrowers[
        FEATURES
    ].std(ddof=0)
    centroids = scaled.groupby(borrowers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.log_days.idxmax() == 4

    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == borrowers.segment).mean() >= 0.98
    inertia = squared_distances[np.arange(len(scaled)), borrowers.segment].sum()
    assert inertia <= 0.35 * (scaled.to_numpy() ** 2).sum()


def test_injected_errors_rank_among_top_anomalies(spark, sample_book, tmp_path):
    # Inject data entry errors into valid payments: a missing decimal point and a wrong decade.
    payments = read_rows(sample_book, "loan_payment")
    valid_payments = [
        row for row in payments if row["date_paid"] and (row["amount_paid"] or 0) > 0
    ]
    injected_errors = {}
    for row in valid_payments[::2000]:
        row["amount_paid"] *= 100
        injected_errors[row["payment_id"]] = "amount"
    for row in valid_payments[1000::2000]:
        row["date_paid"] -= timedelta(days=3653)
        injected_errors[row["payment_id"]] = "date"

    book_path = copy_book_with_payments(sample_book, tmp_path, payments)
    ranked = payment_anomalies(spark, book_path).toPandas().set_index("payment_id")
    for payment_id, error_type in injected_errors.items():
        assert ranked.review_rank[payment_id] <= len(payments) / 100
        assert ranked.reason[payment_id].startswith(error_type)


def test_every_payment_is_ranked_once(strained, odd_book):
    ranked = sorted(
        collect_tuples(payment_anomalies(strained, odd_book)), key=lambda row: row[-1]
    )
    payments = read_rows(odd_book, "loan_payment")
    assert {row[0] for row in ranked} == {row["payment_id"] for row in payments}
    assert [row[-1] for row in ranked] == list(range(1, len(payments) + 1))
    scores = [row[4] for row in ranked]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)
