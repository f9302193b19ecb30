"""Tests that approximate and numerically solved results stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

from loanmart.operators.ledger import (
    build_ledger_entries,
    loan_positions_as_of,
    loan_totals_as_of,
)
from loanmart.plans.arrears.history import approx_par_days_quantiles
from loanmart.plans.portfolio.regions import approx_active_payers
from loanmart.plans.risk.losses import loan_loss_provision
from loanmart.plans.risk.migration import eventual_default_probability
from loanmart.sources.warehouse import Warehouse
from tests.tables import (
    assert_same_rows,
    run_reference_sql,
    collect_tuples,
    write_tables,
)


def test_active_payers_are_within_five_percent(spark, any_book):
    exact = {
        row[:4]: row[4]
        for row in collect_tuples(run_reference_sql(any_book, "active_payers"))
    }
    estimated = {
        row[:4]: row[4] for row in collect_tuples(approx_active_payers(spark, any_book))
    }
    assert estimated.keys() == exact.keys()
    for group, payers in exact.items():
        assert abs(estimated[group] - payers) <= max(0.05 * payers, 2)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, any_book):
    delays = defaultdict(list)
    for row in run_reference_sql(any_book, "settled_instalments").to_pylist():
        if row["delay"] > 0:
            delays[row["day"].replace(day=1)].append(row["delay"])
    actual = sorted(collect_tuples(approx_par_days_quantiles(spark, any_book)))
    assert [row[:2] for row in actual] == [
        (m, p) for m in sorted(delays) for p in (50, 90, 99)
    ]
    for month, percentile, count, delay in actual:
        assert count == len(delays[month])
        ranks = [
            rank for rank, d in enumerate(sorted(delays[month]), start=1) if d == delay
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def iterative_probabilities(folder):
    transitions = defaultdict(Counter)
    for _, start, end, count, _ in collect_tuples(
        run_reference_sql(folder, "roll_rates")
    ):
        if start not in ("paid", "over_90"):
            transitions[start][end] += count
    probs = {"over_90": 1.0}
    for _ in range(20_000):
        for start, counts in transitions.items():
            probs[start] = (
                sum(n * probs.get(end, 0) for end, n in counts.items()) / counts.total()
            )
    return [
        (start, counts.total(), probs[start]) for start, counts in transitions.items()
    ]


def test_default_probabilities_match_markov_chain_iteration(spark, any_book):
    assert_same_rows(
        eventual_default_probability(spark, any_book), iterative_probabilities(any_book)
    )


def test_provision_covers_every_open_loan_at_its_default_probability(spark, any_book):
    probs = {stage: prob for stage, _, prob in iterative_probabilities(any_book)}
    balances = defaultdict(list)
    for loan in run_reference_sql(any_book, "report_day_positions").to_pylist():
        if loan["scheduled"] > 0 and loan["balance"] > 0:
            balances[min(math.ceil(loan["days_past_due"] / 30), 4)].append(
                loan["balance"]
            )
    expected = []
    for stage_index, amounts in balances.items():
        stage = ("current", "1_30", "31_60", "61_90", "over_90")[stage_index]
        expected.append(
            (stage, len(amounts), sum(amounts), (probs | {"over_90": 1.0}).get(stage))
        )
    assert_same_rows(
        loan_loss_provision(spark, any_book).drop("loss_share", "provision"), expected
    )


def test_prior_year_default_provision_matches_unpaid_balance(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    prior_year_end = date(2023, 12, 31)
    warehouse = Warehouse(spark, folder)
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments)
    defaulted = loan_positions_as_of(entries, prior_year_end).filter(
        "days_past_due > 90"
    )
    current = loan_totals_as_of(entries, date(2024, 12, 31)).join(
        defaulted, "loan_id", "left_semi"
    )
    unpaid = current.groupBy().sum("balance").first()[0]
    row = (
        loan_loss_provision(spark, folder, as_of=prior_year_end)
        .filter("stage = 'over_90'")
        .first()
    )
    assert abs(row.provision / unpaid - 1) < 0.02


def test_absorbing_stage_has_zero_default_probability(spark, tmp_path):
    source = write_tables(
        tmp_path,
        payment_schedule=[("1", "L", "2024-01-15", 100), ("2", "L", "2030-01-15", 100)],
        loan_payment=[("1", "L", 100, "2024-01-15")],
    )
    actual_df = eventual_default_probability(spark, source, as_of=date(2024, 6, 30))
    assert_same_rows(actual_df, [("current", 5, 0.0)])
