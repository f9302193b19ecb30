"""Physical plan checks for performance regressions that small tables would not reveal."""

import re

import pytest

from loanmart.jobs import AREAS, JOBS
from loanmart.runtime import settings

REPORTS = [
    job for area in ("arrears", "accounts", "portfolio", "risk") for job in AREAS[area]
]


@pytest.fixture
def plan_of(spark, awkward_book, capsys):
    """Return a function that captures a job's physical plan with auto-broadcast disabled."""

    def explain(job):
        conf_overrides = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with settings(spark, conf_overrides):
            job(spark, awkward_book).explain("formatted")
        return capsys.readouterr().out

    return explain


def plan_node_names(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_reports_avoid_cartesian_joins_nested_loop_joins_and_python_udfs(plan_of, job):
    nodes = set(plan_node_names(plan_of(job)))
    assert "Scan" in nodes
    assert not nodes & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("loan_statement", 1),
        ("double_payments", 1),
        ("days_past_due", 2),
        ("payment_allocation", 2),
        ("amount_at_risk_daily", 2),
        ("delinquency_spells", 2),
    ],
)
def test_ledger_jobs_have_expected_shuffle_count_and_no_joins(plan_of, name, shuffles):
    nodes = plan_node_names(plan_of(JOBS[name]))
    assert nodes.count("Exchange") == shuffles
    assert not any("Join" in node for node in nodes)


def test_ledger_pushes_down_date_filters_and_prunes_columns(plan_of):
    plan = plan_of(JOBS["delinquency_spells"])
    assert "LessThanOrEqual(date_paid,2024-12-31)" in plan
    assert "LessThanOrEqual(expected_payment_date,2024-12-31)" in plan
    assert not re.search("payment_id|schedule_id|created_at", plan)


def test_par_report_explodes_rows_after_last_shuffle(plan_of):
    nodes = plan_node_names(plan_of(JOBS["par_report"]))[::-1]
    assert nodes.index("Generate") < nodes.index("Sort") < nodes.index("Exchange")


def test_overdue_loans_scans_payments_once(plan_of):
    assert (
        len(re.findall("ReadSchema: .*amount_paid", plan_of(JOBS["overdue_loans"])))
        == 1
    )


def test_maturing_loans_applies_semi_join_before_aggregation(
    spark, sample_book, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        JOBS["maturing_loans"](spark, sample_book).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.rindex("Join type: LeftSemi") < plan.index("partial_sum")
