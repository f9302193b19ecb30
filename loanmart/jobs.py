"""Job registry. Each job takes a SparkSession and a data location, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loanmart.models.anomalies import payment_anomalies
from loanmart.models.default_risk import default_risk_model, score_loans
from loanmart.models.forecast import collections_forecast
from loanmart.models.late_instalments import (
    late_instalment_model,
    score_coming_instalments,
)
from loanmart.models.segments import borrower_segments
from loanmart.plans.accounts.interest import (
    accrued_balance,
    amortization_table,
    effective_interest_rate,
)
from loanmart.plans.accounts.reversals import reversal_matches
from loanmart.plans.accounts.statements import (
    loan_statement,
    next_payment,
    payment_allocation,
)
from loanmart.plans.arrears.history import (
    amount_at_risk_asof,
    amount_at_risk_daily,
    approx_par_days_quantiles,
    days_past_due,
    delinquency_spells,
    monthly_overdue,
)
from loanmart.plans.arrears.pairs import par_loan_totals, par_pairs, par_report
from loanmart.plans.arrears.standing import (
    arrears_aging,
    overdue_loans,
    payment_gap,
    portfolio_at_risk,
)
from loanmart.plans.loading.addresses import borrower_address_history, borrower_upsert
from loanmart.plans.loading.archive import archive_closed_loans
from loanmart.plans.loading.files import (
    elt_from_files,
    route_files,
    scan_csv_files,
    scan_sheets,
    scan_workbooks,
)
from loanmart.plans.loading.landed import (
    elt_from_landing,
    load_borrowers,
    load_loans,
    load_payments,
    load_schedules,
    load_then_par_report,
    rejected_rows,
    warehouse_first_load,
)
from loanmart.plans.loading.quarantine import quarantine_replay, replay_quarantine
from loanmart.plans.loading.quarter import quarter_close
from loanmart.plans.loading.restart import load_restart
from loanmart.plans.loading.retry import daily_load_with_retry
from loanmart.plans.portfolio.borrowers import (
    borrower_payment_behaviour,
    borrower_summary,
    exposure_concentration,
    top_payers,
)
from loanmart.plans.portfolio.cash_flow import (
    expected_cash_flow,
    late_payment_restatement,
    maturing_loans,
    monthly_payments,
)
from loanmart.plans.portfolio.regions import (
    approx_active_payers,
    collection_rate,
    loans_by_region,
    origination_cube,
    payments_by_region,
)
from loanmart.plans.portfolio.runoff import (
    book_roll_forward,
    borrower_retention,
    prepayment_speed,
)
from loanmart.plans.publishing.monthly import loan_month_snapshot, payment_star_export
from loanmart.plans.publishing.par_totals import par_totals_refresh, refresh_par_totals
from loanmart.plans.quality.cells import (
    approx_frequent_loan_refs,
    coerce_dates,
    landing_profile,
    payment_swap_check,
)
from loanmart.plans.quality.keys import ignored_changes, missing_parents
from loanmart.plans.quality.repairs import payment_repairs
from loanmart.plans.quality.stored import (
    double_payments,
    loan_integrity_audit,
    region_spellings,
    schedule_gaps,
)
from loanmart.plans.risk.cohorts import (
    first_payment_default,
    time_to_default,
    vintage_curves,
)
from loanmart.plans.risk.losses import loan_loss_provision, recovery_curves
from loanmart.plans.risk.migration import eventual_default_probability, roll_rates
from loanmart.plans.risk.underwriting import lending_while_overdue
from loanmart.sources.warehouse import (
    compact_warehouse,
    create_warehouse,
    index_warehouse,
    run_sql,
)
from loanmart.streaming.daily_collections import (
    start_daily_collections,
    stream_daily_collections,
)
from loanmart.streaming.defect_monitor import (
    defect_periods,
    start_defect_monitor,
    stream_defect_monitor,
)
from loanmart.streaming.file_intake import (
    intake_summary,
    load_staged,
    start_file_intake,
    stream_file_intake,
)
from loanmart.streaming.loan_arrears import (
    loan_positions,
    start_loan_arrears,
    stream_loan_arrears,
)
from loanmart.streaming.payment_load import start_payment_load, stream_payment_load
from loanmart.streaming.schedule_match import (
    matches_so_far,
    start_schedule_loan_match,
    stream_schedule_loan_match,
)

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "loading": (
        elt_from_landing,
        elt_from_files,
        load_borrowers,
        load_loans,
        load_schedules,
        load_payments,
        warehouse_first_load,
        load_then_par_report,
        rejected_rows,
        daily_load_with_retry,
        load_restart,
        quarter_close,
        quarantine_replay,
        archive_closed_loans,
        borrower_upsert,
        borrower_address_history,
        route_files,
        scan_csv_files,
        scan_sheets,
        scan_workbooks,
    ),
    "quality": (
        coerce_dates,
        landing_profile,
        payment_swap_check,
        approx_frequent_loan_refs,
        missing_parents,
        ignored_changes,
        double_payments,
        loan_integrity_audit,
        schedule_gaps,
        region_spellings,
        payment_repairs,
    ),
    "arrears": (
        par_report,
        par_pairs,
        par_loan_totals,
        days_past_due,
        amount_at_risk_asof,
        amount_at_risk_daily,
        overdue_loans,
        portfolio_at_risk,
        payment_gap,
        arrears_aging,
        monthly_overdue,
        delinquency_spells,
        approx_par_days_quantiles,
    ),
    "accounts": (
        effective_interest_rate,
        amortization_table,
        accrued_balance,
        loan_statement,
        payment_allocation,
        next_payment,
        reversal_matches,
    ),
    "portfolio": (
        top_payers,
        borrower_summary,
        borrower_payment_behaviour,
        exposure_concentration,
        monthly_payments,
        late_payment_restatement,
        expected_cash_flow,
        maturing_loans,
        loans_by_region,
        payments_by_region,
        origination_cube,
        collection_rate,
        approx_active_payers,
        book_roll_forward,
        prepayment_speed,
        borrower_retention,
    ),
    "risk": (
        vintage_curves,
        first_payment_default,
        time_to_default,
        roll_rates,
        eventual_default_probability,
        lending_while_overdue,
        recovery_curves,
        loan_loss_provision,
    ),
    "publishing": (
        payment_star_export,
        loan_month_snapshot,
        par_totals_refresh,
    ),
    "models": (
        payment_anomalies,
        default_risk_model,
        collections_forecast,
        late_instalment_model,
        borrower_segments,
    ),
    "streaming": (
        stream_daily_collections,
        stream_defect_monitor,
        stream_file_intake,
        stream_loan_arrears,
        stream_payment_load,
        stream_schedule_loan_match,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}

# Additional CLI commands: maintenance, SQL, scoring with a saved model, and live streaming queries.
OPERATIONS: tuple[Callable, ...] = (
    create_warehouse,
    index_warehouse,
    compact_warehouse,
    replay_quarantine,
    run_sql,
    refresh_par_totals,
    score_loans,
    score_coming_instalments,
    start_payment_load,
    start_file_intake,
    intake_summary,
    load_staged,
    start_daily_collections,
    start_loan_arrears,
    loan_positions,
    start_schedule_loan_match,
    matches_so_far,
    start_defect_monitor,
    defect_periods,
)
