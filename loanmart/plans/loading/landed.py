"""Load the landed tables.

Every job takes the landing directory as `source`, and the `warehouse` to load into.
Without a warehouse it performs a dry run on a branch of the existing tables in `source`.
See `loader` for the load rules and `loanmart.operators.insert_ignore` for the row statuses.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from loanmart.defaults import LOAD_TIME
from loanmart.functions.money import CENTS, zero_if_null
from loanmart.operators.insert_ignore import STATUSES
from loanmart.operators.regions import with_address
from loanmart.operators.unions import union_all
from loanmart.operators.validate import validate
from loanmart.plans.arrears.pairs import par_report
from loanmart.plans.loading.loader import load, refused
from loanmart.rules import STRICT_RULES, ParsingRules
from loanmart.runtime import new_work_path
from loanmart.schema import BORROWERS, LOANS, PAYMENTS, SCHEDULES, TABLES, Table
from loanmart.sources.landing import read_landed
from loanmart.sources.warehouse import Warehouse

RUN_REPORT = "run_report"


def validate_landed(
    spark: SparkSession,
    source: str,
    tables: Iterable[Table] = TABLES,
    rules: ParsingRules = STRICT_RULES,
) -> dict[Table, DataFrame]:
    """Parse and validate the landed rows of each table."""
    return {
        table: validate(read_landed(spark, source, table), table, rules)
        for table in tables
    }


def elt_from_landing(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
    date_forms: Sequence[str] = STRICT_RULES.date_forms,
    caseless_ids: bool = False,
) -> DataFrame:
    """Load all four landed tables, then write and return the run report.

    The report has one row per table and status, with the count and range of its source rows.
    `dates_nulled` counts the loans inserted with an unparseable date set to null.

    Args:
        date_forms: date formats to try, in order.
        caseless_ids: whether to ignore ASCII case when comparing ids.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    rules = ParsingRules(tuple(date_forms), caseless_ids)
    load_results = load(
        target, validate_landed(spark, source, rules=rules), load_time, rules=rules
    )
    target.derived(RUN_REPORT).replace(_build_run_report(spark, load_results))
    return target.derived(RUN_REPORT).read()


def load_borrowers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the landed borrowers, preserving the source `created_at`, and return the full table."""
    return _load_single_table(spark, source, warehouse, BORROWERS, LOAD_TIME)


def load_loans(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the landed loans of existing borrowers, and return the full table.

    Unparseable dates become null. Rows with an invalid number or text value are rejected.
    """
    return _load_single_table(spark, source, warehouse, LOANS, load_time)


def load_schedules(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the landed schedule rows of existing loans, and return the full table."""
    return _load_single_table(spark, source, warehouse, SCHEDULES, load_time)


def load_payments(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the landed payments of existing loans, and return the full table.

    The source's swapped amount and date columns are corrected. Payments without a valid date are
    rejected.
    """
    return _load_single_table(spark, source, warehouse, PAYMENTS, load_time)


def rejected_rows(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load all four landed tables, and return each rejected row with its invalid cell.

    Duplicates also reference the retained row. The full rows are in `Warehouse.refused`.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    load_results = load(target, validate_landed(spark, source), load_time)
    invalid_column = col("faulty_cell")
    return union_all(
        refused(df, table).select(
            lit(table.landed_name).alias("source_table"),
            "row_no",
            "status",
            invalid_column.alias("column_name"),
            coalesce(
                *(
                    when(invalid_column == cell.name, col("cells")[cell.name])
                    for cell in table.cells
                )
            ).alias("cell"),
            "kept_row_no",
        )
        for table, df in load_results.items()
    )


def warehouse_first_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Create and load the star schema, and return each loan's schedule and payment totals.

    Rejecting a borrower cascades to their loans and those loans' child rows.
    """
    target = Warehouse.create(spark, warehouse or new_work_path(spark, "warehouse"))
    load(target, validate_landed(spark, source), load_time)
    schedule_totals = target.schedule.groupBy("loan_id").agg(
        count("*").alias("schedule_rows"),
        F.sum("expected_payment_amount").alias("expected"),
    )
    payment_totals = target.payments.groupBy("loan_id").agg(
        count("*").alias("payment_rows"), F.sum("amount_paid").alias("paid")
    )
    return (
        with_address(target.loans, target.borrowers)
        .join(schedule_totals, "loan_id", "left")
        .join(payment_totals, "loan_id", "left")
        .select(
            "loan_id",
            "borrower_id",
            "state",
            "loan_amount",
            zeroifnull("schedule_rows").alias("schedule_rows"),
            zeroifnull("payment_rows").alias("payment_rows"),
            zero_if_null("expected", CENTS).alias("expected_total"),
            zero_if_null("paid").alias("paid_total"),
        )
    )


def load_then_par_report(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load all four landed tables, then run the pairwise PAR report on the result."""
    target = Warehouse.for_writing(spark, source, warehouse)
    load(target, validate_landed(spark, source), load_time)
    return par_report(spark, target.location)


def _load_single_table(
    spark: SparkSession,
    source: str,
    warehouse: str | None,
    table: Table,
    load_time: datetime,
) -> DataFrame:
    target = Warehouse.for_writing(spark, source, warehouse)
    load(target, validate_landed(spark, source, [table]), load_time)
    return target.table(table).read().drop("source_file_no")


def _build_run_report(
    spark: SparkSession, load_results: Mapping[Table, DataFrame]
) -> DataFrame:
    row_statuses = [
        df.select(
            lit(table.name).alias("target_table"), "status", "row_no", "dates_nulled"
        )
        for table, df in load_results.items()
    ]
    table_status_pairs = (
        spark.range(1, numPartitions=1)
        .select(
            explode(lit([table.name for table in load_results])).alias("target_table")
        )
        .withColumn("status", explode(lit(list(STATUSES))))
    )
    return (
        union_all([*row_statuses, table_status_pairs])
        .groupBy("target_table", "status")
        .agg(
            count("row_no").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            count_if(col("dates_nulled") & (col("status") == "insert")).alias(
                "dates_nulled"
            ),
        )
    )
