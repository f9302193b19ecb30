"""Suggested repairs for payments rejected because of simple data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, replace, when

from loanmart.defaults import LOAD_TIME
from loanmart.functions.cells import folded, is_missing, parse_cell, parse_date
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.operators.validate import validate
from loanmart.plans.loading.landed import validate_landed
from loanmart.plans.loading.loader import filter_inserted, load
from loanmart.runtime import materialize
from loanmart.schema import BORROWERS, LOANS, PAYMENTS
from loanmart.sources.landing import read_landed
from loanmart.sources.warehouse import Warehouse

_GROUPED_DIGITS = r"\A *[+-]?[1-9][0-9]{0,2}(?:,[0-9]{3})++(?:\.[0-9]+)? *\z"


def payment_repairs(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return rejected payments that would load once repaired, listing the fixes in `repairs`.

    - `columns`: the source didn't swap the amount and date columns as the load expects;
    - `separators`: the amount has commas as thousands separators;
    - `loan_id`: the id is unknown, but matches exactly one loan ignoring case and surrounding spaces.

    The landed data and then the repairs are loaded on a dry-run branch, so newly landed loans are
    matched too, and repairs with an unknown loan or a duplicate key are excluded. The warehouse
    isn't modified. The rows keep the landed schema, so once approved they can be loaded normally.

    Args:
        warehouse: location of the warehouse tables. Defaults to `source`.
    """
    branch = Warehouse(spark, warehouse or source).branch()
    load(
        branch, validate_landed(spark, source, (BORROWERS, LOANS, PAYMENTS)), LOAD_TIME
    )

    loan_ref = col("loan_id_fk")
    amount_cell = col("amount_paid")
    date_cell = col("date_paid")
    landed_df = read_landed(spark, source, PAYMENTS).filter(~is_missing(loan_ref))
    landed_df = landed_df.withColumn("spelling", folded(loan_ref))
    loan_id_lookup = branch.loans.groupBy(folded(col("loan_id")).alias("spelling")).agg(
        when(count("*") == 1, F.min("loan_id")).alias("stored_id")
    )
    amount_type = PAYMENTS.columns["amount_paid"]
    is_swapped = (
        parse_date(amount_cell).isNotNull()
        & parse_cell(date_cell, amount_type).isNotNull()
    )
    is_unswapped = col("is_straight")
    amount = when(is_unswapped, amount_cell).otherwise(date_cell)
    needs_repair = {
        "columns": is_unswapped,
        "separators": amount.rlike(_GROUPED_DIGITS),
        "loan_id": col("stored_id") != loan_ref,
    }
    repaired_columns = {
        "loan_id_fk": coalesce("stored_id", loan_ref),
        "amount_paid": when(is_unswapped, date_cell).otherwise(amount_cell),
        "date_paid": when(
            needs_repair["separators"], replace(amount, lit(","))
        ).otherwise(amount),
        "repairs": concat_ws(
            ", ", *(when(condition, name) for name, condition in needs_repair.items())
        ),
    }
    repaired_df = materialize(
        skew_aware_join(
            landed_df, loan_id_lookup, HotKeys.of(landed_df, "spelling"), ["row_no"]
        )
        .withColumn("is_straight", ~is_swapped & parse_date(date_cell).isNotNull())
        .withColumns(repaired_columns)
        .filter(col("repairs") != "")
        .drop("spelling", "stored_id", "is_straight")
    )
    load_result = load(branch, {PAYMENTS: validate(repaired_df, PAYMENTS)}, LOAD_TIME)[
        PAYMENTS
    ]
    loadable_df = repaired_df.join(filter_inserted(load_result), "row_no", "left_semi")
    return loadable_df.select(*PAYMENTS.landed_schema.names, "repairs")
