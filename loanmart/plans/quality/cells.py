"""Profiling of raw landed data before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    map_from_arrays,
    struct,
    when,
)

from loanmart.functions.cells import (
    DATE_FORMATS,
    DAY_FIRST,
    MONTH_FIRST,
    is_missing,
    parse_cell,
    parse_date,
    parse_date_with_format,
    null_if_missing,
)
from loanmart.functions.dates import to_utc_date
from loanmart.functions.money import total
from loanmart.operators.unions import union_all
from loanmart.schema import PAYMENTS, TABLES
from loanmart.sources.landing import read_landed


def coerce_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the parsed date and matching format for every non-missing landed date cell.

    `form_no` is the 1-based index into `DATE_FORMATS`. A cell is `ambiguous` if month-first and
    day-first parsing give two different valid dates, as with 01/02/2022.
    """
    cells = union_all(
        read_landed(spark, source, table)
        .unpivot(
            "row_no",
            [c.name for c in table.cells if table.is_date(c)],
            "column_name",
            "cell",
        )
        .withColumn("source_table", lit(table.landed_name))
        for table in TABLES
    )
    cell = col("cell")
    parsed_dates = col("readings")
    by_format = {fmt: parsed_dates[index] for index, fmt in enumerate(DATE_FORMATS)}
    format_numbers = [
        when(parsed.isNotNull(), i)
        for i, parsed in enumerate(by_format.values(), start=1)
    ]
    return (
        cells.filter(~is_missing(cell))
        .withColumn(
            "readings",
            array(*(parse_date_with_format(cell, fmt) for fmt in DATE_FORMATS)),
        )
        .select(
            "source_table",
            "row_no",
            "column_name",
            coalesce(*by_format.values()).alias("parsed_date"),
            coalesce(*format_numbers).alias("form_no"),
            coalesce(by_format[MONTH_FIRST] != by_format[DAY_FIRST], lit(False)).alias(
                "ambiguous"
            ),
        )
    )


def landing_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each landed column: missing, unparseable and distinct counts, and most frequent value.

    Cells are aggregated by value first, so each distinct value is type-checked only once.
    """
    columns = [(table, cell) for table in TABLES for cell in table.cells]
    cells = union_all(
        read_landed(spark, source, table).select(
            explode(
                map_from_arrays(
                    lit([columns.index((table, cell)) for cell in table.cells]),
                    array(*(cell.name for cell in table.cells)),
                )
            ).alias("column_no", "cell")
        )
        for table in TABLES
    )
    value, count = col("value"), col("count")
    dtypes = [table.columns[cell.column] for table, cell in columns]
    is_unparseable = coalesce(
        *(
            when(
                col("column_no").isin(
                    [i for i, column_type in enumerate(dtypes) if column_type == dtype]
                ),
                parse_cell(value, dtype).isNull(),
            )
            for dtype in dict.fromkeys(dtypes)
        )
    )
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value, count)))
    # One placeholder row per column keeps the columns of an empty table in the result.
    placeholder_rows = spark.range(len(columns), numPartitions=1).toDF("column_no")
    value_counts = cells.groupBy(
        "column_no", null_if_missing(col("cell")).alias("value")
    ).count()
    return (
        union_all([value_counts, placeholder_rows])
        .groupBy("column_no")
        .agg(
            lit([t.landed_name for t, _ in columns])[col("column_no")].alias(
                "source_table"
            ),
            lit([cell.name for _, cell in columns])[col("column_no")].alias(
                "column_name"
            ),
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("missing_count"),
            F.sum(when(value.isNotNull() & is_unparseable, count)).alias(
                "unreadable_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
        .fillna(0, ["row_count", "missing_count", "unreadable_count", "top_count"])
        .drop("column_no")
    )


def payment_swap_check(spark: SparkSession, source: str) -> DataFrame:
    """Check, per landing date, whether the payment source still swaps its amount and date columns.

    The load assumes they are swapped, so `straight_amount` is the amount that it would reject.
    """
    amount_type = PAYMENTS.columns["amount_paid"]
    amount_cell = col("amount_paid")
    date_cell = col("date_paid")
    amount = parse_cell(amount_cell, amount_type)
    is_swapped = (
        parse_date(amount_cell).isNotNull()
        & parse_cell(date_cell, amount_type).isNotNull()
    )
    is_unswapped = amount.isNotNull() & parse_date(date_cell).isNotNull()
    layout = col("layout")
    return (
        read_landed(spark, source, PAYMENTS)
        .withColumn(
            "layout", when(is_swapped, "crossed").when(is_unswapped, "straight")
        )
        .groupBy(to_utc_date("landed_at").alias("landed_day"))
        .agg(
            count_if(layout == "crossed").alias("crossed_rows"),
            count_if(layout == "straight").alias("straight_rows"),
            count_if(layout.isNull()).alias("unclear_rows"),
            total(when(layout == "straight", amount)).alias("straight_amount"),
        )
        .withColumn("layout_changed", col("straight_rows") > col("crossed_rows"))
    )


def approx_frequent_loan_refs(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Find loan references, such as placeholders, that make up over `share` of the payment feed.

    Map-side partial aggregation reduces a hot key to one row per task before the shuffle, so the
    counts are exact at no extra cost.
    """
    refs = (
        read_landed(spark, source, PAYMENTS)
        .filter(~is_missing(col("loan_id_fk")))
        .select(col("loan_id_fk").alias("loan_ref"))
    )
    return (
        refs.groupBy("loan_ref")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", refs.select(F.count("*")).scalar())
        .filter(col("estimated_rows") > col("total_rows") * share)
    )
