"""Star schema table definitions and their source column mappings.

Readers, validation and loads are all driven by these definitions, so add new columns only here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)


@dataclass(frozen=True)
class SourceColumn:
    """A raw string column in a source.

    Attributes:
        name: the column name in the landing table.
        holds: the target warehouse column, if different from `name`.
        header: the exact header required in uploaded files, if any.
        required: whether rows missing this value are rejected.
        lenient: whether an unparseable value becomes null instead of rejecting the row.
    """

    name: str
    holds: str | None = None
    header: str | None = None
    required: bool = False
    lenient: bool = False

    @property
    def column(self) -> str:
        """The name of the target warehouse column."""
        return self.holds or self.name


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a warehouse table and its source.

    Attributes:
        name: the table name in the warehouse.
        columns: the declared type of each column; the first column is the primary key.
        landed_name: the name of the landing table it is loaded from.
        cells: the source columns, in source order.
        parent: the referenced table; the foreign key has the same name as its primary key.
        by_header: whether columns in uploaded files are matched by header instead of position.
        date_column: the column that holds each row's event date.
        amount_column: the column that holds each row's monetary amount, if any.
    """

    name: str
    columns: Mapping[str, DataType]
    landed_name: str
    cells: tuple[SourceColumn, ...]
    date_column: str
    amount_column: str | None = None
    parent: Table | None = None
    by_header: bool = False

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        """The storage schema. Varchars are stored as strings because the load validates lengths."""
        return StructType(
            [
                StructField(
                    name, StringType() if isinstance(dtype, VarcharType) else dtype
                )
                for name, dtype in self.columns.items()
            ]
        )

    @property
    def landed_schema(self) -> StructType:
        """The landing schema: source row number, source columns as strings, and ingestion time."""
        return StructType(
            [
                StructField("row_no", LongType()),
                *(
                    StructField(source_col.name, StringType())
                    for source_col in self.cells
                ),
                StructField("landed_at", TimestampType()),
            ]
        )

    def is_date(self, source_col: SourceColumn) -> bool:
        """Return whether a source column is parsed as a date or a timestamp without time zone."""
        return isinstance(self.columns[source_col.column], DateType | TimestampNTZType)


BORROWERS = Table(
    name="borrower_table",
    columns={
        "borrower_id": VarcharType(100),
        "state": VarcharType(100),
        "city": VarcharType(100),
        "zip_code": VarcharType(20),
        "created_at": TimestampNTZType(),
    },
    landed_name="landed_borrowers",
    cells=(
        SourceColumn("borrower_id", required=True),
        SourceColumn("state"),
        SourceColumn("city"),
        SourceColumn("zip_code"),
        SourceColumn("created_at"),
    ),
    date_column="created_at",
)

LOANS = Table(
    name="loan_table",
    columns={
        "loan_id": VarcharType(100),
        "borrower_id": VarcharType(100),
        "date_of_release": DateType(),
        "term": IntegerType(),
        "interest_rate": DecimalType(5, 2),
        "loan_amount": DecimalType(25, 2),
        "downpayment": DecimalType(25, 2),
        "payment_frequency": VarcharType(50),
        "maturity_date": DateType(),
        "created_at": TimestampNTZType(),
    },
    landed_name="landed_loans",
    cells=(
        SourceColumn("borrower_id"),
        SourceColumn("loan_id", required=True),
        SourceColumn("date_of_release", header="Date_of_release", lenient=True),
        SourceColumn("term"),
        SourceColumn("interest_rate"),
        SourceColumn("loan_amount"),
        SourceColumn("downpayment"),
        SourceColumn("payment_frequency"),
        SourceColumn("maturity_date", header="Maturity_date", lenient=True),
    ),
    date_column="date_of_release",
    amount_column="loan_amount",
    parent=BORROWERS,
)

SCHEDULES = Table(
    name="payment_schedule",
    columns={
        "schedule_id": VarcharType(100),
        "loan_id": VarcharType(100),
        "expected_payment_date": DateType(),
        "expected_payment_amount": DecimalType(15, 2),
        "created_at": TimestampNTZType(),
    },
    landed_name="landed_schedules",
    cells=(
        SourceColumn("loan_id"),
        SourceColumn("schedule_id", required=True),
        SourceColumn("expected_payment_date"),
        SourceColumn("expected_payment_amount"),
    ),
    date_column="expected_payment_date",
    amount_column="expected_payment_amount",
    parent=LOANS,
)

PAYMENTS = Table(
    name="loan_payment",
    columns={
        "payment_id": VarcharType(255),
        "loan_id": VarcharType(255),
        "amount_paid": DecimalType(15, 4),
        "date_paid": DateType(),
        "created_at": TimestampType(),
    },
    landed_name="landed_payments",
    cells=(
        SourceColumn(
            "loan_id_fk", holds="loan_id", header="loan_id(fk)", required=True
        ),
        SourceColumn(
            "payment_id_pk", holds="payment_id", header="payment_id(pk)", required=True
        ),
        # The headers of these two columns are swapped in the payment source.
        SourceColumn(
            "amount_paid", holds="date_paid", header="Amount_paid", required=True
        ),
        SourceColumn("date_paid", holds="amount_paid", header="Date_paid"),
    ),
    date_column="date_paid",
    amount_column="amount_paid",
    parent=LOANS,
    by_header=True,
)

# Parent tables load before their children. Tables within a tier are independent.
LOAD_TIERS = ((BORROWERS,), (LOANS,), (SCHEDULES, PAYMENTS))
TABLES = tuple(table for tier in LOAD_TIERS for table in tier)

# Lender actions on loans in arrears. Stored alongside the star schema, but not part of the load.
ACTIONS_NAME = "loan_actions"
ACTIONS_SCHEMA = (
    StructType()
    .add("action_no", LongType())
    .add("loan_id", StringType())
    .add("action_type", StringType())
    .add("action_date", DateType())
    .add("created_at", TimestampType())
)
