"""Helpers for writing small test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from loanmart.definitions import build_definition_query
from loanmart.schema import ACTIONS_NAME, ACTIONS_SCHEMA, TABLES, Table
from loanmart.sources.uploads import UPLOADS_SCHEMA

SCHEMAS = {
    **{table.name: to_arrow_schema(table.schema) for table in TABLES},
    **{table.landed_name: to_arrow_schema(table.landed_schema) for table in TABLES},
    "source_files": to_arrow_schema(UPLOADS_SCHEMA),
    ACTIONS_NAME: to_arrow_schema(ACTIONS_SCHEMA),
}


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema.

    Short rows are padded with nulls, except for ``landed_at``, which has a default.
    Dates, timestamps and decimals may be given as strings.
    """
    schema = SCHEMAS[name]
    defaults = {"landed_at": datetime(2025, 1, 1)}
    records = [
        defaults
        | {
            f.name: _coerce_value(value, f.type)
            for f, value in zip(schema, row, strict=False)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all stored, landed and upload tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS | tables:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def stored_keys(folder: str) -> dict[Table, set]:
    """Return the set of primary key values in each stored table."""
    return {
        table: {row[table.key] for row in read_rows(folder, table.name)}
        for table in TABLES
    }


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in a folder."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(build_definition_query(name)))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    result: DataFrame, expected: pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a 1e-9 relative tolerance for floats."""
    if isinstance(expected, pa.Table):
        assert result.columns == expected.column_names
        expected = collect_tuples(expected)
    actual_rows = sorted(collect_tuples(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row == expected_row or all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def _sort_key(row: Sequence) -> list:
    return [(value is not None, value) for value in row]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
