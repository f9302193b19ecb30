"""Parse source rows into typed rows and label invalid rows with their validation error."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from loanmart.functions.cells import is_missing, parse_cell
from loanmart.rules import STRICT_RULES, ParsingRules
from loanmart.schema import SourceColumn, Table

# Defects in order of precedence. For records read from files, `ragged` outranks all of these.
DEFECTS = ("null_key", "bad_value", "bad_date")


def validate(
    source_df: DataFrame, table: Table, rules: ParsingRules = STRICT_RULES
) -> DataFrame:
    """Parse and validate each row's string cells against the table's declared types.

    Returns every row, with:
        - the source's other columns, such as `row_no` and `landed_at`;
        - the typed values under their target names, which also corrects swapped columns;
        - `cells`, a struct of the raw strings;
        - `defect` and `faulty_cell`, the name of the leftmost cell with that defect; null if valid;
        - `dates_nulled`, true if an unparseable lenient cell was set to null.
    """
    cell_names = [cell.name for cell in table.cells]
    extra_cols = [name for name in source_df.columns if name not in cell_names]
    typed_df = source_df.select(
        *extra_cols, struct(*cell_names).alias("cells"), *_typed_columns(table, rules)
    )
    return typed_df.withColumns(
        _validation_columns(table, "ragged" in extra_cols)
    ).drop("ragged")


def select_valid_rows(source_df: DataFrame, table: Table) -> DataFrame:
    """Return the typed rows that pass validation."""
    valid_df = validate(source_df, table).filter(col("defect").isNull())
    return valid_df.drop("cells", "defect", "faulty_cell", "dates_nulled")


@cache
def _typed_columns(table: Table, rules: ParsingRules) -> list[Column]:
    return [
        parse_cell(col(cell.name), table.columns[cell.column], rules.date_forms).alias(
            cell.column
        )
        for cell in table.cells
    ]


@cache
def _validation_columns(table: Table, may_be_ragged: bool) -> dict[str, Column]:
    checks = _checks(table)
    if may_be_ragged:
        checks.insert(0, (col("ragged"), "ragged", None))
    nulled_flags = [
        when(_is_unparseable(cell), True) for cell in table.cells if cell.lenient
    ]
    return {
        "defect": _first_match([(failed, defect) for failed, defect, _ in checks]),
        "faulty_cell": _first_match([(failed, name) for failed, _, name in checks]),
        "dates_nulled": coalesce(*nulled_flags, lit(False)),
    }


def _checks(table: Table) -> list[tuple[Column, str, str | None]]:
    """Return the checks as (failure condition, defect, cell name), in order of precedence."""
    checks = []
    for cell in table.cells:
        is_date = table.is_date(cell)
        if cell.required:
            missing = is_missing(col("cells")[cell.name])
            checks.append((missing, "bad_date" if is_date else "null_key", cell.name))
        if not cell.lenient:
            checks.append(
                (
                    _is_unparseable(cell),
                    "bad_date" if is_date else "bad_value",
                    cell.name,
                )
            )
    return sorted(checks, key=lambda check: DEFECTS.index(check[1]))


def _is_unparseable(cell: SourceColumn) -> Column:
    return col(cell.column).isNull() & ~is_missing(col("cells")[cell.name])


def _first_match(cases: list[tuple[Column, str | None]]) -> Column:
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr
