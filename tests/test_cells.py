"""Tests for parsing text cells into typed values."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
    VarcharType,
)

from loanmart.functions.cells import folded, parse_cell, parse_date
from loanmart.runtime import settings
from tests import by_hand
from tests.tables import collect_tuples


def parse_cells(spark, cells, parser):
    df = spark.createDataFrame(pa.table({"cell": pa.array(list(cells), pa.string())}))
    return dict(collect_tuples(df.select("cell", parser(col("cell")).alias("value"))))


def assert_parses(spark, data_type, expected):
    assert (
        parse_cells(spark, expected, lambda cell: parse_cell(cell, data_type))
        == expected
    )


def test_dates_are_parsed_with_first_matching_format(spark):
    valid = [
        "2022-02-15",
        "02/15/2022",
        "15/02/2022",
        "15-fEB-2022",
        "20220215",
        " 2/15/2022 ",
    ]
    invalid = [
        "junk",
        "",
        "5000",
        "5000.00",
        "2023-02-29",
        "0999-12-31",
        "2022-02-15\n",
    ]
    expected = dict.fromkeys(valid, date(2022, 2, 15)) | dict.fromkeys(invalid)
    assert_parses(spark, DateType(), expected | {"01/02/2022": date(2022, 1, 2)})


def test_supports_custom_date_formats(spark):
    actual = parse_cells(
        spark, ["1.2.2022", "1x2x2022"], lambda cell: parse_date(cell, ["d.M.yyyy"])
    )
    assert actual == {"1.2.2022": date(2022, 2, 1), "1x2x2022": None}


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(strained):
    expected = {
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        "11/4/2018": datetime(2018, 11, 4),
        "2018-11-04 24:00:00": None,
    }
    assert_parses(strained, TimestampNTZType(), expected)


def test_numbers_round_half_away_from_zero_before_overflow_check(spark):
    valid = {"0.005": "0.01", "-0.005": "-0.01", " +7 ": "7", "999.994": "999.99"}
    invalid = ["999.995", "1,5", "1e2", ".5", "5.", "９", "NaN", None]
    expected = {cell: Decimal(value) for cell, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_parses(spark, DecimalType(5, 2), expected)
    assert_parses(
        spark,
        IntegerType(),
        {"12.5": 13, "-2147483648": -(2**31), "2147483647.5": None},
    )


def test_varchar_is_preserved_and_length_is_measured_in_code_points(spark):
    valid = ["007", " a ", "na", "😀😀😀"]
    assert_parses(
        spark, VarcharType(3), {c: c for c in valid} | dict.fromkeys(["abc ", "NA", ""])
    )


def test_case_folding_only_lowercases_ascii_and_trims_spaces(spark):
    assert parse_cells(spark, [" A É b\t "], folded) == {" A É b\t ": "a É b\t"}


def test_unsupported_type_raises(spark):
    with pytest.raises(TypeError, match="boolean"):
        parse_cell(col("cell"), BooleanType())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "kind", [DateType(), TimestampNTZType(), DecimalType(9, 2), IntegerType()]
)
def test_fuzzed_cells_match_reference_parser(spark, kind, ansi):
    # Synthetic cells, each with up to two characters replaced, inserted or deleted.
    rng = Random(7)
    valid = [
        "2024-02-29",
        "12/31/1999",
        "3/4/1000",
        "9-Sep-2021",
        "20220215",
        "-1234567.895",
    ]
    cells = set()
    for _ in range(3000):
        cell = list(rng.choice([*valid, "2022-12-31 23:59:59"]))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(cell))
            cell[pos : pos + rng.randrange(2)] = rng.choice([*"0123456789 -/.:+\n", ""])
        cells.add("".join(cell))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parses(
            spark, kind, {cell: by_hand.read_cell(cell, kind) for cell in cells}
        )
