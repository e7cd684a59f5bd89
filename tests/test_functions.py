"""Tests for column expressions against expected values from plain Python."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit, transform, when

from bookgauge.functions import csv_text, lists
from bookgauge.functions.arithmetic import safe_divide, weighted_avg
from bookgauge.functions.formatting import count_text, money_text, percent_text
from bookgauge.functions.tiles import tile_end_position, tile_for_position
from bookgauge.schema import MONEY_TYPE, RATE_TYPE
from tests.rows import table


def evaluate_column_function(spark, column_fn, data_type, values):
    df = table(spark, f"i int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("i", column_fn(col("value"))).collect())
    ]


def assert_expected_outputs(spark, column_fn, data_type, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, data_type, cases)))
        == cases
    )


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark):
    cases = {2: 1.5, -4: -0.75, 0: None, None: None}
    assert_expected_outputs(spark, lambda v: safe_divide(lit(3), v), MONEY_TYPE, cases)


def test_weighted_avg_includes_weights_of_null_values(spark):
    loans_df = table(
        spark, f"rate {RATE_TYPE}, amount {MONEY_TYPE}", [(0.1, 50), (None, 50)]
    )
    assert loans_df.agg(weighted_avg("rate", "amount")).first()[0] == 0.05


def test_money_text_rounds_half_to_even_and_preserves_sign(spark):
    cases = {
        0.5: "$0",
        2.5: "$2",
        3.5: "$4",
        -1234.5: "$-1,234",
        -0.2: "$-0",
        None: "-",
    }
    assert_expected_outputs(spark, money_text, MONEY_TYPE, cases)
    assert evaluate_column_function(spark, money_text, "double", [float("nan")]) == [
        "-"
    ]
    assert_expected_outputs(spark, count_text, "bigint", {0: "0", 1500: "1,500"})


def test_number_formatting_matches_python(spark):
    rng = Random(0)
    values = [
        rng.randrange(-(10**7), 10**7) / rng.choice([2, 20_000]) for _ in range(2000)
    ]
    assert evaluate_column_function(spark, money_text, "double", values) == [
        f"${v:,.0f}" for v in values
    ]
    assert evaluate_column_function(spark, percent_text, "double", values) == [
        f"{v:.2%}" for v in values
    ]


@pytest.mark.parametrize("tiles", [1, 4, 10])
def test_tile_arithmetic_matches_ntile(spark, tiles):
    df = (
        spark.range(1, 61)
        .selectExpr("id AS n", "explode(sequence(1, id)) AS rn")
        .selectExpr("*", f"ntile({tiles}) OVER (PARTITION BY n ORDER BY rn) AS tile")
        .selectExpr("*", "max(rn) OVER (PARTITION BY n, tile) AS last")
    )
    is_mismatch = f"tile != {tile_for_position('rn', tiles)} OR last != {tile_end_position('tile', tiles)}"
    assert df.where(is_mismatch).collect() == []


def test_list_items_parses_only_well_formed_lists(spark):
    cases = {
        "[]": [],
        "[1, None]": ["1", " None"],
        "[,]": ["", ""],
        "[1, 2": None,
        "": None,
    }
    assert_expected_outputs(spark, lists.list_items, "string", cases)


def test_invalid_date_and_amount_items_parse_to_null(spark):
    date_cases = {
        " '2024-02-29'": date(2024, 2, 29),
        "'2023-02-29'": None,
        "2024-02-01": None,
    }
    assert_expected_outputs(
        spark,
        lists.item_date,
        "string",
        date_cases | {"'2024-2-1'": None, "None": None},
    )
    amount_cases = {
        " -30.0": Decimal(-30),
        "7": Decimal(7),
        "1.234": None,
        "nan": None,
        "1e3": None,
    }
    assert_expected_outputs(
        spark, lists.item_amount, "string", amount_cases | {"9" * 17: None}
    )


def test_parse_exact_number_rejects_malformed_or_lossy_values(spark):
    valid_cases = {
        "-1.5": Decimal("-1.5"),
        "007": 7,
        "1.25" + "0" * 50: Decimal("1.25"),
    }
    invalid_inputs = [
        "1.005",
        "+1",
        " 1",
        "1\n",
        "1e2",
        ".5",
        "5.",
        "1,000",
        "9" * 17,
        "٣",
    ]
    assert_expected_outputs(
        spark,
        lambda v: csv_text.parse_exact_number(v, MONEY_TYPE),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    int_cases = {"-2147483648": -(2**31), "2147483648": None, "1.0": None}
    assert_expected_outputs(
        spark, lambda v: csv_text.parse_exact_number(v, "int"), "string", int_cases
    )


def test_csv_parsing_unquotes_fields_and_preserves_content(spark):
    def parse_record(record):
        fields = csv_text.split_fields(record)
        values = transform(fields, csv_text.field_value)
        return when(csv_text.is_well_quoted(record, fields), values)

    num_quotes = 50_000
    valid_cases = {
        ' a ,"b,""c""\n",,"",\\': [" a ", 'b,"c"\n', None, None, "\\"],
        "": [None],
        '"' + 'x""' * num_quotes + '"': ['x"' * num_quotes],
    }
    malformed_records = ['a,"b', 'a,b"c', '"a"b,c', "a\nb", '"']
    assert_expected_outputs(
        spark, parse_record, "string", valid_cases | dict.fromkeys(malformed_records)
    )
