"""Edge-case tests for the silver layer's cleaning rules and their underlying column expressions."""

from __future__ import annotations

import math
import sys
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tests.samples import parse_timestamp, create_df, make_line, create_silver_df
from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.dates import truncate_to_hour
from tillhouse.functions.money import round_to
from tillhouse.functions.text import SPACE_SEPARATORS
from tillhouse.model import gold, silver
from tillhouse.sources.landing import MissingInputError


def collect_cleaned_column(spark, column: str, lines: list[tuple]) -> list:
    return [
        row[0] for row in collect_rows(create_silver_df(spark, lines).select(column))
    ]


@settings(max_examples=15, deadline=None)
@given(thousandths=st.lists(st.integers(-(10**9), 10**9), min_size=1, max_size=200))
def test_rounds_scaled_double_half_away_from_zero(spark, thousandths):
    values = [number / 1000 for number in thousandths] + [
        1.005,
        0.125,
        -0.125,
        2.675,
        0.49999999999999994 / 100,
    ]
    expected = [
        float(Decimal(value * 100).quantize(Decimal(1), ROUND_HALF_UP)) / 100
        for value in values
    ]
    rounded_df = create_df(spark, zip(values), "value double").select(
        round_to("value", 2)
    )
    assert [row[0] for row in collect_rows(rounded_df)] == expected


def test_small_negative_amount_does_not_round_to_negative_zero(spark):
    (amount,) = collect_cleaned_column(
        spark, "total_amount", [make_line(quantity=-1, price=0.001)]
    )
    assert math.copysign(1, amount) == 1


def test_sum_money_is_exact(spark):
    amounts_df = create_df(
        spark, [(1e12,), *[(0.01,)] * 1000, (-1e12,)], "amount double"
    )
    assert amounts_df.agg(sum_money("amount")).first()[0] == 10.0


def test_space_separators_match_unicode_zs_category():
    expected = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code_point)) == "Zs"
    }
    assert set(SPACE_SEPARATORS) == expected


def test_trims_spaces_but_not_tabs_from_descriptions(spark):
    descriptions = [
        "\N{NO-BREAK SPACE} maß  krug\N{IDEOGRAPHIC SPACE}",
        " \tmug\t ",
        "  ",
        None,
    ]
    expected = ["MASS  KRUG", "\tMUG\t", "", None]
    assert (
        collect_cleaned_column(
            spark,
            "product_description",
            [make_line(name=description) for description in descriptions],
        )
        == expected
    )


def test_customer_ids_round_half_to_even(spark):
    assert collect_cleaned_column(
        spark, "customer_id", [make_line(customer=raw_id) for raw_id in (2.5, 2.7, 3.5)]
    ) == [2, 3, 4]


def test_cancellation_requires_uppercase_c_prefix_or_negative_quantity(spark):
    cases = [
        ("C1", 1),
        ("1", -1),
        ("C1", None),
        ("c1", 1),
        (" C1", 1),
        (None, 1),
        ("1", None),
        ("1", 0),
    ]
    flags = collect_cleaned_column(
        spark,
        "is_cancellation",
        [make_line(invoice, quantity=quantity) for invoice, quantity in cases],
    )
    assert flags == [True] * 3 + [False] * 5


def test_non_finite_values_are_treated_as_missing(spark):
    bronze_df = create_df(
        spark,
        [
            make_line(price=math.nan),
            make_line(price=math.inf),
            make_line(customer=math.nan, price=0.0),
        ],
    )
    assert silver.clean(bronze_df).isEmpty()
    assert collect_rows(silver.quarantine(bronze_df).select("reject_reason")) == [
        ("no_price",)
    ] * 2 + [("no_customer",)]


def test_barcode_entered_as_price_does_not_overflow_average(spark):
    silver_df = create_silver_df(
        spark, [make_line(price=9_780_000_000_001.0), make_line(price=1.0)]
    )
    assert gold.dim_products(silver_df).first().avg_unit_price == pytest.approx(
        4_890_000_000_001.0, rel=1e-15
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(
        MissingInputError, match="lacks the columns: unitprice, country"
    ):
        silver.clean(create_df(spark, [make_line()]).drop("unitprice", "country"))


def test_truncate_to_hour_preserves_hour_in_dst_gap(strained):
    timestamps_df = create_df(
        strained, [(parse_timestamp("2024-03-10 02:30"),)], "time timestamp_ntz"
    )
    assert collect_rows(timestamps_df.select(truncate_to_hour(col("time")))) == [
        (parse_timestamp("2024-03-10 02:00"),)
    ]
