"""Tests on 17 synthetic invoice lines that cover every RFM segment, with hand-calculated expected results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.samples import parse_timestamp, create_df, make_line
from tillhouse.analytics import cohorts, kpis, products, rfm
from tillhouse.model import gold, quality, silver
from tillhouse.sources.scratch import materialize

LINES = [
    make_line("100", "A", " red mug ", 2, "2021-11-05 10:00", 5.0, 1.0, " UK "),
    make_line("100", "A", " red mug ", 2, "2021-11-05 10:00", 5.0, 1.0, " UK "),
    make_line("101", "B", "lamp", 1, "2021-12-31 23:59", 40.0, 1.0, "UK"),
    make_line("C102", "B", "lamp", -1, "2022-01-01 00:01", 40.0, 1.0, "France"),
    make_line("103", "A2", "Red Mug", 3, "2022-11-10 09:00", 10.0, 1.0, "UK"),
    make_line("104", "B", "lamp", 2, "2021-11-20 12:00", 35.0, 2.0, "Spain"),
    make_line("105", "A", "mug", 1, "2022-01-15 12:00", 6.0, 2.0, "France"),
    make_line("106", "D", None, 1, "2021-11-30 08:00", 1.005, 3.0, "UK"),
    make_line("107", "B", "lamp", 3, "2021-12-01 08:00", 30.0, 4.0, "UK"),
    make_line("108", "B", "lamp", -1, "2022-01-10 08:00", 30.0, 4.0, "UK"),
    make_line("C109", "A", "red mug", 1, "2022-03-01 08:00", 4.0, 4.0, "UK"),
    make_line("110", "A", "red mug", 5, "2022-11-09 23:30", 5.0, 5.0, "UK"),
    make_line("C111", "A", "red mug", -2, "2021-12-15 08:00", 5.0, 6.0, "UK"),
    # These four lines are rejected and must not affect cohort assignment or the recency reference date.
    make_line("112", "A", "red mug", 1, "2022-12-01 08:00", 5.0, None, "UK"),
    make_line("113", "A", "red mug", 1, "2021-10-01 08:00", 0.0, 7.0, "UK"),
    make_line("114", "A", "red mug", 1, "2021-10-01 08:00", -1.0, 1.0, "UK"),
    make_line("115", "A", "red mug", 1, "2021-10-01 08:00", None, 2.0, "UK"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return create_df(spark, LINES)


@pytest.fixture(scope="module")
def star(bronze):
    return gold.star_schema(silver.clean(bronze))


@pytest.fixture(scope="module")
def segments(star):
    return materialize(
        rfm.rfm_segments(rfm.rfm_metrics(star.dim_customers, star.fact_sales))
    )


def test_cleaning_keeps_duplicates_and_cancellations(bronze):
    amounts, cancellation_flags = zip(
        *collect_rows(silver.clean(bronze).select("total_amount", "is_cancellation"))
    )
    assert amounts == (10, 10, 40, -40, 30, 70, 6, 1, 90, -30, 4, 25, -10)
    assert [
        row_number
        for row_number, is_cancellation in enumerate(cancellation_flags, 1)
        if is_cancellation
    ] == [4, 10, 11, 13]
    assert collect_rows(silver.audit(bronze)) == [(17, 13, 4)]
    assert silver.deduplicate(silver.clean(bronze)).count() == 12


def test_quarantined_lines_have_reject_reason(bronze):
    assert_same_rows(
        silver.quarantine(bronze).select("invoiceno", "reject_reason"),
        [
            ("112", "no_customer"),
            ("113", "zero_price"),
            ("114", "negative_price"),
            ("115", "no_price"),
        ],
    )


def test_customer_dimension(star):
    assert_same_rows(
        star.dim_customers,
        [
            (
                1,
                "UK",
                parse_timestamp("2021-11-05 10:00"),
                parse_timestamp("2022-11-10 09:00"),
                4,
                90.0,
            ),
            (
                2,
                "France",
                parse_timestamp("2021-11-20 12:00"),
                parse_timestamp("2022-01-15 12:00"),
                2,
                76.0,
            ),
            (
                3,
                "UK",
                parse_timestamp("2021-11-30 08:00"),
                parse_timestamp("2021-11-30 08:00"),
                1,
                1.0,
            ),
            (
                4,
                "UK",
                parse_timestamp("2021-12-01 08:00"),
                parse_timestamp("2022-03-01 08:00"),
                3,
                90.0,
            ),
            (
                5,
                "UK",
                parse_timestamp("2022-11-09 23:30"),
                parse_timestamp("2022-11-09 23:30"),
                1,
                25.0,
            ),
            (
                6,
                "UK",
                parse_timestamp("2021-12-15 08:00"),
                parse_timestamp("2021-12-15 08:00"),
                1,
                0.0,
            ),
        ],
    )


def test_product_dimension(star):
    expected = [
        ("A", "RED MUG", 5.0),
        ("A2", "RED MUG", 10.0),
        ("B", "LAMP", 35.0),
        ("D", None, 1.0),
    ]
    assert_same_rows(star.dim_products, expected)
    assert collect_rows(gold.audit(star)) == [(6, 4, 13)]


def test_integrity_checks_detect_duplicate_and_missing_keys(star):
    customers_df = star.dim_customers
    products_df = star.dim_products
    invalid_star = star._replace(
        dim_customers=customers_df.filter("customer_id != 2").union(
            customers_df.filter("customer_id = 1")
        ),
        dim_products=products_df.filter("stock_code != 'B'"),
    )
    assert_same_rows(
        quality.integrity_checks(invalid_star).filter("NOT passed").drop("passed"),
        [
            ("customer_key", 6, 2),
            ("fact_customer", 13, 2),
            ("fact_product", 13, 5),
            ("product_name", 3, 1),
        ],
    )


def test_sales_kpis_are_net_of_returns(star):
    assert collect_rows(kpis.sales_kpis(star.fact_sales)) == [(206.0, 12, 6, 17.17)]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [("LAMP", 4, 130.0), ("RED MUG", 12, 75.0), (None, 1, 1.0)]),
        (
            {"by": "units_sold"},
            [("RED MUG", 12, 75.0), ("LAMP", 4, 130.0), (None, 1, 1.0)],
        ),
        ({"gross": True, "limit": 2}, [("LAMP", 6, 200.0), ("RED MUG", 13, 81.0)]),
    ],
)
def test_top_products_groups_stock_codes_by_name(star, options, expected):
    assert (
        collect_rows(
            products.top_products(star.fact_sales, star.dim_products, **options)
        )
        == expected
    )


def test_top_products_rejects_unknown_metric(star):
    with pytest.raises(ValueError, match="not 'profit'"):
        products.top_products(star.fact_sales, star.dim_products, by="profit")


def test_rfm_scores_and_segments(segments):
    assert_same_rows(
        segments,
        [
            (1, "UK", 1, 4, 90.0, 5, 5, 4, "Champions"),
            (2, "France", 300, 2, 76.0, 2, 3, 3, "At Risk"),
            (3, "UK", 346, 1, 1.0, 1, 1, 1, "Lost Customers"),
            (4, "UK", 255, 3, 90.0, 3, 4, 5, "Loyal Customers"),
            (5, "UK", 2, 1, 25.0, 4, 2, 2, "Standard Buyers"),
        ],
    )


def test_segment_reports_are_sorted_by_revenue_then_name(segments):
    assert collect_rows(rfm.build_segment_report(segments)) == [
        ("Champions", 1, 1.0, 4.0, 90.0, 90.0),
        ("Loyal Customers", 1, 255.0, 3.0, 90.0, 90.0),
        ("At Risk", 1, 300.0, 2.0, 76.0, 76.0),
        ("Standard Buyers", 1, 2.0, 1.0, 25.0, 25.0),
        ("Lost Customers", 1, 346.0, 1.0, 1.0, 1.0),
    ]
    assert [row[-1] for row in collect_rows(rfm.compute_segment_revenue(segments))] == [
        90.0,
        90.0,
        76.0,
        25.0,
        1.0,
    ]


def test_cohort_summary(star):
    assert collect_rows(cohorts.cohort_summary(star.fact_sales)) == [
        ("2021-11", 3, 1, 2, 0, "33.3%"),
        ("2021-12", 2, 1, 0, 1, "50.0%"),
        ("2022-11", 1, 0, 0, 0, "0.0%"),
    ]


def test_retention_can_increase_and_is_limited_to_twelve_months(star):
    retention_df = cohorts.cohort_retention(star.fact_sales)
    assert collect_rows(retention_df) == [
        ("2021-11", 0, 3, 100.0),
        ("2021-11", 1, 1, 33.3),
        ("2021-11", 2, 2, 66.7),
        ("2021-12", 0, 2, 100.0),
        ("2021-12", 1, 1, 50.0),
        ("2021-12", 3, 1, 50.0),
        ("2022-11", 0, 1, 100.0),
    ]
    assert collect_rows(cohorts.cohort_matrix(retention_df)) == [
        ("2021-11", 100.0, 33.3, 66.7, *[None] * 9),
        ("2021-12", 100.0, 50.0, None, 50.0, *[None] * 8),
        ("2022-11", 100.0, *[None] * 11),
    ]


def test_revenue_bridge_reconciles(star):
    """From November 2021 to November 2022, A sells one more unit at the same price, A2 is new, and B and D stop selling."""
    assert collect_rows(products.revenue_bridge(star.fact_sales)) == [
        (parse_timestamp("2022-11-01").date(), 91, 5, 0, 30, -71, 55)
    ]
