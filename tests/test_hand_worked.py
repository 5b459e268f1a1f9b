"""Query tests on small synthetic inputs, with hand-calculated expected rows covering edge cases."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.parallel import run_in_parallel, get_selected_params
from tests.samples import (
    RECEIVED_AT,
    to_feed_rows,
    parse_timestamp,
    make_line,
    write_tables,
)
from tillhouse.queries.catalog import all_queries

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
LOST, LOYAL = "Lost Customers", "Loyal Customers"
EXAMPLES = {}


def example(build):
    """Register a test case builder that is named after its query and returns the input tables and expected rows."""
    EXAMPLES[build.__name__] = build
    return build


def jan(day: int) -> datetime:
    return datetime(2024, 1, day)


def make_orders(*customer_times: tuple) -> list[tuple]:
    """Create one order for each (customer ID, timestamp) pair."""
    return [
        make_line(str(invoice_no), time=time, customer=float(customer_id))
        for invoice_no, (customer_id, time) in enumerate(customer_times)
    ]


@example
def bronze_column_profile():
    valid_line = make_line("1", "A", "茶碗", 2, jan(1), 1.5, 7.0, "UK")
    lines = [
        valid_line,
        valid_line,
        make_line("C22", "a", "", -3, jan(9), math.nan, math.inf, " UK"),
        (None,) * 8,
    ]
    return {"lines": lines}, [
        ("invoiceno", 4, 1, 2, 3, None, None, None, None),
        ("stockcode", 4, 1, 2, 1, None, None, None, None),
        ("description", 4, 1, 2, 2, None, None, None, None),
        ("quantity", 4, 1, 2, None, -3.0, 2.0, None, None),
        ("invoicedate", 4, 1, 2, None, None, None, jan(1), jan(9)),
        ("unitprice", 4, 2, 1, None, 1.5, 1.5, None, None),
        ("customerid", 4, 2, 1, None, 7.0, 7.0, None, None),
        ("country", 4, 1, 2, 3, None, None, None, None),
    ]


@example
def layer_reconciliation():
    valid_lines = [
        make_line(quantity=2, price=5.0),
        make_line("C1", price=3.0),
        make_line(quantity=-1, price=4.0),
    ]
    invalid_lines = [make_line(customer=None, price=7.0), make_line(price=-2.0)]
    undated_lines = [
        make_line(time=None, quantity=None),
        make_line(time=None, price=math.inf),
    ]
    return {"lines": valid_lines + invalid_lines + undated_lines}, [
        (JAN, 5, 2, 3, 14.0, 5.0, 10.0, -1.0, 9.0),
        (None, 2, 1, 1, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


@example
def invoice_conflicts():
    variants = [
        {"customer": 2.0},
        {"country": "uk"},
        {"time": jan(2)},
        {"quantity": -1},
    ]
    variants += [{"country": " UK "}, {"country": None, "time": None}]
    lines = [
        make_line(str(invoice_no), **overrides)
        for invoice_no, variant in enumerate(variants)
        for overrides in ({}, {}, variant)
    ]
    return {"lines": lines}, [
        ("0", 3, 2, 1, 1, False),
        ("1", 3, 1, 2, 1, False),
        ("2", 3, 1, 1, 2, False),
        ("3", 3, 1, 1, 1, True),
    ]


@example
def product_name_conflicts():
    tied_lines = [
        make_line(name="mug"),
        make_line(name=" MUG ", time=jan(9)),
        *[make_line(name="cup", time=None)] * 2,
        make_line(name=None),
    ]
    other_lines = [
        make_line(code=code, name=name)
        for code, name in [("B", "pot"), ("B", " Pot"), ("C", ""), *[("C", "x")] * 3]
    ]
    return {"lines": tied_lines + other_lines}, [
        ("A", "CUP", 2, 0.5, None, None, True),
        ("A", "MUG", 2, 0.5, jan(1), jan(9), False),
        ("C", "", 1, 0.25, jan(1), jan(1), False),
        ("C", "X", 3, 0.75, jan(1), jan(1), True),
    ]


@example
def price_outlier_lines():
    # With an even row count the median interpolates to 2, so 0.4 and 10 fall exactly on the outlier thresholds.
    lines = [
        make_line(price=price) for price in (0.25, 0.4, 0.5, 1.0, 3.0, 10.0, 10.5, 10.5)
    ] + [make_line(code="B", price=99.0)]
    return {"lines": lines}, [
        ("1", "A", jan(1), 0.25, 2.0, 0.125),
        *[("1", "A", jan(1), 10.5, 2.0, 5.25)] * 2,
    ]


@example
def correction_impact():
    changes = [
        ("delete", make_line("1")),
        ("upsert", make_line("1", time="2024-03-05", price=3.0)),
    ]
    changes += [("Delete", make_line("2")), ("upsert", make_line("9", price=0.0))]
    return {
        "lines": [
            make_line("1", price=10.0),
            make_line("1", price=10.0),
            make_line("2", time="2024-02-01"),
        ],
        "corrections": [
            (correction_id, RECEIVED_AT, operation, *line)
            for correction_id, (operation, line) in enumerate(changes)
        ],
    }, [(JAN, 2, 0, 20.0, 0.0, -20.0), (MAR, 0, 1, 0.0, 3.0, 3.0)]


@example
def feed_delivery_profile():
    event_times = [
        None,
        "2025-01-01 00:01",
        "2024-12-31 23:00",
        "2024-12-31 22:59",
        "2024-12-31 00:00",
    ]
    feed = to_feed_rows(
        make_line(time=time)
        for time in [*event_times, "2024-12-02 00:00", "2024-12-01 23:59"]
    )
    return {"feed": feed + feed[:1]}, [(date(2025, 1, 1), 8, 7, 1, 1, 1, 2, 1, 1, 31)]


@example
def feed_drift_report():
    history = [
        make_line(code=code, quantity=units, country=None)
        for code, units in zip("AAB", (1, 2, 3))
    ]
    history += [make_line(code=None, quantity=4, price=math.nan, country=None)]
    sunday_lines = [
        make_line(code="A", quantity=4, customer=None),
        make_line(code="a", quantity=9, customer=math.inf),
    ]
    feed = to_feed_rows(sunday_lines, received=parse_timestamp("2025-01-05 23:59")) * 2
    week_start = date(2024, 12, 30)
    return {"lines": history, "feed": feed}, [
        (week_start, "stockcode", 2, 0.25, 0.0, 0.5, 0.5),
        (week_start, "description", 2, 0.0, 0.0, 0.0, 0.0),
        (week_start, "quantity", 2, 0.0, 0.0, 0.5, 0.75),
        (week_start, "unitprice", 2, 0.25, 0.0, 0.0, 0.0),
        (week_start, "customerid", 2, 0.0, 1.0, None, None),
        (week_start, "country", 2, 1.0, 0.0, None, None),
    ]


@example
def invoice_totals():
    lines = [make_line("1", "A", quantity=2, time=jan(2), price=1.5, customer=5.0)] * 2
    lines += [
        make_line("1", None, quantity=-1, price=2.0, customer=3.0),
        make_line("1", "B", quantity=None, customer=5.0),
    ]
    lines += [make_line(" 1", quantity=None, time=None), make_line(None)]
    return {"lines": lines}, [
        ("1", 3, jan(1), 4, 2, 3, 4.0, True),
        (" 1", 1, None, 1, 1, 0, 0.0, False),
    ]


@example
def monthly_kpi_trend():
    sales = [("2023-11-30", 10, 1), ("2023-12-01", 10, 1), ("2023-12-31", 5, 2)]
    sales += [("2024-02-29", 4, 1), ("2024-11-01", 30, 1)]
    lines = [
        make_line(time, time=time, price=float(price), customer=float(customer_id))
        for time, price, customer_id in sales
    ]
    return {"lines": lines}, [
        (date(2023, 11, 1), 10.0, 1, 1, 10.0, None, None, 10.0),
        (date(2023, 12, 1), 15.0, 2, 2, 7.5, 0.5, None, 25.0),
        (JAN, 0.0, 0, 0, None, -1.0, None, 0.0),
        (FEB, 4.0, 1, 1, 4.0, None, None, 4.0),
        (MAR, 0.0, 0, 0, None, -1.0, None, 4.0),
        *(
            (date(2024, month, 1), 0.0, 0, 0, None, None, None, 4.0)
            for month in range(4, 11)
        ),
        (date(2024, 11, 1), 30.0, 1, 1, 30.0, None, 2.0, 34.0),
    ]


@example
def kpi_cube():
    lines = [
        make_line("1", price=2.0),
        make_line("1", time=None, price=3.0, country=None),
    ]
    lines += [make_line("2", time="2024-02-01", price=5.0, customer=2.0)]
    return {"lines": lines}, [
        ("country_month", "UK", JAN, 2.0, 1, 1, 2.0),
        ("country_month", "UK", FEB, 5.0, 1, 1, 5.0),
        ("country_month", None, None, 3.0, 1, 1, 3.0),
        ("country", "UK", None, 7.0, 2, 2, 3.5),
        ("country", None, None, 3.0, 1, 1, 3.0),
        ("month", None, JAN, 2.0, 1, 1, 2.0),
        ("month", None, FEB, 5.0, 1, 1, 5.0),
        ("month", None, None, 3.0, 1, 1, 3.0),
        ("total", None, None, 10.0, 2, 2, 5.0),
    ]


@example
def rolling_30_day_kpis():
    later_lines = [
        make_line("2", time=jan(30), price=10.0, customer=2.0),
        make_line("3", time=jan(31), price=100.0, customer=2.0),
    ]
    return {"lines": [make_line("1"), *later_lines, make_line("4", time=None)]}, [
        (JAN, 1.0, 1.0, 1, 1),
        *((jan(day).date(), 0.0, 1.0, 1, 1) for day in range(2, 30)),
        (jan(30).date(), 10.0, 11.0, 2, 2),
        (jan(31).date(), 100.0, 110.0, 2, 1),
    ]


@example
def top_products_by_country_month():
    tied_lines = [make_line(code=code, name=code) for code in "KJIHGFEDCBA"] + [
        make_line(code="nameless", name=None)
    ]
    overrides = {"time": "2024-02-01", "country": None}
    february_lines = [
        make_line(code="A", name="zzz", quantity=-2, **overrides),
        make_line(code="nameless", name=None, **overrides),
    ]
    return {"lines": tied_lines + february_lines}, [
        *(("UK", JAN, rank, name, 1, 1.0) for rank, name in enumerate("ABCDEFGHIJ", 1)),
        (None, FEB, 1, None, 1, 1.0),
        (None, FEB, 2, "A", -2, -2.0),
    ]


@example
def top_products_by_segment():
    customer_1_lines = [make_line(code="A", price=5.0), make_line(code="B", price=2.0)]
    customer_2_lines = [
        make_line(customer=2.0),
        make_line(quantity=-1, customer=2.0),
        make_line(code="C", name=None, price=7.0, customer=2.0),
    ]
    unscored_lines = [make_line("C9", price=50.0, customer=3.0)]
    return {"lines": customer_1_lines + customer_2_lines + unscored_lines}, [
        (LOST, 1, "MUG", 2, 7.0, 2),
        (LOST, 2, None, 1, 7.0, 1),
    ]


@example
def product_abc_classes():
    lines = [
        make_line(code=code, price=price)
        for code, price in zip("ABCEDZ", (50.0, 30.0, 15.0, 2.5, 2.5, 9.0))
    ]
    return {"lines": [*lines, make_line(code="Z", quantity=-1, price=9.0)]}, [
        ("A", 50.0, 1, 0.5, "A"),
        ("B", 30.0, 2, 0.8, "A"),
        ("C", 15.0, 3, 0.95, "B"),
        ("D", 2.5, 4, 0.975, "C"),
        ("E", 2.5, 5, 1.0, "C"),
    ]


@example
def product_price_history():
    prices = [(1, 2.0), (1, 2.0), (1, 1.0), (5, 2.0), (6, 3.0), (6, 1.0), (8, 2.0)]
    lines = [make_line(time=jan(day), price=price) for day, price in prices] + [
        make_line("C1", time=jan(7), price=9.0)
    ]
    return {"lines": lines}, [
        ("A", JAN, jan(6).date(), 2.0, None, 2),
        ("A", jan(6).date(), jan(8).date(), 1.0, 2.0, 1),
        ("A", jan(8).date(), None, 2.0, 1.0, 1),
    ]


@example
def product_return_rates():
    lines = [
        make_line(quantity=4, price=2.0),
        make_line("C1", price=2.0),
        make_line(quantity=-5, price=2.0, customer=2.0),
    ]
    return {"lines": [*lines, make_line(code="B", quantity=-1)]}, [
        ("A", "MUG", 4, 6, 8.0, 12.0, 2, 1.5),
        ("B", "MUG", 0, 1, 0.0, 1.0, 1, None),
    ]


@example
def excess_returns():
    excess_return_lines = [
        make_line(quantity=units, time=jan(day))
        for day, units in [(1, 2), (2, -3), (3, 5)]
    ]
    same_day_lines = [
        make_line(quantity=-1, time="2024-01-01 09:00", customer=2.0),
        make_line(time="2024-01-01 17:00", customer=2.0),
    ]
    return {"lines": excess_return_lines + same_day_lines}, [
        (1, "A", 7, 3, 1, jan(2).date())
    ]


@example
def product_price_elasticity():
    sales = [
        ("A", 1.0, 16, 10),
        ("A", 2.0, 4, 10),
        ("few", 1.0, 9, 10),
        ("few", 2.0, 1, 9),
    ]
    sales += [
        ("flat", 1.0, 3, 19),
        ("flat", 7.0, 3, 1),
        ("one price", 2.0, 1, 10),
        ("one price", 2.0, 5, 10),
    ]
    lines = [
        make_line(code=code, price=price, quantity=units)
        for code, price, units, count in sales
        for _ in range(count)
    ]
    return {"lines": lines}, [
        ("A", 20, -2.0, math.log(16), 1.0),
        ("flat", 20, 0.0, math.log(3), None),
    ]


@example
def rfm_segments_by_country():
    uk_lines = [
        make_line(time=jan(i), price=4.0 - i, customer=float(i)) for i in (1, 2, 3)
    ]
    return {
        "lines": [
            *uk_lines,
            make_line(time=jan(10), price=9.0, customer=4.0, country=None),
        ]
    }, [
        (1, "UK", 10, 1, 3.0, 1, 1, 3, LOST),
        (2, "UK", 9, 1, 2.0, 2, 2, 2, LOST),
        (3, "UK", 8, 1, 1.0, 3, 3, 1, LOYAL),
        (4, None, 1, 1, 9.0, 1, 1, 1, LOST),
    ]


@example
def rfm_segment_migration():
    return {
        "lines": make_orders(
            (1, jan(1)), (2, jan(2)), (3, jan(3)), (1, "2024-03-31 23:59")
        )
    }, [
        (JAN, None, LOST, 2),
        (JAN, None, LOYAL, 1),
        (FEB, LOST, LOST, 2),
        (FEB, LOYAL, LOYAL, 1),
        (MAR, LOST, LOYAL, 1),
        (MAR, LOST, LOST, 1),
        (MAR, LOYAL, LOST, 1),
    ]


@example
def segment_mix_projection():
    # The new customer moves one of two lost customers to "At Risk", so the lost segment halves every month.
    def get_segment_sizes(lost_size: float) -> dict:
        return {
            LOST: lost_size,
            "At Risk": 2 - lost_size,
            LOYAL: 1.0,
            "Standard Buyers": 1.0,
            "Champions": 0.0,
        }

    lines = make_orders((1, jan(1)), (2, jan(2)), (3, jan(3)), (0, "2024-02-01"))
    return {"lines": lines}, [
        (months_ahead, *segment_size)
        for months_ahead in range(13)
        for segment_size in get_segment_sizes(0.5**months_ahead).items()
    ]


@example
def customer_country_history():
    observations = [
        (1, "UK"),
        (2, " UK "),
        (3, "UK"),
        (3, "Spain"),
        (4, None),
        (5, "UK"),
    ]
    lines = [
        make_line(time=jan(day), country=country) for day, country in observations
    ] + [make_line(time=None, country="France")]
    return {"lines": lines}, [
        (1, 1, "UK", jan(1), jan(3), False),
        (1, 2, "Spain", jan(3), jan(5), False),
        (1, 3, "UK", jan(5), None, True),
    ]


@example
def customer_spend_concentration():
    lines = [make_line(customer=float(customer_id)) for customer_id in range(100)]
    lines += [make_line(customer=500.0, price=100.0), make_line("C1", customer=600.0)]
    remaining_rows = [
        (percentile, 1, 1.0, 1.0, 1.0, (100 + percentile) / 200)
        for percentile in range(2, 101)
    ]
    return {"lines": lines}, [(1, 2, 1.0, 100.0, 101.0, 0.505), *remaining_rows]


@example
def customer_net_spend():
    lines = [
        make_line(price=100.0),
        make_line("C1", price=100.0),
        make_line(price=10.0, customer=2.0),
        make_line("C2", customer=3.0),
    ]
    return {"lines": lines}, [(1, 100.0, 100.0, 0.0, 2, 1), (2, 10.0, 0.0, 10.0, 1, 2)]


@example
def customer_repurchase_gaps():
    lines = [make_line(time=jan(day)) for day in (1, 1, 2, 4, 9, 21)] + [
        make_line("C1", time=jan(28))
    ]
    return {"lines": lines + make_orders((2, jan(1)), (2, "2024-01-01 23:59"))}, [
        (1, 5, 5.0, 3.5, 12, 7, 2.0)
    ]


@example
def second_purchase_survival():
    purchase_days = [(1, 1), (1, 3), (2, 9), (3, 1), (3, 1), (3, 11), (4, 11), (5, 1)]
    lines = make_orders(
        *((customer_id, jan(day)) for customer_id, day in purchase_days)
    )
    return {"lines": lines}, [
        (0, 5, 0, 1, 0.0),
        (2, 4, 1, 1, 0.25),
        (10, 2, 1, 1, 0.625),
    ]


@example
def cohort_retention_by_country():
    lines = make_orders(
        (1, "2023-01-31"), (2, "2023-01-01"), (3, "2023-01-15"), (1, "2024-01-01")
    )
    lines += [
        make_line(time="2023-12-31", country="Spain"),
        make_line(time="2023-01-01", customer=4.0, country=None),
    ]
    return {"lines": lines}, [
        ("UK", "2023-01", 0, 3, 100.0),
        ("UK", "2023-01", 11, 1, 33.3),
        (None, "2023-01", 0, 1, 100.0),
    ]


@example
def cohort_revenue_curve():
    march_lines = [
        make_line(quantity=-3, time="2024-03-01"),
        make_line(time="2024-03-31", price=7.0, customer=3.0),
    ]
    return {
        "lines": [
            make_line(price=10.0),
            make_line(price=5.0, customer=2.0),
            *march_lines,
        ]
    }, [
        ("2024-01", 0, 2, 15.0, 15.0, 7.5),
        ("2024-01", 1, 2, 0.0, 15.0, 7.5),
        ("2024-01", 2, 2, -3.0, 12.0, 6.0),
        ("2024-03", 0, 1, 7.0, 7.0, 7.0),
    ]


@example
def customer_growth_accounting():
    lines = make_orders(
        (1, jan(31)), (2, jan(1)), (1, "2024-02-01"), (3, "2024-04-01")
    ) + [make_line("C1", time="2024-04-30")]
    return {"lines": lines}, [
        (JAN, 2, 2, 0, 0, 0),
        (FEB, 1, 0, 1, 0, 1),
        (MAR, 0, 0, 0, 0, 1),
        (APR, 2, 1, 0, 1, 0),
    ]


@example
def dimensions_after_corrections():
    lines = [
        make_line("1", "A"),
        make_line("2", "A", time=jan(5), price=3.0),
        make_line("3", "B", customer=2.0),
    ]
    lines += [make_line("4", None, customer=4.0)]
    changes = [("delete", make_line("1", "A")), ("delete", make_line("3", "B"))]
    changes += [
        ("upsert", make_line("5", "N", " new ", customer=3.0, country=" Spain"))
    ]
    corrections = [
        (correction_id, RECEIVED_AT, operation, *line)
        for correction_id, (operation, line) in enumerate(changes)
    ]
    null_customer_fields = (None,) * 5
    return {"lines": lines, "corrections": corrections}, [
        ("customer", 1, None, "UK", jan(5), jan(5), 1, 3.0, None, None, "changed"),
        ("customer", 2, None, *null_customer_fields, None, None, "deleted"),
        ("customer", 3, None, "Spain", jan(1), jan(1), 1, 1.0, None, None, "inserted"),
        ("customer", 4, None, "UK", jan(1), jan(1), 1, 1.0, None, None, "unchanged"),
        ("product", None, "A", *null_customer_fields, "MUG", 3.0, "changed"),
        ("product", None, "B", *null_customer_fields, None, None, "deleted"),
        ("product", None, "N", *null_customer_fields, "NEW", 1.0, "inserted"),
        ("product", None, None, *null_customer_fields, "MUG", 1.0, "unchanged"),
    ]


@example
def inactive_customer_erasure():
    # The cutoff is 2023-01-01. A zero-price line keeps its customer active, but does not move the cutoff.
    retained_lines = make_orders(
        (1, jan(1)), (2, "2023-01-01"), (3, None), (4, "2022-01-01")
    )
    retained_lines += [make_line(time="2024-06-01", price=0.0, customer=4.0)]
    inactive_lines = [
        make_line(code="B", time="2022-12-31 23:59", customer=5.0),
        make_line(time=None, customer=5.4),
    ]
    inactive_lines += [make_line(time="2022-01-01", price=None, customer=6.0)]
    return {"lines": retained_lines + inactive_lines}, [
        ("bronze", 8, 8, 2, None),
        ("silver_clean", 6, 4, 1, 4.0),
        ("fact_sales", 6, 4, 1, 4.0),
        ("dim_customers", 5, 4, 1, 4.0),
        ("dim_products", 2, 1, None, 1.0),
    ]


@example
def stream_segment_revenue():
    shared_invoice_lines = [
        make_line("7", price=2.0),
        make_line("7", price=3.0, customer=2.0),
    ]
    incomplete_lines = [
        make_line(time=None),
        make_line(None, quantity=None, time=jan(2)),
    ]
    feed = to_feed_rows(
        [
            *shared_invoice_lines,
            *incomplete_lines,
            make_line("8", price=4.0, customer=9.0),
        ]
    )
    return {"lines": make_orders((1, jan(1)), (2, jan(1))), "feed": feed + feed[-1:]}, [
        (JAN, LOST, 5.0, 1, 2),
        (JAN, "Unscored", 4.0, 1, 1),
        (jan(2).date(), LOST, 0.0, 0, 1),
    ]


@example
def stream_customer_profiles():
    purchases = [
        make_line("1", time=jan(2), price=2.0),
        make_line("1", price=3.0, country="Spain"),
    ]
    incomplete_line = make_line(
        None, quantity=None, time=None, customer=2.0, country=None
    )
    feed = to_feed_rows(
        [
            *purchases,
            make_line("C2", time=jan(3), price=9.0, country=None),
            incomplete_line,
        ]
    )
    return {"feed": feed + feed[:1]}, [
        (1, "Spain", jan(1), jan(3), 2, 5.0),
        (2, None, None, None, 0, None),
    ]


@example
def stream_quick_cancellations():
    purchase_time = parse_timestamp("2024-01-01 10:00")
    window_end = parse_timestamp("2024-01-01 11:00")
    cancellation_times = (
        purchase_time,
        window_end,
        "2024-01-01 11:00:01",
        "2024-01-01 09:59",
    )
    cancellations = [
        make_line("C1", quantity=-1, time=time) for time in cancellation_times
    ]
    unmatched_lines = [
        make_line(code=None, time=purchase_time),
        make_line("C2", None, time=purchase_time),
        make_line("C3", time=purchase_time, customer=2.0),
    ]
    return {
        "feed": to_feed_rows(
            [make_line(time=purchase_time), *cancellations, *unmatched_lines]
        )
        * 2
    }, [
        (1, 2, 1, "A", purchase_time, purchase_time, 1.0, -1.0),
        (1, 3, 1, "A", purchase_time, window_end, 1.0, -1.0),
    ]


def make_barcode_price_lines() -> list[tuple]:
    """Create lines with two barcodes entered as prices (only one cancelled) and an out-of-range customer ID."""
    mispriced_lines = [
        make_line("1", quantity=20_000, price=5e12),
        make_line("2", quantity=30_000, price=5e12),
    ]
    return [
        *mispriced_lines,
        make_line("C2", quantity=-30_000, price=5e12),
        make_line("3", price=64.0),
        make_line("4", customer=1e19),
    ]


@example
def sales_kpis():
    return {"lines": make_barcode_price_lines()[1:]}, [(64.0, 3, 1, 21.33)]


@example
def stream_live_kpis():
    return {
        "lines": make_barcode_price_lines()[:2],
        "feed": to_feed_rows(make_barcode_price_lines()[2:]),
    }, [(1e17 + 64, 4, 1, 2.5e16 + 16)]


@example
def silver_quarantine():
    return {"lines": make_barcode_price_lines()}, [
        (*make_line("4", customer=1e19), "impossible_customer")
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    queries = all_queries()

    def check_example(name: str) -> None:
        tables, expected = EXAMPLES[name]()
        assert_same_rows(
            queries[name](spark, write_tables(base_dir / name, **tables)), expected
        )

    return run_in_parallel(check_example, get_selected_params(request, "name"))


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    outcomes[name].result()
