"""Test that approximate reports and samples match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from tests.compare import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_reference_sql,
)
from tillhouse.analytics import rfm, sketches
from tillhouse.queries import customers, products, sales
from tillhouse.queries.inputs import facts


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_dated_lines(data_dir: str, condition: str = "true") -> list[dict]:
    return collect_records(
        run_reference_sql(
            data_dir,
            "fact_sales",
            f"FROM result WHERE invoice_timestamp IS NOT NULL AND {condition}",
        )
    )


def get_period_start(timestamp: datetime, period_months: int) -> date:
    return date(
        timestamp.year, (timestamp.month - 1) // period_months * period_months + 1, 1
    )


def sum_revenue(lines: list[dict]) -> float:
    return sum(round((line["total_amount"] or 0) * 100) for line in lines) / 100


def assert_kpis_are_close(kpis: list, lines: list[dict]) -> None:
    exact_counts = [
        len({line[column] for line in lines} - {None})
        for column in ("invoice_no", "customer_id")
    ]
    assert kpis[0] == sum_revenue(lines)
    assert kpis[1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_rollup_has_exact_revenue_and_approximate_distinct_counts(spark, folder):
    lines_by_period = defaultdict(list)
    for line in load_dated_lines(folder):
        lines_by_period["total", None].append(line)
        for grain, period_months in {"month": 1, "quarter": 3, "year": 12}.items():
            lines_by_period[
                grain, get_period_start(line["invoice_timestamp"], period_months)
            ].append(line)
    result = collect_rows(sales.approx_kpi_rollup(spark, folder))
    assert Counter(row[:2] for row in result) == Counter(list(lines_by_period))
    for grain, period_start, *kpis in result:
        assert_kpis_are_close(kpis, lines_by_period[grain, period_start])


def test_date_range_kpis_are_estimated_from_daily_summaries(spark, medium_dir):
    kpis_df = sketches.estimate_kpis_between(
        sketches.build_daily_summaries(facts(spark, medium_dir)),
        "2023-02-14",
        "2023-06-09",
    )
    lines = load_dated_lines(
        medium_dir, "invoice_timestamp::DATE BETWEEN '2023-02-14' AND '2023-06-09'"
    )
    assert_kpis_are_close(list(collect_rows(kpis_df)[0]), lines)


def test_quantiles_are_actual_order_values_within_rank_error(spark, folder):
    lines_by_order = defaultdict(list)
    values_by_month = defaultdict(list)
    for line in load_dated_lines(
        folder, "invoice_no IS NOT NULL AND NOT is_cancellation"
    ):
        lines_by_order[line["invoice_no"]].append(line)
    for lines in lines_by_order.values():
        values_by_month[
            get_period_start(min(line["invoice_timestamp"] for line in lines), 1)
        ].append(sum_revenue(lines))

    result = collect_rows(sales.approx_order_value_quantiles(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(
        (month, len(values)) for month, values in values_by_month.items()
    )
    for month, count, *quantiles in result:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted(values_by_month[month]), 1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def assert_heavy_hitters_match(result: list[tuple], exact_counts: Counter) -> None:
    quarter_totals = Counter()
    for (quarter, _), count in exact_counts.items():
        quarter_totals[quarter] += count
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * quarter_totals[key[0]]
    } <= {row[:2] for row in result}
    for quarter, stock_code, estimate, total_lines in result:
        assert total_lines == quarter_totals[quarter]
        assert exact_counts[quarter, stock_code] >= 0.004 * total_lines
        assert abs(estimate - exact_counts[quarter, stock_code]) <= 0.001 * total_lines


def test_frequent_products_includes_all_heavy_hitters(spark, folder):
    lines = load_dated_lines(folder, "stock_code IS NOT NULL AND NOT is_cancellation")
    exact_counts = Counter(
        (get_period_start(line["invoice_timestamp"], 3), line["stock_code"])
        for line in lines
    )
    assert_heavy_hitters_match(
        collect_rows(products.approx_frequent_products(spark, folder)), exact_counts
    )


def test_frequent_products_when_cardinality_far_exceeds_sketch_size(spark):
    # A third of the lines use 80 stock codes with frequencies from 0 to 0.8%; the rest each have a unique code.
    stock_code = when(col("id") % 3 == 0, -floor(sqrt(col("id") % 6400))).otherwise(
        col("id")
    )
    fact_df = spark.range(0, 300_000, 1, 5).select(
        stock_code.cast("string").alias("stock_code"),
        lit("2024-02-01").cast("timestamp_ntz").alias("invoice_timestamp"),
        lit(False).alias("is_cancellation"),
    )
    exact_counts = Counter(
        (date(2024, 1, 1), row[0]) for row in collect_rows(fact_df.select("stock_code"))
    )
    assert_heavy_hitters_match(
        collect_rows(sketches.frequent_products(fact_df)), exact_counts
    )


def test_approx_rfm_scores_are_within_tolerance_and_equal_for_ties(spark, folder):
    result = customers.approx_rfm_scores(spark, folder).toArrow()
    assert_same_rows(
        result.select(range(5)),
        run_reference_sql(folder, "rfm_metrics", "FROM result WHERE recency_days > 0"),
    )
    scored_rows = collect_records(result)
    count = result.num_rows
    for score_column, metric, sign in zip(
        rfm.SCORE_COLUMNS, ("recency_days", "frequency", "monetary"), (-1, 1, 1)
    ):
        values, scores = zip(
            *sorted((sign * row[metric], row[score_column]) for row in scored_rows)
        )
        assert list(scores) == sorted(scores)
        for value, score in zip(values, scores):
            percentile_rank = bisect_left(values, value) / count
            tolerance = 0.01 + 1 / count
            assert score == scores[bisect_right(values, value) - 1]
            assert (
                1 + int(5 * (percentile_rank - tolerance))
                <= score
                <= min(5, 1 + int(5 * (percentile_rank + tolerance)))
            )


def test_scatter_sample_is_uniform_per_segment_weighted_and_deterministic(
    spark, medium_dir
):
    population = run_reference_sql(medium_dir, "rfm_segments")
    sample = customers.rfm_scatter_sample(spark, medium_dir).toArrow()
    assert_same_rows(
        rfm.sample_by_segment(spark.createDataFrame(population).repartition(7)), sample
    )
    for segment in rfm.SEGMENTS:
        segment_rows = [
            row
            for row in collect_records(population)
            if row["customer_segment"] == segment
        ]
        weights = {
            row[0]: row[-1] for row in collect_rows(sample) if row[-2] == segment
        }
        assert len(weights) == min(100, len(segment_rows))
        assert sum(weights.values()) == pytest.approx(len(segment_rows))
        for column in ("customer_id", "monetary"):
            segment_rows.sort(key=lambda row: row[column])
            ranks = [
                rank
                for rank, row in enumerate(segment_rows)
                if row["customer_id"] in weights
            ]
            assert abs(mean(ranks) - (len(segment_rows) - 1) / 2) <= 0.15 * len(
                segment_rows
            )
