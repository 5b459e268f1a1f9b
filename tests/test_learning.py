"""Model tests covering holdout accuracy, data leakage, row order independence and synthetic pattern detection."""

from __future__ import annotations

import random
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_reference_sql,
)
from tests.metrics import recorded_stages
from tests.parallel import run_in_parallel
from tests.samples import create_arrow_table, make_line, create_silver_df
from tillhouse.learning import (
    anomalies,
    categories,
    customer_outlook,
    demand,
    recommendations,
)
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.queries import models
from tillhouse.queries.inputs import clean_lines
from tillhouse.sources import schemas

# Query name -> (stored model name, holdout days, ground truth columns).
PREDICTIVE_QUERIES = {
    "customer_churn_prediction": ("churn", 90, ["churned"]),
    "customer_spend_forecast": ("spend", 90, ["actual_spend"]),
    "product_recommendations": ("recommendations", 90, []),
    "product_demand_forecast": ("demand", 28, ["actual_units"]),
}


def load_lines_with_days_to_end(data_dir: str) -> pd.DataFrame:
    lines = run_reference_sql(
        data_dir, "fact_sales", "FROM result WHERE invoice_timestamp IS NOT NULL"
    ).to_pandas()
    invoice_dates = lines.invoice_timestamp.dt.normalize()
    return lines.assign(days_to_end=(invoice_dates.max() - invoice_dates).dt.days)


def split_purchases(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    purchases = load_lines_with_days_to_end(data_dir).query("not is_cancellation")
    return purchases.query("days_to_end >= 90"), purchases.query("days_to_end < 90")


@pytest.fixture(scope="module")
def fitted(spark, strained, medium_dir, tmp_path_factory):
    """Return a lookup of predictions and stored metrics for the original data or a reordered copy with an altered holdout."""
    base_dir = tmp_path_factory.mktemp("models")
    bronze_rows = collect_rows(pq.read_table(f"{medium_dir}/invoice_lines.parquet"))
    latest_date = load_lines_with_days_to_end(medium_dir).invoice_timestamp.max().date()
    for holdout_days in (28, 90):
        filtered_rows = [
            row
            for row in reversed(bronze_rows)
            if not (row[4] and 0 < (latest_date - row[4].date()).days < holdout_days)
        ]
        table_dir = base_dir / str(holdout_days) / "invoice_lines.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                create_arrow_table(filtered_rows[part::3], schemas.BRONZE),
                table_dir / f"{part}.parquet",
            )

    def fit_model(case: tuple[str, str]):
        (name, variant), root = case, str(base_dir.joinpath(*case))
        model_name, holdout_days, _ = PREDICTIVE_QUERIES[name]
        session, data_dir = (
            (spark, medium_dir)
            if variant == "given"
            else (strained, str(base_dir / str(holdout_days)))
        )
        predictions = getattr(models, name)(session, data_dir, root).toArrow()
        return (
            predictions,
            collect_records(
                Lakehouse(session, root).layer("models").read(f"{model_name}_quality")
            )[0],
        )

    futures = run_in_parallel(
        fit_model,
        [
            (name, variant)
            for name in PREDICTIVE_QUERIES
            for variant in ("given", "changed")
        ],
    )
    return lambda name, variant="given": futures[name, variant].result()


@pytest.mark.parametrize("name", PREDICTIVE_QUERIES)
def test_predictions_are_independent_of_holdout_data_and_row_order(fitted, name):
    original, changed = (
        fitted(name, variant)[0].drop_columns(PREDICTIVE_QUERIES[name][2])
        for variant in ("given", "changed")
    )
    assert_same_rows(changed, original)


def test_churn_predictions_meet_auc_and_calibration_thresholds(fitted, medium_dir):
    predictions, metrics = fitted("customer_churn_prediction")
    train_customers, holdout_customers = (
        set(lines.customer_id) for lines in split_purchases(medium_dir)
    )
    assert_same_rows(
        predictions.drop_columns("churn_probability"),
        [
            (customer_id, customer_id not in holdout_customers)
            for customer_id in train_customers
        ],
    )

    probabilities = predictions["churn_probability"].to_numpy()
    churned = predictions["churned"].to_numpy()
    auc = (
        np.sign(probabilities[churned, None] - probabilities[~churned]).mean() + 1
    ) / 2
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert auc >= 0.75
    assert abs(probabilities.mean() - churned.mean()) <= 0.15
    assert metrics["area_under_roc"] == pytest.approx(auc)


def test_spend_forecast_meets_rank_correlation_and_bias_thresholds(fitted, medium_dir):
    predictions, metrics = fitted("customer_spend_forecast")
    train_df, holdout_df = split_purchases(medium_dir)
    actual_spend = (
        holdout_df.groupby("customer_id").total_amount.sum().round(2).to_dict()
    )
    expected = [
        (customer_id, actual_spend.get(customer_id, 0.0))
        for customer_id in set(train_df.customer_id)
    ]
    assert_same_rows(predictions.drop_columns("predicted_spend"), expected)

    forecast = predictions.to_pandas()
    correlation = forecast.predicted_spend.rank().corr(forecast.actual_spend.rank())
    assert forecast.predicted_spend.between(0, 1e12).all()
    assert correlation >= 0.35
    assert 1 / 3 <= forecast.predicted_spend.sum() / forecast.actual_spend.sum() <= 3
    assert metrics["rank_correlation"] == pytest.approx(correlation)


def test_demand_forecast_beats_naive_last_week_baseline(fitted, medium_dir):
    predictions, metrics = fitted("product_demand_forecast")
    lines = load_lines_with_days_to_end(medium_dir).dropna(subset="stock_code")
    weekly_units = (
        lines.groupby(["stock_code", 4 - lines.days_to_end // 7])
        .quantity.sum()
        .astype(int)
        .to_dict()
    )
    train_codes = set(lines.query("days_to_end >= 28").stock_code)
    expected = [
        (code, week, weekly_units.get((code, week), 0))
        for code in train_codes
        for week in (1, 2, 3, 4)
    ]
    assert_same_rows(predictions.drop_columns("forecast_units"), expected)

    forecast = predictions.to_pandas()
    absolute_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert forecast.forecast_units.between(0, 1e12).all()
    assert absolute_error <= 0.95 * sum(
        abs(actual - weekly_units.get((code, 0), 0)) for code, _, actual in expected
    )
    assert 1 / 2 <= forecast.forecast_units.sum() / forecast.actual_units.sum() <= 2
    assert metrics["absolute_error"] == pytest.approx(absolute_error)


def get_purchased_pairs(data_dir: str) -> list[set[tuple]]:
    splits = (lines.dropna(subset="stock_code") for lines in split_purchases(data_dir))
    return [set(zip(lines.customer_id, lines.stock_code)) for lines in splits]


def assert_offers_are_new_and_complete(
    recommendation_rows: list[tuple], purchased_pairs: set[tuple]
) -> None:
    codes = {code for _, code in purchased_pairs}
    purchase_counts = Counter(customer_id for customer_id, _ in purchased_pairs)
    expected_ranks = [
        (customer_id, rank + 1)
        for customer_id, count in purchase_counts.items()
        for rank in range(min(10, len(codes) - count))
    ]
    recommended_pairs = {
        (customer_id, code)
        for customer_id, _, code in recommendation_rows
        if code in codes
    }
    assert sorted(row[:2] for row in recommendation_rows) == sorted(expected_ranks)
    assert len(recommended_pairs - purchased_pairs) == len(recommendation_rows)


def test_recommendations_beat_popularity_baseline(fitted, medium_dir):
    predictions, metrics = fitted("product_recommendations")
    train_pairs, holdout_pairs = get_purchased_pairs(medium_dir)
    assert_offers_are_new_and_complete(collect_rows(predictions), train_pairs)

    buyer_counts = Counter(code for _, code in train_pairs)
    codes_by_popularity = sorted(
        buyer_counts, key=lambda code: (-buyer_counts[code], code)
    )
    popular_hits = sum(
        len(
            holdout_pairs.intersection(
                islice(
                    (
                        (customer_id, code)
                        for code in codes_by_popularity
                        if (customer_id, code) not in train_pairs
                    ),
                    10,
                )
            )
        )
        for customer_id in {customer_id for customer_id, _ in train_pairs}
    )
    hits = sum(
        (customer_id, code) in holdout_pairs
        for customer_id, _, code in collect_rows(predictions)
    )
    assert hits >= 1.1 * popular_hits
    assert metrics == {"hits": hits, "popular_hits": popular_hits}


def test_recommendations_match_brute_force_top_ten(spark, small_dir):
    recommender = recommendations.Recommender(
        recommendations.split_purchases(clean_lines(spark, small_dir))[0]
    )
    category_by_code = dict(
        collect_rows(recommender.products.select("stock_code", "category"))
    )
    train_pairs, _ = get_purchased_pairs(small_dir)
    buyer_counts = Counter(code for _, code in train_pairs)
    category_counts = Counter(category_by_code[code] for _, code in train_pairs)
    customer_category_counts = Counter(
        (customer_id, category_by_code[code]) for customer_id, code in train_pairs
    )

    def get_sort_key(customer_id: int, code: str) -> tuple:
        affinity = customer_category_counts[
            customer_id, category_by_code[code]
        ] / category_counts[
            category_by_code[code]
        ] + recommendations.PRIOR_PRODUCTS / len(
            train_pairs
        )
        return -buyer_counts[code] * affinity, -buyer_counts[code], code

    expected = [
        (customer_id, rank, code)
        for customer_id in {int(customer_id) for customer_id, _ in train_pairs}
        for rank, (*_, code) in enumerate(
            sorted(
                get_sort_key(customer_id, c)
                for c in buyer_counts
                if (customer_id, c) not in train_pairs
            )[:10],
            1,
        )
    ]
    assert_same_rows(recommender.recommend(), expected)


def test_small_catalogue_returns_fewer_recommendations(spark, odd_dir):
    train_pairs, _ = get_purchased_pairs(odd_dir)
    assert_offers_are_new_and_complete(
        collect_rows(models.product_recommendations(spark, odd_dir)), train_pairs
    )


def test_clusters_are_deterministic_and_have_lower_inertia_than_segments(
    spark, strained, medium_dir
):
    clusters = models.customer_rfm_clusters(spark, medium_dir).toArrow()
    assert_same_rows(models.customer_rfm_clusters(strained, medium_dir), clusters)
    segments = run_reference_sql(
        medium_dir, "rfm_segments", "FROM result WHERE recency_days IS NOT NULL"
    ).to_pandas()
    customers = clusters.to_pandas().merge(segments)
    assert len(customers) == len(segments) == clusters.num_rows

    log_features = np.log1p(customers[["recency_days", "frequency", "monetary"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.cluster_id).mean()
    nearest_cluster_ids = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2).argmin(axis=1) + 1

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (nearest_cluster_ids == customers.cluster_id).mean() >= 0.95
    assert compute_inertia(customers.cluster_id) <= compute_inertia(
        customers.customer_segment
    )


def test_forecasts_without_holdout_extrapolate_constant_sales(spark):
    weeks = pd.date_range("2023-01-02", periods=80, freq="7D").to_pydatetime()
    fact_df = create_silver_df(
        spark, [make_line(quantity=6, price=2.0, time=week) for week in weeks]
    )
    assert_same_rows(
        demand.forecast_demand(fact_df, weeks=2, holdout=False),
        [("A", 1, 6.0), ("A", 2, 6.0)],
    )
    assert collect_rows(customer_outlook.predict_churn(fact_df, holdout=False)) == [
        (1, 0.0)
    ]
    assert collect_rows(
        customer_outlook.forecast_spend(fact_df, horizon=70, holdout=False)
    ) == [(1, 120.0)]


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    rng = random.Random(0)
    normal_lines = [
        make_line(
            str(invoice_no),
            code,
            quantity=rng.randint(1, 12),
            price=rng.choice([2.0, 2.1]),
            customer=invoice_no % 9 + 0.0,
        )
        for invoice_no in range(200)
        for code in rng.sample("ABCDEFGH", 3)
    ]
    incomplete_lines = [
        make_line("blank", None, quantity=None, time=None, customer=99.0),
        make_line(None),
    ]
    # Synthetic data entry errors: a misplaced decimal point, and a stock code entered as the quantity.
    anomalous_lines = [
        make_line("price", "A", price=200.0),
        make_line("quantity", "B", quantity=85_123, price=2.0, customer=50.0),
    ]
    scores_df = anomalies.invoice_anomaly_scores(
        create_silver_df(spark, normal_lines + incomplete_lines + anomalous_lines)
    )
    ranked_rows = collect_records(scores_df.orderBy("anomaly_rank"))
    assert [row["anomaly_rank"] for row in ranked_rows] == list(range(1, 204))
    assert [(row["invoice_no"], row["main_reason"]) for row in ranked_rows[:2]] == [
        ("price",) * 2,
        ("quantity",) * 2,
    ]
    assert ranked_rows[1]["anomaly_score"] > 2 * ranked_rows[2]["anomaly_score"]


def test_categories_use_words_with_highest_basket_cohesion(any_session):
    rng = random.Random(0)
    themes = ("GARDEN", "KITCHEN", "PARTY")
    colours = ("RED", "BLUE", "GREEN", "WHITE", "PINK")
    lines = [
        make_line(f"{theme}{i}", f"{theme}-{colour}", f"{colour} {theme}")
        for theme in themes
        for i in range(30)
        for colour in rng.sample(colours, 3)
    ]
    lines += [
        make_line("PARTY0", "PARTY-nameless", None),
        make_line("alone", "stray", "widget"),
        make_line(None, None, None),
    ]
    silver_df = create_silver_df(any_session, lines)
    products_df = silver_df.selectExpr(
        "stock_code", "product_description AS product_name"
    ).distinct()
    actual_df = categories.discover_categories(silver_df, products_df).select(
        "stock_code", "category", "evidence"
    )
    expected = [
        (f"{theme}-{colour}", theme, "name") for theme in themes for colour in colours
    ]
    assert_same_rows(
        actual_df,
        [
            *expected,
            ("PARTY-nameless", "PARTY", "baskets"),
            ("stray", "(none)", "none"),
        ],
    )


def collect_categories(spark, lines: list[tuple]) -> list[tuple]:
    silver_df = create_silver_df(spark, lines)
    products_df = silver_df.selectExpr(
        "stock_code", "product_description AS product_name"
    ).distinct()
    return collect_rows(
        categories.discover_categories(silver_df, products_df).select(
            "stock_code", "category", "cohesion"
        )
    )


def test_duplicate_lines_do_not_affect_categories(spark):
    lines = [
        make_line(theme, f"{theme}{i}", theme)
        for theme in ("GARDEN", "PARTY")
        for i in range(3)
    ]
    expected = [(code, name, 1.5 / 23) for _, code, name, *_ in lines]
    assert_same_rows(collect_categories(spark, lines + lines[:1] * 60_000), expected)


def test_large_basket_cohesion_matches_brute_force(spark):
    word_by_code = {f"P{i}": "GARDEN" if i < 3_000 else "PARTY" for i in range(5_000)}
    codes = list(word_by_code)
    baskets = [codes, *(codes[start : start + 4] for start in range(0, 5_000, 10))]
    lines = [
        make_line(str(invoice_no), code, word_by_code[code])
        for invoice_no, basket in enumerate(baskets)
        for code in basket
    ]

    def compute_cohesion(word: str) -> float:
        basket_counts = [
            (sum(word_by_code[code] == word for code in basket), len(basket))
            for basket in baskets
        ]
        purchase_count = sum(count for count, _ in basket_counts)
        cooccurrence = sum(
            round(count * (count - 1) / (basket_size - 1), 6)
            for count, basket_size in basket_counts
        )
        return (cooccurrence - purchase_count * purchase_count / len(lines)) / (
            purchase_count + categories.PRIOR_PURCHASES
        )

    expected = {word: compute_cohesion(word) for word in ("GARDEN", "PARTY")}
    assert_same_rows(
        collect_categories(spark, lines),
        [(code, word, expected[word]) for code, word in word_by_code.items()],
    )


def test_recommender_does_not_shuffle_one_row_per_purchase_token(spark):
    rng = random.Random(0)
    words = [first + second for first in "ABCDEFGHIJKL" for second in "ABCDEFGHIJKL"]
    product_names = {f"P{i}": " ".join(rng.sample(words, 20)) for i in range(60)}
    lines = [
        make_line(str(invoice_no), code, product_names[code])
        for invoice_no in range(500)
        for code in rng.sample(sorted(product_names), 4)
    ]
    with recorded_stages(spark) as stages:
        recommendations.Recommender(create_silver_df(spark, lines))
    assert max(stage.shuffleWriteRecords() for stage in stages) <= len(lines)


def test_recommends_next_most_popular_when_top_products_already_purchased(strained):
    purchase_counts = {1: 90, 2: 85, 3: 62, 4: 53, 5: 52, 6: 1}
    lines = [
        make_line(str(customer_id), f"P{n:02}", customer=float(customer_id))
        for customer_id, count in purchase_counts.items()
        for n in range(count)
    ]
    expected = [
        (customer_id, n - count + 1, f"P{n:02}")
        for customer_id, count in purchase_counts.items()
        for n in range(count, min(count + 10, 90))
    ]
    assert_same_rows(
        recommendations.Recommender(create_silver_df(strained, lines)).recommend(),
        expected,
    )
