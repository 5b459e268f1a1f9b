"""Data quality profiles, reconciliations and anomaly reports. Violations are reported and never fail a job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tillhouse.functions.aggregates import most_frequent, sum_cents, sum_or_zero
from tillhouse.functions.dates import (
    MINUTES_PER_DAY,
    truncate_to_day,
    days_between,
    minutes_interval,
    truncate_to_month,
)
from tillhouse.functions.money import finite_or_null, from_cents
from tillhouse.model import silver as cleaning
from tillhouse.model.gold import StarSchema
from tillhouse.model.lines import filter_has_stock_code, filter_has_invoice_no
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_aggregates, total
from tillhouse.sources import schemas
from tillhouse.sources.scratch import materialize

# Maps each check name to its row-level failure condition.
Checks = Mapping[str, Column]
# Feed delay buckets, mapped to their inclusive upper bounds in minutes.
DELAY_BUCKETS = {
    "within_hour": 60,
    "within_day": MINUTES_PER_DAY,
    "within_30_days": 30 * MINUTES_PER_DAY,
}


def column_profile(bronze: DataFrame) -> DataFrame:
    """Return one row per bronze column: null count, exact distinct count, and value range or maximum string length.

    Each branch of the plan reads only its own column, so the total cost is equivalent to one table scan.
    """
    return reduce(
        DataFrame.unionByName,
        (_profile_column(bronze, field) for field in schemas.BRONZE),
    )


def _profile_column(bronze: DataFrame, field: StructField) -> DataFrame:
    def cast_if_type(expected_type: type, target_type: str) -> Column:
        return (
            col("value") if isinstance(field.dataType, expected_type) else lit(None)
        ).cast(target_type)

    value = (
        finite_or_null(field.name)
        if isinstance(field.dataType, DoubleType)
        else col(field.name)
    )
    numeric_value = cast_if_type(NumericType, "double")
    timestamp_value = cast_if_type(TimestampNTZType, "timestamp_ntz")
    value_counts = bronze.groupBy(value.alias("value")).count()
    return value_counts.agg(
        lit(field.name).alias("column_name"),
        sum_or_zero("count").alias("row_count"),
        sum_or_zero(when(col("value").isNull(), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(length(cast_if_type(StringType, "string")))
        .cast("long")
        .alias("max_length"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(timestamp_value).alias("min_time"),
        F.max(timestamp_value).alias("max_time"),
    )


def layer_reconciliation(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile monthly line counts and amounts between bronze and the fact table, with a gross-to-net revenue bridge.

    The tables are aggregated independently: raw equals dropped plus fact only if no line was lost or duplicated.
    """
    raw_amount = finite_or_null(cleaning.line_amount())
    is_dropped = ~cleaning.is_valid_line().eqNullSafe(True)
    raw_totals = bronze.groupBy(
        truncate_to_month("invoicedate").alias("invoice_month")
    ).agg(
        count("*").alias("raw_lines"),
        count_if(is_dropped).alias("dropped_lines"),
        sum_cents(raw_amount).alias("raw_amount"),
        sum_cents(when(is_dropped, raw_amount)).alias("dropped_amount"),
    )
    fact_amount = finite_or_null("total_amount")
    is_cancellation = col("is_cancellation")
    fact_totals = fact.groupBy(
        truncate_to_month("invoice_timestamp").alias("invoice_month")
    ).agg(
        count("*").alias("fact_lines"),
        sum_cents(when(~is_cancellation, fact_amount)).alias("gross_revenue"),
        sum_cents(when(is_cancellation, fact_amount)).alias("cancelled_amount"),
        sum_cents(fact_amount).alias("net_revenue"),
    )
    count_cols = ("raw_lines", "dropped_lines", "fact_lines")
    amount_cols = (
        "raw_amount",
        "dropped_amount",
        "gross_revenue",
        "cancelled_amount",
        "net_revenue",
    )
    return (
        raw_totals.unionByName(fact_totals, allowMissingColumns=True)
        .groupBy("invoice_month")
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_cols),
            *(from_cents(sum_or_zero(name)).alias(name) for name in amount_cols),
        )
    )


def integrity_checks(gold: StarSchema) -> DataFrame:
    """Run nine primary key, foreign key and completeness checks on the star schema and count violations of each."""
    customer_checks = {"customer_country": isnull("country")}
    product_checks = {"product_name": coalesce("product_name", lit("")) == ""}
    fact_checks = {
        "fact_invoice": isnull("invoice_no"),
        "fact_timestamp": isnull("invoice_timestamp"),
        "fact_amount": isnull("total_amount"),
    }
    customer_results = _check_referential_integrity(
        "customer",
        "customer_id",
        gold.dim_customers,
        customer_checks,
        gold.fact_sales,
        fact_checks,
    )
    product_results = _check_referential_integrity(
        "product", "stock_code", gold.dim_products, product_checks, gold.fact_sales, {}
    )
    return customer_results.unionByName(product_results).withColumn(
        "passed", col("violations") == 0
    )


def _check_referential_integrity(
    entity: str,
    key: str,
    dimension: DataFrame,
    dimension_checks: Checks,
    fact: DataFrame,
    fact_checks: Checks,
) -> DataFrame:
    """Check the dimension's primary key and the fact table's foreign key, along with the given row-level checks.

    Both tables are counted per key in a single aggregation, which avoids a join and reads each table once.
    """

    def flag_violations(df: DataFrame, count_col: str, checks: Checks) -> DataFrame:
        flags = (
            condition.cast("long").alias(name) for name, condition in checks.items()
        )
        return df.select(key, lit(1).alias(count_col), *flags)

    def summarize_check(name: str, count_col: str, violations: Column | str) -> Column:
        counts = sum_or_zero(count_col).alias("rows_checked"), sum_or_zero(
            violations
        ).alias("violations")
        return struct(lit(name).alias("check_name"), *counts)

    dimension_flags = flag_violations(dimension, "members", dimension_checks)
    fact_flags = flag_violations(fact, "facts", fact_checks)
    combined = dimension_flags.unionByName(fact_flags, allowMissingColumns=True)
    key_counts = combined.groupBy(key).agg(
        *(sum_or_zero(name).alias(name) for name in combined.columns[1:])
    )
    check_results = [
        summarize_check(
            f"{entity}_key",
            "members",
            when(isnull(key) | (col("members") > 1), col("members")),
        ),
        summarize_check(
            f"fact_{entity}",
            "facts",
            when(isnull(key) | (col("members") == 0), col("facts")),
        ),
        *(summarize_check(name, "members", name) for name in dimension_checks),
        *(summarize_check(name, "facts", name) for name in fact_checks),
    ]
    return key_counts.agg(array(*check_results).alias("verdicts")).select(
        inline("verdicts")
    )


def invoice_conflicts(silver: DataFrame) -> DataFrame:
    """Return invoices with conflicting customers, countries or timestamps, or with both purchases and cancellations."""
    # Pre-aggregate so that most invoices collapse to one row before the three distinct counts expand the rows.
    headers = (
        filter_has_invoice_no(silver)
        .groupBy("invoice_no", "customer_id", "country", "invoice_timestamp")
        .agg(count("*").alias("lines"), count_if("is_cancellation").alias("cancelled"))
    )
    invoices = headers.groupBy("invoice_no").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("country").alias("country_count"),
        count_distinct("invoice_timestamp").alias("timestamp_count"),
        ((F.sum("cancelled") > 0) & (F.sum("cancelled") < F.sum("lines"))).alias(
            "mixed_cancellation"
        ),
    )
    has_conflict = greatest("customer_count", "country_count", "timestamp_count") > 1
    return invoices.filter(has_conflict | col("mixed_cancellation"))


def product_name_conflicts(silver: DataFrame) -> DataFrame:
    """List the descriptions of stock codes that have more than one. `is_chosen` flags the one the dimension uses."""
    descriptions = materialize(
        silver.dropna(subset=["stock_code", "product_description"])
        .groupBy("stock_code", "product_description")
        .agg(
            count("*").alias("line_count"),
            F.min("invoice_timestamp").alias("first_seen"),
            F.max("invoice_timestamp").alias("last_seen"),
        )
    )
    product_stats = descriptions.groupBy("stock_code").agg(
        count("*").alias("names"),
        F.sum("line_count").alias("code_lines"),
        most_frequent("product_description", "line_count").alias("chosen"),
    )
    return lookup_join(
        descriptions,
        product_stats.filter(col("names") > 1),
        ["stock_code"],
        weight="code_lines",
    ).select(
        "stock_code",
        "product_description",
        "line_count",
        (col("line_count") / col("code_lines")).alias("line_share"),
        "first_seen",
        "last_seen",
        (col("product_description") == col("chosen")).alias("is_chosen"),
    )


def median_prices(fact: DataFrame) -> DataFrame:
    """Compute the exact `median_price` and line count (`lines`) per stock code from cumulative counts by price."""
    price_counts = (
        filter_has_stock_code(fact).groupBy("stock_code", "unit_price").count()
    )
    line_count = total("count")
    cumulative_counts = with_running_aggregates(
        price_counts,
        ["unit_price"],
        {"below": line_count},
        overall={"lines": line_count},
        within=["stock_code"],
    )
    # The midpoint falls either within one price's cumulative range or exactly on the boundary between two.
    median_rows = cumulative_counts.filter(
        col("lines").between(2 * col("below"), 2 * (col("below") + col("count")))
    )
    median = (F.min("unit_price") + F.max("unit_price")) / 2
    return median_rows.groupBy("stock_code", "lines").agg(median.alias("median_price"))


def price_outlier_lines(fact: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's median (likely data entry errors)."""
    lines = filter_has_stock_code(fact).select(
        "invoice_no", "stock_code", "invoice_timestamp", "unit_price"
    )
    return (
        lookup_join(lines, median_prices(fact), ["stock_code"], weight="lines")
        .select(
            "invoice_no",
            "stock_code",
            "invoice_timestamp",
            "unit_price",
            "median_price",
        )
        .withColumn("price_ratio", col("unit_price") / col("median_price"))
        .filter((col("price_ratio") > factor) | (col("price_ratio") < 1 / factor))
    )


def feed_delivery_profile(feed: DataFrame) -> DataFrame:
    """Summarize deliveries, distinct lines and the delay from invoice time to arrival, per received day.

    Each line falls into exactly one delay bucket. The buckets show how long late-arriving data affects daily totals.
    """
    lines = feed.groupBy("line_id", "received_at", "invoicedate").agg(
        count("*").alias("deliveries")
    )
    delay = col("received_at") - col("invoicedate")
    bucket = when(isnull("invoicedate"), "undated").when(
        delay < minutes_interval(0), "future_dated"
    )
    for name, max_minutes in DELAY_BUCKETS.items():
        bucket = bucket.when(delay <= minutes_interval(max_minutes), name)
    bucket_names = ("undated", "future_dated", *DELAY_BUCKETS, "later")
    return (
        lines.withColumn("kind", bucket.otherwise("later"))
        .groupBy(truncate_to_day("received_at").alias("received_day"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("line_count"),
            *(count_if(col("kind") == name).alias(name) for name in bucket_names),
            F.max(days_between("invoicedate", "received_at")).alias("max_delay_days"),
        )
    )
