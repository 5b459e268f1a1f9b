"""Anomaly detection that ranks invoices by their deviation from product and customer baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.money import from_cents, round_to
from tillhouse.model.lines import filter_has_invoice_no
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_rank
from tillhouse.sources.scratch import materialize

# Prior standard deviation of each log-transformed signal, and the prior's weight in pseudo-observations.
PRIOR_STDDEV = {"price": 0.25, "quantity": 1.0, "value": 1.0, "size": 1.0}
PRIOR_WEIGHT = 5


def invoice_anomaly_scores(fact: DataFrame) -> DataFrame:
    """Return one row per invoice with its `anomaly_rank` (1 is most anomalous) and top signal as `main_reason`.

    The score is the Euclidean norm of four log-scale z-scores. `price` and `quantity` compare each line with the
    product's other lines and take the maximum per invoice. `value` and `size` (line count) compare the invoice with
    the customer's other invoices of the same type, purchase or credit.
    """
    units = F.abs(col("quantity").cast("double"))
    lines = filter_has_invoice_no(fact).withColumns(
        {"price": log("unit_price"), "quantity": log1p(units)}
    )
    invoices = materialize(
        _with_deviations(lines, ["stock_code"], ["price", "quantity"])
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_timestamp").alias("invoice_timestamp"),
            count("*").alias("line_count"),
            from_cents(sum_cents("total_amount")).alias("order_value"),
            F.max("is_cancellation").alias("has_cancellation"),
            F.max("price_deviation").alias("price_deviation"),
            F.max("quantity_deviation").alias("quantity_deviation"),
        )
    )
    invoice_signals = invoices.withColumns(
        {"value": log1p(F.abs("order_value")), "size": log("line_count")}
    )

    deviations = {signal: col(f"{signal}_deviation") for signal in PRIOR_STDDEV}
    score = round_to(sqrt(sum(deviation**2 for deviation in deviations.values())), 3)
    max_deviation = greatest(
        *(
            struct(deviation.alias("size"), lit(signal).alias("signal"))
            for signal, deviation in deviations.items()
        )
    )
    scored = _with_deviations(
        invoice_signals, ["customer_id", "has_cancellation"], ["value", "size"]
    ).select(
        *invoices.columns,
        "value_deviation",
        "size_deviation",
        score.alias("anomaly_score"),
        when(max_deviation["size"] > 0, max_deviation["signal"]).alias("main_reason"),
    )
    return with_rank(scored, "anomaly_rank", [desc("anomaly_score"), "invoice_no"])


def _with_deviations(
    df: DataFrame, group_keys: Sequence[str], signals: Sequence[str]
) -> DataFrame:
    """Add each signal's absolute leave-one-out z-score within its group, or 0 if the group has no other rows.

    Excluding the row from its group's mean and variance prevents an outlier from masking itself.
    """
    group_stats = df.groupBy(*group_keys).agg(
        count("*").alias("peers"),
        *(
            struct(
                count(signal).alias("rows"),
                avg(signal).alias("mean"),
                var_pop(signal).alias("variance"),
            ).alias(f"usual_{signal}")
            for signal in signals
        ),
    )
    deviations = {}
    for signal in signals:
        stats = col(f"usual_{signal}")
        residual = col(signal) - stats["mean"]
        loo_residual = try_divide(residual * stats["rows"], stats["rows"] - 1)
        sum_squares = greatest(
            stats["variance"] * stats["rows"] - residual * loo_residual, lit(0.0)
        )
        variance = (sum_squares + PRIOR_WEIGHT * PRIOR_STDDEV[signal] ** 2) / (
            stats["rows"] - 1 + PRIOR_WEIGHT
        )
        # Without a lower bound, a small discount on a product with a long-stable price would rank highest.
        stddev = greatest(sqrt(variance), lit(PRIOR_STDDEV[signal] / 2))
        deviations[f"{signal}_deviation"] = coalesce(
            rint(1e3 * F.abs(loo_residual) / stddev) / 1e3, lit(0.0)
        )
    return lookup_join(df, group_stats, group_keys, "left", weight="peers").withColumns(
        deviations
    )
