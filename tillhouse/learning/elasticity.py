"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    log,
    try_divide,
    var_pop,
    when,
)

from tillhouse.model.lines import filter_has_stock_code, purchases


def price_elasticity(fact: DataFrame, min_lines: int = 20) -> DataFrame:
    """Regress log quantity on log price for each product with at least `min_lines` lines and more than one price.

    The least-squares fit uses only moments that support partial aggregation, so no product's lines are collected.
    """
    log_price = log("unit_price")
    log_quantity = log("quantity")
    moments = (
        filter_has_stock_code(purchases(fact))
        .filter(col("quantity") > 0)
        .groupBy("stock_code")
        .agg(
            count("*").alias("line_count"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
            (F.min("quantity") < F.max("quantity")).alias("quantity_varies"),
            avg(log_price).alias("mean_price"),
            avg(log_quantity).alias("mean_quantity"),
            var_pop(log_price).alias("price_variance"),
            var_pop(log_quantity).alias("quantity_variance"),
            covar_pop(log_price, log_quantity).alias("covariance"),
        )
    )
    slope = when(
        col("quantity_varies"), try_divide("covariance", "price_variance")
    ).otherwise(0.0)
    r_squared = try_divide(slope * col("covariance"), "quantity_variance")
    return moments.filter(
        (col("line_count") >= min_lines) & col("price_varies")
    ).select(
        "stock_code",
        "line_count",
        slope.alias("elasticity"),
        (col("mean_quantity") - slope * col("mean_price")).alias("intercept"),
        when(col("quantity_varies"), r_squared).alias("r_squared"),
    )
