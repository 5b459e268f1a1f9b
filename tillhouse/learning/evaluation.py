"""Exact rank-based evaluation metrics. Tied rows receive their mean rank, regardless of how many are tied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_aggregates, total


def with_mean_rank(df: DataFrame, column: str, rank_col: str) -> DataFrame:
    """Add the 1-based mean rank of a non-null column as `rank_col`. Only distinct values are sorted."""
    value_counts = with_running_aggregates(
        df.groupBy(column).count(), [column], before={"below": total("count")}
    )
    return lookup_join(
        df,
        value_counts.select(
            column, (col("below") + (col("count") + 1) / 2).alias(rank_col)
        ),
        [column],
    )


def area_under_roc(rank_col: str, label_col: str) -> Column:
    """Return ROC AUC as an aggregate over mean ranks, or null unless both classes are present."""
    positives = count_if(label_col)
    negatives = count_if(~col(label_col))
    return try_divide(
        avg(when(col(label_col), col(rank_col))) - (positives + 1) / 2, negatives
    )


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation as an aggregate, or null if either column is constant."""
    return try_divide(covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col))
