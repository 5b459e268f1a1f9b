"""Measure weekly distribution drift in the feed's raw values against the historical baseline.

Both inputs are first aggregated to value counts. Each distance metric only needs to be evaluated at the values present
in that week, which avoids replicating the high-cardinality baseline for every week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import finite_or_null
from tillhouse.operators.ordering import with_running_aggregates, total
from tillhouse.sources.scratch import materialize

# Columns checked for drift, mapped to the type their values are cast to before counting.
COMPARED_COLUMNS = {
    "stockcode": "string",
    "description": "string",
    "quantity": "long",
    "unitprice": "double",
    "customerid": "double",
    "country": "string",
}
ORDERED_COLUMNS = ("quantity", "unitprice")
_TYPES = ("string", "long", "double")
_GROUP_KEY = ["week_start", "column_name"]


def feed_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the null rates, unseen-value rate and drift `distance` per received week and column.

    The distance is the Kolmogorov-Smirnov statistic for quantity and price, and total variation distance otherwise.
    It excludes nulls, NaN and infinities, and is null if either side has no other values. Feed lines are deduplicated.
    """
    lines = feed.select(
        "line_id",
        trunc(truncate_to_day("received_at"), "week").alias("week_start"),
        *COMPARED_COLUMNS,
    ).distinct()
    history_counts = _value_counts(history, "past")
    weekly_counts = _value_counts(lines, "now", "week_start")

    # Small enough to broadcast: one row per column for the history, and one per column and week for the feed.
    totals = _total_counts(weekly_counts, "now", _GROUP_KEY).join(
        broadcast(_total_counts(history_counts, "past", ["column_name"])),
        "column_name",
        "left",
    )
    totals = materialize(totals)
    nonzero_totals = broadcast(
        totals.filter((col("now_values") > 0) & (col("past_values") > 0))
    )
    aligned_counts = _align_counts(
        history_counts.dropna(), weekly_counts.dropna()
    ).join(nonzero_totals, _GROUP_KEY)

    def scaled_share_diff(weekly_count: Column, history_count: Column) -> Column:
        """Return the weekly share minus the historical share, scaled by both sample sizes to keep it an integer."""
        return weekly_count.cast("decimal(19)") * col(
            "past_values"
        ) - history_count.cast("decimal(19)") * col("now_values")

    diff_below = scaled_share_diff(col("now_below"), col("past_below"))
    diff_at_value = scaled_share_diff(col("now"), col("past"))
    scaled_ks = F.max(greatest(F.abs(diff_below), F.abs(diff_below + diff_at_value)))
    scaled_tvd = F.sum(greatest(diff_at_value, lit(0)))
    scale = col("now_values").cast("double") * col("past_values")
    distances = aligned_counts.groupBy(*_GROUP_KEY, "now_values", "past_values").agg(
        (sum_or_zero(when(col("past") == 0, col("now"))) / col("now_values")).alias(
            "unseen_share"
        ),
        (
            when(col("column_name").isin(*ORDERED_COLUMNS), scaled_ks).otherwise(
                scaled_tvd
            )
            / scale
        ).alias("distance"),
    )
    return totals.join(
        distances.select(*_GROUP_KEY, "unseen_share", "distance"), _GROUP_KEY, "left"
    ).select(
        *_GROUP_KEY,
        col("now_lines").alias("feed_lines"),
        ((col("past_lines") - col("past_values")) / col("past_lines")).alias(
            "history_null_share"
        ),
        ((col("now_lines") - col("now_values")) / col("now_lines")).alias(
            "feed_null_share"
        ),
        "unseen_share",
        "distance",
    )


def _value_counts(lines: DataFrame, count_col: str, *keys: str) -> DataFrame:
    """Count lines per `column_name` and `value` in one pass. `value` is a struct with one field per type, or null."""

    def to_value_struct(column: str, data_type: str) -> Column:
        value = finite_or_null(column) if data_type == "double" else col(column)
        fields = (
            (value if field_type == data_type else lit(None))
            .cast(field_type)
            .alias(field_type)
            for field_type in _TYPES
        )
        return struct(lit(column).alias("column_name"), *fields)

    unpivoted = lines.select(
        *keys,
        inline(
            array(
                *(
                    to_value_struct(*column_spec)
                    for column_spec in COMPARED_COLUMNS.items()
                )
            )
        ),
    )
    counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias(count_col))
    value = when(greatest(*map(isnotnull, _TYPES)), struct(*_TYPES))
    return materialize(
        counts.select(*keys, "column_name", value.alias("value"), count_col)
    )


def _total_counts(counts: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    non_null_count = sum_or_zero(when(isnotnull("value"), col(count_col)))
    return counts.groupBy(*keys).agg(
        F.sum(count_col).alias(f"{count_col}_lines"),
        non_null_count.alias(f"{count_col}_values"),
    )


def _align_counts(history_counts: DataFrame, weekly_counts: DataFrame) -> DataFrame:
    """Join weekly (`now`) to historical (`past`) value counts, adding counts of lower values for ordered columns."""
    join_keys = ["column_name", "value"]
    is_ordered = col("column_name").isin(*ORDERED_COLUMNS)
    combined = history_counts.unionByName(
        weekly_counts, allowMissingColumns=True
    ).filter(is_ordered)
    history_cumulative = combined.groupBy(*join_keys).agg(
        sum_or_zero("past").alias("past")
    )
    history_cumulative = with_running_aggregates(
        history_cumulative,
        ["value"],
        {"past_below": total("past")},
        within=["column_name"],
    )
    weekly_cumulative = with_running_aggregates(
        weekly_counts.filter(is_ordered),
        ["value"],
        {"now_below": total("now")},
        within=_GROUP_KEY,
    )
    categorical = (
        weekly_counts.filter(~is_ordered)
        .join(history_counts, join_keys, "left")
        .fillna({"past": 0})
    )
    return weekly_cumulative.join(history_cumulative, join_keys).unionByName(
        categorical, allowMissingColumns=True
    )
