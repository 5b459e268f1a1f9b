"""As-of join: match each row to the latest candidate with the same key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_aggregates, largest
from tillhouse.sources.scratch import materialize


def asof_join(
    df: DataFrame, candidates_df: DataFrame, on: Sequence[str], time: str, name: str
) -> DataFrame:
    """Add a struct column `name` to `df` with the timestamp and non-key columns of the matching candidate.

    Timestamp ties are broken by comparing the remaining columns from left to right and taking the greatest.
    The struct is null for unmatched rows; null keys and timestamps never match. Both sides are unioned into one
    timeline and sorted, which avoids joining each row to every candidate with the same key.
    """
    key_time_cols = [*on, time]
    df = materialize(df)
    lookup_keys_df = df.select(*key_time_cols).dropna()
    value_cols = [
        column for column in candidates_df.columns if column not in key_time_cols
    ]
    eligible_df = lookup_join(
        candidates_df.dropna(subset=key_time_cols),
        lookup_keys_df.select(*on).distinct(),
        on,
        "left_semi",
    )

    timeline_df = (
        eligible_df.select(*key_time_cols, struct(time, *value_cols).alias("_here"))
        .unionByName(
            lookup_keys_df.withColumn("_asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*key_time_cols)
        .agg(F.max("_here").alias("_here"), F.max("_asked").alias("_asked"))
    )
    matches_df = (
        with_running_aggregates(
            timeline_df, [time], before={"_earlier": largest("_here")}, within=on
        )
        .filter("_asked")
        .select(*key_time_cols, coalesce("_here", "_earlier").alias(name))
    )
    return lookup_join(df, matches_df, key_time_cols, "left")
