"""Deduplication and exact distinct counts for streams with at-least-once delivery.

A line can arrive or be redelivered arbitrarily late, so no watermark is used and previously seen keys are never
evicted from the state store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tillhouse.model.silver import clean


def clean_feed(feed: DataFrame) -> DataFrame:
    """Clean the feed, preserving `line_id` and `received_at`. Duplicate deliveries are not removed."""
    return clean(feed, carry=["line_id", "received_at"])


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Keep the first row for each key. Rows that match on `key_columns` must be exact duplicates.

    Spark shuffles every row to the state store without partial aggregation. Deduplicating within each Arrow batch
    first prevents a skewed key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        list(key_columns)
    )


def explode_distinct_markers(
    lines: DataFrame, group_columns: Sequence[str], distinct_columns: Sequence[str]
) -> DataFrame:
    """Explode each line into one detail row plus one marker row per column in `distinct_columns`.

    A marker row holds only `group_columns` and its own column; the detail row has nulls in `distinct_columns`.
    This works around the lack of exact distinct counts in Structured Streaming. After `deduplicate_by_key` on
    `group_columns`, `line_id` and `distinct_columns`, a plain count of a marker column gives its distinct count,
    and aggregates over other columns include each line exactly once.
    """
    marker_col = col("_marks")
    marker_by_column = {
        name: name if name in distinct_columns else "line_id"
        for name in lines.columns
        if name not in group_columns
    }
    return (
        lines.withColumn("_marks", explode(lit(["line_id", *distinct_columns])))
        .select(
            *group_columns,
            *(
                when(marker_col == marker, col(name)).alias(name)
                for name, marker in marker_by_column.items()
            ),
        )
        .dropna(how="all", subset=["line_id", *distinct_columns])
    )
