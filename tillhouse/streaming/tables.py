"""Incrementally updated tables whose write cost scales with micro-batch size rather than table size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tillhouse.operators.key_filter import BloomFilter
from tillhouse.sources import files
from tillhouse.sources.layers import (
    TableWrite,
    Layer,
    OverwriteFolders,
    gather_months,
    parse_partition_month,
)

WRITES_BEFORE_COMPACTION = 32


def append_or_compact(
    layer: Layer,
    table_name: str,
    df: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
    by_month_of: str | None = None,
) -> dict[str, TableWrite]:
    """Build a write that appends `df`, merging small folders with `compact` if a table or partition is fragmented."""
    folders_to_compact = (
        _select_folders_to_compact(layer, table_name) if table_name in layer else []
    )
    if folders_to_compact:
        df = compact(layer.read_folders(table_name, folders_to_compact).unionByName(df))
    return {
        table_name: OverwriteFolders(
            gather_months(df, by_month_of) if by_month_of else df,
            by_month_of,
            folders_to_compact,
        )
    }


def read_batch_days(
    layer: Layer, table_name: str, batch: DataFrame, day_column: str
) -> DataFrame:
    """Read rows for the batch's days from a month-partitioned table. Distinct days are few enough to collect."""
    days = [row[0] for row in batch.select(day_column).distinct().collect()]
    return layer.read(
        table_name, {day.replace(day=1).isoformat() for day in days}
    ).filter(col(day_column).isin(days))


def _select_folders_to_compact(layer: Layer, table_name: str) -> list[str]:
    """Select folders to compact, limiting write amplification by skipping older ones larger than all newer combined."""
    folders_by_month = defaultdict(list)
    folders_to_compact = []
    for folder in layer.folders(table_name):
        folders_by_month[parse_partition_month(folder)].append(folder)
    for folders in (
        folders
        for folders in folders_by_month.values()
        if len(folders) >= WRITES_BEFORE_COMPACTION
    ):
        sizes = [files.folder_bytes(layer.spark, path) for path in folders]
        eligible_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        folders_to_compact += folders[next(eligible_indices, -1) :]
    return folders_to_compact


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each micro-batch appends its changes, and reads return the latest version per `key`.

    `by_month_of` names the key column used to partition the table by month.
    """

    name: str
    key: tuple[str, ...]
    by_month_of: str | None = None

    def read(
        self,
        layer: Layer,
        months: Collection[str] | None = None,
        only: BloomFilter | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to `months`. `only` is a Bloom filter on a subset of the key."""
        changes = layer.read(self.name, months)
        latest = self._latest(only.candidates(changes) if only else changes)
        return latest.filter(~col("_removed")).drop("_version", "_removed")

    def upsert(
        self, layer: Layer, df: DataFrame, remove: DataFrame | None = None
    ) -> dict[str, TableWrite]:
        """Build a write that deletes the keys in `remove`, then upserts `df`."""
        changes = df.withColumn("_removed", lit(False))
        if remove is not None:
            tombstones = remove.select(*self.key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned_changes = changes.withColumn("_version", lit(layer.version))
        return append_or_compact(
            layer, self.name, versioned_changes, self._latest, self.by_month_of
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key. Keep tombstones, as deleted rows may remain in uncompacted folders."""
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"), "_removed")
        )
        return (
            changes.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )
