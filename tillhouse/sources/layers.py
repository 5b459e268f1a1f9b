"""Groups of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old table before the new one exists. A layer instead writes every
change to a new directory, then adds a small versioned JSON commit file listing each table's current
directories::

    gold/_commits/0000000002.json
    gold/dim_customers/v2-6f1c0a9b/part-....parquet
    gold/fact_sales/v1-03be77d2/month=2024-11-01/part-....parquet
    gold/fact_sales/v2-6f1c0a9b/month=2024-11-01/part-....parquet

An interrupted job leaves uncommitted directories, which readers never see. Commits never modify or delete
files; `Layer.superseded_folders` lists what a retention policy may remove.
"""

from __future__ import annotations

import bisect
import json
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_date
from pyspark.sql.types import StructType

from tillhouse.functions.dates import truncate_to_month
from tillhouse.sources import files
from tillhouse.sources.landing import MissingInputError
from tillhouse.sources.settings import default_setting

MONTH_COLUMN = "month"
# Spark's partition value for rows with a null month.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Once a task has this many partition files open, Spark sorts its remaining rows. See `gather_excess_months`.
MAX_CONCURRENT_WRITERS = 64
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class TableWrite(ABC):
    """A pending write to one table. `by_month_of` names the time column used to partition the rows by month.

    Writing does not shuffle: every task writes one file for each month that it holds. See `gather_months`.
    """

    rows: DataFrame
    by_month_of: str | None = None

    @abstractmethod
    def keeps(self, folder: str) -> bool:
        """Return whether an existing directory remains part of the table after this write."""


class Overwrite(TableWrite):
    """Replace the entire table."""

    def keeps(self, folder: str) -> bool:
        return False


class Append(TableWrite):
    """Append rows without rewriting existing files."""

    def keeps(self, folder: str) -> bool:
        return True


@dataclass(frozen=True)
class OverwriteMonths(TableWrite):
    """Overwrite the partitions in `months`, leaving other partitions untouched."""

    months: Collection[str | None] = ()

    def keeps(self, folder: str) -> bool:
        return parse_partition_month(folder) not in self.months


@dataclass(frozen=True)
class OverwriteFolders(TableWrite):
    """Replace `folders` (paths as returned by `Layer.folders`), leaving other directories untouched."""

    folders: Collection[str] = ()

    def keeps(self, folder: str) -> bool:
        return folder not in self.folders


def get_month_partitions(rows: DataFrame, time_column: str) -> list[str]:
    """Return the distinct month partitions of `rows`. The number of months is bounded, so collecting them is safe."""
    months_df = rows.select(
        truncate_to_month(time_column).alias(MONTH_COLUMN)
    ).distinct()
    return sorted(
        row[0] or NULL_PARTITION
        for row in months_df.select(months_df[MONTH_COLUMN].cast("string")).collect()
    )


def gather_months(rows: DataFrame, time_column: str) -> DataFrame:
    """Rebalance rows by month to avoid writing many small files. Skewed months are split across several tasks."""
    return (
        rows.withColumn(MONTH_COLUMN, truncate_to_month(time_column))
        .hint("rebalance", MONTH_COLUMN)
        .drop(MONTH_COLUMN)
    )


def get_max_unsorted_months(spark: SparkSession) -> int:
    """Return the maximum number of month partitions a task can write without sorting its rows."""
    return max(
        int(spark.conf.get(CONCURRENT_WRITERS_SETTING, str(MAX_CONCURRENT_WRITERS)))
        - 1,
        0,
    )


def gather_excess_months(rows: DataFrame, time_column: str) -> DataFrame:
    """Leave the largest months unshuffled, up to `get_max_unsorted_months`, and rebalance the rest.

    A long history or a few mistyped years would otherwise make a task sort its entire input. This way only shuffled
    partitions, whose size Spark limits, are ever sorted. Counting rows per month costs one scan of the time column.
    """
    # No month starts on epoch day -1, so it is a safe sentinel for null timestamps.
    month = coalesce(unix_date(truncate_to_month(time_column)), lit(-1))
    row_counts = Counter(dict(rows.groupBy(month).count().collect()))
    max_months = get_max_unsorted_months(rows.sparkSession)
    if len(row_counts) <= max_months:
        return rows
    is_top_month = month.isin(
        [first_day for first_day, _ in row_counts.most_common(max_months)]
    )
    return rows.filter(is_top_month).unionByName(
        gather_months(rows.filter(~is_top_month), time_column)
    )


def size_balanced_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that balances scan tasks by file size rather than file count.

    Late-arriving rows leave a month-partitioned table with many small files. Spark's default open cost is 4 MB per
    file, so most tasks would get only small files while a few tasks read all the rows.
    """
    return default_setting(spark, "spark.sql.files.openCostInBytes", "128k")


def parse_partition_month(folder: str) -> str | None:
    """Parse the month from a partition path, or return None if the table is not partitioned by month."""
    partition_column, _, month = folder.rpartition("/")[2].partition("=")
    return month if partition_column == MONTH_COLUMN else None


class Layer:
    """A snapshot of the tables under `path` at construction time, plus any commits made through this instance.

    A layer supports one writer at a time. Committing from a stale snapshot raises FileExistsError.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = self._latest_version()
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, dict[str, Any]] = {}
        self._in_transaction = False
        if self.version:
            latest_commit = json.loads(
                files.read_text(spark, self._commit_file(self.version))
            )
            self.notes = latest_commit["notes"]
            self._tables = latest_commit["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def require(self, *names: str) -> Layer:
        """Return the layer, or raise MissingInputError listing all missing tables."""
        if missing := [name for name in names if name not in self]:
            raise MissingInputError(
                f"{self.path} lacks the tables: {', '.join(missing)}"
            )
        return self

    def folders(self, name: str, months: Collection[str] | None = None) -> list[str]:
        """Return a table's Parquet directories, optionally filtered to `months`."""
        relative_paths = self.require(name)._tables[name]["folders"]
        return [
            f"{self.path}/{folder}"
            for folder in relative_paths
            if months is None or parse_partition_month(folder) in months
        ]

    def read(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally filtered to `months`. Later commits do not affect the result."""
        return self.read_folders(name, self.folders(name, months))

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read the given `folders` using the table's schema."""
        return self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        ).parquet(*folders)

    def write_count(self, name: str) -> int:
        """Return the number of distinct writes that make up the table, or 0 if it does not exist."""
        return (
            len({folder.split("/")[1] for folder in self._tables[name]["folders"]})
            if name in self
            else 0
        )

    def commit(
        self,
        changes: Mapping[str, TableWrite],
        notes: Mapping[str, Any] | None = None,
        fresh: bool = False,
    ) -> None:
        """Write the changes concurrently, then commit them atomically with the `notes` metadata.

        If `fresh` is set, these tables and notes replace all existing ones.
        """
        write_id = f"v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        futures = {}
        with ThreadPoolExecutor() as pool:
            for name, change in changes.items():
                files.note_as_own(f"{self.path}/{name}/{write_id}")
                # Threads inherit the caller's job group, so cancelling the group also cancels these writes.
                write = inheritable_thread_target(self.spark)(self.write_folder)
                futures[name] = pool.submit(write, f"{name}/{write_id}", change)
        tables = {} if fresh else dict(self._tables)
        for name, change in changes.items():
            tables[name] = self._changed_table(
                tables.get(name), change, futures[name].result()
            )
        with self.transaction():
            self._tables, self.notes = tables, {
                **({} if fresh else self.notes),
                **(notes or {}),
            }

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Publish the enclosed commits as one atomic commit, or roll them back on failure.

        Pending changes are visible only to this instance.
        """
        is_outermost = not self._in_transaction
        previous_tables = self._tables
        previous_notes = self.notes
        self._in_transaction = True
        try:
            yield
            if is_outermost and self._tables is not previous_tables:
                commit_json = json.dumps({"tables": self._tables, "notes": self.notes})
                files.create_text(
                    self.spark, self._commit_file(self.version + 1), commit_json
                )
                self.version += 1
        except BaseException:
            self._tables, self.notes = previous_tables, previous_notes
            raise
        finally:
            self._in_transaction = not is_outermost

    def compact(self, max_pieces: int) -> None:
        """Compact tables or month partitions that appends have fragmented into more than `max_pieces` directories."""
        changes = {}
        for name, table in self._tables.items():
            folder_counts = Counter(
                parse_partition_month(folder) for folder in table["folders"]
            )
            if months := [
                month for month, count in folder_counts.items() if count > max_pieces
            ]:
                df = self.read(name, months)
                time_column = table["by_month_of"]
                changes[name] = (
                    OverwriteMonths(gather_months(df, time_column), time_column, months)
                    if time_column
                    else Overwrite(df)
                )
        if changes:
            self.commit(changes)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories from old versions and aborted writes. Only older snapshots may need them."""
        active_writes = {
            tuple(folder.split("/")[:2])
            for table in self._tables.values()
            for folder in table["folders"]
        }
        return [
            f"{self.path}/{name}/{write_id}"
            for name in files.list_names(self.spark, self.path)
            if not name.startswith("_")
            for write_id in files.list_names(self.spark, f"{self.path}/{name}")
            if (name, write_id) not in active_writes
            and int(write_id[1:].partition("-")[0]) <= self.version
        ]

    def write_folder(self, folder: str, change: TableWrite) -> list[str]:
        """Stage the rows of one change without committing them, and return the directories written."""
        target = f"{self.path}/{folder}"
        if change.by_month_of is None:
            change.rows.write.parquet(target)
            return [folder]
        with default_setting(
            change.rows.sparkSession,
            CONCURRENT_WRITERS_SETTING,
            str(MAX_CONCURRENT_WRITERS),
        ):
            change.rows.withColumn(
                MONTH_COLUMN, truncate_to_month(change.by_month_of)
            ).write.partitionBy(MONTH_COLUMN).parquet(target)
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, target)
            if name.startswith(f"{MONTH_COLUMN}=")
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive from 1, so there is no need to list the many commit files a stream produces.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _changed_table(
        self,
        previous: dict[str, Any] | None,
        change: TableWrite,
        new_folders: list[str],
    ) -> dict[str, Any]:
        """Build a table's metadata after a change, merging schemas. Columns missing from a directory read as null."""
        retained_folders = (
            [
                folder
                for folder in previous["folders"]
                if change.keeps(f"{self.path}/{folder}")
            ]
            if previous
            else []
        )
        fields = (
            previous["schema"]["fields"] if retained_folders else []
        ) + change.rows.schema.jsonValue()["fields"]
        fields_by_name = {field["name"]: field for field in fields}
        schema = {"type": "struct", "fields": list(fields_by_name.values())}
        return {
            "schema": schema,
            "by_month_of": change.by_month_of,
            "folders": retained_folders + new_folders,
        }
