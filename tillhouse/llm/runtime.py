"""Helpers for materializing intermediate tables to shared storage and running this package's code on executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.scratch import get_checkpoint_dir

BATCH_BYTES = 2 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to compressed Parquet on shared storage and read it back, so it is computed once and survives executor loss.

    Upstream shuffle files are released immediately. The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{create_working_folder(spark)}/rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_working_folder(spark: SparkSession) -> str:
    """Create a temporary directory that all executors can access for the lifetime of the application."""
    return files.create_temp_folder(spark, get_checkpoint_dir(spark))


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields each batch as a dict of columns or a list of row dicts."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            build_batch = (
                pa.RecordBatch.from_pydict
                if isinstance(result, dict)
                else pa.RecordBatch.from_pylist
            )
            yield build_batch(result, schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise hold executor memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def bounded_ranges(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of items with a total size of at most `limit`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so it only needs to be installed where the job is submitted."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        package_name = __name__.partition(".")[0]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                package_files(package_name), package_name
            ):
                archive.writestr(name, source)
        path = f"{create_working_folder(spark)}/{package_name}-sources.zip"
        files.create_file_atomically(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _iter_source_files(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on query completion, unless the session sets the option explicitly."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
