"""Exactly-once sinks and query lifecycle management for streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.layers import TableWrite, Layer, Overwrite

_STATE_STORE = "spark.sql.streaming.stateStore"
# Without a watermark, state grows unbounded. RocksDB keeps it off-heap and checkpoints only the changes.
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics adds a read before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # AQE does not coalesce state partitions, and each one is checkpointed in every micro-batch.
    "spark.sql.shuffle.partitions": "32",
}
_QUERY_START_LOCK = threading.Lock()


class StreamOutput:
    """The output directory for a streaming job's tables and checkpoints. Reusing the directory resumes the job.

    If `every` sets a trigger interval, such as '1 minute', the job runs until stopped. Otherwise, it processes the
    available data and exits. The state partition count is fixed on the first run: `state_partitions` if given,
    then the session's shuffle partitions if set, then the default in `STATE_SETTINGS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.queries: list[StreamingQuery] = []
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._partitions = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        self._schemas: dict[str, StructType] = {}

    def tables(self) -> Layer:
        """Return the maintained tables as of the latest committed micro-batch."""
        return Layer(self.spark, f"{self.path}/tables")

    def appended(self, table_name: str) -> DataFrame:
        """Read an append-only table as of the latest committed micro-batch."""
        reader = (
            self.spark.read.schema(self._schemas[table_name])
            if table_name in self._schemas
            else self.spark.read
        )
        return reader.parquet(f"{self.path}/{table_name}")

    def pin(self, table_name: str, df: DataFrame) -> DataFrame:
        """Return a snapshot of a static input, saved on the first run so it stays the same across restarts."""
        tables = self.tables()
        if table_name not in tables:
            tables.commit({table_name: Overwrite(df)})
        return tables.read(table_name)

    def append(
        self, table_name: str, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Start appending a stream to a Parquet table. Spark's file sink hides files from uncommitted batches."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.path}/{table_name}"
        )
        self._schemas[table_name] = stream.schema
        self._start(
            table_name, writer.partitionBy(*partition_by) if partition_by else writer
        )

    def maintain(
        self,
        stream: DataFrame,
        output_mode: str,
        build_writes: Callable[[Layer, DataFrame], Mapping[str, TableWrite]],
    ) -> None:
        """Start a query that idempotently commits `build_writes(tables, batch)` for each micro-batch."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            tables = self.tables()
            if batch_id > tables.notes.get("batch_id", -1):
                tables.commit(build_writes(tables, batch), notes={"batch_id": batch_id})
            else:
                # The job stopped between the table commit and Spark's commit log entry. Replay to update state only.
                batch.write.format("noop").mode("append").save()

        self._start(
            "tables",
            stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        )

    def wait(self) -> StreamOutput:
        """Block until the job ends. If one of its queries fails, stop the others and raise."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the job. An interrupted micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()

    def _start(self, checkpoint_name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.path}/_checkpoints/{checkpoint_name}"
        ).trigger(**self._trigger)
        with _QUERY_START_LOCK:
            defaults = {
                key: value
                for key, value in STATE_SETTINGS.items()
                if self.spark.conf.get(key, None) is None
            }
            with _temporary_settings(self.spark, defaults | self._partitions):
                self.queries.append(writer.start())


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query retains the settings it was started with."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
