"""Batch and streaming readers for raw Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, concat_ws, expr, lit, when
from pyspark.sql.types import StructField, StructType

from tillhouse.sources import files, schemas

# Caps the micro-batch size when a stream has a large backlog.
BYTES_PER_BATCH = 16 * 1024**3
# Per-type sentinels that a stream reads when a file is missing a column. These values never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<the file lacks this column>'",
    "binary": "X'00ab5e4700'",
    "bigint": "9223372036854775783L",
    "double": "1.7976931348623E308D",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58.765432'",
}


class MissingInputError(Exception):
    """Raised when a required table, directory or column is missing."""


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise MissingInputError if it does not exist."""
    if not files.exists(spark, path):
        raise MissingInputError(f"No input at {path}")
    return path


def require_columns(rows: DataFrame, names: Iterable[str], table: str) -> DataFrame:
    """Return `rows`, or raise MissingInputError listing the missing columns."""
    existing_columns = {name.lower() for name in rows.columns}
    if missing := [name for name in names if name not in existing_columns]:
        raise MissingInputError(f"{table} lacks the columns: {', '.join(missing)}")
    return rows


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with `schema`. Missing columns raise an error instead of reading as null."""
    return require_columns(
        spark.read.parquet(require_path(spark, path)), schema.names, path
    ).to(schema)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. A single file is read as one micro-batch.

    A file with missing columns fails its micro-batch with an error naming them, so the stream does not advance past it.
    """
    if files.is_file(spark, require_path(spark, path)):
        # The file source requires a directory or a glob, so wrap the file name in a glob that matches only that file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in schema
    }
    read_fields = [
        StructField(
            field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinels[field.name]}
        )
        for field in schema
    ]
    # The default maxFileAge ignores files more than a week older than the newest file seen.
    stream_df = (
        spark.readStream.schema(StructType(read_fields))
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )
    missing = concat_ws(
        ", ",
        *(when(col(name) == expr(value), name) for name, value in sentinels.items()),
    )
    error_message = concat("_metadata.file_path", lit(" lacks the columns: "), missing)
    validated_df = stream_df.filter(assert_true(missing == "", error_message).isNull())
    return validated_df.select(
        *(col(name).alias(name, metadata={}) for name in schema.names)
    )


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze history, with one raw row per invoice line."""
    return read_table(spark, f"{data_dir}/invoice_lines.parquet", schemas.BRONZE)


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines received after the historical load. Delivery is at-least-once, keyed by `line_id`."""
    return read_table(spark, f"{data_dir}/invoice_feed.parquet", schemas.FEED)


def read_invoice_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice feed as a stream."""
    return read_table_stream(spark, f"{data_dir}/invoice_feed.parquet", schemas.FEED)


def invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the back-office change log for booked invoice lines."""
    return read_table(
        spark, f"{data_dir}/invoice_corrections.parquet", schemas.CORRECTIONS
    )


def invoice_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed workbooks, with one row per file."""
    return read_table(spark, f"{data_dir}/invoice_workbooks.parquet", schemas.WORKBOOKS)


def read_invoice_workbooks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed workbooks as a stream."""
    return read_table_stream(
        spark, f"{data_dir}/invoice_workbooks.parquet", schemas.WORKBOOKS
    )


def invoice_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports, with one row per line of text."""
    return read_table(
        spark, f"{data_dir}/invoice_csv_lines.parquet", schemas.TEXT_LINES
    )
