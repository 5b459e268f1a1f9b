"""Workbook ingestion. Files are decoded in parallel on the executors, and cell values are cast in Spark."""

from __future__ import annotations

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    make_dt_interval,
    min_by,
    nullif,
    octet_length,
    pmod,
    rint,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.money import finite_or_null, round_to
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import schemas, xlsx
from tillhouse.sources.landing import require_path
from tillhouse.sources.scratch import materialize

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Files larger than the average bytes per task are split across tasks. SMALLEST_SHARE is the minimum target split size.
BYTES_PER_TASK = 128 * 1024**2
SMALLEST_SHARE = 1024**2
SECONDS_PER_DAY = 86_400
# Serial dates count days from 1899-12-30, or from 1,462 days later in workbooks that use the 1904 date system.
SERIAL_EPOCH = "1899-12-30"
DAYS_TO_1904 = 1_462
# Serial dates for 0001-01-01 and 10000-01-01.
FIRST_SERIAL_DAY = -693_593
END_SERIAL_DAY = 2_958_466


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the .xlsx files under `folder`, one row per file: `file_name`, `landed_at` and `file_bytes`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return reader.load(require_path(spark, folder)).select(
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").alias("file_bytes"),
    )


def decode(workbooks: DataFrame, id_column: str = "file_name") -> DataFrame:
    """Decode the non-empty rows of each file's first sheet into `id_column`, `status`, `sheet_row` and bronze columns.

    A file that is unreadable, is missing a header or has no data yields a single row with only its ID and status.
    Use `extract_bronze_rows` and `rejected_files` to separate the result.
    """
    files_df = workbooks.select(
        id_column, "file_bytes", lit(0).alias("share"), lit(1).alias("shares")
    )
    if files_df.isStreaming:
        return _decode_splits(files_df, id_column)

    # Decoding costs about 100x as much per byte as a scan or shuffle, so balance the load across tasks first.
    file_size = octet_length("file_bytes")
    total_size, max_size = (
        value or 0
        for value in workbooks.agg(F.sum(file_size), F.max(file_size)).first()
    )
    num_partitions = max(
        math.ceil(total_size / BYTES_PER_TASK),
        workbooks.sparkSession.sparkContext.defaultParallelism,
    )
    split_size = max(total_size / num_partitions, SMALLEST_SHARE)
    if max_size <= split_size:
        return _decode_splits(
            files_df.repartition(num_partitions, id_column), id_column
        )

    splits_df = files_df.withColumn(
        "shares", greatest(ceil(file_size / split_size).cast("int"), lit(1))
    )
    splits_df = splits_df.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    partition_id = pmod(F.hash(id_column), lit(num_partitions)) + col("share")
    return _resolve_file_status(
        materialize(
            _decode_splits(
                splits_df.repartitionById(num_partitions, partition_id), id_column
            )
        ),
        id_column,
    )


def _decode_splits(splits_df: DataFrame, id_column: str) -> DataFrame:
    cells_ddl = ", ".join(
        f"{name}_text string, {name}_number double" for name in schemas.BRONZE.names
    )
    schema = StructType.fromDDL(
        f"{id_column} string, status string, dates_from_1904 boolean, sheet_row bigint, {cells_ddl}"
    )
    decoder = partial(
        xlsx.decode_batches, headers=schemas.HEADERS, schema=to_arrow_schema(schema)
    )
    converters = {
        StringType: _as_text,
        LongType: _as_integer,
        DoubleType: _as_number,
        TimestampNTZType: _as_timestamp,
    }
    columns = (
        converters[type(field.dataType)](field.name).alias(field.name)
        for field in schemas.BRONZE
    )
    return splits_df.mapInArrow(decoder, schema).select(
        id_column, "status", "sheet_row", *columns
    )


def _resolve_file_status(decoded_df: DataFrame, id_column: str) -> DataFrame:
    """Resolve one status per file: rejected if any split is rejected, and empty only if all splits are empty."""
    precedence = array_position(
        lit([xlsx.UNREADABLE, xlsx.MISSING_COLUMNS, xlsx.OK, xlsx.EMPTY]), col("status")
    )
    status_df = materialize(
        decoded_df.groupBy(id_column).agg(min_by("status", precedence).alias("status"))
    )
    is_valid = col("status") == xlsx.OK
    valid_df = lookup_join(
        decoded_df.where(is_valid), status_df.where(~is_valid), [id_column], "left_anti"
    )
    return valid_df.unionByName(status_df.where(~is_valid), allowMissingColumns=True)


def extract_bronze_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the uncleaned invoice lines from successfully decoded files."""
    return decoded_df.where(col("status") == xlsx.OK).drop("status")


def rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to load, with the reason in `status`."""
    rejected_df = decoded_df.where(
        col("status").isin(xlsx.UNREADABLE, xlsx.MISSING_COLUMNS)
    )
    return rejected_df.drop("sheet_row", *schemas.BRONZE.names)


def content_hash() -> Column:
    """Return the SHA-256 content hash, which identifies a file regardless of its name."""
    return sha2("file_bytes", 256).alias("content_sha256")


def build_landing_audit(workbooks: DataFrame) -> DataFrame:
    """Build one audit row per file with its size, status, row count, date range and the earliest file it duplicates."""
    file_stats_df = (
        decode(workbooks)
        .groupBy("file_name", "status")
        .agg(
            count("sheet_row").alias("row_count"),
            F.min("invoicedate").alias("first_invoicedate"),
            F.max("invoicedate").alias("last_invoicedate"),
        )
    )
    file_size = octet_length("file_bytes").cast("long").alias("size_bytes")
    file_metadata_df = materialize(
        workbooks.select("file_name", "landed_at", file_size, content_hash())
    )
    originals_df = (
        file_metadata_df.groupBy("content_sha256")
        .agg(
            count("*").alias("copies"),
            F.min(struct("landed_at", "file_name"))["file_name"].alias("original"),
        )
        .where(col("copies") > 1)
    )
    duplicate_of = nullif("original", "file_name").alias("duplicate_of")
    return (
        lookup_join(
            file_metadata_df, originals_df, ["content_sha256"], "left", weight="copies"
        )
        .join(file_stats_df, "file_name")
        .select("file_name", "size_bytes", *file_stats_df.columns[1:], duplicate_of)
    )


def _as_number(column: str) -> Column:
    return finite_or_null(f"{column}_number")


def _as_integer(column: str, whole_type: str = "long") -> Column:
    number = col(f"{column}_number")
    return when(number == rint(number), number).try_cast(whole_type)


def _as_text(column: str) -> Column:
    """Convert a text or numeric cell to a string, since invoice numbers and stock codes are often stored as numbers."""
    numbers = (
        _as_integer(column),
        _as_integer(column, "decimal(38,0)"),
        _as_number(column),
    )
    return coalesce(f"{column}_text", *(number.cast("string") for number in numbers))


def _as_timestamp(column: str) -> Column:
    days = col(f"{column}_number") + when(
        col("dates_from_1904"), DAYS_TO_1904
    ).otherwise(0)
    seconds = round_to(days * SECONDS_PER_DAY, 0).cast("long")
    timestamp = (
        lit(SERIAL_EPOCH).cast("timestamp_ntz")
        + make_dt_interval(secs=lit(1)) * seconds
    )
    return when((days >= FIRST_SERIAL_DAY) & (days < END_SERIAL_DAY), timestamp)
