"""CSV export ingestion with strict per-line validation.

Spark's CSV reader repairs unclosed quotes and accepts numbers such as '1e3' or '+5', so malformed lines would reach
bronze looking valid. Each line is validated against the format instead, using only built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources import schemas
from tillhouse.sources.landing import require_path
from tillhouse.sources.scratch import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# A field is quoted (with inner quotes doubled), unquoted, or empty. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schemas.HEADERS) - 1}}}\z"
)
_TYPE_PATTERNS = {
    LongType: r"-?\d++",
    DoubleType: r"-?(?:\d++\.?\d*+|\.\d++)",
    TimestampNTZType: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def read_export_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the .csv files under `input_dir` as rows of `file_name`, `line_no` and `raw_line`.

    Large files are read in parallel blocks. Line numbers are derived from per-block offsets to avoid sorting the lines.
    """
    lines_df = spark.read.text(
        require_path(spark, input_dir), pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("raw_line"),
    )
    # A second scan could split the files differently, so materialize the generated IDs before they are used twice.
    lines_df = materialize(lines_df)
    block_keys = ["file_name", "block"]
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("last_place")
    joined_df = lookup_join(
        lines_df,
        block_stats_df.withColumn("offset", offset),
        block_keys,
        weight="lines",
    )
    return joined_df.select(
        "file_name", (col("place") + col("offset")).alias("line_no"), "raw_line"
    )


def parse(lines_df: DataFrame) -> DataFrame:
    """Parse lines into the bronze columns and an `is_malformed` flag, skipping empty lines and headers.

    A line is malformed if it has an unclosed quote, does not have exactly eight fields, or has a number or timestamp
    that does not match the export format. Malformed lines have all-null bronze columns; valid lines have a null
    `raw_line`.
    """
    line = col("raw_line")
    header = f"{schemas.HEADERS[0]},"
    records_df = lines_df.filter(
        (line != "")
        & ~line.startswith(header)
        & ~line.startswith(BYTE_ORDER_MARK + header)
    )
    split_df = records_df.withColumn("_fields", _split_fields(line))

    raw_cols = {
        f"_{name}": _unquote(get("_fields", index))
        for index, name in enumerate(schemas.BRONZE.names)
    }
    typed_cols = {
        field.name: _cast_field(col(f"_{field.name}"), field.dataType)
        for field in schemas.BRONZE
    }
    cast_failures = [isnotnull(f"_{name}") & isnull(name) for name in typed_cols]
    return (
        split_df.withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn(
            "is_malformed",
            greatest(
                array_size("_fields") != len(typed_cols),
                isnull("_fields"),
                *cast_failures,
            ),
        )
        .withColumns(
            {name: when(~col("is_malformed"), col(name)) for name in typed_cols}
        )
        .withColumn("raw_line", when(col("is_malformed"), line))
        .drop("_fields", *raw_cols)
    )


def bronze_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed lines as uncleaned bronze rows."""
    return parsed_df.filter(~col("is_malformed")).select(
        "file_name", "line_no", *schemas.BRONZE.names
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged so they can be repaired and reloaded."""
    return parsed_df.filter("is_malformed").select(*schemas.TEXT_LINES.names)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if the quoting is invalid.

    Most lines have no quotes and take the cheaper plain split.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )
