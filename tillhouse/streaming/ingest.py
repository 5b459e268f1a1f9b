"""Streaming ingestion into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.sources import workbooks
from tillhouse.streaming.dedup import clean_feed, deduplicate_by_key
from tillhouse.streaming.output import StreamOutput


def start_silver(feed: DataFrame, output: StreamOutput) -> None:
    """Start appending cleaned, deduplicated feed lines to silver."""
    output.append("silver", deduplicate_by_key(clean_feed(feed).drop("received_at")))


def read_silver(output: StreamOutput) -> DataFrame:
    """Return the cleaned lines ingested so far, including `line_id`."""
    return output.appended("silver")


def start_workbooks(landed: DataFrame, output: StreamOutput) -> None:
    """Start appending rows from landed workbooks to bronze, deduplicating files by content hash rather than name.

    Output is partitioned by status, so a single write loads valid files and records rejected ones.
    """
    unique_files = landed.select(workbooks.content_hash(), "file_bytes").dropDuplicates(
        ["content_sha256"]
    )
    output.append(
        "bronze",
        workbooks.decode(unique_files, "content_sha256"),
        partition_by=["status"],
    )


def read_bronze(output: StreamOutput) -> DataFrame:
    """Return the workbook rows ingested so far, keyed by `content_sha256` and `sheet_row`."""
    return workbooks.extract_bronze_rows(output.appended("bronze"))


def read_rejected_files(output: StreamOutput) -> DataFrame:
    """Return the files that failed to load, with their rejection reasons."""
    return workbooks.rejected_files(output.appended("bronze"))
