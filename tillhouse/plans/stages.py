"""Stages of a full rebuild. Each stage overwrites one layer in a single commit and returns its output row counts."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.analytics import cohorts, rfm
from tillhouse.model import gold, silver
from tillhouse.plans import dimensions
from tillhouse.plans.lakehouse import LINES, Lakehouse, read_star_schema
from tillhouse.sources import csv_exports, workbooks
from tillhouse.sources.layers import (
    TableWrite,
    Layer,
    Overwrite,
    gather_excess_months,
    gather_months,
)
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

RowCounts = dict[str, int]
# Maximum number of rejected files to log. The `rejected_files` table has the full list.
MAX_FILES_LOGGED = 20
# Late-arriving invoices make each task write small files to many month partitions.
# Above this number of input files, shuffling first is cheaper.
MANY_FILES = 256


def ingest_workbooks(lakehouse: Lakehouse, landed_files: DataFrame) -> RowCounts:
    """Ingest workbooks into bronze, recording files that fail to load in `rejected_files`."""
    decoded = materialize(workbooks.decode(landed_files))
    layer = lakehouse.layer("bronze")
    lines = workbooks.extract_bronze_rows(decoded)
    rejected = workbooks.rejected_files(decoded)
    counts = _replace_layer(
        layer, {LINES: Overwrite(lines), "rejected_files": Overwrite(rejected)}
    )
    log.info(
        "Bronze has %d rows and %d columns",
        counts[LINES],
        len(layer.read(LINES).columns),
    )
    if counts["rejected_files"]:
        examples = ", ".join(
            f"{name} ({status})"
            for name, status in layer.read("rejected_files").take(MAX_FILES_LOGGED)
        )
        log.warning(
            "%d files could not be loaded, among them: %s",
            counts["rejected_files"],
            examples,
        )
    return counts


def ingest_exports(lakehouse: Lakehouse, text_lines: DataFrame) -> RowCounts:
    """Ingest CSV exports into bronze, quarantining lines that fail to parse in `malformed_lines`."""
    parsed = materialize(csv_exports.parse(text_lines))
    lines = csv_exports.bronze_rows(parsed)
    malformed = csv_exports.malformed_lines(parsed)
    return _replace_layer(
        lakehouse.layer("bronze"),
        {LINES: Overwrite(lines), "malformed_lines": Overwrite(malformed)},
    )


def build_silver(
    lakehouse: Lakehouse, bronze: DataFrame, deduplicate: bool = False
) -> RowCounts:
    """Write cleaned lines to silver. With `deduplicate`, drop duplicates and count occurrences in `copies`."""
    lines = (
        silver.deduplicate(silver.clean(bronze))
        if deduplicate
        else silver.clean(bronze)
    )
    counts = _replace_layer(lakehouse.layer("silver"), {LINES: Overwrite(lines)})
    raw_count = bronze.count()
    log.info(
        "Of %d raw lines, %d were written and %d dropped",
        raw_count,
        counts[LINES],
        raw_count - counts[LINES],
    )
    return counts


def build_quarantine(lakehouse: Lakehouse, bronze: DataFrame) -> RowCounts:
    """Quarantine the raw lines rejected during cleaning and return row counts by reject reason."""
    layer = lakehouse.layer("quarantine")
    layer.commit({LINES: Overwrite(silver.quarantine(bronze))}, fresh=True)
    counts_by_reason = dict(
        sorted(layer.read(LINES).groupBy("reject_reason").count().collect())
    )
    log.info("Rejected lines by reason: %s", counts_by_reason)
    return counts_by_reason


def build_gold(
    lakehouse: Lakehouse, lines: DataFrame | None = None, for_feed: bool = False
) -> RowCounts:
    """Overwrite the star schema from cleaned `lines` (default: the silver table), discarding any earlier merges.

    `for_feed` also persists the dimensions' intermediate aggregates, so the first feed load need not recompute them.
    """
    lines = lakehouse.layer("silver").read(LINES) if lines is None else lines
    fact = gold.fact_sales(lines)
    repartition = (
        gather_months if len(fact.inputFiles()) > MANY_FILES else gather_excess_months
    )
    fact = repartition(fact, "invoice_timestamp")
    if for_feed:
        tables = dimensions.customer_tables(lines) | dimensions.product_tables(lines)
    else:
        star = gold.star_schema(lines)
        tables = {
            "dim_customers": Overwrite(star.dim_customers),
            "dim_products": Overwrite(star.dim_products),
        }
    return _replace_layer(
        lakehouse.layer("gold"),
        tables | {"fact_sales": Overwrite(fact, by_month_of="invoice_timestamp")},
    )


def build_reports(lakehouse: Lakehouse) -> RowCounts:
    """Build the RFM segment report and cohort summary from gold and write them to the analytics layer."""
    tables = read_star_schema(lakehouse.layer("gold"))
    segments = rfm.rfm_segments(
        rfm.rfm_metrics(tables.dim_customers), scores=rfm.SEGMENT_SCORE_COLUMNS
    )
    return _replace_layer(
        lakehouse.layer("analytics"),
        {
            "rfm_segment_report": Overwrite(rfm.build_segment_report(segments)),
            "cohort_summary_report": Overwrite(
                cohorts.cohort_summary(tables.fact_sales)
            ),
        },
    )


def _replace_layer(layer: Layer, tables: dict[str, TableWrite]) -> RowCounts:
    layer.commit(tables, fresh=True)
    count_dfs = (layer.read(name).agg(lit(name), count("*")) for name in tables)
    counts = dict(reduce(DataFrame.union, count_dfs).collect())
    log.info("Rows written to %s: %s", layer.path, counts)
    return counts
