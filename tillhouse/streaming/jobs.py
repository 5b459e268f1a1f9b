"""Registry of streaming jobs and helpers to run them against a lakehouse."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.model.gold import StarSchema
from tillhouse.plans.lakehouse import Lakehouse, read_star_schema
from tillhouse.plans.reports import segments
from tillhouse.sources import schemas
from tillhouse.sources.landing import read_table_stream
from tillhouse.streaming import alerts, ingest, leaderboard, profiles, revenue, sessions
from tillhouse.streaming.output import StreamOutput


class StreamingJob(NamedTuple):
    """A job definition: start and read functions, an optional static input from gold, and the source schema."""

    start: Callable[..., None]
    read: Callable[[StreamOutput], DataFrame]
    from_gold: Callable[[StarSchema], DataFrame] | None = None
    schema: StructType = schemas.FEED


JOBS = {
    "workbooks": StreamingJob(
        ingest.start_workbooks, ingest.read_bronze, schema=schemas.WORKBOOKS
    ),
    "silver": StreamingJob(ingest.start_silver, ingest.read_silver),
    "kpis": StreamingJob(
        revenue.start_kpis, revenue.read_kpis, lambda gold: gold.fact_sales
    ),
    "hourly": StreamingJob(revenue.start_hourly, revenue.read_hourly),
    "segments": StreamingJob(
        revenue.start_by_segment, revenue.read_by_segment, segments
    ),
    "profiles": StreamingJob(profiles.start_profiles, profiles.read_profiles),
    "leaderboard": StreamingJob(
        leaderboard.start_leaderboard,
        leaderboard.read_leaderboard,
        lambda gold: gold.dim_products,
    ),
    "sessions": StreamingJob(sessions.start_sessions, sessions.read_sessions),
    "alerts": StreamingJob(
        alerts.start_quick_cancellations, alerts.read_quick_cancellations
    ),
}


def get_job_output(
    lakehouse: Lakehouse,
    job_name: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamOutput:
    """Return the `StreamOutput` for a job's directory in the lakehouse."""
    return StreamOutput(
        lakehouse.spark,
        f"{lakehouse.root}/streams/{job_name}",
        trigger_interval,
        state_partitions,
    )


def start_job(
    lakehouse: Lakehouse,
    job_name: str,
    source_path: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    **options,
) -> StreamOutput:
    """Start or resume a job on Parquet files arriving in `source_path`, forwarding `options` such as `salts`."""
    job = JOBS[job_name]
    output = get_job_output(lakehouse, job_name, trigger_interval, state_partitions)
    static_inputs = (
        [job.from_gold(read_star_schema(lakehouse.layer("gold")))]
        if job.from_gold
        else []
    )
    job.start(
        read_table_stream(lakehouse.spark, source_path, job.schema, files_per_batch),
        output,
        *static_inputs,
        **options,
    )
    return output
