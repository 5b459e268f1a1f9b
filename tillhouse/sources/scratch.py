"""Shared scratch storage for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import create_temp_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MATERIALIZED: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session falls back to a temporary one, which is removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = create_temp_folder(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs without an output root."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss.

    A DataFrame previously returned by this function is not checkpointed again.
    """
    if df not in _MATERIALIZED:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _MATERIALIZED.add(df)
    return df
