"""Tests for DataFrame materialization, size-bounded batching and shipping the package to executors."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
from pyspark import SparkFiles

from tests.compare import assert_same_rows
from tillhouse.llm import runtime
from tillhouse.sources.scratch import get_checkpoint_dir


def test_materialize_writes_to_checkpoint_dir_and_survives_shuffle_file_loss(strained):
    df = runtime.materialize(
        strained.range(9).selectExpr("id % 3 AS key").groupBy("key").count()
    )
    for path in Path(strained.conf.get("spark.local.dir")).rglob("shuffle_*"):
        path.unlink(missing_ok=True)
    assert all(get_checkpoint_dir(strained) in file for file in df.inputFiles())
    assert_same_rows(df, [(0, 3), (1, 3), (2, 3)])


def test_materialize_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    runtime.materialize(spark.range(1))
    assert spark.conf.getAll == original_conf


def test_bounded_ranges_fill_to_limit_and_isolate_oversized_items():
    sizes = np.array([4, 6, 0, 1, 30, 5])
    assert [sizes[batch].tolist() for batch in runtime.bounded_ranges(sizes, 10)] == [
        [4, 6, 0],
        [1],
        [30],
        [5],
    ]


def test_shipped_package_is_importable_from_archive(spark, tmp_path):
    runtime.ship_package(spark)
    archive = SparkFiles.get("tillhouse-sources.zip")
    script = f"import sys; sys.path.insert(0, {archive!r}); from tillhouse.llm import minhash; print(minhash.__file__)"
    assert subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, text=True
    ).startswith(archive)
