"""Test storage layers, raw table readers and the checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.compare import assert_same_rows
from tests.samples import parse_timestamp, create_df, make_line
from tillhouse.sources import schemas, scratch
from tillhouse.sources.landing import MissingInputError, read_table
from tillhouse.sources.layers import (
    NULL_PARTITION,
    Append,
    Layer,
    Overwrite,
    OverwriteMonths,
)

JANUARY = parse_timestamp("2024-01-31 23:59")
MARCH = parse_timestamp("2024-03-01")


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def events(spark):
    return lambda *rows: create_df(spark, rows, "id long, time timestamp_ntz")


def reopen_layer(layer: Layer) -> Layer:
    return Layer(layer.spark, layer.path)


def test_reader_keeps_snapshot_after_overwrite(layer, events):
    layer.commit({"events": Overwrite(events((1, JANUARY)))})
    snapshot_df = layer.read("events")
    old_folders = layer.folders("events")
    layer.commit({"events": Overwrite(events((2, None)))})
    assert_same_rows(snapshot_df, [(1, JANUARY)])
    assert_same_rows(reopen_layer(layer).read("events"), [(2, None)])
    assert layer.superseded_folders() == old_folders


def test_failed_write_leaves_all_tables_unchanged(layer, events):
    layer.commit({"one": Overwrite(events((1, None)))})
    failing_df = events((3, None)).withColumn(
        "id", raise_error("disk full").cast("long")
    )
    with pytest.raises(PySparkException, match="disk full"):
        layer.commit(
            {"one": Overwrite(events((2, None))), "two": Overwrite(failing_df)}
        )
    assert list(reopen_layer(layer)) == ["one"]
    assert_same_rows(reopen_layer(layer).read("one"), [(1, None)])


def test_transaction_publishes_commits_atomically(layer, events):
    with pytest.raises(OSError), layer.transaction():
        layer.commit({"abandoned": Overwrite(events((1, None)))})
        raise OSError
    with layer.transaction():
        layer.commit({"one": Overwrite(events((2, None)))})
        layer.commit({"two": Overwrite(layer.read("one"))})
        assert not list(reopen_layer(layer))
    assert (reopen_layer(layer).version, list(reopen_layer(layer))) == (
        1,
        ["one", "two"],
    )


def test_commit_from_stale_writer_is_rejected(layer):
    stale_writer = reopen_layer(layer)
    layer.commit({}, notes={"by": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.commit({}, notes={"by": "second"})
    assert reopen_layer(layer).notes == {"by": "first"}


def test_layer_opens_latest_version_after_each_commit(layer):
    for version in range(18):
        assert reopen_layer(layer).version == version
        layer.commit({})


def test_overwrite_months_replaces_only_specified_partitions(layer, events):
    layer.commit(
        {"events": Overwrite(events((1, JANUARY), (2, MARCH), (3, None)), "time")}
    )
    january_folders = layer.folders("events", ["2024-01-01"])
    layer.commit(
        {
            "events": OverwriteMonths(
                events((4, MARCH)), "time", ["2024-03-01", NULL_PARTITION]
            )
        }
    )
    assert_same_rows(layer.read("events"), [(1, JANUARY), (4, MARCH)])
    assert layer.folders("events", ["2024-01-01"]) == january_folders


def test_append_evolves_schema_with_new_column(layer, events):
    layer.commit({"events": Overwrite(events((1, None)))})
    layer.commit(
        {"events": Append(events((2, None)).withColumn("source", lit("feed")))}
    )
    assert_same_rows(layer.read("events"), [(1, None, None), (2, None, "feed")])


def test_compaction_merges_folders_and_preserves_rows(layer, events):
    layer.commit({"monthly": Overwrite(events((0, MARCH)), "time")})
    march_folders = layer.folders("monthly")
    for event_id in (1, 2, 3):
        layer.commit(
            {
                "monthly": Append(events((event_id, JANUARY)), "time"),
                "plain": Append(events((event_id, None))),
            }
        )
    layer.compact(max_pieces=2)
    assert [len(layer.folders(name)) for name in layer] == [2, 1]
    assert layer.folders("monthly", ["2024-03-01"]) == march_folders
    assert_same_rows(
        layer.read("monthly"), [(0, MARCH), (1, JANUARY), (2, JANUARY), (3, JANUARY)]
    )
    assert_same_rows(layer.read("plain"), [(1, None), (2, None), (3, None)])


def test_read_table_ignores_column_case_and_order(spark, tmp_path):
    path = str(tmp_path / "raw")
    create_df(spark, [make_line()]).toDF(*schemas.HEADERS).select(
        *reversed(schemas.HEADERS)
    ).write.parquet(path)
    assert_same_rows(read_table(spark, path, schemas.BRONZE), [make_line()])
    with pytest.raises(
        MissingInputError, match="lacks the columns: line_id, received_at"
    ):
        read_table(spark, path, schemas.FEED)
    with pytest.raises(MissingInputError, match="No input at"):
        read_table(spark, f"{path}/absent", schemas.BRONZE)


def test_materialize_writes_to_checkpoint_dir_once(spark):
    df = scratch.materialize(spark.range(5))
    assert scratch.materialize(df) is df
    assert any(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
