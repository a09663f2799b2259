"""Run and snapshot tables: interrupted writes stay invisible, runs count once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from ledgerspark.sources.sinks import RunTable, SnapshotTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_run_table_counts_each_run_once(spark):
    path = tempfile.mkdtemp(prefix="ledgerspark-runs-") + "/t"
    table = RunTable(path, SCHEMA)
    assert table.read(spark).count() == 0
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    assert table.write(rows, "r1")
    assert not table.write(rows, "r1")
    # An attempt that stopped before its commit marker is left behind but never read.
    stray = f"{path}/run=r2/attempt=stopped"
    spark.createDataFrame([(9, "z")], SCHEMA).write.parquet(stray)
    os.remove(f"{stray}/_SUCCESS")
    assert table.completed(spark) == ["r1"]
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, "a"), (2, "b")]
    assert table.write(spark.createDataFrame([(3, "c")], SCHEMA), "r2")
    assert table.read(spark).count() == 3
    assert table.read(spark, exclude_run="r2").count() == 2


def test_snapshot_reads_newest_completed_version(spark):
    path = tempfile.mkdtemp(prefix="ledgerspark-snap-") + "/s"
    snap = SnapshotTable(path)
    snap.write(spark.createDataFrame([(1, "old")], SCHEMA))
    snap.write(spark.createDataFrame([(2, "new")], SCHEMA))
    assert [tuple(r) for r in snap.read(spark).collect()] == [(2, "new")]


def test_batch_log_replay_replaces_its_batch(spark):
    from ledgerspark.streaming.sinks import BatchLog
    path = tempfile.mkdtemp(prefix="ledgerspark-batches-") + "/log"
    log = BatchLog(path, SCHEMA)
    log.write(spark.createDataFrame([(1, "a")], SCHEMA), 0)
    log.write(spark.createDataFrame([(2, "b"), (3, "c")], SCHEMA), 1)
    # Batch 1 runs again after a restart, with the same rows: nothing doubles.
    log.write(spark.createDataFrame([(2, "b"), (3, "c")], SCHEMA), 1)
    assert sorted(tuple(r) for r in log.all(spark).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert [r.k for r in log.before(spark, 1).collect()] == [1]
    log.write(spark.createDataFrame([(1, "z")], SCHEMA), 2)
    assert {r.k: r.v for r in log.latest(spark, ["k"]).collect()} == {1: "z", 2: "b", 3: "c"}
