"""Table writes that a stop, a retry or a rerun cannot corrupt or duplicate.

Plain Parquet has no transactions, so every write goes to a folder of its
own and becomes visible through Spark's commit marker (``_SUCCESS``):

* ``RunTable``: an append-only table of runs, laid out as
  ``run=<run_id>/attempt=<id>/``. A run counts once, through its first
  completed attempt; writing a run that already completed does nothing.
* ``SnapshotTable``: a table replaced as a whole, laid out as
  ``version=<time>-<id>/``; readers see the newest completed version.

Nothing is deleted: an interrupted attempt stays behind, unread.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, int]]:
    """(name, modification time) of sub-folders named ``prefix...``."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append((name, status.getModificationTime()))
    return out


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``."""
    return sorted(name for name, _ in _children(spark, path, prefix))


def _complete(spark: SparkSession, folder: str) -> int | None:
    """Commit time of ``folder`` if its write finished, else None."""
    hpath, fs = _fs(spark, f"{folder}/_SUCCESS")
    if fs.exists(hpath):
        return fs.getFileStatus(hpath).getModificationTime()
    return None


def _read(spark: SparkSession, paths: list[str], schema: T.StructType, base: str | None = None) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    return reader.option("basePath", base).parquet(*paths).select(*schema.fieldNames()) if base else reader.parquet(*paths)


class RunTable:
    """An append-only table whose unit of writing is a run; ``partition`` names columns to store in folders."""

    def __init__(self, path: str, schema: T.StructType, partition: tuple[str, ...] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition

    def _runs(self, spark: SparkSession) -> dict[str, str]:
        """Run id -> folder of its first completed attempt."""
        runs = {}
        for run_name, _ in _children(spark, self.path, "run="):
            run_dir = f"{self.path}/{run_name}"
            done = []
            for attempt, _ in _children(spark, run_dir, "attempt="):
                committed = _complete(spark, f"{run_dir}/{attempt}")
                if committed is not None:
                    done.append((committed, attempt))
            if done:
                runs[run_name[len("run="):]] = f"{run_dir}/{min(done)[1]}"
        return runs

    def completed(self, spark: SparkSession) -> list[str]:
        return sorted(self._runs(spark))

    def has_run(self, spark: SparkSession, run_id: str) -> bool:
        return run_id in self._runs(spark)

    def read(self, spark: SparkSession, exclude_run: str | None = None,
             only: Collection[str] | None = None) -> DataFrame:
        """Rows of every completed run, optionally leaving one run out or taking ``only`` some."""
        runs = self._runs(spark)
        return _read(spark, [p for r, p in sorted(runs.items()) if r != exclude_run and (only is None or r in only)],
                     self.schema, self.path if self.partition else None)

    def write(self, rows: DataFrame, run_id: str) -> bool:
        """Write ``rows`` as run ``run_id`` unless that run already completed.

        Returns True when this call wrote the run.
        """
        spark = rows.sparkSession
        if self.has_run(spark, run_id):
            return False
        folder = f"{self.path}/run={run_id}/attempt={uuid.uuid4().hex}"
        rows = rows.select(*self.schema.fieldNames())
        if self.partition:
            # A folder's rows come together first, so that it gets few files.
            rows = rows.repartition(*self.partition)
        rows.write.mode("errorifexists").parquet(folder, partitionBy=list(self.partition) or None)
        return True


class SnapshotTable:
    """A table replaced as a whole by each write; readers see the newest version."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        folder = f"{self.path}/version={stamp}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(folder)
        return folder

    def latest_path(self, spark: SparkSession) -> str | None:
        done = [(name, _complete(spark, f"{self.path}/{name}"))
                for name, _ in _children(spark, self.path, "version=")]
        done = sorted(name for name, t in done if t is not None)
        return f"{self.path}/{done[-1]}" if done else None

    def read(self, spark: SparkSession) -> DataFrame:
        path = self.latest_path(spark)
        if path is None:
            raise FileNotFoundError(f"no completed snapshot under {self.path}")
        return spark.read.parquet(path)
