"""Replay-safe tables for streaming results.

A micro-batch's output goes to its own ``batch_id=<n>`` folder. It is written
under ``_staging``, where no reader looks, and moved to its place once it is
finished. Streams that follow the table therefore take a batch's files all
together or, if the write was interrupted, not at all. A batch that runs again
after a restart holds the same rows, so a folder that is in its place stays as
it is and nothing is taken twice. Moving a folder must be atomic, as it must be
for the checkpoints of the streams themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _move(spark: SparkSession, source: str, target: str) -> None:
    paths = [spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target)]
    if not paths[0].getFileSystem(spark._jsc.hadoopConfiguration()).rename(*paths):
        raise OSError(f"could not move {source} to {target}")


class BatchLog:
    """Rows written per micro-batch, read back as one table."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's rows, unless an earlier run of the batch did so."""
        spark, folder = rows.sparkSession, f"{self.path}/batch_id={batch_id}"
        if not _exists(spark, folder):
            staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
            rows.select(*self.schema.fieldNames()).write.parquet(staged)
            _move(spark, staged, folder)

    def _log(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        if not _exists(spark, self.path):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of batches earlier than ``batch_id``, with their ``batch_id``."""
        return self._log(spark).where(F.col("batch_id") < batch_id)

    def all(self, spark: SparkSession) -> DataFrame:
        return self._log(spark).drop("batch_id")

    def latest(self, spark: SparkSession, keys: list[str], before: int | None = None) -> DataFrame:
        """The newest row per key (an upsert log), optionally as of an earlier batch."""
        log = self._log(spark) if before is None else self.before(spark, before)
        newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        return (log.withColumn("_r", F.row_number().over(newest))
                .where(F.col("_r") == 1).drop("_r", "batch_id"))


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
