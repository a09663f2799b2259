"""State of a stream that a micro-batch finds by key, without reading its history.

State rows lie in parts: days, ranges of ids or groups of customers. A
micro-batch reads only the parts that its own rows belong to, as of the batch
before it, and writes the rows that changed. A batch that runs again finds the
same state and replaces what it wrote.

Where rows change again and again, a part would collect old versions. Once
``MERGE_AFTER`` batches have touched it, the next one writes the part anew as a
whole, and later batches read nothing older.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.sources.sinks import child_folders

MERGE_AFTER = 16


class KeyedState:
    """The newest row per key, stored by ``part``: an expression over the keys with few values per micro-batch.

    Without ``keys``, rows are facts that never change: all of them are kept, and parts are never written anew.
    """

    def __init__(self, path: str, schema: T.StructType, keys: list[str], part: Column):
        self.path, self.schema, self.keys, self.part = path.rstrip("/"), schema, keys, part.cast("string")

    def _parts(self, rows: DataFrame) -> list[str]:
        return sorted(r.part for r in rows.select(self.part.alias("part")).where("part IS NOT NULL").distinct().collect())

    def _batches(self, spark: SparkSession, part: str, before: int | None) -> dict[int, str]:
        """Batch id -> folder of what has to be read of a part: the last whole one and those after it."""
        found = {whole: {int(name.split("=")[1]): f"{self.path}/part={part}/whole={whole}/{name}"
                         for name in child_folders(spark, f"{self.path}/part={part}/whole={whole}", "batch_id=")}
                 for whole in ("true", "false")}
        known = {whole: {n: p for n, p in folders.items() if before is None or n < before} for whole, folders in found.items()}
        last = max(known["true"], default=-1)
        return {n: p for n, p in known["false"].items() if n > last} | {n: p for n, p in known["true"].items() if n == last}

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(full).option("basePath", self.path).parquet(*folders)
        if not self.keys:
            return rows.select(*self.schema.fieldNames())
        others = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = F.max(F.struct("batch_id", *others)).alias("_newest")
        return rows.groupBy(*self.keys).agg(newest).select(
            *[F.col(c) if c in self.keys else F.col(f"_newest.{c}").alias(c) for c in self.schema.fieldNames()])

    def find(self, rows: DataFrame, before: int) -> DataFrame:
        """State before batch ``before`` in the parts that ``rows`` belong to; it can hold other keys of these parts too."""
        spark = rows.sparkSession
        return self._read(spark, [f for p in self._parts(rows) for f in self._batches(spark, p, before).values()])

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store new and changed rows; an equal key replaces the earlier row."""
        spark = changed.sparkSession
        changed = changed.select(*self.schema.fieldNames())
        full = [p for p in self._parts(changed) if len(self._batches(spark, p, batch_id)) >= MERGE_AFTER] if self.keys else []
        rows = changed
        if full:
            kept = self._read(spark, [f for p in full for f in self._batches(spark, p, batch_id).values()])
            rows = changed.unionByName(kept.join(changed.select(*self.keys), self.keys, "left_anti"))
        # A part's rows come together first, so that it gets few files.
        (rows.withColumn("part", self.part).repartition("part").withColumn("whole", F.col("part").isin(full)).withColumn("batch_id", F.lit(batch_id))
         .write.partitionBy("part", "whole", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.path))

    def all(self, spark: SparkSession) -> DataFrame:
        """The current state as a whole."""
        parts = [name.split("=", 1)[1] for name in child_folders(spark, self.path, "part=")]
        return self._read(spark, [f for p in parts for f in self._batches(spark, p, None).values()])
