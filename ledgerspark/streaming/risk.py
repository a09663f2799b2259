"""Watching the ledger feed for customers that become high risk.

The monitor follows the clean ledger stream. For each micro-batch it looks up
the months that the batch's transactions belong to and the customers whose
signals they raise, so its work depends on what arrives and not on how long it
has been running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.plans.ledger import enrich
from ledgerspark.plans.risk import SIGNALS, day_rows, raised_signals, updated_risk
from ledgerspark.streaming.ledger import LEDGER_SCHEMA, dedup_ledger, month_part, read_stream, run_batches
from ledgerspark.streaming.sinks import BatchLog
from ledgerspark.streaming.state import KeyedState

CUSTOMER_PARTS = 64
DAY_ROW_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("customer_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("location", T.StringType()),
    T.StructField("is_withdrawal", T.BooleanType()), T.StructField("recorded_at", T.TimestampNTZType())])
RISK_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), *[T.StructField(s, T.LongType()) for s in SIGNALS],
    T.StructField("high_risk_since", T.TimestampNTZType())])


def _customers(path: str) -> KeyedState:
    return KeyedState(f"{path}/customers", RISK_SCHEMA, ["customer_id"], F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_PARTS)))


def _alerts(path: str) -> BatchLog:
    return BatchLog(f"{path}/alerts", RISK_SCHEMA)


def watch_risk(spark: SparkSession, clean_path: str, path: str, checkpoint: str, every: str | None = None) -> None:
    """Alert once on each customer of the clean ledger at ``clean_path`` that becomes high risk."""
    days = KeyedState(f"{path}/days", DAY_ROW_SCHEMA, [], month_part())
    customers, alerts = _customers(path), _alerts(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger = enrich(batch).persist()
        new = day_rows(ledger)
        raised = raised_signals(days.find(new, batch_id), new, ledger).persist()
        changed = updated_risk(customers.find(raised, batch_id), raised).persist()
        alerts.write(changed.where("news"), batch_id)
        customers.write(changed, batch_id)
        days.write(new, batch_id)
        for rows in (changed, raised, ledger):
            rows.unpersist()

    run_batches(read_stream(spark, clean_path, LEDGER_SCHEMA), handle, checkpoint, every)


def run_monitor(spark: SparkSession, feed: str, path: str, every: str | None = None) -> None:
    """Clean the ledger feed and watch it; everything that must last between starts is kept in ``path``.

    Without ``every``, take in what has arrived and return; otherwise go on until stopped.
    """
    path = path.rstrip("/")
    clean = f"{path}/clean_ledger"
    dedup_ledger(spark, feed, clean, f"{path}/progress/clean", every=every)
    folder = spark._jvm.org.apache.hadoop.fs.Path(clean)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    watch_risk(spark, clean, path, f"{path}/progress/risk", every)
    if every:
        spark.streams.awaitAnyTermination()


def read_high_risk(spark: SparkSession, path: str) -> DataFrame:
    """The customers that are high risk, with their current signal counts and since when they are."""
    return _customers(path).all(spark).where(F.col("high_risk_since").isNotNull())


def read_risk_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Every alert as it was raised, with the counts of that moment's micro-batch."""
    return _alerts(path).all(spark)
