"""Streaming ledger: first deliveries, balances, daily flows and alerts.

The raw feed is read as a stream in arrival (``recorded_at``) order. A first
stream keeps each transaction's first delivery and appends it to a clean
ledger table; the other streams read that clean table as their own stream.

Stateful logic runs per micro-batch with DataFrame operations
(``foreachBatch``): the batch is joined to the state that earlier batches left
for its keys (``streaming.state``), ordered within itself by a window, and its
results are written to replay-safe batch folders (``streaming.sinks``). Plain running
totals use Spark's built-in streaming aggregation and state store. Every
query keeps its progress under a checkpoint folder, so a restart resumes
where it stopped.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.rules import DAILY_THRESHOLD, money
from ledgerspark.operators.dedup import first_per_key
from ledgerspark.plans.ledger import enrich
from ledgerspark.sources.schemas import RAW_SCHEMAS
from ledgerspark.streaming.sinks import BatchLog, run_to_completion
from ledgerspark.streaming.state import KeyedState

LEDGER_SCHEMA = RAW_SCHEMAS["ledger_entries"]
ID_PARTS = 64
LATE_AFTER_MICROS = 24 * 3_600_000_000


def _arrival() -> list:
    """Arrival order of ledger rows: recorded time, then transaction id."""
    return [F.col("recorded_at"), F.col("transaction_id")]


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of ``path``: a folder of files, or a single file."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler, checkpoint: str, every: str | None = None) -> None:
    """Handle what has arrived and return, or with ``every`` (such as "1 minute") start to do so for good."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if not every:
        run_to_completion(query)


# First deliveries ---------------------------------------------------------------

def clean_log(clean_path: str) -> BatchLog:
    return BatchLog(clean_path, LEDGER_SCHEMA)


SEEN_SCHEMA = T.StructType([T.StructField("transaction_id", T.LongType())])


def dedup_ledger(spark: SparkSession, source: str, clean_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Append each new transaction id once to the clean ledger table at ``clean_path``.

    Within a micro-batch the earliest delivery per id is kept; ids of earlier
    batches (which arrived earlier) are dropped. These ids are kept beside the
    checkpoint, by hash, so that a small batch reads a small share of them.
    """
    log = clean_log(clean_path)
    ids = KeyedState(f"{checkpoint}-ids", SEEN_SCHEMA, [], F.pmod(F.xxhash64("transaction_id"), F.lit(ID_PARTS)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = first_per_key(batch, ["transaction_id"], ["recorded_at"])
        fresh = firsts.join(ids.find(batch, batch_id), "transaction_id", "left_anti").persist()
        log.write(fresh, batch_id)
        ids.write(fresh, batch_id)
        fresh.unpersist()

    run_batches(read_stream(spark, source, LEDGER_SCHEMA, max_files_per_trigger), handle, checkpoint, every)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean ledger table written by ``dedup_ledger``."""
    return clean_log(clean_path).all(spark)


# Balances and daily totals: built-in streaming aggregation ---------------------

BALANCE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("balance", T.DecimalType(38, 2)),
    T.StructField("transactions", T.LongType()), T.StructField("last_recorded_at", T.TimestampNTZType())])

DAILY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("deposits", T.DecimalType(38, 2)), T.StructField("withdrawals", T.DecimalType(38, 2)),
    T.StructField("transactions", T.LongType()), T.StructField("late_rows", T.LongType())])


def _upsert(spark: SparkSession, agg: DataFrame, out_path: str, schema, checkpoint: str) -> None:
    log = BatchLog(out_path, schema)
    query = (agg.writeStream.outputMode("update").foreachBatch(log.write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)


def balances(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str) -> None:
    """Keep each customer's balance current from the clean ledger stream."""
    rows = enrich(read_stream(spark, clean_path, LEDGER_SCHEMA)).where(F.col("customer_id").isNotNull())
    agg = rows.groupBy("customer_id").agg(
        money(F.sum("signed")).alias("balance"), F.count(F.lit(1)).alias("transactions"),
        F.max("recorded_at").alias("last_recorded_at"))
    _upsert(spark, agg, out_path, BALANCE_SCHEMA, checkpoint)


def read_balances(spark: SparkSession, out_path: str) -> DataFrame:
    return BatchLog(out_path, BALANCE_SCHEMA).latest(spark, ["customer_id"])


def daily_cash_flow(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str) -> None:
    """Per-customer daily totals by transaction day; late rows update their day."""
    rows = (enrich(read_stream(spark, clean_path, LEDGER_SCHEMA))
            .where(F.col("customer_id").isNotNull() & F.col("day").isNotNull()))
    late = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("recorded_at")) > LATE_AFTER_MICROS
    agg = rows.groupBy("customer_id", "day").agg(
        money(F.coalesce(F.sum(F.when(F.col("is_deposit"), F.col("amount"))), F.lit(0))).alias("deposits"),
        money(F.coalesce(F.sum(F.when(F.col("is_withdrawal"), F.col("amount"))), F.lit(0))).alias("withdrawals"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(late).alias("late_rows"))
    _upsert(spark, agg, out_path, DAILY_SCHEMA, checkpoint)


def read_daily_cash_flow(spark: SparkSession, out_path: str) -> DataFrame:
    return BatchLog(out_path, DAILY_SCHEMA).latest(spark, ["customer_id", "day"])


# Suspicious-day alerts -----------------------------------------------------------

DAY_STATE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("daily_deposits", T.DecimalType(38, 2)),
    T.StructField("daily_withdrawals", T.DecimalType(38, 2)),
    T.StructField("first_alert_at", T.TimestampNTZType())])


def month_part(day: str = "day") -> Column:
    """State by month: a micro-batch mostly has transactions of the current one."""
    return F.trunc(day, "month")


def _day_state(out_path: str) -> KeyedState:
    return KeyedState(f"{out_path}/state", DAY_STATE_SCHEMA, ["customer_id", "day"], month_part())


def suspicious_day_alerts(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str,
                          threshold: Decimal = DAILY_THRESHOLD) -> None:
    """Raise an alert when a customer-day first crosses both thresholds; keep its sums current.

    State per customer-day is its deposit and withdrawal sums and alert time.
    A batch's rows are summed in arrival order on top of the earlier state, rows
    that arrived at the same moment together; the first moment after which both
    sums exceed the threshold sets the alert.
    The state is kept in ``<out_path>/state``; each alert is also appended
    once, in the micro-batch that raised it, to ``<out_path>/raised``.
    """
    log = _day_state(out_path)
    raised = BatchLog(f"{out_path}/raised", DAY_STATE_SCHEMA)
    keys = ["customer_id", "day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (enrich(batch).where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
                .select(*keys, "transaction_id", "recorded_at",
                        F.when(F.col("is_deposit"), F.col("amount")).alias("dep"),
                        F.when(F.col("is_withdrawal"), F.col("amount")).alias("wd")))
        prior = log.find(rows, batch_id)
        joined = rows.join(prior, keys, "left")
        upto = Window.partitionBy(*keys).orderBy("recorded_at").rangeBetween(Window.unboundedPreceding, 0)
        zero = F.lit(0)
        dep = F.coalesce(F.col("daily_deposits"), zero) + F.coalesce(F.sum("dep").over(upto), zero)
        wd = F.coalesce(F.col("daily_withdrawals"), zero) + F.coalesce(F.sum("wd").over(upto), zero)
        crossed = (dep > F.lit(threshold)) & (wd > F.lit(threshold))
        state = (joined.withColumn("_crossed", crossed)
                 .groupBy(*keys).agg(
                     F.first("daily_deposits").alias("d0"), F.first("daily_withdrawals").alias("w0"),
                     F.first("first_alert_at").alias("a0"),
                     F.sum("dep").alias("db"), F.sum("wd").alias("wb"),
                     F.min(F.when(F.col("_crossed"), F.col("recorded_at"))).alias("ab")))
        current = state.select(
            *keys,
            money(F.coalesce(F.col("d0"), zero) + F.coalesce(F.col("db"), zero)).alias("daily_deposits"),
            money(F.coalesce(F.col("w0"), zero) + F.coalesce(F.col("wb"), zero)).alias("daily_withdrawals"),
            F.coalesce(F.col("a0"), F.col("ab")).alias("first_alert_at"),
            (F.col("a0").isNull() & F.col("ab").isNotNull()).alias("_new_alert")).persist()
        raised.write(current.where("_new_alert").drop("_new_alert"), batch_id)
        log.write(current.drop("_new_alert"), batch_id)
        current.unpersist()

    run_batches(read_stream(spark, clean_path, LEDGER_SCHEMA), handle, checkpoint)


def read_suspicious_day_alerts(spark: SparkSession, out_path: str,
                               threshold: Decimal = DAILY_THRESHOLD) -> DataFrame:
    """Customer-days whose current sums both exceed the threshold, with the time of their alert."""
    state = _day_state(out_path).all(spark)
    return state.where(F.col("first_alert_at").isNotNull() & (F.col("daily_deposits") > F.lit(threshold))
                       & (F.col("daily_withdrawals") > F.lit(threshold)))


def read_raised_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Every alert as emitted, once, with the sums at the end of the micro-batch that raised it."""
    return BatchLog(f"{out_path}/raised", DAY_STATE_SCHEMA).all(spark)


# Duplicate alerts ------------------------------------------------------------------

FIRST_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("first_transaction_id", T.LongType())])
DUPLICATE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("first_transaction_id", T.LongType())])


def duplicate_alerts(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str) -> None:
    """Append one alert per transaction repeating an earlier one's customer, day and amount.

    State is the first transaction of every (customer, day, amount) group,
    kept in ``<out_path>/firsts``; alerts go to ``<out_path>/alerts``.
    """
    firsts = KeyedState(f"{out_path}/firsts", FIRST_SCHEMA, [], month_part())
    alerts_log = BatchLog(f"{out_path}/alerts", DUPLICATE_SCHEMA)
    keys = ["customer_id", "day", "amount"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (enrich(batch).where(F.col("customer_id").isNotNull() & F.col("day").isNotNull()
                                    & F.col("amount").isNotNull())
                .select(*keys, "transaction_id", "recorded_at"))
        prior = firsts.find(rows, batch_id)
        order = Window.partitionBy(*keys).orderBy(*_arrival())
        ranked = (rows.join(prior, keys, "left")
                  .withColumn("_pos", F.row_number().over(order))
                  .withColumn("_batch_first", F.first("transaction_id").over(order)))
        new_group = F.col("first_transaction_id").isNull()
        alerts_log.write(ranked.where(~new_group | (F.col("_pos") > 1)).select(
            "transaction_id", *keys,
            F.coalesce(F.col("first_transaction_id"), F.col("_batch_first")).alias("first_transaction_id")),
            batch_id)
        firsts.write(ranked.where(new_group & (F.col("_pos") == 1)).select(
            *keys, F.col("transaction_id").alias("first_transaction_id")), batch_id)

    run_batches(read_stream(spark, clean_path, LEDGER_SCHEMA), handle, checkpoint)


def read_duplicate_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return BatchLog(f"{out_path}/alerts", DUPLICATE_SCHEMA).all(spark)
