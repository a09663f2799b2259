"""Closing the bank's books each night from that day's deliveries alone.

A close takes in the deliveries of the days since the last one and adds them
to stored tables: the clean ledger, sums per customer and day, every customer's
standing, the activity report and the changes of standing. Older deliveries
are not read again. To tell new transactions from repeats it reads the stored
ledger's ids; it looks up day sums only for the months that the new transactions
belong to, and for the report's last twelve months.

All tables of a close become visible together, when its row in ``closes`` is
written. A close that stopped halfway stays unseen and runs again; one that
finished does nothing when it runs again. Deliveries dated before the last close
that turn up later are not taken in.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.rules import LOW_VALUE, customer_category, money, months_before
from ledgerspark.plans.banking import customer_days, is_suspicious_day
from ledgerspark.plans.ledger import customer_rows, enrich, first_deliveries
from ledgerspark.sources.schemas import MONEY, RAW_SCHEMAS
from ledgerspark.sources.sinks import RunTable

REPORT_MONTHS = 12


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


SUMS = ["period_deposits", "period_withdrawals", "deposits", "withdrawals", "balance"]
ID, COUNT, TEXT, DAY = T.LongType(), T.LongType(), T.StringType(), T.DateType()
CLOSE_SCHEMA = _schema(upto=DAY)
DAY_SCHEMA = _schema(customer_id=ID, day=DAY, close_date=DAY, **dict.fromkeys(SUMS, MONEY), month=DAY)
STANDING_SCHEMA = _schema(customer_id=ID, final_balance=MONEY, suspicious_activity_count=COUNT)
CHANGE_SCHEMA = _schema(close_date=DAY, customer_id=ID, final_balance=MONEY, customer_category=TEXT, previous_category=TEXT,
                        suspicious_activity_count=COUNT, previous_count=COUNT)
REPORT_SCHEMA = _schema(customer_id=ID, full_name=TEXT, account_type=TEXT, total_deposits=MONEY, total_withdrawals=MONEY,
                        net_difference=MONEY, final_balance=MONEY, customer_category=TEXT, suspicious_activity_count=COUNT)


class Books:
    """The stored tables under one folder, as of the last finished close."""

    def __init__(self, spark: SparkSession, path: str):
        path = path.rstrip("/")
        self.spark = spark
        self.closes = RunTable(f"{path}/closes", CLOSE_SCHEMA)
        self.ledger = RunTable(f"{path}/ledger", RAW_SCHEMAS["ledger_entries"])
        self.days = RunTable(f"{path}/days", DAY_SCHEMA, partition=("month",))
        self.standings = RunTable(f"{path}/standings", STANDING_SCHEMA)
        self.report = RunTable(f"{path}/activity_report", REPORT_SCHEMA)
        self.changes = RunTable(f"{path}/changes", CHANGE_SCHEMA)

    def finished(self) -> list[str]:
        """Ids of the finished closes, in order of time."""
        return self.closes.completed(self.spark)

    def read(self, table: RunTable) -> DataFrame:
        """The rows of all finished closes: for ``ledger``, ``days`` and ``changes``."""
        return table.read(self.spark, only=self.finished())

    def read_last(self, table: RunTable) -> DataFrame:
        """The rows of the last finished close: for ``standings`` and ``report``, which each close writes as a whole."""
        return table.read(self.spark, only=self.finished()[-1:])


def _sum_of(columns: list[str]) -> list[Column]:
    return [F.sum(c).cast(MONEY).alias(c) for c in columns]


def suspicious_day_steps(sums: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per customer and close of ``sums``: how many of its days became suspicious, less those that no longer are.

    ``earlier`` has the day sums of the closes before.
    """
    touched = sums.where(F.col("day").isNotNull())
    amounts = ["deposits", "withdrawals"]
    known = (earlier.join(touched.select("customer_id", "day"), ["customer_id", "day"], "left_semi")
             .groupBy("customer_id", "day").agg(*_sum_of(amounts)))
    # A customer's day has one row per close that added to it; the sums from before come first.
    so_far = Window.partitionBy("customer_id", "day").orderBy("close_date")
    after = (touched.select("customer_id", "day", "close_date", *amounts).unionByName(known, allowMissingColumns=True)
             .select("customer_id", "day", "close_date", *[F.sum(c).over(so_far).alias(c) for c in amounts])
             .withColumn("suspicious", is_suspicious_day().cast("long")))
    step = F.col("suspicious") - F.lag("suspicious", 1, 0).over(so_far)
    return (after.withColumn("step", step).where(F.col("close_date").isNotNull())
            .groupBy("customer_id", "close_date").agg(F.sum("step").alias("new_suspicious")))


def standings_by_close(sums: DataFrame, earlier: DataFrame, standings: DataFrame) -> DataFrame:
    """Each customer's standing before these closes (``close_date`` NULL) and after each one that touched it."""
    moved = (sums.groupBy("customer_id", "close_date").agg(*_sum_of(["balance"]))
             .join(suspicious_day_steps(sums, earlier), ["customer_id", "close_date"], "left"))
    opening = standings.select("customer_id", F.col("final_balance").alias("balance"),
                               F.col("suspicious_activity_count").alias("new_suspicious"))
    so_far = Window.partitionBy("customer_id").orderBy("close_date")
    after = (moved.unionByName(opening, allowMissingColumns=True)
             .select("customer_id", "close_date", money(F.sum("balance").over(so_far)).alias("final_balance"),
                     F.coalesce(F.sum("new_suspicious").over(so_far), F.lit(0)).alias("suspicious_activity_count"))
             .withColumn("customer_category", customer_category("final_balance")))
    return (after.withColumn("previous_category", F.lag("customer_category", 1, LOW_VALUE).over(so_far))
            .withColumn("previous_count", F.lag("suspicious_activity_count", 1, 0).over(so_far)))


def current_report(customers: DataFrame, days: DataFrame, standings: DataFrame, as_of: dt.date) -> DataFrame:
    """The activity report as of ``as_of`` from stored day sums and standings, without the ledger."""
    start = F.lit(months_before(as_of, REPORT_MONTHS))
    # The month is a folder, so older day sums are not opened.
    period = (days.where((F.col("month") >= F.trunc(start, "month")) & (F.col("day") >= start))
              .groupBy("customer_id").agg(*_sum_of(["period_deposits", "period_withdrawals"])))
    return (customers.select("customer_id", "full_name", "account_type").join(standings, "customer_id", "left")
            .join(period, "customer_id", "left")
            .select("customer_id", "full_name", "account_type", F.col("period_deposits").alias("total_deposits"),
                    F.col("period_withdrawals").alias("total_withdrawals"),
                    money(F.col("period_deposits") - F.col("period_withdrawals")).alias("net_difference"), "final_balance",
                    customer_category("final_balance").alias("customer_category"),
                    F.coalesce("suspicious_activity_count", F.lit(0)).alias("suspicious_activity_count")))


def _deliveries(ledger_entries: DataFrame, after: dt.date | None, upto: dt.date) -> DataFrame:
    def midnight(day: dt.date) -> Column:
        return F.lit(str(day + dt.timedelta(days=1))).cast("timestamp_ntz")

    rows = ledger_entries.where(F.col("recorded_at") < midnight(upto))
    return rows if after is None else rows.where(F.col("recorded_at") >= midnight(after))


def close_books(spark: SparkSession, ledger_entries: DataFrame, customers: DataFrame, path: str, upto: dt.date | None = None) -> Books:
    """Close every day after the last close up to ``upto`` (default: the last day delivered) in one run.

    Each day counts as a close of its own, so several days at once give the
    same changes as one run per day.
    """
    books = Books(spark, path)
    upto = upto or ledger_entries.agg(F.to_date(F.max("recorded_at"))).first()[0]
    finished = books.finished()
    after = dt.date.fromisoformat(finished[-1].split("_")[0]) if finished else None
    if upto is None or (after is not None and upto <= after):
        return books
    # The id says what the run takes in, so what a stopped run left behind is used again only by an equal one.
    run_id = f"{upto}_after_{after or 'nothing'}"

    new = first_deliveries(_deliveries(ledger_entries, after, upto))
    if finished:
        new = new.join(books.read(books.ledger).select("transaction_id"), "transaction_id", "left_anti")
    books.ledger.write(new, run_id)

    taken_in = customer_rows(enrich(books.ledger.read(spark, only=[run_id]))).withColumn("close_date", F.to_date("recorded_at"))
    per_day = customer_days(taken_in, by=["close_date"]).withColumn("month", F.trunc("day", "month"))
    books.days.write(per_day.select("customer_id", "day", "close_date", *[money(s).alias(s) for s in SUMS], "month"), run_id)

    sums = books.days.read(spark, only=[run_id])
    # As many values as the new transactions have months.
    months = [r.month for r in sums.select("month").where("month IS NOT NULL").distinct().collect()]
    earlier = books.read(books.days).where(F.col("month").isin(months))
    standings = standings_by_close(sums, earlier, books.read_last(books.standings)).persist(StorageLevel.DISK_ONLY)
    changed = ((F.col("customer_category") != F.col("previous_category"))
               | (F.col("suspicious_activity_count") != F.col("previous_count")))
    books.changes.write(standings.where(F.col("close_date").isNotNull() & changed)
                        .join(customers.select("customer_id"), "customer_id", "left_semi"), run_id)
    last = F.max(F.struct("close_date", "final_balance", "suspicious_activity_count")).alias("last")
    books.standings.write(standings.groupBy("customer_id").agg(last).select("customer_id", "last.*"), run_id)
    standings.unpersist()
    books.report.write(current_report(customers, books.days.read(spark, only=[*finished, run_id]),
                                      books.standings.read(spark, only=[run_id]), upto), run_id)
    books.closes.write(spark.createDataFrame([(upto,)], CLOSE_SCHEMA), run_id)
    return books
