"""Setting up the whole bank database in one run.

The seven bank tables refer to each other, so they are loaded parents first
and every row is checked against the rows that were accepted before it: a
rejected customer takes its transactions, and the notes on these, with it.

Each table's accepted and rejected rows are stored under the run's id. A run
counts once its list of outcomes is stored, which happens last, so readers see
all seven tables of a run or none. A run that stopped continues with the
tables it lacks, and one that finished is not repeated.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.plans.quality import DUPLICATE_KEY, first_reason
from ledgerspark.sources.schemas import (MAX_LEDGER_AMOUNT, RAW_SCHEMAS, SCORE_RANGE, TEXT_LIMITS,
                                         TRANSACTIONS_SCHEMA)
from ledgerspark.sources.sinks import RunTable

ACCEPTED = "accepted"
UNKNOWN_REFERENCE, TOO_LONG, OUT_OF_RANGE = "unknown reference", "too long", "out of range"

OUTCOME_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("row_count", T.LongType())])


def _declared(table: str, **types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in RAW_SCHEMAS[table]])


class BankTable(NamedTuple):
    """A table of the bank database: its key is the first column of its feed."""

    name: str
    feed: str
    schema: T.StructType
    reference: tuple[str, str] | None = None  # (column, table whose key it names)
    order: tuple[str, ...] = ()  # columns that say which of several rows came first


MONEY_12 = T.DecimalType(12, 2)
# Parents come before the tables that refer to them.
BANK_TABLES = [
    BankTable("customers", "bank_customers", RAW_SCHEMAS["bank_customers"]),
    BankTable("transactions", "ledger_entries", TRANSACTIONS_SCHEMA, ("customer_id", "customers"), ("recorded_at",)),
    BankTable("account_balance", "account_balance", _declared("account_balance", balance=MONEY_12),
              ("customer_id", "customers")),
    BankTable("daily_balance", "daily_balance", _declared("daily_balance", balance=MONEY_12),
              ("customer_id", "customers")),
    BankTable("evaluates", "evaluates", RAW_SCHEMAS["evaluates"], ("customer_id", "customers")),
    BankTable("suspicious_activity", "suspicious_activity", RAW_SCHEMAS["suspicious_activity"],
              ("customer_id", "customers")),
    BankTable("suspicious_transactions", "suspicious_transactions", RAW_SCHEMAS["suspicious_transactions"],
              ("transaction_id", "transactions")),
]


def _key(table: BankTable) -> str:
    return RAW_SCHEMAS[table.feed].fieldNames()[0]


def _broken_rule(table: BankTable) -> Column:
    """The first rule a row breaks by itself, else NULL."""
    rules = []
    if table.reference:
        rules.append((F.col(table.reference[0]).isNotNull() & F.col("_known").isNull(), UNKNOWN_REFERENCE))
    rules += [(F.char_length(column) > limit, TOO_LONG) for column, limit in TEXT_LIMITS.get(table.feed, {}).items()]
    columns = RAW_SCHEMAS[table.feed].fieldNames()
    rules += [(F.abs(column) > F.lit(Decimal(MAX_LEDGER_AMOUNT)), OUT_OF_RANGE)
              for column in ("amount", "balance") if column in columns]
    if "score" in columns:
        rules.append((~F.col("score").between(*SCORE_RANGE), OUT_OF_RANGE))
    return first_reason(*rules) if rules else F.lit(None).cast("string")


def judge(rows: DataFrame, table: BankTable, parents: DataFrame | None = None, taken: DataFrame | None = None) -> DataFrame:
    """Rows of a feed with their ``outcome`` and how many ``deliveries`` had it.

    The first row per key that breaks no rule is accepted; all that follow it,
    copies included, repeat its key. ``parents`` are the accepted rows that the
    table refers to, ``taken`` those it holds already; both have unique keys,
    so a busy customer's join can be split. Copies are counted before anything
    else, so however often a row was delivered, it is compared once.
    """
    key = _key(table)
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    if parents is not None:
        column = table.reference[0]
        versions = versions.join(parents.select(F.col(column), F.lit(True).alias("_known")), column, "left")
    versions = versions.withColumn("_broken", _broken_rule(table))
    place = F.struct(*table.order, *[c for c in rows.columns if c != key and c not in table.order])
    first = F.min(F.when(F.col("_broken").isNull(), place)).over(Window.partitionBy(key))
    versions = versions.withColumn("_place", place).withColumn("_first", first)
    if taken is not None:
        versions = versions.join(taken.select(key, F.lit(True).alias("_taken")), key, "left")
    else:
        versions = versions.withColumn("_taken", F.lit(None).cast("boolean"))
    one, all_of_them = F.lit(1).cast("long"), F.col("_n")
    outcomes = (
        F.when(F.col("_taken") | (F.col("_place") > F.col("_first")),
               F.array(F.struct(F.lit(DUPLICATE_KEY).alias("outcome"), all_of_them.alias("deliveries"))))
        .when(F.col("_place") == F.col("_first"),
              F.array(F.struct(F.lit(ACCEPTED).alias("outcome"), one.alias("deliveries")),
                      F.struct(F.lit(DUPLICATE_KEY).alias("outcome"), (all_of_them - 1).alias("deliveries"))))
        .otherwise(F.array(F.struct(F.col("_broken").alias("outcome"), all_of_them.alias("deliveries")))))
    return versions.select(*rows.columns, F.inline(outcomes)).where(F.col("deliveries") > 0)


def _stores(path: str, table: BankTable) -> tuple[RunTable, RunTable]:
    rejected = T.StructType([*RAW_SCHEMAS[table.feed].fields, T.StructField("reject_reason", T.StringType()),
                             T.StructField("deliveries", T.LongType())])
    return RunTable(f"{path}/{table.name}", table.schema), RunTable(f"{path}/{table.name}_rejected", rejected)


def _outcomes(path: str) -> RunTable:
    return RunTable(f"{path}/outcomes", OUTCOME_SCHEMA)


def _declared_values(accepted: DataFrame, schema: T.StructType) -> DataFrame:
    return accepted.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def set_up_bank(spark: SparkSession, feeds: dict[str, DataFrame], path: str, run_id: str) -> DataFrame:
    """Load the seven bank tables from ``feeds`` into ``path``; returns (table_name, outcome, row_count).

    A later run adds to the tables of earlier ones: their rows count as
    accepted before, for keys and for references.
    """
    path = path.rstrip("/")
    outcomes = _outcomes(path)
    earlier = [r for r in outcomes.completed(spark) if r != run_id]
    if not outcomes.has_run(spark, run_id):
        accepted: dict[str, DataFrame] = {}
        for table in BANK_TABLES:
            target, rejected = _stores(path, table)
            if not (target.has_run(spark, run_id) and rejected.has_run(spark, run_id)):
                judged = judge(feeds[table.feed], table, accepted[table.reference[1]] if table.reference else None,
                               target.read(spark, only=earlier) if earlier else None).persist(StorageLevel.DISK_ONLY)
                is_accepted = F.col("outcome") == ACCEPTED
                target.write(_declared_values(judged.where(is_accepted), table.schema), run_id)
                rejected.write(judged.where(~is_accepted).withColumnRenamed("outcome", "reject_reason"), run_id)
                judged.unpersist()
            accepted[table.name] = target.read(spark, only=[*earlier, run_id])
        outcomes.write(_count_outcomes(spark, path, run_id), run_id)
    return outcomes.read(spark, only=[run_id])


def _count_outcomes(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    counts = None
    for table in BANK_TABLES:
        target, rejected = (store.read(spark, only=[run_id]) for store in _stores(path, table))
        both = (target.select(F.lit(ACCEPTED).alias("outcome"), F.lit(1).cast("long").alias("deliveries"))
                .union(rejected.select("reject_reason", "deliveries")))
        rows = both.groupBy("outcome").agg(F.sum("deliveries").alias("row_count")).select(
            F.lit(table.feed).alias("table_name"), "outcome", "row_count")
        counts = rows if counts is None else counts.union(rows)
    return counts


def bank_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The seven tables with the rows of all finished runs."""
    path = path.rstrip("/")
    finished = _outcomes(path).completed(spark)
    return {table.name: _stores(path, table)[0].read(spark, only=finished) for table in BANK_TABLES}
