"""Running sums that stay spread out when one customer holds a large share of rows.

A plain ``sum().over(partitionBy(customer).orderBy(time))`` puts each
customer on one task. Here every row names its block, a contiguous stretch of
the running order computed from the row's own values, so all readers and
retried tasks agree on it. A row's running sum is the sum within its
(customer, block) plus the customer's total of earlier blocks; those openings
come from a window over per-block totals, at most one row per block and
customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding
IDS_PER_BLOCK = 1_000_000


def time_blocks(time: str, row_id: str) -> Column:
    """Blocks for rows ordered by ``time`` (NULL last), then ``row_id``.

    A block is an hour. Feeds that carry dates only put all of a day's rows on
    the hour, so the rows exactly on an hour, and those without a time, are
    divided further by ranges of their ids.
    """
    moment = F.col(time)
    hour = F.date_trunc("hour", moment).cast("timestamp_ntz")
    on_hour = F.coalesce(moment.cast("timestamp_ntz") == hour, F.lit(True))
    return F.struct(moment.isNull().alias("undated"), F.coalesce(hour.cast("string"), F.lit("")).alias("hour"),
                    (~on_hour).alias("later"),
                    F.when(on_hour, F.floor(F.coalesce(F.col(row_id), F.lit(0)) / IDS_PER_BLOCK))
                    .otherwise(F.lit(0)).alias("ids"))


def running_total(df: DataFrame, key: str | list[str], order: list[Column], value: str, block: Column,
                  out: str = "running_total", total_out: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    ``key`` is one column or a list of columns; ``order`` lists sort
    expressions (with their NULL placement) that order a key's rows totally.
    ``block`` is never NULL and never falls along that order. NULL values are
    skipped; the total is NULL until a value has occurred. With
    ``total_out``, also add the key's overall sum, taken from the same
    per-block totals.
    """
    keys = [key] if isinstance(key, str) else list(key)
    blocked = df.withColumn("_block", block)
    in_block = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(UNBOUNDED, 0)
    with_in = blocked.withColumn("_in", F.sum(value).over(in_block))
    totals = blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_bt"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(UNBOUNDED, -1)
    extra = [F.sum("_bt").over(Window.partitionBy(*keys)).alias(total_out)] if total_out else []
    openings = totals.select(*keys, "_block", F.sum("_bt").over(earlier).alias("_open"), *extra)
    joined = with_in.join(openings, [*keys, "_block"], "left")
    total = F.when(F.col("_open").isNull(), F.col("_in")).otherwise(
        F.col("_open") + F.coalesce(F.col("_in"), F.lit(0)))
    return joined.withColumn(out, total).drop("_in", "_open", "_block")
