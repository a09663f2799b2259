"""As-of joins that stay spread out when one key holds a large share of rows.

Each row gets the latest event of its key that is not later than the row.
Rows and events are put together in order of time and every row takes the last
event before it. A window over a whole key would put a busy customer on one
task, so the order is cut into blocks: within a block the last event is found
by a window, and the one with which the block opens comes from a window over
the blocks' last events. Keys that are known to stay small need no blocks: one
window over narrow rows is enough, and what follows can use its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_event(rows: DataFrame, events: DataFrame, keys: list[str], time: str, values: list[str],
                 block: Column | None = None, tie: list[str] | None = None) -> DataFrame:
    """Add the columns ``values`` of the latest event with the row's ``keys`` and a ``time`` up to the row's, else NULL.

    ``block`` is an expression over ``time`` that never falls as time goes on;
    leave it out if no key has more rows and events than one task can sort.
    Of events at the same time, the last in the order of the columns ``tie``
    counts, or of ``values`` without them. A NULL key or time matches nothing;
    every row comes out once.
    """
    if block is None:
        return _latest_in_key(rows, events, keys, time, values, tie)
    event = F.struct(F.struct(*(tie or values)).alias("tie"), F.struct(*values).alias("values"))
    both = (rows.select(*keys, time, F.struct(*rows.columns).alias("_row"))
            .unionByName(events.dropna(subset=[*keys, time]).select(*keys, time, event.alias("_event")), allowMissingColumns=True)
            .withColumn("_block", block))
    # At one moment events come first, so that a row sees them.
    order = [F.col(time), F.col("_row").isNotNull(), F.col("_event.tie")]
    in_block = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_inside", F.last("_event", ignorenulls=True).over(in_block)).where("_row IS NOT NULL")
    newest = F.max(F.when(F.col("_event").isNotNull(), F.struct(time, "_event")))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    openings = (both.groupBy(*keys, "_block").agg(newest.alias("_newest"))
                .select(*keys, "_block", F.last("_newest", ignorenulls=True).over(earlier).alias("_open")))
    found = F.when(F.col(time).isNotNull(), F.coalesce("_inside.values", "_open._event.values"))
    return (inside.join(openings, [*keys, "_block"], "left").select("_row", found.alias("_found"))
            .select("_row.*", *[F.col(f"_found.{v}").alias(v) for v in values]))


def _latest_in_key(rows: DataFrame, events: DataFrame, keys: list[str], time: str, values: list[str],
                   tie: list[str] | None) -> DataFrame:
    """``latest_event`` with one window per key; the result stays divided by ``keys`` and sorted by them and ``time``."""
    ties = [F.struct(*tie).alias("_tie")] if tie else []
    known = events.dropna(subset=[*keys, time]).select(*keys, time, F.struct(*values).alias("_event"), *ties)
    both = rows.withColumn("_row", F.lit(True)).unionByName(known, allowMissingColumns=True)
    # At one moment events come first, so that a row sees them.
    so_far = (Window.partitionBy(*keys).orderBy(time, F.col("_row").asc_nulls_first(), "_tie" if tie else "_event")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (both.withColumn("_found", F.last("_event", ignorenulls=True).over(so_far)).where("_row")
            .select(*rows.columns, *[F.col(f"_found.{v}").alias(v) for v in values]))
