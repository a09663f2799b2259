"""Settings that hold for a part of a job."""

from __future__ import annotations

import pandas as pd

from ledgerspark.session import small_batches


def test_large_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        yield pd.DataFrame({"size": [int(b["x"].str.len().sum()) for b in batches]})

    rows = spark.range(0, 500, 1, 1).selectExpr("repeat('x', 20000) AS x").mapInPandas(sizes, "size long")
    with small_batches(spark, "1m"):
        found = [r["size"] for r in rows.collect()]
    assert sum(found) == 10_000_000
    assert max(found) < 2_000_000
    assert len(rows.collect()) == 1
