"""Claims decided as requests arrive, over a restart, and requests that cannot be decided."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerspark.sources.schemas import RAW_SCHEMAS
from ledgerspark.streaming import claims as claim_streams

DAY = dt.date(2024, 6, 1)


def test_restart_and_quarantine(spark):
    work = tempfile.mkdtemp(prefix="ledgerspark-requests-")
    os.makedirs(f"{work}/requests")
    amount = Decimal("50.00")
    claims = spark.createDataFrame(
        [(1, 7, 1, amount, DAY, "Pending", None), (2, 7, 1, Decimal("150.00"), DAY, "Pending", None),
         (3, 7, 1, amount, DAY, "Pending", None), (3, 7, 1, amount, DAY, "Pending", None)], RAW_SCHEMAS["claims"])
    policies = spark.createDataFrame([(1, 7, Decimal("100.00"), "Active")], RAW_SCHEMAS["policies"])
    # Requests made up for the test: claim 1 is asked for in both deliveries, 3 is ambiguous, 9 and NULL are unknown.
    deliveries = [[(10, 1), (11, 3), (12, None)], [(13, 1), (14, 2), (15, 9), (16, None), (17, 3)]]
    for i, rows in enumerate(deliveries):
        hours = [dt.datetime(2024, 6, 1 + i, h) for h in range(len(rows))]
        pq.write_table(pa.table({"request_id": pa.array([r[0] for r in rows], pa.int64()),
                                 "claim_id": pa.array([r[1] for r in rows], pa.int64()),
                                 "requested_at": pa.array(hours, pa.timestamp("us"))}), f"{work}/requests/{i}.parquet")
        claim_streams.decide_claims(spark, f"{work}/requests", claims, policies, f"{work}/out", f"{work}/progress")
    outcomes = claim_streams.read_outcomes(spark, f"{work}/out")
    decided = {r.claim_id: (r.status, r.resolution_date) for r in claim_streams.decisions(outcomes).collect()}
    assert decided == {1: ("Approved", dt.datetime(2024, 6, 1, 0)), 2: ("Rejected", dt.datetime(2024, 6, 2, 1))}
    assert sorted(r.request_id for r in claim_streams.quarantine(outcomes).collect()) == [11, 12, 15]
    assert [r.claim_id for r in claim_streams.payments(outcomes).collect()] == [1]
