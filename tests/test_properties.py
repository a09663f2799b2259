"""Properties: results do not depend on block counts, row order or batching."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.operators.dedup import first_per_key
from ledgerspark.operators.prefix import running_total
from ledgerspark.operators.quantiles import median_bounds
from ledgerspark.plans import claims
from ledgerspark.sources.tables import scan

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 50)),
              st.one_of(st.none(), st.integers(-300, 300))),
    min_size=1, max_size=60)
SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _frame(spark, rows):
    data = [(i, k, t, None if v is None else Decimal(v) / 4) for i, (k, t, v) in enumerate(rows)]
    return data, spark.createDataFrame(data, "id bigint, k bigint, t int, v decimal(18,2)")


@SLOW
@given(rows=ROWS, width=st.integers(1, 120))
def test_running_total_any_blocks(spark, rows, width):
    data, df = _frame(spark, rows)
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    block = F.floor(F.coalesce("t", F.lit(51)) / width)
    got = {r.id: r.s for r in running_total(df, "k", order, "v", block, "s").collect()}
    want = {}
    for k in {r[1] for r in data}:
        acc = None
        for r in sorted((r for r in data if r[1] == k), key=lambda r: (r[2] is None, r[2] or 0, r[0])):
            if r[3] is not None:
                acc = r[3] if acc is None else acc + r[3]
            want[r[0]] = acc
    assert got == want


@SLOW
@given(rows=ROWS)
def test_median_bounds_any_order(spark, rows):
    data, df = _frame(spark, rows)
    got = {r.k: (r.n, r.lo, r.hi) for r in median_bounds(df.orderBy(F.rand(1)), ["k"], "v").collect()}
    want = {}
    for k in {r[1] for r in data}:
        vals = sorted(r[3] for r in data if r[1] == k and r[3] is not None)
        if vals:
            n = len(vals)
            want[k] = (n, vals[(n + 1) // 2 - 1], vals[n // 2])
    assert got == want


@SLOW
@given(rows=ROWS)
def test_first_per_key_is_minimum(spark, rows):
    data, df = _frame(spark, rows)
    got = {r.k: (r.t, r.id) for r in first_per_key(df.repartition(5), ["k"], ["t", "id"]).collect()}
    want = {}
    for r in data:
        key = (r[2] is not None, r[2] or 0, r[0])  # NULLs sort first in a struct minimum
        if r[1] not in want or key < want[r[1]][0]:
            want[r[1]] = (key, (r[2], r[0]))
    assert got == {k: v for k, (_, v) in want.items()}


def test_claim_batch_equals_split_batches(spark, sf001):
    requests = scan(spark, sf001, "claim_requests")
    claim_rows = scan(spark, sf001, "claims")
    policies = scan(spark, sf001, "policies")
    whole = claims.process_claims(requests, claim_rows, policies)
    first = claims.process_claims(requests.where(F.col("request_id") % 2 == 0), claim_rows, policies)
    second = claims.process_claims(requests.where(F.col("request_id") % 2 == 1), claim_rows, policies,
                                   decided=first)
    assert sorted(whole.collect()) == sorted(first.unionByName(second).collect())
