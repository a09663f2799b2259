"""The command line writes a job's result as a snapshot table."""

from __future__ import annotations

import tempfile

from ledgerspark import cli
from ledgerspark.plans import publishing


def test_job_command_writes_snapshot(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ledgerspark-cli-") + "/activity_report"
    cli.main(["job", "activity_report", "--data", sf0001, "--out", out])
    cli.main(["job", "activity_report", "--data", sf0001, "--out", out])
    table = publishing.read_snapshot(spark, out)
    assert table.count() == 100
    assert table.columns[0] == "customer_id"


def test_load_command_reads_csv_feeds(spark, sf0001):
    from ledgerspark.sources.schemas import RAW_SCHEMAS
    from ledgerspark.sources.sinks import RunTable
    from ledgerspark.sources.tables import scan
    work = tempfile.mkdtemp(prefix="ledgerspark-cli-")
    for table in ("bank_customers",):
        scan(spark, sf0001, table).write.option("header", True).csv(f"{work}/{table}.csv")
    cli.main(["load", "customers", "--data", work, "--format", "csv", "--target", f"{work}/t",
              "--quarantine", f"{work}/q", "--run-id", "r1"])
    accepted = RunTable(f"{work}/t", RAW_SCHEMAS["bank_customers"]).read(spark).count()
    rejected = RunTable(f"{work}/q", publishing._quarantine_schema(RAW_SCHEMAS["bank_customers"])).read(spark).count()
    assert accepted + rejected == scan(spark, sf0001, "bank_customers").count()
