"""Command line: run a job, a load or a claim run against a data root.

    python -m ledgerspark.cli job activity_report --data ROOT --out PATH
    python -m ledgerspark.cli load-ledger --data ROOT --target PATH --quarantine PATH --run-id ID
    python -m ledgerspark.cli load customers --data ROOT --target PATH --quarantine PATH --run-id ID
                             [--format csv|json]
    python -m ledgerspark.cli claims --data ROOT --out PATH --run-id ID [--unchecked]

    python -m ledgerspark.cli setup --data ROOT --target PATH --run-id ID
    python -m ledgerspark.cli watch-risk --data ROOT --out PATH [--every "1 minute"]
    python -m ledgerspark.cli close-books --data ROOT --out PATH [--upto DATE]

``close-books`` takes in the ledger deliveries of every day since the last close.
``setup`` loads all seven bank tables together. ``watch-risk`` follows the
ledger feed and alerts on customers that become high risk; with ``--every`` it
runs until it is stopped, and a new start goes on where the last one ended.
``job`` writes the job's result as a new snapshot version under ``--out``.
Submit with ``spark-submit`` on a cluster; the master comes from there.
"""

from __future__ import annotations

import argparse
import datetime as dt

from ledgerspark import jobs
from ledgerspark.plans import publishing
from ledgerspark.plans.closing import close_books
from ledgerspark.plans.setup import BANK_TABLES, set_up_bank
from ledgerspark.session import build_session
from ledgerspark.sources.schemas import RAW_SCHEMAS
from ledgerspark.sources.tables import read_feed, scan, table_path
from ledgerspark.streaming.risk import run_monitor


class _LazyTables(dict):
    """Tables read on first use, so a load reads only the feeds it checks against."""

    def __init__(self, read):
        super().__init__()
        self._read = read

    def __missing__(self, table: str):
        if table not in RAW_SCHEMAS:
            raise KeyError(table)
        self[table] = self._read(table)
        return self[table]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerspark")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out", required=True)
    for name in ("load-ledger", "load"):
        p = sub.add_parser(name)
        if name == "load":
            p.add_argument("table", choices=sorted(publishing.KEYED_LOADS))
        p.add_argument("--data", required=True)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"],
                       help="format of the delivered feeds, found as <data>/<table>.<format>")
        p.add_argument("--target", required=True)
        p.add_argument("--quarantine", required=True)
        p.add_argument("--run-id", required=True)
    claims = sub.add_parser("claims")
    claims.add_argument("--data", required=True)
    claims.add_argument("--out", required=True)
    claims.add_argument("--run-id", required=True)
    claims.add_argument("--unchecked", action="store_true", help="process every request by the naive procedure")
    bank = sub.add_parser("setup")
    bank.add_argument("--data", required=True)
    bank.add_argument("--target", required=True)
    bank.add_argument("--run-id", required=True)
    watch = sub.add_parser("watch-risk")
    watch.add_argument("--data", required=True)
    watch.add_argument("--out", required=True, help="folder of alerts, state and progress, kept between starts")
    watch.add_argument("--every", help="how often to take in what has arrived; without it, once")
    close = sub.add_parser("close-books")
    close.add_argument("--data", required=True)
    close.add_argument("--out", required=True, help="folder of the stored books, kept between closes")
    close.add_argument("--upto", type=dt.date.fromisoformat, help="last day to close; without it, the last one delivered")
    args = parser.parse_args(argv)

    spark = build_session()

    def feed(table: str):
        fmt = getattr(args, "format", "parquet")
        if fmt == "parquet":
            return scan(spark, args.data, table)
        return read_feed(spark, f"{args.data.rstrip('/')}/{table}.{fmt}", table, fmt)

    if args.command == "job":
        publishing.write_snapshot(getattr(jobs, f"{args.name}_job")(spark, args.data), args.out)
    elif args.command == "load-ledger":
        publishing.load_ledger(feed("ledger_entries"), feed("bank_customers"),
                               args.target, args.quarantine, args.run_id)
    elif args.command == "load":
        tables = _LazyTables(feed)
        publishing.load_keyed(args.table, tables, args.target, args.quarantine, args.run_id)
    elif args.command == "setup":
        set_up_bank(spark, {t.feed: feed(t.feed) for t in BANK_TABLES}, args.target, args.run_id)
    elif args.command == "watch-risk":
        run_monitor(spark, table_path(args.data, "ledger_entries"), args.out, args.every)
    elif args.command == "close-books":
        close_books(spark, feed("ledger_entries"), feed("bank_customers"), args.out, args.upto)
    elif args.command == "claims":
        run = publishing.run_unchecked_claims if args.unchecked else publishing.run_claims
        run(spark, scan(spark, args.data, "claim_requests"), scan(spark, args.data, "claims"),
            scan(spark, args.data, "policies"), args.out, args.run_id)


if __name__ == "__main__":
    main()
