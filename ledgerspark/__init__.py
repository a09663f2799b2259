"""Spark jobs for a retail bank's ledger and its insurance claims desk.

The package turns raw ledger, customer and claims tables into activity and
fraud reports, claim adjudication outputs, data-quality reports, derived
snapshot tables and streaming views. Every job is a DataFrame plan that
Catalyst optimises; nothing is pulled through the Spark driver.

Layout:
    sources/    declared schemas, table scans, table sinks
    functions/  column rules shared by every job (days, signs, tiers, ...)
    operators/  reusable DataFrame building blocks (dedup, medians, prefix sums)
    plans/      the business jobs, one module per area
    streaming/  Structured Streaming versions of the ledger and claims jobs
    jobs.py     one function per named job, taking (spark, data_root)
"""

__version__ = "0.1.0"
