"""Scans of the raw tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.sources.schemas import RAW_SCHEMAS, SUMMARY_SCHEMAS


def table_path(root: str, table: str) -> str:
    """Location of ``table`` under a data root that holds one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{table}.parquet"


def scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``table`` with its declared raw schema; no inference, pushdown intact."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(root, table))


def conform(df: DataFrame, table: str, schemas: dict[str, StructType] = RAW_SCHEMAS | SUMMARY_SCHEMAS) -> DataFrame:
    """Shape ``df`` to the declared schema of ``table``, a raw or a summary table.

    ``account_balance`` and ``daily_balance`` are summary tables unless
    ``schemas`` says otherwise: with ``RAW_SCHEMAS`` they are those of the core system.

    Columns come out in the declared order and types; a declared column the
    input lacks is added as NULL, and input columns the table does not declare
    are dropped. Values that do not fit their type become NULL (``try_cast``)
    instead of failing the load, so the validation jobs can report them.
    Column names match case-insensitively.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schemas[table].fields:
        source = present.get(field.name.lower())
        value = F.col(source).try_cast(field.dataType) if source else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a delivered feed of ``table`` in ``fmt`` (parquet, csv or json) under its declared schema.

    CSV files carry a header row. Text formats are parsed permissively: a value
    that does not parse becomes NULL rather than failing the read, and the
    validation jobs then report the row. Timestamps are read as wall-clock
    values without time zone.
    """
    schema = RAW_SCHEMAS[table]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported feed format: {fmt}")
