"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, sf_dir) and does all of its work on
the rows that the stage before it kept. ``run`` writes every stage's result
as Parquet under the session's shared checkpoint folder and hands on what it
reads back, so a lost executor costs one stage's tasks and never the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.packing import pack, tokenizer_definition
from ledgerspark.llm.secrets import redact_secrets
from ledgerspark.llm.simhash import drop_near_duplicates
from ledgerspark.llm.toxicity import drop_toxic
from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import table_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in every text by a mark; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 1024 tokens, one row per piece."""
    # Python workers still hold memory of the stages before, so this one remembers less than packing by itself does.
    return pack(docs, tokenizer_definition(), remembered=250_000)


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
