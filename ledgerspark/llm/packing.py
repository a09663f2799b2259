"""Concatenate-and-cut packing of tokenized documents into fixed-length sequences.

All documents form one long stream of token ids, each followed by an end id,
and the stream is cut every ``length`` ids. Two passes place every document
without a global sort: the first tokenizes each input partition, notes where
in the partition every document starts, and stores the ids; prefix sums over
the partitions' totals then give global offsets; the second cuts the stored
ids at the window edges. A document that crosses an edge gives one boundary
record per window. Only the very last sequence can be short.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import table_path

LENGTH = 1024
END_ID = 0
REMEMBERED_PARTS = 700_000
ID_BYTES = 4

# The tokenizer never joins a word to a space behind it or a letter to a
# punctuation mark or line break behind it, so texts can be cut at those places
# and each part tokenized by itself.
LETTER, MARK = "[A-Za-zÀ-ɏ]", r"[.,;:!?\n]"
PART = re.compile(rf" ?{LETTER}+(?={MARK})|[\s\S][^ ]*(?: +(?!\S)[^ ]*)*")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PartEncoder:
    """Encodes whole texts, remembering the ids of parts that come again."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_PARTS):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > self.remembered:
            self.known.clear()
        parts = [PART.findall(t) for t in texts]
        new = list(filterfalse(self.known.__contains__, set().union(*parts)))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((w, pack_ids(x.ids)) for w, x in zip(new, found, strict=True))
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


@cache
def part_encoder(definition: str, remembered: int) -> PartEncoder:
    """One encoder per Python worker, which serves many tasks."""
    return PartEncoder(definition, remembered)


def tokenize(docs: DataFrame, definition: str, end_id: int = END_ID, remembered: int = REMEMBERED_PARTS) -> DataFrame:
    """Rows (doc_id, part, place, tokens, ids): the documents' ids and where they start in their partition."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, at = part_encoder(definition, remembered), TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, len(batch), 256):
                rows = batch.iloc[k:k + 256]
                ids = [x + end for x in encoder.encode(rows["text"].tolist())]
                tokens = np.array([len(x) // ID_BYTES for x in ids], np.int64)
                ends = at + np.cumsum(tokens)
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "part": part, "place": ends - tokens,
                                    "tokens": tokens, "ids": ids})
                at = int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, part long, place long, tokens long, ids binary")


def pack(docs: DataFrame, definition: str, length: int = LENGTH, end_id: int = END_ID,
         remembered: int = REMEMBERED_PARTS) -> DataFrame:
    """Cut the token stream of ``docs`` (doc_id, text, ...) into sequences of ``length`` ids.

    ``definition`` is the JSON text of a byte-level tokenizer. Returns one row
    per piece: doc_id, start (ids of the document before the piece), length,
    ids (little-endian 32-bit numbers), doc_tokens (with the end id),
    sequence_id and offset in the sequence. NULL and empty texts are a single
    end id; repeated rows and NULL doc_ids are packed like any other; other
    columns are ignored; no documents give no pieces. The tokenizer's special
    strings inside a text get their special ids. A Python worker keeps the ids of
    up to ``remembered`` text parts, about 200 bytes each, for its later tasks.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "packing")
    tokenize(docs, definition, end_id, remembered).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    # One small row per input partition, so the size is bounded by the number of tasks of the first pass.
    bases = F.broadcast(totals.select("part", before.alias("base")))
    placed = stored.join(bases, "part").withColumn("at", F.col("base") + F.col("place"))

    def piece(sequence):
        first = F.greatest(sequence * length, F.col("at"))
        size = F.least((sequence + 1) * length, F.col("at") + F.col("tokens")) - first
        start = first - F.col("at")
        ids = F.substring("ids", (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int"))
        return F.struct(start.alias("start"), size.alias("length"), ids.alias("ids"), sequence.alias("sequence_id"),
                        (first - sequence * length).alias("offset"))

    windows = F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + tokens - 1) div {length}"))
    return (placed.select("doc_id", F.col("tokens").alias("doc_tokens"), F.inline(F.transform(windows, piece)))
            .select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"))


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(table_path(root, "documents")), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
