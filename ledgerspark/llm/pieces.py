"""Subword encoding by a SentencePiece model, with giant texts split across tasks.

The ids of a text are those that the model itself gives: byte-pair encoding
merges neighbouring pieces in the order of the model's scores. A merge needs
its result in the vocabulary, so nothing is ever merged across two characters
that stand side by side in no piece, such as a letter and a space after it.
A text of ``CHUNK`` characters or more is cut at such borders, its parts are
encoded by themselves, and their ids are those of the whole text. A run of
characters without any border, such as one letter repeated, stays in one part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerspark.operators.skew import attach_by_key
from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import table_path

CHUNK = 16_384
SPACE = "▁"  # stands for a space in the vocabulary


@dataclass
class Vocabulary:
    """A SentencePiece model, which every Python worker loads from its bytes."""

    model: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """The model without its own space in front of every text, since a text's later parts get none."""
        model = ModelProto.FromString(Path(path).read_bytes())
        model.normalizer_spec.add_dummy_prefix = False
        return cls(model.SerializeToString())

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def __getstate__(self) -> dict[str, bytes]:
        return {"model": self.model}

    def texts(self) -> list[bytes]:
        """The text of every id; the ids of single bytes have that byte."""
        model = self.processor
        names = [(i, model.id_to_piece(i)) for i in range(model.vocab_size())]
        return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in names]

    @cached_property
    def neighbours(self) -> set[str]:
        """All pairs of characters that stand side by side in a piece."""
        model = self.processor
        names = [model.id_to_piece(i) for i in range(model.vocab_size()) if not model.is_byte(i)]
        return {name[i:i + 2] for name in names for i in range(len(name) - 1)}

    def encode_part(self, part: str) -> bytes:
        """Ids (little-endian, 32 bits) of a text, or of a part of one between borders."""
        return np.array(self.processor.encode(part), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, which gets a space in front unless it is empty."""
        return self.encode_part(f" {text}" if text else "")

    def cut(self, text: str, chunk: int) -> Iterator[str]:
        """The parts of a whole text, each up to the first border after ``chunk`` characters."""
        text = f" {text}".replace(" ", SPACE)
        start, neighbours = 0, self.neighbours
        while start < len(text):
            end = start + chunk
            while end < len(text) and text[end - 1:end + 1] in neighbours:
                end += 1
            yield text[start:end]
            start = end


def _encode_short(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [vocabulary.encode(t) for t in batch["text"]]})

    return docs.mapInPandas(run, "doc_id long, ids binary")


def _encode_giant(docs: DataFrame, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    """Like ``_encode_short`` for texts of a chunk or more; equal texts are encoded once."""
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    parts_path, rows_path = scratch_path(spark, "pieces-parts"), scratch_path(spark, "pieces-rows")
    keyed.select("doc_id", "key").write.parquet(rows_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                parts = list(vocabulary.cut(text, chunk))
                yield pd.DataFrame({"key": key, "part": range(len(parts)), "text": parts})

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["key", "part"]].assign(ids=[vocabulary.encode_part(t) for t in batch["text"]])

    (keyed.dropDuplicates(["key"]).select("key", "text").mapInPandas(cut, "key long, part int, text string")
     .repartition("key", "part").write.parquet(parts_path))
    whole = (spark.read.parquet(parts_path).mapInPandas(encoded, "key long, part int, ids binary")
             .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
             .select("key", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids")))
    return attach_by_key(spark.read.parquet(rows_path), whole, ["key"], ["doc_id"]).select("doc_id", "ids")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text, ...): doc_id and ids (little-endian, 32 bits).

    NULL texts count as empty and have no ids. Repeated rows give repeated
    results, a NULL doc_id stays NULL, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    short = F.length("text") < chunk
    return (_encode_short(rows.where(short), vocabulary)
            .unionByName(_encode_giant(rows.where(~short), vocabulary, chunk)))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``text`` of every row (doc_id, ids) that ``encode_documents`` gave.

    The model takes the character U+2581 for a space, so it comes back as one.
    """
    texts = vocabulary.texts()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [b"".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [f.decode()[1:] for f in found]})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")


def vocabulary_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded into subword pieces."""
    docs = spark.read.parquet(table_path(root, "documents"))
    encoded = encode_documents(docs, Vocabulary.load(vocabulary_file()))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                          F.crc32("ids").alias("ids_crc32"), "ids")
