"""Exact BM25 top-k search with block-max pruning over sharded inverted indexes.

Documents are indexed in shards of bounded size, in order of length, so that a
block of ``BLOCK`` documents holds similar ones. For a query, the rare words'
scores are added up from their postings. Common words are in most documents
anyway, so a shard keeps their contributions as a matrix, with the highest
values of each block. These bound every score in a block; the most promising
blocks are scored first, and a block whose bound cannot reach the k-th best
score so far is skipped. Many queries are taken at once, which turns the scores
of common words into matrix products. Those are in single precision and only
choose the documents whose scores are then computed in double precision.
Scores use statistics of the whole corpus, so the shards' results can be merged
exactly.

Queries are taken in blocks of bounded size, each of which goes to all shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.linking import expand_ranges
from ledgerspark.session import scratch_path, small_batches
from ledgerspark.sources.tables import table_path

K1, B = 1.2, 0.75
BLOCK = 128
SHARD_POSTINGS, SHARD_DOCS = 4_000_000, 8192
QUERIES_AT_ONCE, TERMS_AT_ONCE = 4096, 2_000_000
FIRST_BLOCKS = 4
# Words in at least this share of the documents are common; a block of queries has at most so many.
COMMON_SHARE, COMMON_TERMS = 0.04, 512
SCORED_AT_ONCE = 256
# Bounds the relative error of sums in single precision.
SLACK = 1e-4
WORD = re.compile(r"\w+")
SHARD = "doc_ids binary, lengths binary, terms binary, starts binary, docs binary, counts binary"


class Hashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) >> 1
        return value


def terms_of(text: str | None, hashes: Hashes) -> np.ndarray:
    """A hash for every word of the text, in lower case."""
    return np.array(list(map(hashes.__getitem__, WORD.findall((text or "").lower()))), np.int64)


def index_shards(docs: DataFrame) -> DataFrame:
    """Inverted indexes over ``docs`` (doc_id, text), one row per shard."""

    def shard(ids: list[int], found: list[tuple[np.ndarray, np.ndarray, int]]) -> pd.DataFrame:
        by_length = np.argsort([n for _, _, n in found], kind="stable")
        ids, found = [ids[i] for i in by_length], [found[i] for i in by_length]
        terms = np.concatenate([t for t, _, _ in found])
        owners = np.repeat(np.arange(len(found), dtype=np.int32), [len(t) for t, _, _ in found])
        counts = np.concatenate([c for _, c, _ in found]).astype(np.int32)
        order = np.argsort(terms, kind="stable")
        known, starts = np.unique(terms[order], return_index=True)
        parts = (np.array(ids, np.int64), np.array([n for _, _, n in found], np.int64), known,
                 np.append(starts, len(terms)).astype(np.int64), owners[order], counts[order])
        return pd.DataFrame({name.split()[0]: [a.tobytes()] for name, a in zip(SHARD.split(", "), parts, strict=True)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, ids, found, size = Hashes(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = terms_of(text, hashes)
                ids.append(doc_id)
                found.append((*np.unique(words, return_counts=True), len(words)))
                size += len(found[-1][0]) + 1
                if size >= SHARD_POSTINGS or len(ids) >= SHARD_DOCS:
                    yield shard(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield shard(ids, found)

    return docs.select("doc_id", "text").mapInPandas(run, SHARD)


class Queries(NamedTuple):
    """A block of queries: the terms of query i are at ``starts[i]`` to ``starts[i + 1]`` of ``places`` and ``weights``."""

    ids: np.ndarray
    starts: np.ndarray
    places: np.ndarray  # in ``terms``
    weights: np.ndarray  # inverse document frequency times the term's count in the query
    terms: np.ndarray  # all terms of the block, sorted
    common: np.ndarray  # places of the common ones

    def common_weights(self) -> np.ndarray:
        """The weight of each common term (column) in each query (row)."""
        column = np.full(len(self.terms), -1)
        column[self.common] = np.arange(len(self.common))
        of_term, query = column[self.places], np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        weights = np.zeros((len(self.ids), len(self.common)))
        weights[query[of_term >= 0], of_term[of_term >= 0]] = self.weights[of_term >= 0]
        return weights


class Shard:
    """One shard's postings with their BM25 contributions, prepared for a block of queries."""

    def __init__(self, row: pd.Series, mean_length: float, queries: Queries):
        self.doc_ids, lengths, terms, starts = (np.frombuffer(row[c], np.int64)
                                                for c in ("doc_ids", "lengths", "terms", "starts"))
        self.docs, counts = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("docs", "counts"))
        norm = (K1 * (1 - B + B * lengths / max(mean_length, 1e-9))).astype(np.float64)
        self.impacts = counts * (K1 + 1) / (counts + norm[self.docs])
        # The postings of each of the block's terms; common ones are moved to the matrix.
        at = np.searchsorted(terms, queries.terms)
        known = np.append(terms, -1)[at] == queries.terms
        self.start, self.stop = np.where(known, starts[at], 0), np.where(known, np.append(starts, 0)[at + 1], 0)
        column, posting = expand_ranges(self.start[queries.common], self.stop[queries.common])
        self.stop[queries.common] = self.start[queries.common]
        self.common = np.zeros((-(-len(self.doc_ids) // BLOCK) * BLOCK, len(queries.common)))
        self.common[self.docs[posting], column] = self.impacts[posting]
        self.blocks = self.common.astype(np.float32).reshape(-1, BLOCK, len(queries.common))
        self.highest = self.blocks.max(axis=1)

    def search(self, queries: Queries, common_weights: np.ndarray, k: int,
               least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, and ids and scores of documents with a term of it.

        Among them are the shard's best ``k``, apart from those below the query's ``least``.
        """
        for first in range(0, len(queries.ids), SCORED_AT_ONCE):
            yield from self._search(queries, common_weights, k, least, first, min(first + SCORED_AT_ONCE, len(queries.ids)))

    def _search(self, queries: Queries, common_weights: np.ndarray, k: int, least: np.ndarray,
                first: int, last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        n, size = last - first, len(self.common)
        rare = np.empty((n, size))
        for i in range(n):
            mine = slice(*queries.starts[first + i:first + i + 2])
            places = queries.places[mine]
            start, stop = self.start[places], self.stop[places]
            posting = expand_ranges(start, stop)[1]
            rare[i] = np.bincount(self.docs[posting], np.repeat(queries.weights[mine], stop - start) * self.impacts[posting], size)
        rare = rare.reshape(n, -1, BLOCK)
        asked = common_weights[first:last].astype(np.float32)
        bounds = (rare.max(axis=2) + asked @ self.highest.T) * (1 + SLACK)
        scores = np.zeros(rare.shape, np.float32)

        def score(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                some = np.flatnonzero(wanted[:, block])
                scores[some, block] = rare[some, block] + asked[some] @ self.blocks[block].T

        promising = np.argsort(-bounds, axis=1)[:, :FIRST_BLOCKS]
        early = np.zeros(bounds.shape, bool)
        np.put_along_axis(early, promising, True, axis=1)
        score(early)
        least = least[first:last]
        seen = np.take_along_axis(scores, promising[:, :, None], axis=1).reshape(n, -1)
        if seen.shape[1] >= k:
            least = np.maximum(least, np.partition(seen, -k, axis=1)[:, -k] * (1 - SLACK))
        score(~early & (bounds >= least[:, None]))
        for i, found in enumerate(scores.reshape(n, -1)):
            hits = np.flatnonzero((found > 0) & (found >= least[i] * (1 - SLACK)))
            if len(hits) > k:
                hits = hits[found[hits] >= np.partition(found[hits], -k)[-k] * (1 - SLACK)]
            exact = rare[i].ravel()[hits] + (self.common[hits] * common_weights[first + i]).sum(axis=1)
            yield first + i, self.doc_ids[hits], exact


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their ids; of equal scores the smaller id comes first."""
    order = np.lexsort((ids, -np.round(scores, 9)))[:k]
    return ids[order], scores[order]


def _query_terms(queries: DataFrame) -> DataFrame:
    """Rows (query_id, terms, counts) with the distinct terms of each query."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = Hashes()
        for batch in batches:
            found = [np.unique(terms_of(text, hashes), return_counts=True) for text in batch["text"]]
            yield pd.DataFrame({"query_id": batch["query_id"], "terms": [t.tobytes() for t, _ in found],
                                "counts": [c.astype(np.int64).tobytes() for _, c in found]})

    return queries.select("query_id", "text").mapInPandas(run, "query_id long, terms binary, counts binary")


def _blocks_of_queries(queries: DataFrame) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    block, terms = [], 0
    for row in queries.toLocalIterator():
        block.append((row.query_id, np.frombuffer(row.terms, np.int64), np.frombuffer(row.counts, np.int64)))
        terms += len(block[-1][1])
        if len(block) >= QUERIES_AT_ONCE or terms >= TERMS_AT_ONCE:
            yield block
            block, terms = [], 0
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every query by BM25.

    ``docs`` has doc_id and text, ``queries`` query_id and text; other columns
    are ignored. Returns query_id, rank, doc_id and score. Equal scores rank by
    doc_id, and the results of queries with the same id are ranked together.
    Only documents that share a word with the query count, so NULL and empty
    texts neither find nor are found; repeated documents are found each; rows
    without an id are left out.
    """
    spark = docs.sparkSession
    index_path, queries_path, found_path = (scratch_path(spark, f"search-{x}") for x in ("index", "queries", "results"))
    index_shards(docs.where("doc_id IS NOT NULL")).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    _query_terms(queries.where("query_id IS NOT NULL")).write.parquet(queries_path)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = [np.frombuffer(x, np.int64) for x in batch["lengths"]]
            yield pd.DataFrame({"docs": [len(x) for x in lengths], "words": [int(x.sum()) for x in lengths]})

    total = index.select("lengths").mapInPandas(sizes, "docs long, words long").agg(F.sum("docs"), F.sum("words")).first()
    n_docs, mean_length = total[0] or 0, (total[1] or 0) / max(total[0] or 0, 1)
    result = "query_id long, doc_id long, score double"
    spark.createDataFrame([], result).write.parquet(found_path)

    for block in _blocks_of_queries(spark.read.parquet(queries_path)):
        wanted = np.unique(np.concatenate([terms for _, terms, _ in block]))

        def frequencies(batches: Iterator[pd.DataFrame], wanted: np.ndarray = wanted) -> Iterator[pd.DataFrame]:
            counts = np.zeros(len(wanted), np.int64)
            for batch in batches:
                for terms, starts in zip(batch["terms"], batch["starts"], strict=True):
                    known, at = np.frombuffer(terms, np.int64), np.frombuffer(starts, np.int64)
                    _, here, there = np.intersect1d(wanted, known, assume_unique=True, return_indices=True)
                    counts[here] += at[there + 1] - at[there]
            some = np.flatnonzero(counts)
            yield pd.DataFrame({"place": some, "docs": counts[some]})

        # At most one row for each term of the block.
        rows = (index.select("terms", "starts").mapInPandas(frequencies, "place long, docs long")
                .groupBy("place").agg(F.sum("docs").alias("docs")).toArrow())
        holding = np.zeros(len(wanted))
        holding[rows["place"].to_numpy()] = rows["docs"].to_numpy()
        rarity = np.log(1 + (n_docs - holding + 0.5) / (holding + 0.5))
        common = np.argsort(-holding, kind="stable")[:COMMON_TERMS]
        places = np.searchsorted(wanted, np.concatenate([terms for _, terms, _ in block])).astype(np.int32)
        asked = spark.sparkContext.broadcast(Queries(
            np.array([i for i, _, _ in block], np.int64), np.cumsum([0, *(len(terms) for _, terms, _ in block)]), places,
            np.concatenate([counts for _, _, counts in block]) * rarity[places], wanted,
            common[holding[common] >= COMMON_SHARE * n_docs]))

        def run(batches: Iterator[pd.DataFrame], asked=asked) -> Iterator[pd.DataFrame]:
            queries = asked.value
            common_weights, least = queries.common_weights(), np.zeros(len(queries.ids))
            found = [(np.empty(0, np.int64), np.empty(0)) for _ in queries.ids]
            for batch in batches:
                for _, row in batch.iterrows():
                    for i, ids, scores in Shard(row, mean_length, queries).search(queries, common_weights, k, least):
                        found[i] = best(np.append(found[i][0], ids), np.append(found[i][1], scores), k)
                        if len(found[i][1]) == k:
                            least[i] = found[i][1][-1] * (1 - 1e-9)
            yield pd.DataFrame({"query_id": np.repeat(queries.ids, [len(f[0]) for f in found]),
                                "doc_id": np.concatenate([f[0] for f in found]),
                                "score": np.concatenate([f[1] for f in found])})

        with small_batches(spark):
            index.mapInPandas(run, result).write.mode("append").parquet(found_path)
        asked.unpersist()

    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 9)), "doc_id")
    return (spark.read.schema(result).parquet(found_path).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth one, taken as a query in full."""
    docs = spark.read.parquet(table_path(root, "documents"))
    queries = docs.where(F.col("doc_id") % 100 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search(docs, queries)
