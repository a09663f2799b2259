"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint is the bitwise majority over the hashes of a text's word
shingles, so similar texts get fingerprints that differ in few bits. Equal
fingerprints are collapsed first. The distinct ones are dealt into shards:
the 64 bits are cut into ``max_bits + 2`` blocks, and two fingerprints within
``max_bits`` bits agree on at least two blocks, so every link lies inside the
shard of some pair of equal blocks. Each shard gets a BK-tree, whose children
are keyed by their Hamming distance to the parent, and a search follows only
the edges that can lead to a fingerprint within the radius.

A shard with many fingerprints is tiled: every tile has a tree of bounded
size, which is sent to the tasks that hold the queries of another tile. No
tree, task or group therefore grows with the data, and a task reports the
links it found as a spanning forest, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.linking import expand_ranges, merge_labels
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.skew import attach_by_key
from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
TILE = 2048
QUERY_BLOCK = 512


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text; zero when it has no words.

    Letters A-Z count as lower case and words end at ASCII white space. A text
    with fewer than ``words`` words is one shingle.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    k = min(words, len(parts))
    starts = (ends - lengths)[:len(parts) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist(), strict=True)],
                      np.dtype("<u8"))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fp) per row of ``docs``: the fingerprint as a signed long, and a hash of the text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "fp": fps})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(run, "doc_id long, text_hash long, fp long")


def build_trees(fps: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree per group, all built at once, as sequential insertion in row order would.

    ``group`` is sorted. Returns the root row of every group in order, and the
    edges as (parent * 65 + distance, child row), sorted by the first.
    """
    n = len(fps)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    roots = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    at = np.repeat(roots, np.diff(np.append(roots, n)))
    waiting = np.setdiff1d(np.arange(n), roots, assume_unique=True)
    codes, children = [], []
    while len(waiting):
        here = at[waiting]
        code = here * 65 + np.bitwise_count(fps[waiting] ^ fps[here])
        edge, first, which = np.unique(code, return_index=True, return_inverse=True)
        codes.append(edge)
        children.append(waiting[first])
        at[waiting] = waiting[first][which]
        waiting = np.delete(waiting, first)
    code, child = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (codes, children))
    order = np.argsort(code)
    return roots, code[order], child[order]


def search_trees(fps: np.ndarray, code: np.ndarray, child: np.ndarray, queries: np.ndarray, start: np.ndarray,
                 radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query's position, tree row) within ``radius`` bits, from each query's tree at ``start``."""
    who, node = np.arange(len(queries)), start
    found_q, found_n = [], []
    while len(who):
        distance = np.bitwise_count(queries[who] ^ fps[node]).astype(np.int64)
        near = distance <= radius
        found_q.append(who[near])
        found_n.append(node[near])
        low = np.searchsorted(code, node * 65 + np.maximum(distance - radius, 0), "left")
        high = np.searchsorted(code, node * 65 + np.minimum(distance + radius, 64), "right")
        owner, edge = expand_ranges(low, high)
        who, node = who[owner], child[edge]
    return (np.concatenate(found_q), np.concatenate(found_n)) if found_q else (who, node)


def _links_of_units(unit: np.ndarray, fps: np.ndarray, in_tree: np.ndarray, asks: np.ndarray,
                    radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside every unit; rows are sorted by unit."""
    tree_rows = np.flatnonzero(in_tree)
    roots, code, child = build_trees(fps[tree_rows], unit[tree_rows])
    query_rows = np.flatnonzero(asks)
    root_units = unit[tree_rows][roots]
    place = np.searchsorted(root_units, unit[query_rows])
    has_tree = np.isin(unit[query_rows], root_units)
    query_rows, place = query_rows[has_tree], place[has_tree]
    labels = np.arange(len(fps))
    for k in range(0, len(query_rows), QUERY_BLOCK):
        rows = query_rows[k:k + QUERY_BLOCK]
        q, n = search_trees(fps[tree_rows], code, child, fps[rows], roots[place[k:k + QUERY_BLOCK]], radius)
        labels = merge_labels(labels, rows[q], tree_rows[n])
    linked = np.flatnonzero(labels != np.arange(len(fps)))
    return fps[linked], fps[labels[linked]]


def shard_keys(fp: Column, max_bits: int = MAX_BITS) -> Column:
    """Array of shard keys: one per pair of blocks, holding the pair's number and the blocks' bits."""
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(signed[a])), fp.bitwiseAND(F.lit(signed[b])))
                     for i, (a, b) in enumerate(combinations(range(blocks), 2))))


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (u, v) that connect every two distinct fingerprints within ``max_bits`` bits, directly or by steps.

    ``fps`` has one column ``fp`` of distinct longs.
    """
    keyed = fps.select("fp", F.explode(shard_keys(F.col("fp"), max_bits)).alias("shard"))
    sizes = keyed.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile)
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("tiles"))
    dealt = (attach_by_key(keyed, sizes, ["shard"], ["fp"], "inner")
             .withColumn("tiles", tiles).withColumn("own", own)
             .select("fp", "shard", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
             .select("fp", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
                     (F.col("own") <= F.col("other")).alias("in_tree"), (F.col("own") >= F.col("other")).alias("asks")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["unit"].iat[-1]
            if last == batch["unit"].iat[0] and rest and rest[-1]["unit"].iat[-1] == last:
                rest.append(batch)
                continue
            cut = int(np.searchsorted(batch["unit"].to_numpy(), last, "left"))
            yield linked(pd.concat([*rest, batch.iloc[:cut]]))
            rest = [batch.iloc[cut:]]
        if rest:
            yield linked(pd.concat(rest))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        u, v = _links_of_units(rows["unit"].to_numpy(), rows["fp"].to_numpy().view(np.uint64),
                               rows["in_tree"].to_numpy(bool), rows["asks"].to_numpy(bool), max_bits)
        return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    return dealt.repartition("unit").sortWithinPartitions("unit").mapInPandas(run, "u long, v long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate class of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, text_hash, fingerprint (16 hex digits), component_id (the
    smallest doc_id reachable over links of at most ``max_bits`` differing
    bits) and kept: true for the rows of one (doc_id, text) of each class.
    NULL and empty texts have fingerprint zero and link like any other.
    Repeated rows give repeated results. A NULL doc_id is never the smallest
    unless its class has no other. Other columns of ``docs`` are ignored, and
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")
    add_fingerprints(docs, words).write.parquet(path)
    rows = spark.read.parquet(path)
    # NULL ids sort last here, so that they represent a class only when alone.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    per_fp = rows.groupBy("fp").agg(first)
    linked = connected_components(fingerprint_links(rows.select("fp").distinct(), max_bits))
    classes = (per_fp.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
               .withColumn("component", F.coalesce("component", "fp")))
    smallest = classes.groupBy("component").agg(F.min("first").alias("first"))
    by_fp = attach_by_key(classes.select("fp", "component"), smallest, ["component"], ["fp"]).select("fp", "first")
    return (attach_by_key(rows, by_fp, ["fp"], ["doc_id", "text_hash"])
            .select("doc_id", "text_hash", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id"),
                    (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                     & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every near-duplicate class of ``docs``, with its own columns; see ``near_duplicates``."""
    kept = near_duplicates(docs, words, max_bits).where("kept")

    def keys(text_hash):
        # No key is NULL, so that rows without an id find each other.
        return F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                        F.col("doc_id").isNull().alias("unnamed"), text_hash.alias("text"))

    key = "_row_key"
    while key in docs.columns:
        key += "_"
    marked = docs.withColumn(key, keys(F.xxhash64("text")))
    return marked.join(kept.select(keys(F.col("text_hash")).alias(key)), key, "left_semi").dropDuplicates([key]).drop(key)


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: three-word shingles, at most three differing bits."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
