"""Near-duplicate vectors by spherical-cap filters.

Every vector is compared with the directions of structured codes: after a
random rotation it is cut into two halves, each half has ``WORDS`` random unit
vectors, and a direction is one choice per half. A direction's cap holds the
vectors whose product with it reaches ``CAP``. The structure lets a vector
list all caps that hold it without going through all ``WORDS ** 2``
directions, and ``CODES`` independent codes even out how many there are. With few
components, near vectors lie further apart than such caps are wide; there caps
are widened until a vector lies in ``CAPS_EACH`` of them on average, and the
shortest vectors have fewer directions. Vectors that share a cap are compared
exactly; a pair counts only in the first cap it shares.

Equal vectors are one item throughout, a cap with many vectors is dealt into
tiles, and tasks report counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.linking import expand_ranges, merge_labels
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.skew import attach_by_key
from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import table_path

SIMILARITY = 0.93
CODES, WORDS, CAP = 8, 128, 3.3  # CAP in standard deviations of a random product
CAPS_EACH = 40
SHORT, SHORT_WORDS = 10, 16  # vectors of up to SHORT components have SHORT_WORDS per half
TILE = 1024
PAIRS_AT_ONCE = 50_000


@cache
def _codes(size: int) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """A rotation and the unit vectors of both halves per code, the same on every executor."""
    rng = np.random.default_rng(size)
    words = SHORT_WORDS if size <= SHORT else WORDS
    found = []
    for _ in range(CODES):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        halves = [rng.normal(size=(n, words)) for n in (size - size // 2, size // 2)]
        found.append((rotation, [h / np.maximum(np.linalg.norm(h, axis=0), 1e-12) for h in halves]))
    return found


@cache
def _least_product(size: int) -> float:
    """The product with a direction from which on a vector lies in its cap, from a fixed sample of random vectors."""
    if size < 4:
        # A vector along one half reaches a product of 1 at most, and so few components leave many like that.
        return 0.95
    rotation, halves = _codes(size)[0]
    sample = np.random.default_rng(0).normal(size=(200, size))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    first, second = (part @ words for part, words in zip(np.split(sample @ rotation, [size - size // 2], axis=1), halves, strict=True))
    products = first[:, :, None] + second[:, None, :]
    return min(CAP * (2 / size) ** 0.5, float(np.quantile(products, 1 - CAPS_EACH / (CODES * products[0].size))))


def caps_of(vectors: np.ndarray) -> list[np.ndarray]:
    """For each row (of length one) the sorted numbers of the caps that hold it."""
    size = vectors.shape[1]
    least = _least_product(size)
    rows, caps = [], []
    for number, (rotation, halves) in enumerate(_codes(size)):
        first, second = (part @ words for part, words in
                         zip(np.split(vectors @ rotation, [size - size // 2], axis=1), halves, strict=True))
        order = np.argsort(-second, axis=1)
        second = np.take_along_axis(second, order, axis=1)
        row, word = np.nonzero(first >= least - second[:, :1])
        # The second halves stand in falling order, so those that go with a first half are a prefix.
        count = (second[row] >= (least - first[row, word])[:, None]).sum(axis=1)
        owner, place = expand_ranges(np.zeros(len(row), np.int64), count)
        rows.append(row[owner])
        caps.append((number * WORDS + word[owner]) * WORDS + order[row[owner], place])
    row, cap = np.concatenate(rows), np.concatenate(caps)
    sort = np.lexsort((cap, row))
    return np.split(cap[sort], np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of tiny or huge ones in range.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _add_caps(items: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["embedding"].map(len)):
                for k in range(0, len(rows), 2000):
                    part = rows.iloc[k:k + 2000]
                    yield part.assign(caps=caps_of(_unit_rows(np.stack(part["embedding"].to_list()).astype(float))))

    numbers = items.schema["embedding"].dataType.simpleString()
    return items.mapInPandas(run, f"item long, label string, copies long, embedding {numbers}, caps array<int>")


def _links_in_caps(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """(item, other, links) of rows sorted by unit: links counted here, and one item it connects to."""
    n = len(rows)
    unit, tile, cap = (rows[c].to_numpy() for c in ("unit", "own", "cap"))
    item, copies = rows["item"].to_numpy(), rows["copies"].to_numpy()
    crosses = rows["crosses"].to_numpy(bool)
    ends = np.searchsorted(unit, unit, "right")
    lists = rows["caps"].to_list()
    sizes = np.array([len(x) for x in lists], np.int64)
    stops = np.cumsum(sizes)
    listed = np.concatenate(lists).astype(np.int64) if n else np.empty(0, np.int64)
    keys = np.repeat(np.arange(n), sizes) << 32 | listed
    vectors = [np.asarray(v) for v in rows["embedding"]]
    lengths = np.array([len(v) for v in vectors])
    links, labels = np.zeros(n, np.int64), np.arange(n)
    done, later = 0, np.cumsum(ends - np.arange(n) - 1)
    while done < n:
        upto = max(done + 1, int(np.searchsorted(later, (later[done - 1] if done else 0) + PAIRS_AT_ONCE, "right")))
        at = np.arange(done, upto)
        owner, v = expand_ranges(at + 1, ends[at])
        u = at[owner]
        done = upto
        fits = (lengths[u] == lengths[v]) & (~crosses[u] | (tile[u] != tile[v]))
        u, v = u[fits], v[fits]
        if not len(u):
            continue
        near = np.zeros(len(u), bool)
        for size in np.unique(lengths[u]):
            same = np.flatnonzero(lengths[u] == size)
            used, where = np.unique(np.concatenate((u[same], v[same])), return_inverse=True)
            unit_rows = _unit_rows(np.stack([vectors[i] for i in used]).astype(float))
            a, b = np.split(where, 2)
            near[same] = np.einsum("ij,ij->i", unit_rows[a], unit_rows[b]) >= similarity
        u, v = u[near], v[near]
        # A pair that shares an earlier cap was counted there.
        pair, place = expand_ranges((stops - sizes)[u], stops[u])
        wanted = v[pair] << 32 | listed[place]
        found = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
        counted_before = np.bincount(pair[found & (listed[place] < cap[u][pair])], minlength=len(u)) > 0
        u, v = u[~counted_before], v[~counted_before]
        np.add.at(links, u, copies[v])
        np.add.at(links, v, copies[u])
        labels = merge_labels(labels, u, v)
    some = links > 0
    return pd.DataFrame({"item": item[some], "other": item[labels[some]], "links": links[some]})


def _whole_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, sorted by unit, in frames that never split a unit."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["unit"].iat[-1]
        cut = int(np.searchsorted(batch["unit"].to_numpy(), last, "left"))
        if cut or (rest and rest[-1]["unit"].iat[-1] != last):
            whole = pd.concat([*rest, batch.iloc[:cut]])
            rest = []
            if len(whole):
                yield whole
        rest.append(batch.iloc[cut:])
    if rest:
        yield pd.concat(rest)


def near_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``similarity``.

    ``embeddings`` has vec_id, embedding (array of numbers) and label; other
    columns are ignored. Returns per row vec_id, n_links (rows linked
    directly), component_id (smallest vec_id reachable) and kept (vec_id is
    component_id). Rows with a NULL label, and vectors that are NULL, empty,
    zero or hold a NULL or non-finite component, link with nothing. Repeated
    rows link with each other. Every reported link is exact; a pair is missed
    when no cap holds both vectors.
    """
    spark = embeddings.sparkSession
    numbers = F.col("embedding")
    usable = (F.col("label").isNotNull()
              & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    known = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), numbers.alias("embedding"),
                              F.when(usable, F.xxhash64("label", numbers)).alias("item"))
    rows_path, items_path = scratch_path(spark, "vector-rows"), scratch_path(spark, "vector-items")
    known.select("vec_id", "item").write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    items = (known.where("item IS NOT NULL").groupBy("item")
             .agg(F.first("label").alias("label"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    _add_caps(items.select("item", "label", "copies", "embedding")).write.parquet(items_path)
    items = spark.read.parquet(items_path)

    held = items.select("item", "label", F.explode("caps").alias("cap"))
    sizes = held.groupBy("label", "cap").agg(F.count("*").alias("n")).where("n > 1")
    shared = (attach_by_key(held, sizes, ["label", "cap"], ["item"], "inner")
              .withColumn("tiles", F.ceil(F.col("n") / TILE))
              .groupBy("item").agg(F.collect_list(F.struct("cap", "tiles")).alias("shared")))
    own = F.pmod(F.xxhash64("item", F.lit(1)), F.col("tiles"))
    dealt = (items.drop("caps").join(shared, "item")
             .withColumn("caps", F.sort_array(F.transform("shared", lambda s: s["cap"])))
             .select("*", F.inline("shared")).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("item", "copies", "embedding", "caps", "cap", "own", "other",
                     F.xxhash64("label", "cap", F.least("own", "other"), F.greatest("own", "other")).alias("unit")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_units(batches):
            yield _links_in_caps(rows, similarity)

    # Rows of two tiles meet to be compared across them; a tile by itself is compared within.
    units = dealt.withColumn("crosses", F.col("own") != F.col("other")).drop("other")
    links_path = scratch_path(spark, "vector-links")
    (units.repartition("unit").sortWithinPartitions("unit")
     .mapInPandas(run, "item long, other long, links long").write.parquet(links_path))
    links = spark.read.parquet(links_path)

    components = connected_components(links.select(F.col("item").alias("u"), F.col("other").alias("v")))
    first = rows.where("item IS NOT NULL").groupBy("item").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    per_item = (first.join(links.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
                .join(components.withColumnRenamed("node", "item"), "item", "left")
                .withColumn("component", F.coalesce("component", "item")))
    smallest = per_item.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = attach_by_key(per_item.select("item", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                                          .alias("n_links")), smallest, ["component"], ["item"])
    return (attach_by_key(rows, found.select("item", "n_links", "component_id"), ["item"], ["vec_id"])
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every embedding, within its label."""
    return near_vectors(spark.read.parquet(table_path(root, "embeddings")))
