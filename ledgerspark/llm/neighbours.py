"""Approximate nearest neighbours by balanced posting lists.

A bounded sample of the vectors is halved again and again until the parts are
small; the parts' means are the centroids of equally large posting lists.
Every vector goes to the list of its nearest centroid and, near a boundary,
to the next nearest ones too. The centroids fit in memory, linked to their
neighbours as a graph. A query walks that graph from near centroid to nearer
ones and selects all lists whose centroid is at most ``ratio`` times as far as
the nearest. The ratio is not a guess: it is the smallest one that finds
enough of the true neighbours of some queries, which are looked up in full.

The largest inner product is turned into the smallest distance by one more
component that gives all stored vectors the same length. Neighbouring lists
form cells, the units of work: a task gets a tile of a cell's vectors and the
queries that selected some of its lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import table_path

NEIGHBOURS = 20
RECALL = 0.97
SAMPLE, SAMPLE_BYTES = 65_536, 64_000_000
LIST, MOST_LISTS = 256, 4096
COPIES, BOUNDARY = 3, 1.05
CELL, TILE, TILE_BYTES = 16, 16_384, 32_000_000
DEGREE, BEAM = 16, 8
TRIED, RATIOS = 128, (1.0, 1.05, 1.1, 1.15, 1.2, 1.25, 1.3, 1.35, 1.4, 1.5, 1.6, 1.8, 2.0, 3.0)


def halve(vectors: np.ndarray, parts: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Means of ``parts`` (a power of two) equally large groups of near vectors; neighbours in the list are near too."""
    if parts < 2 or len(vectors) < 2:
        return [vectors.mean(axis=0)]
    a, b = vectors[rng.choice(len(vectors), 2, replace=False)]
    for _ in range(4):
        along = vectors @ (a - b)
        order = np.argpartition(along, len(along) // 2)
        low, high = np.split(order, [len(order) // 2])
        a, b = vectors[high].mean(axis=0), vectors[low].mean(axis=0)
    return halve(vectors[low], parts // 2, rng) + halve(vectors[high], parts // 2, rng)


class Lists:
    """Centroids of the posting lists, each linked to its ``DEGREE`` nearest and to some distant ones."""

    def __init__(self, centroids: np.ndarray, length: float):
        self.centroids, self.length = centroids, length
        n = len(centroids)
        self.squares = (centroids ** 2).sum(axis=1)
        near = np.argsort(self.squares - 2 * centroids @ centroids.T, axis=1)[:, :DEGREE + 1]
        # Steps of growing size around the ring of lists keep the graph in one piece.
        steps = 2 ** np.arange(max(n - 1, 1).bit_length())
        self.links = np.hstack([near, (np.arange(n)[:, None] + steps) % n])

    def placed(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Vectors as points among the centroids: stored ones get length one by an additional component."""
        if stored:
            points = vectors / self.length
            return np.hstack([points, np.sqrt(np.maximum(1 - (points ** 2).sum(axis=1, keepdims=True), 0))])
        points = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return np.pad(points / np.linalg.norm(points, axis=1, keepdims=True), ((0, 0), (0, 1)))

    def distances(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids that the graph search meets, others infinite.

        It goes on from every centroid within ``ratio`` times the nearest one's distance, and from the ``BEAM`` nearest.
        """
        n, lists = len(points), len(self.centroids)
        found = np.full((n, lists), np.inf)
        gone_on = np.zeros((n, lists), bool)
        row, at = np.arange(n), np.zeros(n, np.int64)
        squares = (points ** 2).sum(axis=1)
        while len(row):
            product = np.einsum("ij,ij->i", points[row], self.centroids[at])
            found[row, at] = np.sqrt(np.maximum(squares[row] + self.squares[at] - 2 * product, 0))
            limit = np.maximum(found.min(axis=1) * ratio, np.partition(found, min(BEAM, lists) - 1, axis=1)[:, min(BEAM, lists) - 1])
            row, at = np.nonzero((found <= limit[:, None]) & ~gone_on & (found < np.inf))
            gone_on[row, at] = True
            met = np.zeros((n, lists), bool)
            met[np.repeat(row, self.links.shape[1]), self.links[at].ravel()] = True
            row, at = np.nonzero(met & (found == np.inf))
        return found

    def selected(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Which lists each point's distance ratio selects."""
        found = self.distances(points, ratio)
        return found <= found.min(axis=1, keepdims=True) * ratio

    def homes(self, points: np.ndarray) -> list[np.ndarray]:
        """Each stored point's lists: that of the nearest centroid first, at most ``COPIES``."""
        found = self.distances(points, BOUNDARY)
        order = np.argsort(found, axis=1, kind="stable")[:, :COPIES]
        near = np.take_along_axis(found, order, axis=1)
        counts = (near <= near[:, :1] * BOUNDARY).sum(axis=1)
        return [o[:c] for o, c in zip(order.astype(np.int32), counts, strict=True)]


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    if (vectors.map(len) == size).all():
        return np.stack(vectors.to_list()).astype(float)
    return np.stack([np.pad(np.asarray(v, float), (0, size - len(v))) for v in vectors])


def fit_lists(items: DataFrame, size: int, length: float, n_items: int) -> Lists:
    """Centroids from at most ``SAMPLE`` of ``items`` and at most ``SAMPLE_BYTES`` of memory."""
    rows = max(min(SAMPLE, SAMPLE_BYTES // (8 * size)), 1)
    sample = items.orderBy(F.xxhash64("item", F.lit(2))).limit(rows).select("embedding").toPandas()
    wanted = min(MOST_LISTS, n_items / LIST, len(sample) / 8)
    parts = 1 << max(int(wanted) - 1, 0).bit_length() if wanted > 1 else 1
    points = Lists(np.zeros((1, size + 1)), length).placed(_matrix(sample["embedding"], size), stored=True)
    return Lists(np.array(halve(points, parts, np.random.default_rng(7))), length)


def _add_lists(rows: DataFrame, lists: Lists, size: int, ratio: float | None = None) -> DataFrame:
    """Add the array ``lists``: the lists that hold a stored vector or, with ``ratio``, those a query selects."""
    shared = rows.sparkSession.sparkContext.broadcast(lists)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 1024):
                part = batch.iloc[k:k + 1024]
                points = shared.value.placed(_matrix(part["embedding"], size), stored=ratio is None)
                held = (shared.value.homes(points) if ratio is None else
                        [np.flatnonzero(s).astype(np.int32) for s in shared.value.selected(points, ratio)])
                yield part.assign(lists=held)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", lists array<int>"
    return rows.mapInPandas(run, schema)


def best_of(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k highest finite scores, of equal ones the first columns; rows in order."""
    least = np.partition(scores, -k, axis=1)[:, -k] if k < scores.shape[1] else np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], column[kept]


def _search(queries: pd.DataFrame, stored: pd.DataFrame, size: int, k: int) -> Iterator[pd.DataFrame]:
    """The best ``k`` rows for each query among ``stored`` vectors, each with its smallest ids.

    A vector held by several lists counts in the first one that the query selected; ``stored`` has it once per list.
    """
    if not len(queries) or not len(stored):
        return
    stored = stored.assign(first=stored["ids"].str[0]).sort_values(["first", "list"])
    vectors, home, earlier = _matrix(stored["embedding"], size), stored["list"].to_numpy(), stored["earlier"].to_list()
    ids, lists = stored["ids"].to_list(), int(home.max()) + 1
    counts = np.array([len(e) for e in earlier])
    more = np.repeat(np.arange(len(stored)), counts), np.concatenate(earlier).astype(np.int64) if counts.any() else np.empty(0, np.int64)
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        chosen = np.zeros((len(part), max(lists, int(more[1].max(initial=0)) + 1)), bool)
        for i, selected in enumerate(part["lists"]):
            chosen[i, selected[selected < chosen.shape[1]]] = True
        counted = chosen[:, home]
        for turn in range(COPIES - 1):  # an item has at most that many earlier lists
            has = np.flatnonzero(counts > turn)
            place = (np.cumsum(counts) - counts)[has] + turn
            counted[:, has] &= ~chosen[:, more[1][place]]
        scores = np.where(counted, _matrix(part["embedding"], size) @ vectors.T, -np.inf)
        row, column = best_of(scores, k + 1)
        held = np.array([len(ids[c]) for c in column], np.int64)
        found = pd.DataFrame({"query_id": part["query_id"].to_numpy()[np.repeat(row, held)],
                              "vec_id": np.concatenate([ids[c] for c in column]) if len(column) else np.empty(0, np.int64),
                              "score": np.repeat(scores[row, column], held)})
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        yield found[found.groupby("query_id").cumcount() < k]


RESULT = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def fit_ratio(stored: DataFrame, queries: DataFrame, lists: Lists, size: int, k: int, recall: float) -> float:
    """The smallest of ``RATIOS`` at which ``TRIED`` queries find a share ``recall`` of their true neighbours, else infinity."""
    tried = queries.orderBy(F.xxhash64("query_id")).limit(TRIED).toPandas()
    if not len(tried) or len(lists.centroids) == 1:
        return np.inf
    asked = stored.sparkSession.sparkContext.broadcast(_matrix(tried["embedding"], size))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["embedding"], size)
            row, column = best_of(asked.value @ vectors.T, k + 1)
            others = (asked.value[row] != vectors[column]).any(axis=1)
            row, column = row[others], column[others]
            if len(row):
                scores = (asked.value[row] * vectors[column]).sum(axis=1)
                yield pd.DataFrame({"query": row, "score": scores, "lists": batch["lists"].iloc[column].to_list()})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    truth = (stored.select("embedding", "lists").mapInPandas(run, "query long, score double, lists array<int>")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas())
    points = lists.placed(asked.value, stored=False)
    for ratio in RATIOS:
        chosen = lists.selected(points, ratio)
        if np.mean([chosen[q, held].any() for q, held in zip(truth["query"], truth["lists"], strict=True)]) >= recall:
            return ratio
    return np.inf


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, as (query_id, rank, vec_id, score).

    ``embeddings`` has vec_id and embedding, ``queries`` query_id and
    embedding; other columns are ignored. A vector does not find the row with
    its own id. Scores are exact; on average at least about ``recall`` of the
    true neighbours are found. Equal scores rank by vec_id. Vectors that are
    NULL, empty, zero or hold a NULL or non-finite component take no part;
    shorter vectors count as if they ended in zeros. Equal vectors are one item
    with its k + 1 smallest ids, since no other one can be among the nearest.
    """
    spark = embeddings.sparkSession
    numbers = F.col("embedding")
    usable = (F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    items_path, stored_path, asked_path = (scratch_path(spark, f"neighbour-{x}") for x in ("items", "lists", "queries"))
    same = Window.partitionBy("item", "embedding").orderBy("vec_id")
    (embeddings.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "embedding", F.xxhash64("embedding").alias("item"))
     .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
     .groupBy("item", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).write.parquet(items_path))
    items = spark.read.parquet(items_path)
    queries = queries.where(usable & F.col("query_id").isNotNull()).select("query_id", "embedding")

    length = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n_items, longest, size = items.agg(F.count("*"), F.max(length), F.max(F.size("embedding"))).first()
    if not n_items:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = max(size, queries.agg(F.max(F.size("embedding"))).first()[0] or 0)
    lists = fit_lists(items, size, longest, n_items)
    _add_lists(items, lists, size).write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    ratio = fit_ratio(stored, queries, lists, size, k, recall)

    held = stored.select("*", F.posexplode("lists").alias("place", "list")).withColumn("cell", F.floor(F.col("list") / CELL))
    _add_lists(queries, lists, size, ratio).write.parquet(asked_path)
    asked = spark.read.parquet(asked_path).withColumn(
        "cell", F.explode(F.array_distinct(F.transform("lists", lambda x: F.floor(x / CELL)))))

    tile = max(min(TILE, TILE_BYTES // (8 * size)), 64)

    def tiles(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / tile).alias(name))

    # One row per cell, and there are at most MOST_LISTS / CELL cells.
    counts = F.broadcast(tiles(held, "tiles").join(tiles(asked, "turns"), "cell"))

    def dealt(rows: DataFrame, row_id: str, own: str, of: str, other: str, of_other: str) -> DataFrame:
        return (rows.join(counts, "cell").withColumn(own, F.pmod(F.xxhash64(row_id), F.col(of)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(of_other) - 1))))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(_search(right, left, size, k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    unit = ["cell", "tile", "turn"]
    vectors = dealt(held.withColumn("earlier", F.slice("lists", F.lit(1), F.col("place"))), "item", "tile", "tiles", "turn", "turns")
    found = (vectors.select(*unit, "embedding", "ids", "list", "earlier").groupBy(*unit)
             .cogroup(dealt(asked, "query_id", "turn", "turns", "tile", "tiles")
                      .select(*unit, "query_id", "embedding", "lists").groupBy(*unit))
             .applyInPandas(run, RESULT))
    return _ranked(found, k)


def embeddings_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding among all others."""
    embeddings = spark.read.parquet(table_path(root, "embeddings"))
    return nearest(embeddings, embeddings.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id"))
