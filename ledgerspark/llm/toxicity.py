"""Toxicity scores from a small convolutional text classifier written in numpy.

A word's vector is the mean of hashed embeddings of the word and of its
beginnings, so inflected and unseen forms of a word share most of it. Filters
of several widths slide over a text's word vectors, each keeps its maximum
over the whole text, and a linear layer turns the maxima into a score. The
classifier is trained on a bounded sample of labelled rows; every text is
then scored in full on the executors. All labelled rows that trained nothing
set the rejection thresholds, with one for each language that has some.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import table_path

# The sample: so many rows of each label at most, each of at most so many characters.
SAMPLE_ROWS, SAMPLE_CHARS = 2500, 20_000
CALIBRATION_SHARE = 5  # one in so many sampled rows trains nothing, so small tables have rows for thresholds too
SCORE_STEPS = 1000
LEAST_LABELLED = 20  # with so many rows of each label, a language's own threshold counts as much as the common one

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 18, 16, 8, (1, 2, 3)
BEGINNINGS = (5, 6, 7)  # bytes of UTF-8
STEPS, BATCH, RATE, DROPPED_WORDS = 500, 32, 0.1, 0.1
REMEMBERED_WORDS, PIECE_WORDS = 150_000, 20_000

PREDICTED_FROM = 0.7
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_features(words: list[str]) -> np.ndarray:
    """Hash buckets of every word and its beginnings; a short word repeats its own."""
    coded = [w.encode("utf-8", "replace") for w in words]
    whole = [crc32(w) for w in coded]
    columns = [whole, *([crc32(w[:n], 1) if len(w) >= n else h for w, h in zip(coded, whole, strict=True)]
                        for n in BEGINNINGS)]
    return np.array(columns, np.int64).T % BUCKETS


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Embeddings (bucket, SIZE), filters by width (place, SIZE, FILTERS), their biases, and the output layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    shift: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(draw(BUCKETS, SIZE, scale=0.02), [draw(w, SIZE, FILTERS, scale=0.3 / w ** 0.5) for w in WIDTHS],
                   np.zeros((len(WIDTHS), FILTERS), np.float32), draw(len(WIDTHS) * FILTERS, scale=0.1),
                   np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.biases, self.output, self.shift]

    def responses(self, vectors: np.ndarray) -> list[np.ndarray]:
        """What each word adds at each place of each filter: arrays (place, word, FILTERS)."""
        return [np.stack([vectors @ place for place in f]) for f in self.filters]


def _sums(response: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Filter values at every position of a text, which ends in empty words so that each filter fits."""
    n = len(words) - len(response) + 1
    total = response[0][words[:n]]
    for place in range(1, len(response)):
        total += response[place][words[place:place + n]]
    return total


class Numbers(dict):
    """Numbers words from 1 on as they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self) + 1
        return number


def train(texts: list[str | None], labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the network by AdaGrad; errors reach a filter only through the position of its maximum."""
    rng = np.random.default_rng(seed)
    net = Network.fresh(rng)
    number = Numbers()
    coded = [np.fromiter(map(number.__getitem__, words_of(t)), np.int64) - 1 for t in texts]
    features = word_features(number.new)
    del number
    past = [np.full_like(p, 1e-6) for p in net.parts()]
    weights = np.where(labels == 1, len(labels) / max(1, 2 * labels.sum()),
                       len(labels) / max(1, 2 * (1 - labels).sum()))
    order = np.empty(0, np.int64)
    for _ in range(STEPS):
        if len(order) < BATCH:
            order = np.concatenate((order, rng.permutation(len(texts))))
        rows, order = order[:BATCH], order[BATCH:]
        kept = [coded[i][rng.random(len(coded[i])) >= DROPPED_WORDS] for i in rows]
        used, flat = np.unique(np.concatenate(kept), return_inverse=True)
        vectors = np.vstack([net.embeddings[features[used]].mean(axis=1), np.zeros((1, SIZE), np.float32)])
        responses, empty = net.responses(vectors), len(used)
        pads = np.full(max(WIDTHS), empty)
        padded = [np.concatenate((t, pads)) for t in np.split(flat, np.cumsum([len(t) for t in kept])[:-1])]
        best = np.zeros((len(rows), len(WIDTHS), FILTERS), np.float32)
        where = np.zeros(best.shape, np.int64)
        for i, text in enumerate(padded):
            for w, response in enumerate(responses):
                values = _sums(response, text)
                where[i, w] = values.argmax(axis=0)
                best[i, w] = values[where[i, w], np.arange(FILTERS)]
        hidden = np.maximum(best + net.biases, 0).reshape(len(rows), -1)
        error = ((_logistic(hidden @ net.output + net.shift) - labels[rows]) * weights[rows] / len(rows)).astype(np.float32)
        back = ((error[:, None] * net.output) * (hidden > 0)).reshape(best.shape)
        slopes = [np.zeros_like(f) for f in net.filters]
        vector_slopes = np.zeros_like(vectors)
        for w, width in enumerate(WIDTHS):
            for place in range(width):
                words = np.stack([t[where[i, w] + place] for i, t in enumerate(padded)])
                slopes[w][place] = np.einsum("ifs,if->sf", vectors[words], back[:, w])
                np.add.at(vector_slopes, words, back[:, w, :, None] * net.filters[w][place].T)
        touched = np.flatnonzero(np.abs(vector_slopes[:-1]).sum(axis=1))
        buckets, places = np.unique(features[used[touched]], return_inverse=True)
        bucket_slopes = np.zeros((len(buckets), SIZE), np.float32)
        np.add.at(bucket_slopes, places.reshape(len(touched), -1),
                  vector_slopes[touched][:, None] / features.shape[1])
        past[0][buckets] += bucket_slopes ** 2
        net.embeddings[buckets] -= RATE * bucket_slopes / np.sqrt(past[0][buckets])
        steps = [*slopes, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for part, seen, slope in zip(net.parts()[1:], past[1:], steps, strict=True):
            seen += slope ** 2
            part -= RATE * slope / np.sqrt(seen)
    return net


class Scorer:
    """Scores whole texts, remembering the filter responses of words that come again."""

    def __init__(self, net: Network):
        self.net = net
        self.known = Numbers()
        # Row 0 is the empty word; a row holds what its word adds at each place of each filter.
        self.responses = np.zeros((REMEMBERED_WORDS + 1, sum(WIDTHS) * FILTERS), np.float32)

    def score(self, text: str | None) -> float:
        """Between 0 and 1; a text without words gets the score of an empty one."""
        words = words_of(text)
        best = np.full((len(WIDTHS), FILTERS), -np.inf, np.float32)
        # Long texts go piece by piece; neighbouring pieces overlap so that no filter position is lost.
        for k in range(0, max(1, len(words)), PIECE_WORDS):
            rows = self._responses(words[k:k + PIECE_WORDS + max(WIDTHS) - 1], last=k + PIECE_WORDS + max(WIDTHS) > len(words))
            column = 0
            for w, width in enumerate(WIDTHS):
                n = len(rows) - width + 1
                total = rows[:n, column:column + FILTERS]
                for place in range(1, width):
                    column += FILTERS
                    total = total + rows[place:place + n, column:column + FILTERS]
                column += FILTERS
                best[w] = np.maximum(best[w], total.max(axis=0))
        hidden = np.maximum(best + self.net.biases, 0).reshape(-1)
        return float(_logistic(hidden @ self.net.output + self.net.shift)[0])

    def _responses(self, words: list[str], last: bool) -> np.ndarray:
        """The rows of the words, followed at the end of a text by empty words so that each filter fits."""
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known = Numbers()
        first = len(self.known) + 1
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            vectors = self.net.embeddings[word_features(self.known.new)].mean(axis=1)
            self.responses[first:len(self.known) + 1] = np.hstack([p for r in self.net.responses(vectors) for p in r])
            self.known.new = []
        return self.responses[np.append(numbers, [0] * max(WIDTHS)) if last else numbers]


def _best_threshold(weights: np.ndarray) -> float:
    """The threshold with the best F1 for weights by label and score step."""
    caught, rejected = (np.cumsum(w[::-1])[::-1] for w in (weights[1], weights.sum(axis=0)))
    filled = np.flatnonzero(weights.sum(axis=0))[::-1]
    k = int(np.argmax(2 * caught[filled] / (rejected[filled] + caught[0])))
    # Halfway through the empty steps below.
    below = filled[k + 1] + 1 if k + 1 < len(filled) else 0
    return float((filled[k] + below) / 2 / SCORE_STEPS)


def language_thresholds(counts: pd.DataFrame) -> dict[str | None, float]:
    """Thresholds by language from ``count`` rows of each lang, toxic, trained and step; the key None holds the common one.

    Scores of rows that trained the network look better than those of new
    ones, so only the others' are used. These are weighted so that each label
    has its share of all labelled rows. A language without rows of both labels has none.
    """
    found: dict[str | None, float] = {None: PREDICTED_FROM}
    for lang, rows in [(None, counts), *counts.groupby("lang")]:
        weights = np.zeros((2, SCORE_STEPS + 1))
        fewest = np.inf
        for label in (0, 1):
            own = rows[rows["toxic"] == label]
            new = own[~own["trained"]]
            fewest = min(fewest, new["count"].sum())
            if len(new):
                np.add.at(weights[label], new["step"], new["count"] * (own["count"].sum() / new["count"].sum()))
        if lang is None:
            found[None] = _best_threshold(weights) if fewest >= LEAST_LABELLED else PREDICTED_FROM
        elif fewest:
            # The fewer rows a language has, the closer it stays to the common threshold.
            share = fewest / (fewest + LEAST_LABELLED)
            found[lang] = share * _best_threshold(weights) + (1 - share) * found[None]
    return found


def held_out(doc_id):
    """True for documents whose labels are for measuring only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _usable(rows: DataFrame) -> DataFrame:
    return rows.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list:
    """At most ``rows`` documents of each label, chosen by a hash of their ids, with text, lang and toxic."""
    usable = _usable(labels)
    picked = None
    for label in (0, 1):
        part = (usable.where(F.col("toxic") == label).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        picked = part if picked is None else picked.unionByName(part)
    # At most 2 * rows ids, so the broadcast is bounded whatever the size of the tables.
    texts = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text", "lang")
    found = texts.join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text", "toxic")
    return found.limit(2 * rows).collect()


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[Network | None, set[int]]:
    """The trained network and the ids that trained it; no network when the sample lacks one of the labels."""
    sample = labelled_sample(docs, labels, rows)
    toxic = np.array([r.toxic for r in sample], float)
    if len(set(toxic.tolist())) < 2:
        return None, set()
    kept_back = np.arange(len(sample)) % CALIBRATION_SHARE == 0
    net = train([r.text for r, k in zip(sample, kept_back) if not k], toxic[~kept_back])
    return net, {r.doc_id for r, k in zip(sample, kept_back) if not k}


def score_counts(scored: DataFrame, labels: DataFrame, trained: set[int]) -> pd.DataFrame:
    """How many labelled rows, but for those held out, have each lang, toxic, trained and step of the score."""
    known = scored.sparkSession.createDataFrame([(i,) for i in trained], "doc_id long").withColumn("trained", F.lit(True))
    marked = _usable(labels).where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    return (_usable(scored.select("doc_id", "lang", "score")).join(marked, "doc_id")
            .join(F.broadcast(known), "doc_id", "left")
            .select("lang", "toxic", F.coalesce("trained", F.lit(False)).alias("trained"),
                    F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step"))
            .groupBy("lang", "toxic", "trained", "step").count().toPandas())


def score_column(net: Network | None):
    """A column function from text to score; without a network every score is zero."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(net) if net else None
        for texts in batches:
            yield pd.Series([scorer.score(t) if scorer else 0.0 for t in texts], dtype="float64")

    return F.pandas_udf(run, "double")


def _scored(docs: DataFrame, labels: DataFrame, rows: int, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with score and rejected.

    Every text is scored once. The scores are stored with ``columns``, and
    thresholds and results are taken from there, so no text is shuffled.
    """
    spark = docs.sparkSession
    net, trained = fit(docs, labels, rows)
    own = [F.struct(*columns).alias("row")] if columns else []
    path = scratch_path(spark, "toxicity")
    docs.select("doc_id", "lang", *own, score_column(net)(F.col("text")).alias("score")).write.parquet(path)
    scored = spark.read.parquet(path)
    thresholds = language_thresholds(score_counts(scored, labels, trained)) if net else {None: PREDICTED_FROM}
    common = F.lit(thresholds.pop(None))
    by_lang = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))
    limit = F.coalesce(F.try_element_at(by_lang, F.col("lang")), common) if thresholds else common
    kept = [F.col(f"row.{c}").alias(c) for c in columns if c not in ("score", "rejected")]
    return scored.select(*kept, "score", (F.col("score") >= limit).alias("rejected"))


def add_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` (doc_id, text, lang, ...) with score and rejected, trained on ``labels`` (doc_id, toxic).

    Only the text decides the score. ``rejected`` compares it with the
    threshold of the row's lang, or the common one for a NULL or rare lang.
    The network is trained on at most ``rows`` texts of each label, none longer
    than ``SAMPLE_CHARS``; texts of any length are scored whole.
    NULL and empty texts get the score of no words; repeated rows score alike.
    Columns named score or rejected are replaced; without labels of both kinds
    every score is zero and nothing is rejected.
    """
    return _scored(docs, labels, rows, docs.columns)


def drop_toxic(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that ``add_toxicity`` does not reject, with their own columns."""
    renamed = docs.withColumnsRenamed({c: f"own_{c}" for c in ("score", "rejected") if c in docs.columns})
    kept = _scored(renamed, labels, rows, renamed.columns).where(~F.col("rejected")).drop("score", "rejected")
    return kept.toDF(*docs.columns)


def documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of training."""
    docs, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    return _scored(docs, labels, SAMPLE_ROWS, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"), "rejected")
