"""Secrets in text: known patterns, and tokens that look random.

Three patterns find assigned credentials, access key ids and long hexadecimal
runs. Beyond them, every unbroken run of at least ``MIN_TOKEN`` letters,
digits and ``+/_=-`` goes through a battery of randomness tests for the
smallest alphabet that holds it: chi-squared uniformity of its characters, a
runs test and lag-one serial correlation, joined by Fisher's method into the
probability that a truly random string is at least as regular.

A token that passes is weighed against prose of its own length: how likely is it
if each character follows the one before as in the rest of the corpus, and how
likely if drawn from its alphabet? Prose reaches a ratio of r at most once
in r tokens, so 1/r bounds the chance of a false report. It falls with every
further random character, and Benjamini and Hochberg's rule over the tokens of
the whole corpus keeps the expected share of false reports below
``FALSE_SHARE``. A single key can be found that way, whatever else there is.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.tables import table_path

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE = 12

MIN_TOKEN = 20
TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_TOKEN},}}")

# Alphabets of common encodings, smallest first.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER,
             DIGITS + UPPER, DIGITS + UPPER + LOWER, UPPER + LOWER + DIGITS + "+/_=-")
PLACES = tuple({c: i for i, c in enumerate(a)} for a in ALPHABETS)

# ASCII characters and one sign for all others.
OTHER, SIGNS = 128, 129
PRIOR_PAIRS = 20
# Characters of a long text that are counted at once.
STRETCH = 1 << 16
# Random strings score below this once in a thousand times.
MIN_RANDOMNESS = 0.001
FALSE_SHARE = 0.05
# Evidence is counted in tenths of a power of ten, up to 10 ** 60.
STEPS_PER_TEN, LAST_STEP = 10, 600
REPLACEMENT = "[secret]"


class Span(NamedTuple):
    """A match in code points, ``end`` exclusive; ``kind`` is a place in KINDS."""

    start: int
    kind: int
    end: int


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _chi_squared_tail(x: float, freedom: int) -> float:
    """Wilson and Hilferty's normal approximation of the upper tail."""
    spread = 2 / (9 * freedom)
    return _upper_tail(((x / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def randomness(token: str) -> float:
    """Probability that a random string of the token's alphabet and length looks at least as regular."""
    place = _alphabet_place(token)
    codes = np.array([place[c] for c in token], float)
    n, size = len(codes), len(place)
    counts = np.bincount(codes.astype(int), minlength=size)
    uniform = _chi_squared_tail(float(((counts - n / size) ** 2).sum() * size / n), size - 1)

    high = codes >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * a * b / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    alternation = 2 * _upper_tail(abs(runs - expected) / math.sqrt(variance)) if variance > 0 else 1e-12

    centred = codes - codes.mean()
    power = float((centred ** 2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power if power else 1.0
    independent = 2 * _upper_tail(abs(serial + 1 / n) * math.sqrt(n))

    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, alternation, independent))
    return math.exp(-half) * (1 + half + half * half / 2)


def _alphabet_place(token: str) -> dict[str, int]:
    letters = set(token)
    return next((p for p in PLACES if letters <= p.keys()), PLACES[-1])


class Prose:
    """How characters follow each other outside of tokens, from counts of pairs of codes (see ``_codes``)."""

    def __init__(self, pairs: np.ndarray):
        single = pairs.sum(axis=0) + 0.5
        single /= single.sum()
        # Rare first characters lean on how common the second one is by itself.
        follows = (pairs + PRIOR_PAIRS * single) / (pairs.sum(axis=1, keepdims=True) + PRIOR_PAIRS)
        self.single, self.follows = np.log10(single), np.log10(follows)

    def evidence(self, token: str) -> float:
        """Power of ten by which a random string is the likelier source of the token than prose."""
        codes = _codes(token)
        prose = self.single[codes[0]] + self.follows[codes[:-1], codes[1:]].sum()
        return -len(token) * math.log10(len(_alphabet_place(token))) - math.log10(len(ALPHABETS)) - float(prose)


class Judge(NamedTuple):
    """What decides on a token: the corpus's prose, and the least evidence to report (None: report nothing)."""

    prose: Prose
    least: float | None

    def reports(self, token: str) -> bool:
        return self.least is not None and self.prose.evidence(token) >= self.least and randomness(token) >= MIN_RANDOMNESS


def _codes(text: str) -> np.ndarray:
    """ASCII characters by themselves, all others as one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), OTHER).astype(np.int64)


def prose_pairs(docs: DataFrame) -> np.ndarray:
    """Counts of neighbouring characters over all texts, tokens left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SIGNS * SIGNS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                rest = TOKEN.sub(" ", text)
                for k in range(0, len(rest), STRETCH):
                    codes = _codes(rest[k:k + STRETCH + 1])
                    counts += np.bincount(codes[:-1] * SIGNS + codes[1:], minlength=SIGNS * SIGNS)
        at = np.nonzero(counts)[0]
        yield pd.DataFrame({"pair": at, "n": counts[at]})

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "pair long, n long")
    pairs = np.zeros(SIGNS * SIGNS)
    # At most one row per pair of ASCII characters.
    for r in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[r.pair] = r.n
    return pairs.reshape(SIGNS, SIGNS)


def judge_for(docs: DataFrame, false_share: float = FALSE_SHARE) -> Judge:
    """The prose of ``docs`` and the least evidence at which at most ``false_share`` of the reports are false."""
    prose = Prose(prose_pairs(docs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(LAST_STEP + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for m in TOKEN.finditer(text):
                    evidence = prose.evidence(m[0])
                    passes = evidence > 0 and randomness(m[0]) >= MIN_RANDOMNESS
                    counts[min(int(evidence * STEPS_PER_TEN), LAST_STEP) if passes else 0] += 1
        at = np.nonzero(counts)[0]
        yield pd.DataFrame({"step": at, "n": counts[at]})

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "step long, n long")
    tokens = np.zeros(LAST_STEP + 1)
    for r in counted.groupBy("step").agg(F.sum("n").alias("n")).collect():
        tokens[r.step] = r.n
    reached = tokens[::-1].cumsum()[::-1]
    steps = np.arange(LAST_STEP + 1)
    good = (steps > 0) & (reached > 0) & (tokens.sum() * 10.0 ** (-steps / STEPS_PER_TEN) <= false_share * reached)
    return Judge(prose, float(steps[good].min()) / STEPS_PER_TEN if good.any() else None)


def find_spans(text: str, judge: Judge) -> list[Span]:
    """All secrets of one text in order; a random-looking token counts only where no pattern matched."""
    spans = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    starts, reached = [s.start for s in spans], [0, *accumulate((s.end for s in spans), max)]
    for m in TOKEN.finditer(text):
        # The patterns' matches that start before the token's end all end before its start.
        apart = reached[bisect_left(starts, m.end())] <= m.start()
        if apart and judge.reports(m[0]):
            spans.append(Span(m.start(), 3, m.end()))
    return sorted(spans)


def scan_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text, ...).

    ``spans`` is an array of (start, kind, end), ordered. NULL and empty texts
    have none; repeated rows are scanned each; other columns are ignored.
    """
    judge = judge_for(docs, false_share)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in find_spans(t, judge)]
                     for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, spans array<struct<start:long,kind:string,end:long>>")


def _without(text: str | None, judge: Judge) -> str | None:
    if not text:
        return text
    parts, at = [], 0
    for span in find_spans(text, judge):
        if span.start >= at:
            parts += [text[at:span.start], REPLACEMENT]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; rows and other columns stay as they are."""
    judge = judge_for(docs, false_share)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: _without(t, judge))

    return docs.withColumn("text", F.pandas_udf(run, "string")("text"))


def documents_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(table_path(root, "documents")))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
