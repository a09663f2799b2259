"""Grouping spelling variants by composing a vocabulary acceptor with one-edit transducers.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. The pairs are those that the composition "acceptor, one edit,
acceptor" accepts. It is enumerated on the minimal acceptor, where words with
equal endings share their states, so the endings that two states have in
common are found once for all words that lead there.

The composition is divided by the state it starts from. One edit leaves the
first or the second half of the shorter word as it is, so every near pair
shares a half; the words that share one start in the same state and go to the
same task. Larger groups are dealt into tiles that meet two by two.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from math import ceil, log2, log10
from operator import itemgetter
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import checkpoint_root, scratch_path
from ledgerspark.sources.tables import table_path

LEAST_LENGTH, LEAST_COUNT = 7, 2
LESS_FREQUENT = 10
SLIP_EVERY = 31
GROUP = 20_000
WORDS_AT_ONCE = 300_000

# Letters are A-Z and U+00C0 to U+00FF, one byte each in Latin-1; A-Z become small, all else is a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def spelled_words(doc_id: str | None, text: str | None, slip_every: int | None) -> Iterator[tuple[bytes, int]]:
    """The text's words in Latin-1, each with its count; see ``count_words``."""
    words = (text or "").encode("latin-1", "replace").translate(LETTERS).split()
    start = zlib.crc32(f"{doc_id or ''}:".encode())
    for word, n in Counter(w for w in words if len(w) >= LEAST_LENGTH).items():
        if slip_every:
            mark = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if mark % slip_every == 0:
                at = mark % len(word)
                word = word[:at] + word[at + 1:]
        yield word, n


def count_words(docs: DataFrame, slip_every: int | None = None) -> DataFrame:
    """Rows (word, n): how often each word of at least ``LEAST_LENGTH`` letters occurs in ``docs`` (doc_id, text).

    With ``slip_every``, about one in so many (document, word) pairs loses a
    letter, always the same one, as a source of known misspellings. Counts are
    added up within each task before they are shuffled.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def flush() -> pd.DataFrame:
            rows = pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})
            counts.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist(), strict=True):
                for word, n in spelled_words(doc_id, text, slip_every):
                    counts[word] += n
                if len(counts) >= WORDS_AT_ONCE:
                    yield flush()
        if counts:
            yield flush()

    # As text, whole numbers stay whole when some are NULL.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return (rows.mapInPandas(run, "word string, n long").where(F.length("word") >= LEAST_LENGTH)
            .groupBy("word").agg(F.sum("n").alias("n")))


class Acceptor:
    """The minimal acyclic acceptor of some words, and its composition with one edit."""

    def __init__(self, words: list[str]):
        """``words`` are sorted and distinct."""
        self.finals: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[str]] = {}
        self._near: dict[int, list[tuple[str, str]]] = {}
        self.start = self._state(words, 0, 0, len(words))

    def _state(self, words: list[str], at: int, first: int, end: int) -> int:
        """The state that accepts what follows the first ``at`` letters, which words[first:end] share."""
        final = first < end and len(words[first]) == at
        first += final
        arcs = {}
        while first < end:
            letter, upto = words[first][at], first + 1
            while upto < end and words[upto][at] == letter:
                upto += 1
            arcs[letter] = self._state(words, at + 1, first, upto)
            first = upto
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.finals.append(final)
            self.arcs.append(arcs)
        return self._known[key]

    def shared(self, a: int, b: int) -> list[str]:
        """The endings that both states accept."""
        key = (a, b) if a < b else (b, a)
        if key not in self._shared:
            found = [""] if self.finals[a] and self.finals[b] else []
            there = self.arcs[b]
            for letter, to in self.arcs[a].items():
                if letter in there:
                    found += [letter + rest for rest in self.shared(to, there[letter])]
            self._shared[key] = found
        return self._shared[key]

    def near(self, state: int | None = None) -> list[tuple[str, str]]:
        """All pairs of accepted words that are one edit apart, each once, from ``state`` (the start) on."""
        state = self.start if state is None else state
        if state not in self._near:
            arcs, found = list(self.arcs[state].items()), []
            for place, (letter, to) in enumerate(arcs):
                found += [(letter + x, letter + y) for x, y in self.near(to)]
                # One more letter here; in a run of equal letters the last one counts as the additional one.
                found += [(letter + rest, rest) for rest in self.shared(to, state) if rest[:1] != letter]
                for other, there in arcs[place + 1:]:
                    found += [(letter + rest, other + rest) for rest in self.shared(to, there)]
            self._near[state] = found
        return self._near[state]


def _near_in_group(shorter: int, second: bool, crosses: bool, words: list[str],
                   counts: list[int], tiles: list[int]) -> Iterator[tuple[str, int, int, str]]:
    """(word, near words, count of the best one, the best one) within the words that share a half.

    Only pairs whose shorter word has ``shorter`` letters belong here, and
    pairs that share the first half as well are left to that half's group.
    """
    half = shorter // 2
    # What all have in common, the shared half included, does not matter for their edits.
    same = len(commonprefix(words))
    same_end = len(commonprefix([w[:same - 1 if same else None:-1] for w in words]))
    rest = {w[same:len(w) - same_end]: i for i, w in enumerate(words)}
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * max(map(len, rest)) + 1000))
    best: dict[int, list] = defaultdict(lambda: [0, 0, ""])
    for x, y in Acceptor(sorted(rest)).near():
        i, j = rest[x], rest[y]
        if (min(len(words[i]), len(words[j])) != shorter or (second and words[i][:half] == words[j][:half])
                or (crosses and tiles[i] == tiles[j])):
            continue
        for one, other in ((i, j), (j, i)):
            found = best[one]
            found[0] += 1
            if (-counts[other], words[other]) < (-found[1], found[2]):
                found[1:] = counts[other], words[other]
    for i, (near, n, word) in best.items():
        yield words[i], near, n, word


def near_words(words: DataFrame, group: int = GROUP) -> DataFrame:
    """Per word that has near words: n_near, and the most frequent near word with its count (near, near_n).

    ``words`` is a stored table of distinct words with their counts n. At most
    ``group`` words of a larger group are in one tile.
    """
    halves = F.explode(F.expr("""flatten(transform(array(length(word) - 1, length(word)), s -> array(
        struct(s AS shorter, false AS second, left(word, s div 2) AS part),
        struct(s AS shorter, true AS second, right(word, s - s div 2) AS part))))"""))
    key = ["shorter", "second", "part"]
    held = words.select("word", "n", halves.alias("h")).select("word", "n", "h.*").where("shorter > 0")
    sizes = held.groupBy(*key).agg(F.count("*").alias("size"))
    large = sizes.where(F.col("size") > group).withColumn("tiles", F.ceil(F.col("size") / group))
    dealt = (held.join(large.drop("size"), key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))
    unit = [*key, "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in [*unit, "word", "n", "tile"]), strict=True))
        found: list[tuple] = []
        for (shorter, second, _, low, high), members in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
            members = list(members)
            if len(members) > 1:
                found += _near_in_group(shorter, second, low != high, *(list(c) for c in list(zip(*members, strict=True))[5:]))
            if len(found) > WORDS_AT_ONCE:
                yield pd.DataFrame(found, columns=["word", "n_near", "near_n", "near"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["word", "n_near", "near_n", "near"])

    pairs = (dealt.select(*unit, "word", "n", "tile").repartition(*unit).sortWithinPartitions(*unit)
             .mapInPandas(run, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    return (pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def spelling_variants(words: DataFrame, least_count: int = LEAST_COUNT, less_frequent: int = LESS_FREQUENT,
                      group: int = GROUP) -> DataFrame:
    """Assign misspelled words to the frequent word they are a variant of.

    ``words`` has distinct words and their counts n; words with fewer than
    ``least_count`` are left out. A word's form is its near word with the
    largest count (of equal ones the first in code-point order), if that count
    is at least ``less_frequent`` times its own. Returns word, form, root (the
    end of the chain of forms, the word itself without a form), n, n_near and
    form_n. NULL words are left out; no words give no rows.
    """
    spark = words.sparkSession
    checkpoint_root(spark)
    stored, path = scratch_path(spark, "spelling-words"), scratch_path(spark, "spelling-forms")
    words.where(F.col("word").isNotNull() & (F.col("n") >= least_count)).select("word", "n").write.parquet(stored)
    known = spark.read.parquet(stored)
    has_form = F.col("near_n") >= F.col("n") * less_frequent
    (known.join(near_words(known, group), "word", "left")
     .select("word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(has_form, F.col("near_n")).alias("form_n")).write.parquet(path))
    forms = spark.read.parquet(path)

    # Every step multiplies the count, so a chain has few steps, and each round doubles how far a root reaches.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = log10(most) / log10(less_frequent)
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def documents_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the longer words of all documents, some with a letter taken out."""
    return spelling_variants(count_words(spark.read.parquet(table_path(root, "documents")), SLIP_EVERY))
