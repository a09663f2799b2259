"""Mining collocations with one FM-index of word ids per shard.

The documents of a language are indexed in shards of bounded size. A shard's
index is the Burrows-Wheeler transform of its word ids: for every place in the
order of the texts that follow, the word before it. A phrase is an interval of
that order. It is reached by a step to the left from the interval of its last
words, and lies inside the interval of its first words, of which it is an
extension to the right. All intervals of one length are taken one step further
at once, up to ``LONGEST`` words.

Counts are added up across shards in two steps. A phrase can only be frequent
if its first and its last words are, so the lengths are taken in turn. For
each length the shards first add up counts by a short hash of the phrase,
which takes little room, and the hashes that are frequent become a bitmap of
fixed size. Only phrases that pass the bitmaps are then counted by their
words. The bitmaps save work and decide nothing: a phrase that passes them by
chance is dropped by its exact sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.session import scratch_path, small_batches
from ledgerspark.sources.tables import table_path

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
SHARD_WORDS = 1_000_000
# A phrase's mark has 32 bits: the slice it belongs to and its place there. A slice's bitmap joins places with equal low bits.
SLICES, PLACES, SLICE_BITS = 1 << 10, 1 << 22, 1 << 16
MARKS_AT_ONCE = 3_000_000
# Counts of phrases are sent and added up in blocks of phrases, so many for each language and length.
BLOCKS = 64
UNKNOWN_LANGUAGE = "und"

# A-Z become small by bytes.lower(); marks and line breaks end a piece; a tab divides words as a space does.
BREAK = b"."
MARKS = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" " + BREAK * 9)


def _order(ids: np.ndarray) -> np.ndarray:
    """Places of ``ids`` sorted by the ``LONGEST`` or more ids that start there."""
    rank, known = ids.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:] + 1
        both = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(both)
        known *= 2
        if known >= LONGEST:
            return order
        ranked = both[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))


def transform(ids: np.ndarray) -> np.ndarray:
    """The id before each place in the sorted order of ``ids``, which start with a 0."""
    return ids[_order(ids) - 1]


def extend(before: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the intervals of all phrases as (starts, first ids, first parts, last parts).

    A part is the number of an interval of the length before: that of the
    phrase's words without the last, and without the first one. ``starts`` has
    the end of the order as an additional last value.
    """
    left = np.argsort(before, kind="stable").astype(np.int32)  # where the step to the left comes from
    first = before[left]
    inside = np.zeros(len(before), np.int32)
    for _ in range(longest):
        last = inside[left]
        new = np.ones(len(before), bool)
        new[1:] = (first[1:] != first[:-1]) | (last[1:] != last[:-1])
        starts = np.flatnonzero(new)
        yield np.append(starts, len(before)), first[starts], inside[starts], last[starts]
        inside = np.cumsum(new, dtype=np.int32) - 1


def index_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Rows (lang, words, counts, hashes, before): an index per language and ``shard_words`` words of a task's texts.

    Id 0 stands for the end of a piece and has no word.
    """

    def shard(lang: str, ids: dict[bytes, int], parts: list[np.ndarray]) -> pd.DataFrame:
        whole = np.concatenate([np.zeros(1, np.int32), *parts])
        words = list(ids)[1:]
        hashes = np.array([0, *map(xxhash.xxh64_intdigest, words)], np.uint64).view(np.int64)
        return pd.DataFrame({"lang": [lang], "words": [[w.decode() for w in words]], "hashes": [hashes.tobytes()],
                             "counts": [np.bincount(whole, minlength=len(ids))[1:]], "before": [transform(whole).tobytes()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                ids, parts = shards.setdefault(lang, ({BREAK: 0}, []))
                words = text.encode().lower().translate(MARKS).replace(BREAK, b" . ").split()
                parts.append(np.array([*[ids.setdefault(w, len(ids)) for w in words], 0], np.int32))
                held += len(parts[-1])
                if held >= shard_words:
                    largest = max(shards, key=lambda x: sum(map(len, shards[x][1])))
                    held -= sum(map(len, shards[largest][1]))
                    yield shard(largest, *shards.pop(largest))
        for lang, (ids, parts) in shards.items():
            yield shard(lang, ids, parts)

    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "lang string, words array<string>, hashes binary, counts array<long>, before binary")


def _marks(words: list[np.ndarray]) -> np.ndarray:
    """A 32-bit hash of each phrase from the hashes of its words."""
    marks = np.zeros(len(words[0]), np.uint64)
    for k, word in enumerate(words):
        marks ^= word.view(np.uint64) >> np.uint64(7 * k)
    return marks.astype(np.uint32)


def _phrases(hashes: bytes, before: bytes, longest: int, bitmaps: list[np.ndarray]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """A shard's phrases of 1, 2, ... ``longest`` words as (hashes of their first words, of their second words, ...) and counts.

    Left out are phrases that do not pass the bitmap of their length, or whose first or last part does not.
    """
    word_hashes = np.frombuffer(hashes, np.int64)
    words: list[np.ndarray] = []
    # Words are kept for possible phrases only: ``row`` has the place of an interval's words.
    possible, row = np.ones(1, bool), np.zeros(1, np.int32)
    for n, (starts, first, start_part, end_part) in enumerate(extend(np.frombuffer(before, np.int32), longest)):
        found = np.flatnonzero((first > 0) & possible[start_part] & possible[end_part])
        rest = row[end_part[found]]
        words = [word_hashes[first[found]], *[w[rest] for w in words]]
        if n < len(bitmaps):
            marks = _marks(words)
            bit = marks // PLACES * SLICE_BITS + marks % SLICE_BITS
            passed = (bitmaps[n][bit >> 3] >> (bit & 7) & 1).astype(bool)
            found, words = found[passed], [w[passed] for w in words]
        possible, row = np.zeros(len(first), bool), np.zeros(len(first), np.int32)
        possible[found], row[found] = True, np.arange(len(found))
        yield words, starts[found + 1] - starts[found]


def _bitmap(index: DataFrame, length: int, shorter: list[np.ndarray], least: int) -> np.ndarray:
    """The bitmap of phrases of ``length`` words whose marks occur at least ``least`` times in all shards together."""
    known = index.sparkSession.sparkContext.broadcast(shorter)

    def slices(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        marks, counts = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.argsort(marks)
        marks, at = np.unique(marks[order], return_index=True)
        counts = np.add.reduceat(counts[order], at) if len(at) else counts
        number, starts = np.unique(marks // PLACES, return_index=True)
        ends = np.append(starts[1:], len(marks))
        counts = np.minimum(counts, least).astype(np.int32)
        return pd.DataFrame({"slice": number.astype(np.int32),
                             "places": [(marks[i:j] % PLACES).tobytes() for i, j in zip(starts, ends, strict=True)],
                             "counts": [counts[i:j].tobytes() for i, j in zip(starts, ends, strict=True)]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for hashes, before in zip(batch["hashes"], batch["before"], strict=True):
                *_, (words, counts) = _phrases(hashes, before, length, known.value)
                if len(counts):
                    held.append((_marks(words), counts))
                if sum(len(c) for _, c in held) >= MARKS_AT_ONCE:
                    yield slices(held)
                    held = []
        if held:
            yield slices(held)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, totals = None, np.zeros(PLACES, np.int64)

        def bits() -> pd.DataFrame:
            passed = (totals >= least).reshape(-1, SLICE_BITS).any(axis=0)
            return pd.DataFrame({"slice": [current], "bits": [np.packbits(passed, bitorder="little").tobytes()]})

        for batch in batches:
            for number, places, counts in zip(batch["slice"], batch["places"], batch["counts"], strict=True):
                if number != current:
                    if current is not None:
                        yield bits()
                    current = number
                    totals[:] = 0
                totals[np.frombuffer(places, np.uint32)] += np.frombuffer(counts, np.int32)
        if current is not None:
            yield bits()

    found = np.zeros((SLICES, SLICE_BITS // 8), np.uint8)
    rows = (index.select("hashes", "before").mapInPandas(count, "slice int, places binary, counts binary")
            .repartition("slice").sortWithinPartitions("slice").mapInPandas(add_up, "slice int, bits binary").toPandas())
    for number, bits in zip(rows["slice"], rows["bits"], strict=True):
        found[number] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _summed(blocks: list[np.ndarray]) -> np.ndarray:
    """Rows (words..., count) with the counts of equal words added up."""
    rows = np.concatenate(blocks)
    rows = rows[np.lexsort(rows[:, :-1].T)]
    starts = np.flatnonzero(np.append(True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)))
    return np.column_stack([rows[starts, :-1], np.add.reduceat(rows[:, -1], starts)])


def phrase_counts(index: DataFrame, bitmaps: list[np.ndarray]) -> DataFrame:
    """Rows (lang, length, block, counts): what each task counts of the phrases that pass the bitmaps.

    ``counts`` holds the word hashes and the count of every phrase of the block,
    so a task returns no more rows for more phrases.
    """
    known = index.sparkSession.sparkContext.broadcast(bitmaps)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task's shards are added up first: a frequent phrase is in most of them.
        held: dict[tuple[str, int], list[np.ndarray]] = {}

        def added_up() -> pd.DataFrame:
            sent = []
            for (lang, length), found in held.items():
                rows = _summed(found)
                block = _marks(list(rows[:, :-1].T)) % BLOCKS
                rows, ends = rows[np.argsort(block, kind="stable")], np.cumsum(np.bincount(block, minlength=BLOCKS))
                sent += [(lang, length, k, part.tobytes()) for k, part in enumerate(np.split(rows, ends[:-1])) if len(part)]
            held.clear()
            return pd.DataFrame(sent, columns=["lang", "length", "block", "counts"])

        for batch in batches:
            for lang, hashes, before in zip(batch["lang"], batch["hashes"], batch["before"], strict=True):
                for found, counts in _phrases(hashes, before, LONGEST, known.value):
                    if len(found) > 1 and len(counts):
                        held.setdefault((lang, len(found)), []).append(np.column_stack([*found, counts]))
                if sum(len(f) for rows in held.values() for f in rows) >= MARKS_AT_ONCE // 3:
                    yield added_up()
        yield added_up()

    return index.select("lang", "hashes", "before").mapInPandas(count, "lang string, length int, block int, counts binary")


def add_up_blocks(blocks: DataFrame, least: int) -> DataFrame:
    """Rows (lang, words as hashes, f) of the phrases that occur at least ``least`` times in all ``blocks`` together."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, []

        def frequent() -> pd.DataFrame:
            rows = _summed(held)
            rows = rows[rows[:, -1] >= least]
            return pd.DataFrame({"lang": current[0], "words": pd.Series(list(rows[:, :-1]), dtype=object), "f": rows[:, -1]})

        for batch in batches:
            for *key, counts in zip(batch["lang"], batch["length"], batch["block"], batch["counts"], strict=True):
                if key != current:
                    if held:
                        yield frequent()
                    current, held = key, []
                held.append(np.frombuffer(counts, np.int64).reshape(-1, key[1] + 1))
                if sum(map(len, held)) >= max(MARKS_AT_ONCE // 3, 2 * len(held[0])):
                    held = [_summed(held)]
        if held:
            yield frequent()

    key = ["lang", "length", "block"]
    return (blocks.repartition(*key).sortWithinPartitions(*key)
            .mapInPandas(add_up, "lang string, words array<long>, f long"))


def frequent_phrases(index: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From stored shards: (lang, n), frequent (lang, word, w0) and phrases (lang, words as hashes, f) of each length.

    ``n`` counts all words of a language; a phrase is frequent from ``least`` occurrences on.
    """
    spark = index.sparkSession

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame({"lang": row.lang, "word": row.words, "w0": np.frombuffer(row.hashes, np.int64)[1:],
                                    "f": row.counts})

    words_path, phrases_path = scratch_path(spark, "collocation-words"), scratch_path(spark, "collocation-phrases")
    (index.select("lang", "words", "hashes", "counts").mapInPandas(hashed, "lang string, word string, w0 long, f long")
     .groupBy("lang", "word", "w0").agg(F.sum("f").alias("f")).where(F.col("f") >= least).write.parquet(words_path))
    totals = index.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    words = spark.read.parquet(words_path)

    bitmaps: list[np.ndarray] = []
    for length in range(1, LONGEST + 1):
        bitmaps.append(_bitmap(index, length, bitmaps, least))
    (add_up_blocks(phrase_counts(index, bitmaps), least)
     .union(words.select("lang", F.array("w0").alias("words"), "f")).write.parquet(phrases_path))
    phrases = spark.read.parquet(phrases_path).withColumn("length", F.size("words"))
    return totals.groupBy("lang").agg(F.sum("n").alias("n")), words.select("lang", "word", "w0"), phrases


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of 2 to ``LONGEST`` words per language that occur together far more often than by chance.

    ``docs`` has lang and text; other columns are ignored. Words are divided
    by spaces and tabs; phrases never cross a mark ``.,;:!?`` or a line break.
    A phrase is cut in two where its score, floor(1000 a n / (l r)), is lowest
    (then at the first such place): a, l and r count the phrase and its parts,
    n all words of the language. Phrases that only occur inside one longer
    phrase are left out. Returns lang, rank, phrase, a, l, r, n and score.
    NULL languages count as ``und``; NULL and empty texts hold no words;
    repeated rows count each; no documents give no rows.
    """
    spark = docs.sparkSession
    path, scored_path = scratch_path(spark, "collocation-index"), scratch_path(spark, "collocation-scores")
    index_shards(docs, shard_words).write.parquet(path)
    with small_batches(spark):
        totals, words, phrases = frequent_phrases(spark.read.parquet(path), least)

    cut = (phrases.where("length > 1").select("lang", "words", "length", F.col("f").alias("a"),
                                              F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
           .withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, length - k)")))
    part = phrases.select("lang", "words", "f")
    cut = (cut.join(part.select("lang", F.col("words").alias("first"), F.col("f").alias("l")), ["lang", "first"])
           .join(part.select("lang", F.col("words").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
           .join(totals, "lang")
           .withColumn("score", F.expr("(CAST(a AS DECIMAL(19, 0)) * n * 1000) DIV (CAST(l AS DECIMAL(19, 0)) * r)")))
    # A phrase is as frequent as some longer one exactly if it is as frequent as one with a single word more.
    inside = (cut.where("k = length - 1 AND l = a").select("lang", F.col("first").alias("words"))
              .union(cut.where("k = 1 AND r = a").select("lang", F.col("rest").alias("words"))))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scores = (cut.groupBy("lang", "words", "a", "n").agg(lowest).join(inside, ["lang", "words"], "left_anti")
              .select("lang", "words", "a", "n", "cut.l", "cut.r", "cut.score"))
    # Phrases with equal figures share a rank here, so none that could be among the first is lost before it is spelled out.
    order = [F.desc("score"), F.desc("a")]
    (scores.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
     .write.parquet(scored_path))
    best = spark.read.parquet(scored_path)
    spelled = (best.select("*", F.posexplode("words").alias("at", "w0")).join(words, ["lang", "w0"])
               .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("lang", "words", F.array_join("spelled.word", " ").alias("phrase")))
    ranked = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    return (best.join(spelled, ["lang", "words"]).withColumn("rank", ranked).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def documents_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language among all documents."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
