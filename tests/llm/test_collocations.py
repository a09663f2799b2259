"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ledgerspark.llm.collocations import (BLOCKS, LONGEST, SLICE_BITS, SLICES, _phrases, add_up_blocks, collocations,
                                          index_shards, phrase_counts, transform)


def brute_force(rows, top: int, least: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        of_lang = counts.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            of_lang.update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + m] for p, a in candidates.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if f[p[i:i + m]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(11)
    words = ["a", "B", "né", "É", "d-d", "the", "of", "new", "york", "\x1cx", "北京", "q q"]
    rows = [(rng.choice(["en", "en", "fr", None]),
             "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " \r"]) for _ in range(rng.randint(0, 60))))
            for _ in range(150)]
    return [*rows, *[("en", "New York Times of the World")] * 20, ("fr", None), ("fr", ""), ("de", "..."), ("es", "ab " * 4000)]


@pytest.mark.parametrize(("shard_words", "top"), [(300, 40), (10 ** 6, 7)])
def test_collocations_equal_brute_force(spark, shard_words, top):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    found = collocations(docs, top, 6, shard_words).collect()
    assert {tuple(r) for r in found} == brute_force(rows, top, 6)
    assert len(found) > top


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_memory_follows_the_possible_phrases():
    rng = np.random.default_rng(5)
    ids = np.append(0, rng.integers(1, 5000, 200_000)).astype(np.int32)
    hashes = rng.integers(1, 2 ** 62, 5000)
    nothing_frequent = [np.zeros(SLICES * SLICE_BITS // 8, np.uint8)] * LONGEST
    before = transform(ids).tobytes()
    tracemalloc.start()
    assert not any(len(counts) for _, counts in _phrases(hashes.tobytes(), before, LONGEST, nothing_frequent))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 * len(ids)


def test_a_task_returns_no_more_rows_for_more_phrases(spark, tmp_path):
    docs = spark.createDataFrame([("en", " ".join(f"w{k}" for k in range(3000)))] * 8, "lang string, text string")
    index_shards(docs.repartition(4), 6000).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    everything = [np.full(SLICES * SLICE_BITS // 8, 255, np.uint8)] * LONGEST
    blocks = phrase_counts(index, everything)
    assert 0 < blocks.count() <= index.rdd.getNumPartitions() * (LONGEST - 1) * BLOCKS
    assert add_up_blocks(blocks, 8).where("f = 8").count() == sum(3001 - n for n in range(2, LONGEST + 1))
    assert add_up_blocks(blocks, 9).count() == 0
