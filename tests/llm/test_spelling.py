"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from ledgerspark.llm.spelling import Acceptor, count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= times * counts[w] else None
    found = {}
    for w in counts:
        root = w
        while forms[root] is not None:
            root = forms[root]
        found[w] = (forms[w], root, counts[w], len(near[w]), counts.get(forms[w]))
    return found


def test_acceptor_finds_each_near_pair_once():
    rng = random.Random(5)
    for _ in range(200):
        words = sorted({"".join(rng.choices("ab", k=rng.randint(0, 6))) for _ in range(rng.randint(1, 25))})
        pairs = [tuple(sorted(p)) for p in Acceptor(words).near()]
        assert sorted(pairs) == [(a, b) for a in words for b in words if a < b and one_edit(a, b)]


@pytest.mark.parametrize("group", [20_000, 7])
def test_variants_equal_brute_force(spark, group):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(40)]
    counts = {w: 10 ** rng.randint(0, 4) + rng.randint(0, 2) for w in stems}
    for w in stems * 4:
        at = rng.randrange(len(w))
        counts.setdefault(w[:at] + rng.choice(["", "a", "x", w[at] * 2]) + w[at + 1:], rng.randint(2, 60))
    long = "ab" * 3000
    counts |= {long: 90, long[:4000] + long[4001:]: 5, "a": 7, "b": 70}
    kept = {w: n for w, n in counts.items() if n >= 2}
    rows = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(rows, group=group).collect()}
    assert found == {w: (f, root, n, near, fn) for w, (f, root, n, near, fn) in brute_force(kept).items()}


def test_counted_words(spark):
    texts = [(1, "Élan Vitales vitales vitales-VITALES ÷überaus 北京 überaus\nshorter sho"), (2, None), (3, ""),
             (None, "vitales " * 5000), (1, "Élan Vitales vitales vitales-VITALES ÷überaus 北京 überaus\nshorter sho")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.word: r.n for r in count_words(rows).collect()}
    assert found == {"vitales": 5008, "÷überaus": 2, "überaus": 2, "shorter": 2}


def test_slips_take_one_letter_out(spark):
    words = ["abcdefgh" + c * 3 for c in "abcdefghijklmnopqrstuvwxyz"] + ["größeren"]
    rows = spark.createDataFrame([(i, " ".join(words)) for i in range(40)], "doc_id long, text string")
    expected: Counter[str] = Counter()
    for i in range(40):
        for w in words:
            h = zlib.crc32(f"{i}:{w}".encode())
            expected[w[:h % len(w)] + w[h % len(w) + 1:] if h % 5 == 0 else w] += 1
    assert {r.word: r.n for r in count_words(rows, 5).collect()} == dict(expected)
    assert count_words(rows.limit(0), 5).count() == 0
    assert spelling_variants(count_words(rows.limit(0))).count() == 0
