"""Near-duplicate texts and vectors equal brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerspark.llm.linking import merge_labels
from ledgerspark.llm.simhash import build_trees, drop_near_duplicates, fingerprint, near_duplicates, search_trees
from ledgerspark.llm.vectors import near_vectors


def _components(near: np.ndarray) -> np.ndarray:
    return merge_labels(np.arange(len(near)), *np.nonzero(near))


def test_fingerprint_follows_its_definition():
    words = "the quick Brown fox ÉCOLE jumps".split()
    folded = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(folded[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("  the quick\tBrown fox\nÉCOLE jumps ".encode()) == want
    assert fingerprint(None) == fingerprint(b" \n") == 0
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_tree_search_finds_all_within_the_radius():
    rng = np.random.default_rng(1)
    fps = np.unique(rng.integers(0, 1 << 12, 700, np.uint64))
    roots, code, child = build_trees(fps, np.zeros(len(fps), np.int64))
    q, n = search_trees(fps, code, child, fps, np.repeat(roots, len(fps)), 3)
    want = np.bitwise_count(fps[:, None] ^ fps) <= 3
    got = np.zeros_like(want)
    got[q, n] = True
    assert (got == want).all()


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("abcdefghij") * 3 for _ in range(400)) for _ in range(6)]
    texts = [b + (" tail" * k) for b in base for k in range(4)] + [None, "", "x", "x", base[0]]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, base[1], "no id"), (3, texts[3], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = near_duplicates(docs).collect()
    fps = np.array([fingerprint((r[1] or "").encode()) for r in rows], np.uint64)
    label = _components(np.bitwise_count(fps[:, None] ^ fps) <= 3)
    want = {r[0]: min(q[0] for q, m in zip(rows, label) if m == n and q[0] is not None) for r, n in zip(rows, label)}
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == want
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len(set(label.tolist()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 64))
    vectors = np.concatenate([c + rng.normal(size=(8, 64)) * 0.2 for c in centres])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, vectors[0].tolist(), None),
           (904, (vectors[0] * 1e-30).tolist(), 0), (905, vectors[1].tolist(), 1), (906, [], 1)]
    got = {r.vec_id: r for r in near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    usable = rows + [odd[4], odd[5]]
    unit = np.array([np.array(v) / np.abs(v).max() for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    found = sum(got[r[0]].n_links for r in usable)
    assert found >= 0.97 * (near.sum() - len(near))
    assert all(got[r[0]].n_links <= n - 1 for r, n in zip(usable, near.sum(axis=1)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (900, 901, 902, 903, 906))


def test_short_vectors_are_linked_too(spark):
    rng = np.random.default_rng(7)
    rows = []
    for size in (1, 2, 4, 11):
        for c in rng.normal(size=(12, size)):
            rows += [(len(rows) + k, (c / np.linalg.norm(c) + rng.normal(size=size) * 0.05).tolist(), 1) for k in range(3)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    for size in (1, 2, 4, 11):
        own = [(i, np.array(v) / np.linalg.norm(v)) for i, v, _ in rows if len(v) == size]
        near = np.array([[float(a @ b) >= 0.93 for _, b in own] for _, a in own])
        assert sum(got[i].n_links for i, _ in own) >= 0.97 * (near.sum() - len(own)) > 0
        assert [got[i].component_id for i, _ in own] == [own[c][0] for c in _components(near)]
