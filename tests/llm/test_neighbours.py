"""Nearest neighbours against a full comparison of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from servicelake.llm import neighbours
from servicelake.llm.neighbours import Forest, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, v string, leaf string"


def search_all(rows, k):
    sound = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q, x in sound.items():
        near = [(-float((x * y).sum()), i) for i, y in sound.items() if i != q and len(y) == len(x)]
        out[q] = [(i, -s) for s, i in sorted(near)[:k]]
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v], 1, "x", None) for i, v in rows], SCHEMA).repartition(4)


def found(rows):
    out = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_most_neighbours_are_found_across_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 60)
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16)) * rng.uniform(0.5, 3, size=(12, 1))
    made = np.concatenate([c + 0.3 * rng.normal(size=(100, 16)) for c in centres] + [np.repeat(centres[:1], 40, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(made.astype(np.float32))]
    want, got = search_all(rows, 10), found(nearest_vectors(table(spark, rows), table(spark, rows[::7]), k=10))
    assert got.keys() == {i for i, _ in rows[::7]}
    hits = sum(len(set(i for i, _ in got[q]) & set(i for i, _ in want[q])) for q in got)
    assert hits >= 0.9 * 10 * len(got)
    for q, near in got.items():  # every score is exact, in order, and no better one is missed among those found
        exact = {i: (np.array(rows[q][1]) * np.array(rows[i][1])).sum() for i, _ in near}
        assert near == sorted(((i, pytest.approx(s, rel=1e-12)) for i, s in exact.items()), key=lambda p: (-exact[p[0]], p[0]))


def test_odd_rows_take_no_part_and_ties_go_to_the_smaller_id(spark):
    sound = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-1.0, 5.0]), (10, [1.0, 1.0, 1.0]), (11, [2.0, 1.0, 1.0])]
    odd = [(4, None), (5, []), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [None, 1.0]), (None, [1.0, 1.0])]
    rows = table(spark, sound + odd)
    got = found(nearest_vectors(rows, rows, k=2))
    assert got == search_all(sound + odd, 2)
    assert got[2] == [(0, 1.0), (1, 1.0)] and got[10] == [(11, 4.0)]
    assert nearest_vectors(rows.limit(0), rows, k=2).count() == 0
    assert nearest_vectors(rows, rows.limit(0), k=2).count() == 0


def test_leaves_open_by_the_nearest_border_over_all_trees():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4000, 8))
    forest = Forest.fit(points, 400_000, float(np.linalg.norm(points, axis=1).max()), 100, 3, rng)
    order = forest.search(points[:20], forest.leaves)
    assert all(sorted(leaves) == list(range(100, 100 + forest.leaves)) for leaves in order)
    assert forest.places(points).min() >= 100
    forest.measure(10, 0.9, rng)
    assert 1 < forest.opened < forest.leaves
