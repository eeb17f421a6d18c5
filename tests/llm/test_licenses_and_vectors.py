"""Licence phrases against a word-by-word search, and linked vectors against all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from servicelake.llm.licenses import PHRASES, find_statements
from servicelake.llm.vectors import linked_vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_plain_phrases_match_a_search_at_every_word(documents):
    texts = [None, "", "MIT", "Released under the MIT License.", "under the mit licenses", "xunder the mit license",
             "CC-BY-NC cc by nc\nCC BY\tNC 4.0 cc by", "Apache License, Version 2.0 and again: apache license version 2",
             "under the under the mit license é cc by né", "license version 2 apache", "mit der mit dem " * 50,
             "This is the GNU General Public License, version 3.", "word " * 3000 + "under the mit license"]
    rows = {r.doc_id: r for r in find_statements(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        want = sorted((at, label) for phrase, label in PHRASES for p in [phrase.split()]
                      for at in range(len(words)) if words[at:at + len(p)] == p)
        assert rows[i].n_words == len(words)
        assert sorted((f.at, f.label) for f in rows[i].found if f.plain) == want
        assert 0 <= rows[i].score <= 1 and (rows[i].score == 1) == bool(rows[i].found)
    assert [f.label for f in rows[11].found] == ["gpl-3"]


def link_by_all_pairs(rows, cosine):
    sound = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    ids = sorted(sound)
    units = np.stack([sound[i] / np.linalg.norm(sound[i]) for i in ids])
    near = (units @ units.T >= cosine) & np.equal.outer([label[i] for i in ids], [label[i] for i in ids])
    np.fill_diagonal(near, False)
    low = np.arange(len(ids))
    for _ in ids:
        low = np.minimum(low, np.where(near, low[None], len(ids)).min(axis=1))
    out = {i: (0, i, True) for i, _, _ in rows}
    return out | {v: (int(near[k].sum()), ids[low[k]], low[k] == k) for k, v in enumerate(ids)}


def test_links_match_all_pairs(spark, monkeypatch):
    from servicelake.llm import vectors
    monkeypatch.setattr(vectors, "CELL", 60)
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(2)
    made = list(rng.normal(size=(150, 16)))
    for k in range(6):
        made += list(made[k] + rng.normal(size=(25, 16)) * rng.uniform(0.05, 0.35))
    made += [made[0]] * 30
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 2)) for i, v in enumerate(made)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None] * 8, 1), (904, rows[0][1], None), (905, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()}
    want = link_by_all_pairs(rows, 0.93)
    assert got == want
    assert linked_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("cosine", [0.93, 0.8])
def test_no_pair_is_missed_across_many_cells(spark, monkeypatch, cosine):
    from servicelake.llm import vectors
    monkeypatch.setattr(vectors, "choose_cells", lambda sample, cells, cosine: vectors.fit_cells(sample, 40))
    rng = np.random.default_rng(7)
    made = np.zeros((700, 32))
    made[:, :5] = rng.normal(size=(700, 5))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(made)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table, cosine).collect()} == link_by_all_pairs(rows, cosine)


def test_cells_are_as_many_as_save_work():
    from servicelake.llm.vectors import choose_cells
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    assert len(choose_cells(unit(rng.normal(size=(2000, 64))), 16, 0.93)) == 1
    assert len(choose_cells(unit(np.repeat(np.eye(16), 100, axis=0) + rng.normal(size=(1600, 16)) * 0.02), 16, 0.93)) > 4


def test_vectors_of_every_length_are_compared(spark, monkeypatch):
    from servicelake.llm import vectors
    monkeypatch.setattr(vectors, "CELL", 20)
    monkeypatch.setattr(vectors, "choose_cells", lambda sample, cells, cosine: vectors.fit_cells(sample, cells))
    rng = np.random.default_rng(9)
    by_length = {n: [(1000 * n + i, v.tolist(), i % 2) for i, v in enumerate(rng.normal(size=(count, n)))] for n, count in ((3, 120), (4, 150), (6, 2))}
    by_length[6][1] = (6001, by_length[6][0][1], 0)
    table = spark.createDataFrame(sum(by_length.values(), []), "vec_id long, embedding array<double>, label int").repartition(4)
    want = {}
    for rows in by_length.values():
        want |= link_by_all_pairs(rows, 0.93)
    assert want[6001] == (1, 6000, False)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()} == want
