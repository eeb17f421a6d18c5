"""Linked documents against all pairs."""

from __future__ import annotations

import random
import re

import pytest

from servicelake.llm import shingles
from servicelake.llm.shingles import linked_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def link_by_all_pairs(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_components_match_all_pairs(documents, words, percent):
    rng = random.Random(words)
    make = lambda n: [rng.choice(["the", "of", "And", "é"]) + str(rng.randint(0, 40)) for _ in range(n)]
    texts = [None, "", "  \n", "one", "ONE", "one two", "a b c d", "a  b\tc\nd", "a b c d e"]
    for _ in range(6):
        base = make(rng.randint(30, 120))
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randint(0, 99)
            texts.append(" ".join(copy if rng.random() < 0.9 else copy[:len(copy) * 9 // 10]))
    texts += [" ".join(make(60)) for _ in range(20)] + [texts[-1].upper()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(documents(texts), words, percent).collect()}
    assert got == link_by_all_pairs(texts, words, percent)


def test_no_rows(documents):
    assert linked_documents(documents(["a"]).limit(0)).count() == 0


def test_full_sets_are_made_only_of_texts_that_are_nearly_alike_enough(documents, monkeypatch):
    stored, keep = {}, shingles.store
    monkeypatch.setattr(shingles, "store", lambda df, name: stored.setdefault(name, []).append(keep(df, name)) or stored[name][-1])
    rng = random.Random(1)
    base = [f"word{rng.randint(0, 10**6)}" for _ in range(1000)]
    other = [w if i % 20 else f"edit{i}" for i, w in enumerate(base)]  # one word in twenty differs, so one run in five
    near = [w if i % 200 else f"edit{i}" for i, w in enumerate(base)]
    # a third text holds the runs that differ, so that they are as frequent as the shared ones and the two meet
    around = [w for i in range(0, 1000, 20) for text in (base, other) for w in text[max(0, i - 3):i + 4]]
    linked_documents(documents([" ".join(base), " ".join(other), " ".join(around)])).collect()
    assert stored["shingle-meetings"][0].count() == 1 and all(sets.isEmpty() for sets in stored["shingle-sets"])
    assert linked_documents(documents([" ".join(base), " ".join(near)])).where("component_id = 0").count() == 2
