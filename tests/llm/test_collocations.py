"""Phrases against a count of every run of words, over made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from servicelake.llm import collocations as module
from servicelake.llm.collocations import Automaton, collocations, order_paths, unite

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_all(rows, top, least):
    n, f = Counter(), defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n["und" if lang is None else lang] += len(words)
            for size in range(1, 5):
                f["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, count in f.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p: max([b for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))], default=0) for p in phrases}
        found = []
        for p, a in phrases.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top]):
            out.add((lang, rank + 1, p.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.mark.parametrize("ranges", [1, 9])
def test_phrases_match_a_full_count(spark, monkeypatch, ranges):
    rng = np.random.default_rng(7)
    words = ["The", "the", "of", "new", "York", "é", "É", "x\x01y", "(a)", "東京", "in", "spite"]
    texts = []
    for i in range(300):
        text = "".join(w + s for w, s in zip(rng.choice(words, 60), rng.choice([" ", " ", " ", "\t ", ". ", "\n", "\x0b", ","], 60)))
        texts.append((text + " in spite of the new york" * int(rng.integers(0, 4)), ["en", "de", None, ""][i % 4]))
    texts += [(None, "en"), ("", "en"), (" \t.,\n", "fr"), ("word " * 500, "en"), ("q" * 5000, "de")]
    size = sum(len((t or "").encode()) for t, _ in texts)
    monkeypatch.setattr(module, "RANGE", -(-size // ranges))
    monkeypatch.setattr(module, "TEXT", 3000)
    table = spark.createDataFrame([(i, t, lang, 1, 2) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, n int, size int").repartition(4)
    got = collocations(table, top=60, least=8).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == count_all(texts, 60, 8)
    assert collocations(table.limit(0)).count() == 0
    assert collocations(table.where("text IS NULL")).count() == 0


def test_automata_keep_their_sequences_when_packed_and_united():
    rng = np.random.default_rng(8)
    parts, want = [], Counter()
    for _ in range(3):
        size = rng.integers(1, 5, 200)
        paths = np.where(np.arange(5) <= size[:, None], rng.integers(0, 5, (200, 5)), -1)
        paths[:, 0] = 0
        words = pa.array(sorted(rng.choice([b"a", b"b", b"c", b"d", b"e", b"f", b"g"], 5, replace=False)), pa.large_binary())
        want.update(tuple(words[i].as_py() for i in p[1:] if i >= 0) for p in paths.tolist())
        built = Automaton.build(pa.array([b"en"], pa.large_binary()), words, *order_paths(paths, np.ones(200, np.int64)))
        parts.append(Automaton.unpack(built.pack()))
    united = unite(parts)
    paths, weights = united.paths()
    assert {tuple(united.words[i].as_py() for i in p[1:] if i >= 0): n for p, n in zip(paths.tolist(), weights.tolist())} == want
    assert united.counts()[0].tolist() == [600]
