"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from servicelake.llm import passages
from servicelake.llm.suffixes import window_ranks


def cut_by_counting(texts, width):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + width] for b in data for i in range(len(b) - width + 1))
    out = {}
    for k, b in enumerate(data):
        gone = [False] * len(b)
        for i in range(len(b) - width + 1):
            if seen[b[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[k] = (len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g))
    return out


def sample_texts(seed=3):
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    shared = [words(40) for _ in range(3)]
    texts = [words(rng.randint(0, 120)) for _ in range(25)]
    texts += [words(20) + rng.choice(shared) + words(20) for _ in range(25)]
    texts += [texts[30]] * 4 + [shared[0] * 3, "ab" * 300, "ab" * 300, "x" * 500, None, "", "a"]
    return texts


@pytest.mark.parametrize("crowded", [2000, 3])
def test_cut_matches_counting_every_window(documents, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    texts = sample_texts()
    got = {r.carried.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.cut_repeats(documents(texts), 100).collect()}
    assert got == cut_by_counting(texts, 100)


def test_long_texts_are_read_in_slices(documents, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 300)
    texts = sample_texts(5)[20:60]
    got = {r.carried.doc_id: r.n_removed for r in passages.cut_repeats(documents(texts), 90).collect()}
    assert got == {k: v[1] for k, v in cut_by_counting(texts, 90).items()}


@pytest.mark.parametrize("crowded, block, width, counted", [(2000, 1 << 19, 100, 50), (3, 1 << 19, 100, 50), (2000, 300, 90, 64), (3, 300, 130, 40)])
def test_shorter_repeats_are_counted_beside_the_cut(documents, monkeypatch, crowded, block, width, counted):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "BLOCK", block)
    texts = sample_texts(7)
    texts += [f"{a} {texts[30][:75]} {b}" for a, b in (("fg" * 9, "gh" * 20), ("hf" * 50, ""), ("", "hg" * 9), ("gf", "fh" * 70))]
    texts += [f"{t[:60]}{i}{texts[31][:80]}" for i, t in enumerate(texts[:8])]
    cut, short = cut_by_counting(texts, width), cut_by_counting(texts, counted)
    assert sum(short[k][1] > 0 == cut[k][1] for k in cut) > 3
    rows = passages.cut_repeats(documents(texts), width, counted=counted).collect()
    assert {r.carried.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept), r.n_repeated) for r in rows} \
        == {k: (*cut[k], short[k][1]) for k in cut}


def test_a_repeated_passage_too_short_to_be_cut_is_counted(spark, documents, tmp_path):
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = words(55)  # 329 bytes
    documents([f"{words(30)} {passage}", f"{passage} {words(30)}", words(90)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in passages.repeated_passages(spark, str(tmp_path)).collect()}
    assert [rows[k].n_removed for k in range(3)] == [0, 0, 0]
    assert [rows[k].n_repeated for k in range(3)] == [329, 329, 0]


def test_no_rows(documents, spark):
    assert passages.cut_repeats(documents(["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("width", [32, 47, 48, 100])
def test_window_ranks_follow_byte_order(width):
    rng = np.random.default_rng(width)
    text = rng.integers(97, 99, 500).astype(np.uint8)
    text[300:460] = text[10:170]
    starts = rng.permutation(len(text) - width + 1)
    windows = [text[i:i + width].tobytes() for i in starts]
    assert window_ranks(text, starts, width, bucket=40).tolist() == [sum(o < w for o in windows) for w in windows]
