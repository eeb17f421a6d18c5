"""Exact copies and shared lines against plain Python over small tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from servicelake.llm.copies import mark_copies
from servicelake.llm.lines import keep_lines, shared_line_bitmaps

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


def test_copies_match_grouping(documents):
    rng = random.Random(1)
    texts = [rng.choice(["Same Text", "same text", "ÀB", "àb", "Àb", "", None, "x" * 5000, "x" * 5000 + "y"]) for _ in range(60)] + ["hot"] * 90
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").translate(LOWER)].append(i)
    want = {i: (max(m), len(m), i == max(m), sha(t)) for t, m in groups.items() for i in m}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in mark_copies(documents(texts)).collect()}
    assert got == want


def test_a_repeated_row_is_kept_once_and_columns_are_carried(documents):
    docs = documents([(1, "a"), (1, "a"), (0, "A"), (2, "b")])
    kept = mark_copies(docs, tuple(docs.columns)).where("kept").select("carried.*")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a"), (2, "b")]


def drop_lines(texts, min_chars, min_docs):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return out


@pytest.mark.parametrize("min_docs", [2, 5])
def test_shared_lines_match_counting(documents, spark, min_docs):
    rng = random.Random(min_docs)
    pool = ["line number %d é" % i for i in range(12)] + ["  LINE number 3 é\t", "", "short", " line number 4 é"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 30))) for _ in range(60)] + [None, "", "\n\n"] + ["common to all of them\nown %d" % i for i in range(200)]
    docs = documents(texts)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in keep_lines(docs, shared_line_bitmaps(docs, 10, min_docs)).collect()}
    assert got == drop_lines(texts, 10, min_docs)


def test_lines_stream_in_small_batches(documents, spark):
    texts = ["common to all of them\nown line of %d" % (i % 40) for i in range(300)]
    docs = documents(texts)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in keep_lines(docs, shared_line_bitmaps(docs, 10, 5)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == drop_lines(texts, 10, 5)


def test_no_rows(documents):
    none = documents(["a"]).limit(0)
    assert mark_copies(none).count() == 0
    assert keep_lines(none, shared_line_bitmaps(none)).count() == 0
