"""Differences in wording against a count of every term in every pair of sources."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from servicelake.llm import divergence
from servicelake.llm.divergence import share, source_differences

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n string"


def compare_all(rows, top):
    docs, groups, langs = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for i, (text, lang, source) in enumerate(rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        for t in terms:
            docs[lang or "", t].add(i)
    kept = {lang: [t for t in terms if len(docs[lang, t]) >= 3] for lang, terms in langs.items()}
    p = lambda count, lang, t: 1 + 10**9 * (count[t] + 1) // (sum(count[k] for k in kept[lang]) + len(kept[lang]))
    out = set()
    for (lang, source), count in groups.items():
        own = {t: p(count, lang, t) for t in kept[lang]}
        parts = {"pair": [], "term": []}
        for (l, other), c in groups.items():
            if l == lang and other != source:
                parts["pair"].append((other, sum((own[t] - q) ** 2 // q for t in kept[lang] for q in [p(c, lang, t)])))
        for t in kept[lang]:
            q = p(langs[lang], lang, t)
            if count[t] and own[t] > q:
                parts["term"].append((t, (own[t] - q) ** 2 // q))
        for part, found in parts.items():
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(found) if part == "pair" or i < top}
    return out


@pytest.mark.parametrize("rows_per_block, columns", [(3, 16), (32, 4096)])
def test_differences_match_a_full_count(spark, monkeypatch, rows_per_block, columns):
    monkeypatch.setattr(divergence, "ROWS", rows_per_block)
    monkeypatch.setattr(divergence, "COLUMNS", columns)
    monkeypatch.setattr(divergence, "TEXT", 2000)
    rng = np.random.default_rng(6)
    words = ["The", "the", "é", "ÉTÉ", "été", "naïve", "x1y", "don't", "東京", "a" * 3000] + [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(90)]
    rows = []
    for i in range(400):
        source = int(rng.integers(0, 9))
        mine = words[source * 8:source * 8 + 40]
        rows.append((" ".join(rng.choice(mine, rng.integers(0, 30))), ["en", "fr", None][i % 3], f"s{source}" if source else None))
    rows += [(None, "en", "silent"), ("", "de", "alone"), ("only here", "de", "b\0c"), ("é" * 5000 + " word", "fr", "s1"), ("the\0the\nthe", "en", "s1")]
    table = spark.createDataFrame([(i, *r, "clash", "clash") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    got = source_differences(table, top=7).collect()
    assert got == sorted(set(got), key=got.index)
    assert {tuple(r) for r in got} == compare_all(rows, 7)
    assert source_differences(table.limit(0)).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    counts, total = np.array([0, 5, 10**14, 3 * 10**15]), 3 * 10**15 + 1
    assert share(counts, np.int64(total)).tolist() == [1 + 10**9 * (c + 1) // total for c in counts.tolist()]
