"""Encoding against the tokenizers library, and packed sequences against their documents."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from servicelake.llm.bytepairs import BytePairs, encode_and_decode
from servicelake.llm.packing import _words, even_windows, pack
from servicelake.llm.vocabulary import PieceEncoder, tokenizer_path

ODD = [None, "", " ", "\n", "a", "aaaaaaaaa aaaa", "  two  blanks ", "tab\t and others x", "it's WE'LL 123 45",
       "mixed <|endoftext|> in<|endoftext|><|startoftext|>text", "é ́x ẛ̣ İstanbul ΟΔΟΣ", "x" * 3000, "日本語 🙂🙂 \x1c\x1d z",
       "new\nline \n both\r\n", "ababababab ababab " * 50, "​﻿ !!?? ..."]


@pytest.fixture(scope="module")
def texts(small_dir):
    return ODD + [r[0] for r in duckdb.sql(f"SELECT text FROM '{small_dir}/documents.parquet'").fetchall()]


def library_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoding_and_decoding_match_the_library(documents, texts):
    tokenizer, want = library_ids("byte_bpe_50k.json", texts)
    rows = {r.doc_id: r for r in encode_and_decode(documents(texts), tokenizer_path("byte_bpe_50k.json")).collect()}
    for i, ids in enumerate(want):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids, texts[i]
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_every_token_once(documents, texts):
    _, want = library_ids("word_bpe_49k.json", texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(documents(texts), tokenizer_path("word_bpe_49k.json"), 512).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(want):
        own = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*ids, 2], texts[i]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids) + 1}
    used = []
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *[n for _, n in parts]])[:-1].tolist()
        used.append(sum(n for _, n in parts))
    padded = sum(n if n & (n - 1) == 0 else 512 for n in used)
    assert max(used) <= 512 and padded <= 1.03 * sum(used)


def test_even_windows_raise_their_number_when_full():
    assert sorted(map(sorted, even_windows([6, 6, 6], 2, 10))) == [[0], [1], [2]]
    dealt = even_windows(list(range(1, 41)), 8, 110)
    assert sorted(i for w in dealt for i in w) == list(range(40))
    sums = [sum(i + 1 for i in w) for w in dealt]
    assert max(sums) - min(sums) <= 5
    assert even_windows([], 3, 5) == []


def test_no_rows(documents):
    none = documents(["a"]).limit(0)
    assert pack(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert encode_and_decode(none, tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_a_block_is_encoded_in_one_pass_and_no_word_twice(monkeypatch):
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        pairs = BytePairs(f.read())
    passes, encode_words = [], pairs.encode_words
    monkeypatch.setattr(pairs, "encode_words", lambda words: passes.append(sorted(words)) or encode_words(words))
    encode = PieceEncoder(lambda pieces: pairs.encode_pieces(pieces, _words))
    first, second = encode(["one two"]), encode(["two, one three"])
    assert passes == [["one", "two"], [",", "three"]]
    assert second[0].startswith(encode(["two,"])[0]) and first[0] == encode(["one"])[0] + encode(["two"])[0]
