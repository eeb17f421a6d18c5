"""Byte-pair encoding over a pair occurrence index, and decoding.

All distinct words of a block lie end to end as linked symbols. An index maps each mergeable
pair to every position where it stands. The active pair of lowest rank is merged at all its
positions at once, and the pairs that arise beside them are entered in the index, until
none is left.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.llm.documents import column_blocks, packed_bytes, read_documents, text_bytes
from servicelake.llm.vocabulary import KNOWN_PIECES, PieceEncoder, broadcast_vocabulary, tokenizer_path

BLOCK = 8 << 20
# the split pattern of byte-level vocabularies
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, as letter -> byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A vocabulary over byte letters: ``encode_words`` and ``decode``."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        word_end = spec["model"].get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.of_byte, self.of_last_byte = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte], self.of_last_byte[byte] = vocab[letter], vocab[letter + word_end]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.base = max(vocab.values()) + 1
        self.pairs = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.rank_of = np.argsort(self.pairs, kind="stable")
        self.codes = self.pairs[self.rank_of]
        self.texts = [b""] * (max([self.base - 1, *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.texts[i] = bytes(letters[c] for c in token.removesuffix(word_end))
        for token, i in self.special.items():
            self.texts[i] = token.encode()
        # a special token's id, or a word met before -> its ids as bytes
        self.known: dict[int | str, bytes] = {i: i.to_bytes(4, "little") for i in self.special.values()}

    def _enter(self, index: dict[int, list], queue: list[int], left: np.ndarray, symbols: np.ndarray, after: np.ndarray) -> None:
        """Add the pairs that begin at ``left`` to the index, those that have a rank."""
        code = symbols[left].astype(np.int64) * self.base + symbols[after[left]]
        found = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        hit = self.codes[found] == code
        ranks, left = self.rank_of[found[hit]], left[hit]
        if not len(left):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, left = ranks[order], left[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(queue, rank)
            index[rank].append(left[a:b])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        letters = np.frombuffer(b"".join(data), np.uint8)
        end, ends = len(letters), np.cumsum(sizes)
        last = ends[sizes > 0] - 1
        symbols = np.append(self.of_byte[letters], np.int32(-1))  # the last stands past every word
        symbols[last] = self.of_last_byte[letters[last]]
        after, before = np.arange(1, end + 2, dtype=np.int32), np.arange(-1, end, dtype=np.int32)
        after[last] = end
        before[(ends - sizes)[sizes > 0]] = end
        index: dict[int, list] = {}
        queue: list[int] = []
        self._enter(index, queue, np.flatnonzero(after[:end] < end).astype(np.int32), symbols, after)
        while queue:
            rank = heapq.heappop(queue)
            first, second = divmod(int(self.pairs[rank]), self.base)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[(symbols[at] == first) & (symbols[after[at]] == second) & np.append(True, at[1:] != at[:-1])]
            if first == second and len(at) > 1:  # in a run of one symbol every other pair merges, from the left
                linked = np.append(False, after[at[:-1]] == at[1:])
                start = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follow = after[gone]
            symbols[at], symbols[gone], after[at] = self.merged[rank], -1, follow
            inner = follow < end
            before[follow[inner]] = at[inner]
            left = before[at]
            self._enter(index, queue, np.concatenate([left[left < end], at[inner]]), symbols, after)
        alive = symbols[:end] >= 0
        ids = symbols[:end][alive].astype("<u4").tobytes()
        stop = np.append(0, np.cumsum(alive))[np.append(0, ends)] * 4
        return [ids[a:b] for a, b in zip(stop[:-1].tolist(), stop[1:].tolist())]

    def encode_pieces(self, pieces: list[str], words_of: Callable[[str], list[str]]) -> list[bytes]:
        """Ids of each piece of text, which ``words_of`` splits between special tokens."""
        parts = []
        for piece in pieces:
            if "<" not in piece:
                parts.append(words_of(piece))
                continue
            own: list = []
            for i, part in enumerate(self.split_special.split(piece)):
                own.extend([self.special[part]] if i % 2 else words_of(part))
            parts.append(own)
        if len(self.known) > KNOWN_PIECES:
            self.known = {i: i.to_bytes(4, "little") for i in self.special.values()}
        words = list(set(chain.from_iterable(parts)).difference(self.known))
        self.known.update(zip(words, self.encode_words(words)))
        ids = self.known.__getitem__
        return [ids(own[0]) if len(own) == 1 else b"".join(map(ids, own)) for own in parts]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _words(text: str) -> list[str]:
    """Split as the pattern does; plain words, with or without a stop, need no pattern."""
    bare = text[1:] if text[:1] == " " else text
    if bare.isalpha():
        return [text]
    if bare[:-1].isalpha() and bare[-1] in ".,":
        return [text[:-1], text[-1]]
    return WORDS.findall(text)


@lru_cache(maxsize=1)
def _loaded(vocabulary: str) -> tuple[BytePairs, PieceEncoder]:
    """Kept by a worker from task to task, with the pieces it knows."""
    pairs = BytePairs(vocabulary)
    return pairs, PieceEncoder(lambda pieces: pairs.encode_pieces(pieces, _words))


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, ids, decoded)``: token ids as little-endian 32-bit integers, and their text.

    Null is the empty text and has no ids."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches):
        pairs, encode = _loaded(vocabulary.value)
        for batch in batches:
            _, offsets = packed_bytes(batch.column(1))
            for first, last in column_blocks(offsets, BLOCK):
                texts = [x.decode() for x in batch.column(1)[first:last].to_pylist()]
                ids = encode(texts)
                yield pa.record_batch([batch.column(0)[first:last], pa.array(ids, pa.binary()),
                                       pa.array([pairs.decode(x) for x in ids], pa.string())], names=["doc_id", "ids", "decoded"])
    return docs.select("doc_id", text_bytes().alias("data")).mapInArrow(run, "doc_id long, ids binary, decoded string")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and hashes of the ids and of the text decoded from them."""
    coded = encode_and_decode(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
