"""Pack tokenized documents into sequences of a fixed length with little padding.

A task takes documents block by block, a block being exactly some windows long; documents are
cut at its end and where they are longer than a sequence. A few of them are held back as
filling. Karmarkar-Karp differencing deals the others to the windows: the two partial
partitions that are most uneven are merged, fullest window with emptiest, until one is left.
If a window exceeds the capacity, the number of windows rises. The filling then closes the
gaps. Sequences whose length is a power of two need no padding, so the tokens left at the end
of a task go into such sequences.
"""

from __future__ import annotations

import heapq
import unicodedata
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.llm.bytepairs import BytePairs
from servicelake.llm.documents import column_blocks, packed_bytes, read_documents, text_bytes
from servicelake.llm.vocabulary import PieceEncoder, broadcast_vocabulary, tokenizer_path

CAPACITY = 4096
WINDOWS = 48     # windows balanced at a time
FILLING = 1 / 32  # share of a block's tokens that is cut to fit the gaps
BLOCK = 2 << 20  # bytes of text encoded at a time inside a task
END_OF_DOCUMENT = 2


def even_windows(sizes: list[int], windows: int, capacity: int) -> list[list[int]]:
    """Deal items to windows of nearly equal sums, none above ``capacity``: item numbers per window.

    More than ``windows`` windows are used if that many cannot hold the items. Each size is at most ``capacity``."""
    while True:
        order = count()
        heap = []
        for i, size in enumerate(sizes):
            sums = np.zeros(windows, np.int64)
            sums[0] = size
            heap.append((-size, next(order), sums, [[i], *[[] for _ in range(windows - 1)]]))
        heapq.heapify(heap)
        while len(heap) > 1:
            _, _, a, in_a = heapq.heappop(heap)
            _, _, b, in_b = heapq.heappop(heap)
            sums = a + b[::-1]
            groups = [x + y if y else x for x, y in zip(in_a, reversed(in_b))]
            turn = np.argsort(-sums, kind="stable")
            sums = sums[turn]
            heapq.heappush(heap, (int(sums[-1] - sums[0]), next(order), sums, [groups[i] for i in turn.tolist()]))
        if not heap or heap[0][2][0] <= capacity:
            return [g for g in heap[0][3] if g] if heap else []
        windows += 1


class _Packer:
    """Collects pieces (document, start, length, its tokens) and lays out full blocks."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pieces: list[tuple] = []
        self.held = 0

    def add(self, doc, ids: bytes) -> list[tuple]:
        self.pieces.append((doc, 0, len(ids) // 4, ids))
        self.held += len(ids) // 4
        out = []
        while self.held >= WINDOWS * self.capacity:
            out += self._balance(WINDOWS)
        return out

    def finish(self) -> list[tuple]:
        out = self._balance(self.held // self.capacity) if self.held >= self.capacity else []
        while self.held:
            out += self._lay([self._take(1 << (self.held.bit_length() - 1))])
        return out

    def _take(self, tokens: int) -> list[tuple]:
        """Pieces of ``tokens`` tokens together; the last is cut to fit."""
        taken, at = [], 0
        self.held -= tokens
        while tokens:
            doc, start, length, ids = self.pieces[at]
            part = min(length, tokens)
            taken.append((doc, start, part, ids))
            tokens -= part
            if part < length:
                self.pieces[at] = (doc, start + part, length - part, ids)
            else:
                at += 1
        del self.pieces[:at]
        return taken

    def _balance(self, windows: int) -> list[tuple]:
        """Lay out the next tokens, as many as fill ``windows``."""
        total = windows * self.capacity
        filling = self._take(int(total * FILLING))
        full, rest = [], []
        for doc, start, length, ids in self._take(total - int(total * FILLING)):
            while length >= self.capacity:
                full.append([(doc, start, self.capacity, ids)])
                start, length = start + self.capacity, length - self.capacity
            if length:
                rest.append((doc, start, length, ids))
        dealt = [[rest[i] for i in w] for w in even_windows([p[2] for p in rest], max(1, windows - len(full)), self.capacity)]
        waiting, self.pieces = self.pieces, filling
        held, self.held = self.held, sum(p[2] for p in filling)
        for window in dealt:
            window += self._take(min(self.held, self.capacity - sum(p[2] for p in window)))
        left = [self._take(self.held)] if self.held else []
        self.pieces, self.held = waiting, held
        return self._lay(full + dealt + left)

    def _lay(self, windows: list[list[tuple]]) -> list[tuple]:
        rows = []
        for window in windows:
            offset = 0
            for doc, start, length, ids in window:
                rows.append((doc, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, self.sequence, offset))
                offset += length
            self.sequence += 1
        return rows


# the split pattern of vocabularies with marked word ends; blanks between matches are dropped
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _words(text: str) -> list[str]:
    """Normalize and split; plain words, with or without a stop, need no pattern."""
    text = text.strip(" ")
    # letter by letter, as the vocabulary was made: a final sigma is an ordinary one
    text = text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))
    if text.isalpha():
        return [text]
    if text[:-1].isalpha() and text[-1] in ".,":
        return [text[:-1], text[-1]]
    return WORDS.findall(text)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PieceEncoder:
    """Kept by a worker from task to task, with the pieces it knows."""
    pairs = BytePairs(vocabulary)
    return PieceEncoder(lambda pieces: pairs.encode_pieces(pieces, _words))


_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``, one row per piece.

    Each document's ids end with ``END_OF_DOCUMENT``; a null or empty text is that id alone. ``ids`` holds
    little-endian 32-bit integers. A sequence is its pieces in order of ``offset``, without gaps."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches):
        from pyspark import TaskContext
        encode = _encoder(vocabulary.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36)
        table = lambda rows: pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)], schema=_PIECE)
        for batch in batches:
            _, offsets = packed_bytes(batch.column(1))
            for first, last in column_blocks(offsets, BLOCK):
                texts = [x.decode() for x in batch.column(1)[first:last].to_pylist()]
                rows = []
                for doc, ids in zip(batch.column(0)[first:last].to_pylist(), encode(texts)):
                    rows += packer.add(doc, ids + end)
                if rows:
                    yield table(rows)
        if rows := packer.finish():
            yield table(rows)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("data")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens laid out in sequences of at most 4,096, per piece, with a checksum of its ids."""
    return pack(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
