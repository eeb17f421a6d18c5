"""Tokenizer vocabularies, and the encoding of whole texts by way of their distinct pieces.

Texts repeat their words, so a worker encodes each piece between single spaces once and joins
the stored ids. The vocabulary file is read once and broadcast; workers need no copy of it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import filterfalse

from pyspark import Broadcast
from pyspark.sql import SparkSession

KNOWN_PIECES = 1_000_000  # pieces a worker remembers before it starts afresh


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's text for the workers; its size does not depend on the data."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class PieceEncoder:
    """Texts -> ids as little-endian 32-bit integers, by way of their pieces.

    ``encode`` turns a list of strings into a list of id bytes. A text is cut before its
    spaces, where neither split patterns nor merges reach across; a text with runs of blanks,
    or blanks other than spaces and line ends, is one piece. Pieces after a cut are remembered
    without their space."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > KNOWN_PIECES:
            self._known = {}
        cut = [t.split(" ") if len(t.split()) == t.count(" ") + t.count("\n") + 1 else [t] for t in texts]
        starts = [pieces.pop(0) for pieces in cut]
        new: set[str] = set()
        for pieces in cut:
            new.update(filterfalse(self._known.__contains__, pieces))
        fresh = list(new)
        coded = self._encode(starts + [" " + x for x in fresh])  # at once, as each call goes through all merges
        self._known.update(zip(fresh, coded[len(starts):]))
        ids = self._known.__getitem__
        return [start + b"".join(map(ids, pieces)) for start, pieces in zip(coded, cut)]
