"""Cut passages that occur more than once in a collection of texts.

A byte goes when some string of ``width`` bytes covering it also starts anywhere else,
in the same text or another. Strings never run across texts.

1. Every window of ``width`` bytes has an anchor: the 32-byte gram inside it whose hash is
   smallest. Equal windows have equal anchors, so only windows whose anchor's gram occurs
   again can repeat, and windows are compared within the gram's bucket only.
2. Neighbouring windows with one anchor form a stretch. Stretches that are equal as a whole
   repeat in full; one of them stays to be compared with the others of its bucket.
3. A bucket with very many different stretches is split: the windows of each half share more
   bytes around the anchor than the gram, and the hash of those is the new bucket.
4. Buckets are sorted in suffix order (``suffixes``), where equal windows lie side by side.

Strings of several lengths are looked for in one pass: each stretch knows the width of its windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.llm.documents import column_blocks, packed_bytes, read_documents, store, text_bytes, text_or_empty
from servicelake.llm.suffixes import window_ranks

WIDTH = 400            # bytes that must repeat to be cut
COUNTED = 200          # bytes that must repeat to be counted, so that passages too short to be cut show up
GRAM = 32              # bytes of an anchor
BLOCK = 1 << 19        # bytes handled at a time inside a task
CROWDED = 2000         # different stretches beyond which a bucket is split

_STRETCH = "doc_id long, start long, width int, windows int, anchor int, low int, high int, bucket long, same long"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on."""
    value, base = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    reach = 1
    while reach < GRAM:
        value = value[:-reach] * np.uint64(base) + value[reach:]
        base, reach = base * base % 2**64, 2 * reach
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def _window_anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` hashes, the place of its smallest (the first of equals)."""
    count = len(hashes) - span + 1
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.concatenate([keyed, np.full(-len(keyed) % span, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:count], ahead[span - 1:span - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, first window, windows, anchor past the first window, gram hash) of all texts laid end to end."""
    if offsets[-1] - offsets[0] < width:
        return
    base = int(offsets[0])
    hashes = _gram_hashes(data[base:offsets[-1]])
    anchors = _window_anchors(hashes, width - GRAM + 1)
    for text in range(len(offsets) - 1):
        begin, end = int(offsets[text]) - base, int(offsets[text + 1]) - base - width + 1
        if end <= begin:
            continue
        own = anchors[begin:end]
        first = np.r_[0, np.flatnonzero(own[1:] != own[:-1]) + 1]
        for at, n in zip(first.tolist(), np.diff(np.r_[first, len(own)]).tolist()):
            anchor = int(own[at])
            yield text, at, n, anchor - begin - at, int(hashes[anchor].astype(np.int64))


def _digest(data: bytes, anchor: int) -> int:
    """Equal stretches share it and their bucket: 128 bits together."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=8, salt=anchor.to_bytes(8, "little")).digest(), "little", signed=True)


def _described(ids: list, data: np.ndarray, offsets: np.ndarray, first: int, last: int, width: int) -> list[tuple]:
    """The stretches of the texts from ``first`` to before ``last``, as rows."""
    rows = []
    # a very long text goes in slices; windows at a slice's edge belong to one slice only
    for begin in range(0, max(1, int(offsets[last] - offsets[first])) if last == first + 1 else 1, BLOCK):
        cut = offsets[first:last + 1]
        if last == first + 1:
            cut = np.array([cut[0] + begin, min(cut[1], cut[0] + begin + BLOCK + width - 1)])
        for text, at, n, anchor, gram in _stretches(data, cut, width):
            here = int(cut[text]) + at
            rows.append((ids[first + text], begin + at, width, n, anchor, 0, width - GRAM, gram ^ width,
                         _digest(data[here:here + n + width - 1].tobytes(), anchor)))
    return rows


def _describe(widths: list[int]):
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, offsets = packed_bytes(batch.column(1))
            for first, last in column_blocks(offsets, BLOCK):
                for width in widths:
                    rows = _described(ids, data, offsets, first, last, width)
                    if rows:
                        yield _record_batch(rows, _STRETCH_ARROW)
    return run


_STRETCH_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("width", pa.int32()), ("windows", pa.int32()),
                            ("anchor", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("bucket", pa.int64()), ("same", pa.int64())])


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _settle(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of stretches that occur again as a whole, and one of each kind whose bucket has others."""
    kinds = stretches.groupBy("bucket", "same").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("one"))
    shared = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds"))
    compared = (F.col("kinds") > 1) & (F.struct("doc_id", "start") == F.col("one"))
    settled = store(stretches.join(kinds.join(shared, "bucket").where("n > 1 OR kinds > 1"), ["bucket", "same"])
                    .withColumn("compared", compared).where("n > 1 OR compared").drop("one"), "settled")
    whole = settled.where("n > 1").select(
        "doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + F.col("width") - 1).alias("end"), "width")
    return whole, settled.where("compared").drop("n", "compared")


def _fetch(batches):
    """Rows (text, its stretches) -> one row per stretch with its own bytes."""
    for batch in batches:
        data, offsets = packed_bytes(batch.column(0))
        rows, size = [], 0
        for begin, stretches in zip(offsets[:-1].tolist(), batch.column(1)):
            for s in stretches.as_py():
                at = begin + s["start"]
                piece = data[at:at + s["windows"] + s["width"] - 1].tobytes()
                rows.append((*s.values(), piece))
                size += len(piece)
                if size > BLOCK:
                    yield _record_batch(rows, _PIECE_ARROW)
                    rows, size = [], 0
        if rows:
            yield _record_batch(rows, _PIECE_ARROW)


_PIECE = _STRETCH + ", kinds long, piece binary"
_PIECE_ARROW = pa.schema([*_STRETCH_ARROW, ("kinds", pa.int64()), ("piece", pa.binary())])


def _halve(batches):
    """Split each stretch's windows by their distance to the anchor; the bytes that a half's windows share name its bucket."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            width, middle = r["width"], (r["low"] + r["high"]) // 2
            for low, high in ((r["low"], middle), (middle + 1, r["high"])):
                most, least = min(high, r["anchor"]), max(low, r["anchor"] - r["windows"] + 1)
                if most < least:
                    continue
                skip, n = r["anchor"] - most, most - least + 1
                piece = r["piece"][skip:skip + n + width - 1]
                core = r["piece"][r["anchor"] - low:r["anchor"] - high + width]
                bucket = _digest(core, high) ^ width
                rows.append((r["doc_id"], r["start"] + skip, width, n, most, low, high, bucket, _digest(piece, most), 0, piece))
        yield _record_batch(rows, _PIECE_ARROW)


def _equal_windows(table: pa.Table, width: int) -> pa.Table:
    """Spans of the windows that occur more than once in a group of buckets."""
    data, offsets = packed_bytes(table.column("piece"))
    counts = np.diff(offsets) - width + 1
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ranks = window_ranks(data, offsets[row] + within, width)
    hit = np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)
    new = np.r_[True, (np.diff(hit) > 1) | (row[hit[1:]] != row[hit[:-1]])][:len(hit)]
    first, last = hit[new], hit[np.r_[new[1:], True][:len(hit)]]
    start = table.column("start").to_numpy()[row[first]] if len(first) else np.zeros(0, np.int64)
    ids = table.column("doc_id").to_numpy()[row[first]] if len(first) else np.zeros(0, np.int64)
    return pa.table({"doc_id": ids, "begin": start + within[first], "end": start + within[last] + width,
                     "width": np.full(len(first), width, np.int32)})


def _repeats(table: pa.Table) -> pa.Table:
    """One group of buckets -> spans of its repeated windows, of each width by itself."""
    widths = table.column("width").to_numpy()
    return pa.concat_tables([_equal_windows(table.filter(pa.array(widths == w)), int(w)) for w in np.unique(widths)])


def repeated_spans(docs: DataFrame, *widths: int) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, begin, end, width)``: byte spans made of strings of ``width`` bytes that occur more than once.

    Spans of one width and text may overlap. Null and short texts have none. ``doc_id`` tells the texts apart."""
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("data"))
    stretches = store(text.where(F.octet_length("data") >= min(widths)).mapInArrow(_describe(sorted(set(widths))), _STRETCH), "stretches")
    met = stretches.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")  # most text is unique and leaves here
    # stored, so that the join can split a bucket with very many rows and the next step deals them anew
    whole, kept = _settle(store(stretches.join(met, "bucket", "left_semi"), "met-stretches"))
    spans = [whole]
    fields = [*_STRETCH_ARROW.names, "kinds"]
    by_text = kept.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("stretches"))
    pieces = store(text.join(by_text, "doc_id").select("data", "stretches").mapInArrow(_fetch, _PIECE), "pieces")
    sortable = []
    while True:
        sortable.append(pieces.where(F.col("kinds") <= CROWDED))
        crowded = pieces.where(F.col("kinds") > CROWDED)
        if crowded.isEmpty():
            break
        halves = store(crowded.drop("kinds").mapInArrow(_halve, _PIECE).drop("kinds"), "halves")
        whole, kept = _settle(halves.drop("piece"))
        spans.append(whole)
        pieces = store(halves.join(kept.select("same", "doc_id", "start", "width", "kinds"), ["same", "doc_id", "start", "width"])
                       .select(*fields, "piece"), "pieces")
    left = sortable[0]
    for more in sortable[1:]:
        left = left.unionByName(more)
    size = left.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    groups = F.pmod("bucket", F.lit(size // BLOCK + 1))
    spans.append(left.select(groups.alias("group"), "doc_id", "start", "width", "piece").groupBy("group")
                 .applyInArrow(_repeats, "doc_id long, begin long, end long, width int"))
    found = spans[0]
    for more in spans[1:]:
        found = found.unionByName(more)
    return found


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone``, with all bytes of each UTF-8 character that loses any."""
    starts = (data & 0xC0) != 0x80
    return np.logical_or.reduceat(gone, np.flatnonzero(starts))[np.cumsum(starts) - 1]


def _covered(size: int, spans: pa.StructArray) -> np.ndarray:
    """For each of ``size`` bytes, whether any span covers it."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, spans.field(0).to_numpy(), 1)
    np.add.at(edges, spans.field(1).to_numpy(), -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(width: int, counted: int, characters: bool):
    """(carried, bytes, spans) -> the bytes outside the spans of ``width``, with counts."""
    def run(batches):
        for batch in batches:
            data, offsets = packed_bytes(batch.column(1))
            for first, last in column_blocks(offsets, BLOCK):
                rows = []
                for i in range(first, last):
                    own, spans = data[offsets[i]:offsets[i + 1]], batch.column(2)[i]
                    size, removed, runs, repeated = len(own), 0, 0, 0
                    if spans.is_valid and len(spans):
                        lengths = spans.values.field(2).to_numpy()
                        gone = _covered(size, spans.values.filter(pa.array(lengths == width)))
                        repeated = int((gone if counted == width else _covered(size, spans.values.filter(pa.array(lengths == counted)))).sum())
                        if characters:
                            gone = _whole_characters(own, gone)
                        removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                        own = own[~gone]
                    rows.append((size, removed, runs, repeated, own.tobytes()))
                yield pa.record_batch([batch.column(0)[first:last], *(pa.array(c, t) for c, t in zip(
                    zip(*rows), (*[pa.int64()] * 4, pa.binary())))], names=["carried", "n_bytes", "n_removed", "n_spans", "n_repeated", "kept"])
    return run


def cut_repeats(docs: DataFrame, width: int = WIDTH, carry: tuple[str, ...] = ("doc_id",), characters: bool = False,
                counted: int | None = None) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(carried, n_bytes, n_removed, n_spans, n_repeated, kept)``, one row per text.

    ``kept`` holds the bytes that are left, ``n_spans`` the number of unbroken removed runs and ``carried`` the columns
    named by ``carry``. ``n_repeated`` counts the bytes in strings of ``counted`` bytes (default: ``width``) that
    occur more than once, whether cut or not. With ``characters``, a character that loses a byte goes as a whole, so ``kept``
    is text. Ids may be null or repeated: texts are told apart by a hash of id and text together."""
    counted = counted or width
    key = F.xxhash64("doc_id", text_or_empty())
    spans = repeated_spans(docs.select(key.alias("doc_id"), "text"), counted, width).distinct() \
        .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end", "width")).alias("spans")).withColumnRenamed("doc_id", "key")
    rows = docs.select(key.alias("key"), F.struct(*carry).alias("carried"), text_bytes().alias("data"))
    joined = rows.join(spans, "key", "left").select("carried", "data", "spans")
    return joined.mapInArrow(_cut(width, counted, characters), f"carried {joined.schema['carried'].dataType.simpleString()}, "
                             "n_bytes long, n_removed long, n_spans long, n_repeated long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere in strings of 400 bytes, and the hash of the rest.

    ``n_repeated`` counts the bytes that repeat in strings of 200 bytes: passages too short to be cut show there."""
    return cut_repeats(read_documents(spark, data_dir), counted=COUNTED).select(
        "carried.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated")
