"""Drop lines that many documents share, keeping each in one document.

Lines travel as hashes. They are range-partitioned by hash and document and sorted, so a
task streams each line's documents from the largest id down: the first keeps the line, the
others lose it once enough documents have been seen. A line held by very many documents
spans several partitions; one small summary per partition joins the parts. The result is a
compressed bitmap per document, which ``keep_lines`` applies to the text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from servicelake.llm.documents import lower_ascii, read_documents, text_or_empty
from servicelake.session import freeze

MIN_CHARS = 40
MIN_DOCS = 5
BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: no blanks at either end, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def _arrays(batch) -> list[np.ndarray]:
    return [batch.column(i).to_numpy() for i in range(4)]


def _new_runs(*columns: np.ndarray) -> np.ndarray:
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _edges(batches):
    """Documents of a partition's first and last line: (key, documents, largest document) in order."""
    from pyspark import TaskContext
    runs: list[list] = []
    last = None
    for batch in batches:
        a, b, doc, _ = _arrays(batch)
        if not len(a):
            continue
        new = _new_runs(a, b, doc)
        if last == (a[0], b[0], doc[0]):
            new[0] = False
        at = np.flatnonzero(new)
        heads = np.flatnonzero(_new_runs(a[at], b[at])) if len(at) else at
        for h, n in zip(heads, np.diff(np.r_[heads, len(at)])):
            i = at[h]
            if runs and runs[-1][:2] == [a[i], b[i]]:
                runs[-1][2] += int(n)
                continue
            if len(runs) == 2:
                runs.pop()
            runs.append([a[i], b[i], int(n), doc[i]])
        last = (a[-1], b[-1], doc[-1])
    part = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pylist(
        [{"part": part, "place": i, "a": int(r[0]), "b": int(r[1]), "docs": r[2], "top": int(r[3])} for i, r in enumerate(runs)],
        schema=pa.schema([("part", pa.int64()), ("place", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("docs", pa.int64()), ("top", pa.int64())]))


def _stream_drops(min_docs: int, joined: dict[tuple[int, int], tuple[int, int]]):
    """Sorted (hash, hash, doc, line) -> the (doc, line) that go. ``joined`` has the totals of lines at partition edges."""
    def run(batches):
        held = [np.zeros(0, np.int64)] * 4
        settled = None  # (key, top document) of a line that is already known to be frequent
        def decide(a, b, doc, line):
            nonlocal settled
            key_new = _new_runs(a, b)
            doc_new = _new_runs(a, b, doc)
            start = np.flatnonzero(key_new)
            length = np.diff(np.r_[start, len(a)])
            docs, top = np.add.reduceat(doc_new.astype(np.int64), start), doc[start].copy()
            for i in {0, len(start) - 1}:
                key = (int(a[start[i]]), int(b[start[i]]))
                if key in joined:
                    docs[i], top[i] = joined[key]
                elif settled and settled[0] == key:
                    docs[i], top[i] = min_docs, settled[1]
            settled = (key, int(top[-1])) if docs[-1] >= min_docs else None
            gone = np.repeat(docs >= min_docs, length) & (doc != np.repeat(top, length))
            return pa.record_batch([pa.array(doc[gone]), pa.array(line[gone])], names=["doc_id", "line"])
        for batch in batches:
            rows = [np.concatenate(x) for x in zip(held, _arrays(batch))]
            if not len(rows[0]):
                continue
            a, b, doc, _ = rows
            tail = int(np.flatnonzero(_new_runs(a, b))[-1])
            key = (int(a[-1]), int(b[-1]))
            known = key in joined or (settled and settled[0] == key) or _new_runs(doc[tail:]).sum() >= min_docs
            cut = len(a) if known else tail
            held = [x[cut:] for x in rows]
            if cut:
                yield decide(*(x[:cut] for x in rows))
        if len(held[0]):
            yield decide(*held)
    return run


def shared_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_dropped, keep)`` for documents that lose lines.

    Lines of at least ``min_chars`` characters in at least ``min_docs`` documents go, except in the
    document with the largest id. ``keep`` is a zlib-compressed bitmap over the line numbers; lines
    past its end stay. Rows with the same id count as one document; rows without an id lose nothing."""
    lines = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "content"))
    keyed = lines.where(F.char_length("content") >= min_chars).withColumn("content", line_key(F.col("content"))) \
        .where(F.char_length("content") >= min_chars)
    hashed = keyed.select(F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b"), "doc_id", F.col("line").cast("long"))
    order = ["a", "b", F.desc("doc_id")]
    ordered = freeze(hashed.repartitionByRange(*order).sortWithinPartitions(*order, "line"))
    edges = ordered.mapInArrow(_edges, "part long, place long, a long, b long, docs long, top long").collect()  # two rows a partition
    joined: dict[tuple[int, int], tuple[int, int]] = {}
    parts: dict[tuple[int, int], int] = {}
    for e in sorted(edges, key=lambda e: (e.part, e.place)):
        n, top = joined.get((e.a, e.b), (0, e.top))
        joined[e.a, e.b] = n + e.docs, top
        parts[e.a, e.b] = parts.get((e.a, e.b), 0) + 1
    joined = {k: v for k, v in joined.items() if parts[k] > 1}
    drops = ordered.mapInArrow(_stream_drops(min_docs, joined), "doc_id long, line long").distinct()
    return (drops.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
            .mapInArrow(_pack, "doc_id long, n_dropped long, keep binary"))


def _pack(batches):
    for batch in batches:
        maps = []
        for lines in batch.column(1):
            gone = lines.values.to_numpy()
            keep = np.ones(int(gone.max()) // 8 * 8 + 8, bool)  # whole bytes, so that no filler reads as a dropped line
            keep[gone] = False
            maps.append((len(gone), zlib.compress(np.packbits(keep).tobytes())))
        yield pa.record_batch([batch.column(0), pa.array([m[0] for m in maps], pa.int64()), pa.array([m[1] for m in maps], pa.binary())],
                              names=["doc_id", "n_dropped", "keep"])


def _apply(batches):
    for batch in batches:
        rows = []
        for text, keep in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = text.split("\n")
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                text = "\n".join([x for i, x in enumerate(lines) if i >= len(bits) or bits[i]])
            rows.append((len(lines), text))
        yield pa.record_batch([batch.column(0), pa.array([r[0] for r in rows], pa.int64()), batch.column(3),
                               pa.array([r[1] for r in rows], pa.string())], names=["doc_id", "n_lines", "n_dropped", "kept"])


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the bitmaps: ``(doc_id, n_lines, n_dropped, kept)`` for every document, ``kept`` being the text that is left."""
    joined = docs.select("doc_id", text_or_empty().alias("text")).join(bitmaps, "doc_id", "left")
    return joined.select("doc_id", "text", "keep", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")) \
        .mapInArrow(_apply, "doc_id long, n_lines long, n_dropped long, kept string")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many of them go because other documents hold them, and the hash of the rest."""
    docs = read_documents(spark, data_dir)
    return keep_lines(docs, shared_line_bitmaps(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
