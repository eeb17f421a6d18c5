"""Which sources of a language word their texts differently, and by which terms.

Terms are counted per language and source. Smoothed shares of two sources, or of a source and its language,
are compared term by term, and the differences are summed. Most sources lack most terms, so a block of the
matrix of sources and terms is held as a quadtree: two sources are followed down only into quadrants where
one of them has a term. All terms outside share one price, which is worked out once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from servicelake.llm.documents import LOWERED, SYMBOLS, column_blocks, packed_bytes, read_documents, split_words, store, text_bytes, text_or_empty

LEAST_DOCUMENTS = 3     # of a language that hold a term
SCALE = 1_000_000_000   # what all shares of a source sum up to, smoothing aside
TOP_TERMS = 200
TEXT = 16 << 20         # bytes whose terms are counted at once
HELD = 100_000          # rows of one term that are kept apart before they are summed by source
ROWS, COLUMNS = 32, 4_096  # sources and terms of one block of the matrix
LETTERS = (SYMBOLS >= 128) | ((SYMBOLS | 32) >= ord("a")) & ((SYMBOLS | 32) <= ord("z"))

COUNTS = "lang string, term string, documents long, sources array<string>, n array<long>"
CELLS = "lang string, source string, term string, n long, lang_n long, first boolean"
BLOCK = "lang string, source string, part string, item string, value long, priced long, rest long, terms long"


def _count_terms(batches):
    """``(lang, source, text)`` -> documents and occurrences by source of each term, per block of texts."""
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        lang_of, source_of = (column.indices.to_numpy().astype(np.int64) for column in (lang, source))
        data, offsets = packed_bytes(batch.column(2))
        for first, last in column_blocks(offsets, TEXT):
            words, row, _ = split_words(LOWERED[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first], LETTERS)
            coded = words.dictionary_encode()
            terms, sources = max(len(coded.dictionary), 1), len(source.dictionary)
            # occurrences per document, then per language, term and source
            in_row, n = np.unique(row * terms + coded.indices.to_numpy(), return_counts=True)
            row = first + in_row // terms
            key, at = np.unique((lang_of[row] * terms + in_row % terms) * sources + source_of[row], return_inverse=True)
            total = np.zeros(len(key), np.int64)
            np.add.at(total, at, n)
            term, start = np.unique(key // sources, return_index=True)
            start = np.append(start, len(key))
            documents = np.add.reduceat(np.bincount(at), start[:-1]) if len(key) else total
            lists = [pa.ListArray.from_arrays(pa.array(start, pa.int32()), v) for v in (source.dictionary.take(pa.array(key % sources)), pa.array(total))]
            yield pa.record_batch([lang.dictionary.take(pa.array(term // terms)), coded.dictionary.take(pa.array(term % terms)).cast(pa.binary()).cast(pa.string()),
                                   pa.array(documents, pa.int64()), *lists], names=["lang", "term", "documents", "sources", "n"])


def _sum_terms(batches):
    """Counts with equal terms side by side -> one row per language, source and term that enough documents hold."""
    held = None
    for batch in batches:
        source, n = batch.column(3), batch.column(4)
        row = np.repeat(np.arange(len(source)), pc.list_value_length(source).to_numpy())
        first = np.diff(row, prepend=-1) > 0  # the documents of a row count once
        rows = pa.table({"term": batch.column(1).take(pa.array(row)), "lang": batch.column(0).take(pa.array(row)), "source": source.flatten(),
                         "n": n.flatten(), "documents": np.where(first, batch.column(2).to_numpy()[row], 0)})
        rows = rows if held is None else pa.concat_tables([held, rows])
        border = _terms(rows)[1][-1]  # the last term may go on in the next batch
        yield from _summed(rows[:border]).to_batches()
        held = rows[border:].combine_chunks()
        if len(held) > HELD:
            held = _by_source(held)
    if held is not None:
        yield from _summed(held).to_batches()


def _terms(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's term, and the row at which each term begins."""
    changes = np.ones(len(rows), np.int64)
    for i, column in enumerate(("term", "lang")):
        values = rows[column].combine_chunks()
        other = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        changes[1:] = other if i == 0 else changes[1:] | other
    return np.cumsum(changes) - 1, np.flatnonzero(changes)


def _by_source(rows: pa.Table) -> pa.Table:
    """Counts of the same source summed up, terms in their order."""
    source = rows["source"].combine_chunks().dictionary_encode()
    key, like, at = np.unique(_terms(rows)[0] * len(source.dictionary) + source.indices.to_numpy(), return_index=True, return_inverse=True)
    out = rows.select(["term", "lang", "source"]).take(pa.array(like))
    for column in ("n", "documents"):
        total = np.zeros(len(key), np.int64)
        np.add.at(total, at, rows[column].to_numpy())
        out = out.append_column(column, pa.array(total))
    return out


def _summed(rows: pa.Table) -> pa.Table:
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("lang_n", pa.int64()), ("first", pa.bool_())])
    if not len(rows):
        return schema.empty_table()
    rows = _by_source(rows)
    term, start = _terms(rows)
    documents, lang_n = (np.add.reduceat(rows[c].to_numpy(), start)[term] for c in ("documents", "n"))
    first = np.zeros(len(rows), bool)
    first[start] = True
    return pa.table([rows["lang"], rows["source"], rows["term"], rows["n"], lang_n, first], schema=schema).filter(pa.array(documents >= LEAST_DOCUMENTS))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)``, digit by digit so that no product leaves 64 bits."""
    left, out = np.asarray(count, np.int64) + 1, 0
    whole, left = left // total, left % total
    for _ in range(3):
        left = left * 1000
        out, left = out * 1000 + left // total, left % total
    return 1 + whole * SCALE + out


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def quadtree(held: np.ndarray) -> list[np.ndarray]:
    """Levels of a quadtree over a matrix, finest first: whether each quadrant holds anything."""
    levels = [held]
    while held.shape != (1, 1):
        held = np.pad(held, [(0, n % 2) for n in held.shape])
        held = held[::2, ::2] | held[1::2, ::2] | held[::2, 1::2] | held[1::2, 1::2]
        levels.append(held)
    return levels


def leaves_of_pairs(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, other row, column)`` of every pair of rows, lower one first, and column where either holds something."""
    a = b = c = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        held = levels[depth]
        used = held[a, c] | held[b, c]
        a, b, c = a[used], b[used], c[used]
        if depth:
            rows, columns = levels[depth - 1].shape
            a, b, c = (np.concatenate([2 * x + (child >> bit & 1) for child in range(8)]) for bit, x in enumerate((a, b, c)))
            inside = (a <= b) & (b < rows) & (c < columns)
            a, b, c = a[inside], b[inside], c[inside]
    apart = a < b
    return a[apart], b[apart], c[apart]


def _compare(key: tuple, table: pa.Table, top: int) -> pa.Table:
    """One block of a language's matrix: what its terms add to each pair of sources, and each source's telling terms.

    Rows without a term name the block's sources."""
    lang, _, low, high = (k.as_py() for k in key)
    heads = table.filter(table["term"].is_null()).sort_by("source")
    cells = table.filter(table["term"].is_valid())
    sources, side = heads["source"], heads["side"].to_numpy()
    total = heads["total"].to_numpy() + heads["terms"].to_numpy()
    terms = heads["terms"][0].as_py()
    coded = cells["term"].combine_chunks().dictionary_encode()
    row, column = pc.index_in(cells["source"], sources.combine_chunks()).to_numpy(), coded.indices.to_numpy()
    n = np.zeros((len(heads), len(coded.dictionary)), np.int64)
    n[row, column] = cells["n"].to_numpy()
    n = n[:, np.lexsort((n > 0)[::-1])]  # terms of the same sources side by side leave large empty quadrants
    p = share(n, total[:, None]) if terms else n
    none = share(np.zeros(len(heads), np.int64), total) if terms else np.ones(len(heads), np.int64)
    value, priced = (np.zeros((len(heads), len(heads)), np.int64) for _ in range(2))
    if n.size:
        a, b, c = leaves_of_pairs(quadtree(n > 0))
        for x, y in ((a, b), (b, a)):
            np.add.at(value, (x, y), difference(p[x, c], p[y, c]))
            np.add.at(priced, (x, y), 1)
    x, y = np.nonzero(((side[:, None] == low) & (side[None] == high)) | ((side[:, None] == high) & (side[None] == low)))
    x, y = x[x != y], y[x != y]
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in BLOCK.split(", ")])
    same = lambda v, k: pa.repeat(pa.scalar(v), k)
    pairs = pa.table([same(lang, len(x)), sources.take(x), same("pair", len(x)), sources.take(y), value[x, y], priced[x, y],
                      difference(none[x], none[y]), same(terms, len(x))], schema=schema)
    if low != high or not len(cells):
        return pairs
    own = share(cells["n"].to_numpy(), total[row])
    usual = share(cells["lang_n"].to_numpy(), cells["lang_total"].to_numpy() + terms)
    found = pa.table({"row": row, "value": difference(own, usual), "term": cells["term"]}).filter(pa.array(own > usual))
    found = found.sort_by([("row", "ascending"), ("value", "descending"), ("term", "ascending")])
    row = found["row"].to_numpy()
    found = found.filter(pa.array(np.arange(len(row)) - np.searchsorted(row, row) < top))
    k = len(found)
    return pa.concat_tables([pairs, pa.table([same(lang, k), sources.take(found["row"]), same("term", k), found["term"], found["value"],
                                              same(0, k), same(0, k), same(terms, k)], schema=schema)])


def source_differences(documents: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``documents(text, lang, source)`` -> ``(lang, source, part, item, value, rank)``.

    Part ``pair`` holds every other source of the language by how much the shares of terms differ, part ``term`` the
    ``top`` terms that a source uses more than its language does. Terms are runs of ASCII letters and characters beyond
    ASCII, A-Z lower-cased; those in fewer than ``LEAST_DOCUMENTS`` documents of the language do not count. Null texts,
    languages and sources are empty ones. A source without terms is compared like any other."""
    named = documents.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"), text_bytes().alias("text"))
    counts = named.mapInArrow(_count_terms, COUNTS).repartition("term", "lang") \
        .sortWithinPartitions(F.xxhash64("term", "lang"), "term", "lang")  # numbers first, as they compare faster
    cells = store(counts.mapInArrow(_sum_terms, CELLS), "terms")
    per_source = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("terms"))
    sources = store(named.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left").na.fill(0), "sources")
    per_lang = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("terms").alias("terms"), F.ceil(F.count(F.lit(1)) / ROWS).alias("sides"))
    sources = store(sources.drop("terms").join(per_lang, "lang").withColumn("side", F.pmod(F.xxhash64("source"), "sides"))
                    .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / COLUMNS))), "sources")

    def dealt(rows: DataFrame, block) -> DataFrame:
        """Each row for every pair of sides that its source's side is in."""
        return rows.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))).select(
            "lang", "block", F.least("side", "with").alias("low"), F.greatest("side", "with").alias("high"),
            "source", "side", "total", "terms", "lang_total", "term", "n", "lang_n")

    heads = dealt(sources.withColumn("term", F.lit(None).cast("string")).withColumn("n", F.lit(0).cast("long")).withColumn("lang_n", F.lit(0).cast("long")),
                  F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    filled = dealt(cells.join(sources, ["lang", "source"]), F.pmod(F.xxhash64("term"), "blocks"))
    compared = store(heads.unionByName(filled).groupBy("lang", "block", "low", "high").applyInArrow(
        lambda key, rows: _compare(key, rows, top), BLOCK), "differences")
    pairs = (compared.where("part = 'pair'").groupBy("lang", "source", "part", "item")
             .agg((F.sum("value") + (F.max("terms") - F.sum("priced")) * F.max("rest")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    terms = compared.where("part = 'term'").select("lang", "source", "part", "item", "value").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(terms)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in wording, over all stored documents."""
    return source_differences(read_documents(spark, data_dir))
