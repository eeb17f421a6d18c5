"""Documents linked by the Jaccard similarity of their word n-grams.

A document is the set of its distinct runs of some words. Two sets that are similar enough
share one of their first n-grams in any common order; rare n-grams come first, so few
documents meet. Pairs that meet are pruned by size, by the places of the shared n-gram and by
the classes of the n-grams that remain, and then compared in full, once.

Documents with equal sets are represented by one. Groups of near copies would meet in all
pairs: each is first compared with the leader that most of its n-grams name, a document from the
middle of the group, and only documents that are still in different components meet directly. So no link between
components is missed, and pairs whose link would change nothing are not made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from servicelake.llm.documents import column_blocks, packed_bytes, read_documents, store, text_bytes
from servicelake.operators.graph import connected_components

WORDS, PERCENT = 4, 85
BLOCK = 1 << 18
COUNTERS = 1 << 19   # frequencies are kept per hash class; the table's size does not depend on the data
SLICES = 32
CLASSES = 256        # classes by which two sets are compared before their n-grams are
LEADERS = 1          # rounds in which documents are compared with one leader each

_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LETTER = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_LETTER[_BLANK] = 0


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run."""
    base = offsets[0]
    data, offsets = data[base:offsets[-1]], offsets - base
    if not len(data):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    inside = ~_BLANK[data]
    first = inside & np.append(True, ~inside[:-1])
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] |= inside[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    hashes = _mix(np.add.reduceat(_LETTER[data[starts[0]:]] * powers[place], starts - starts[0]))
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(min(words, len(hashes))):
        runs[:len(hashes) - i] = _mix(runs[:len(hashes) - i] + np.uint64(i + 1)) + hashes[i:]
    runs = _mix(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            value = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                value = _mix(value) + hashes[i:i + 1]
            sets.append(_mix(value))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _each_set(batches, words: int):
    """Blocks of (ids, sets) of a partition."""
    for batch in batches:
        data, offsets = packed_bytes(batch.column(1))
        for first, last in column_blocks(offsets, BLOCK):
            yield batch.column(0)[first:last], shingle_sets(data, offsets[first:last + 1], words)


def _count(words: int):
    def run(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for _, sets in _each_set(batches, words):
            counts += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        if counts.any():
            parts = np.minimum(counts, 2**31 - 1).astype("<i4").reshape(SLICES, -1)
            yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["slice", "counts"])
    return run


def _add(batches):
    """Sum the counters of one slice after another; each slice's rows lie in one task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[slice_] = sums.get(slice_, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
    if sums:
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], names=["slice", "counts"])


def shingle_frequencies(text: DataFrame, words: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of ``COUNTERS`` hash classes."""
    schema = "slice int, counts binary"
    rows = text.mapInArrow(_count(words), schema).repartition(SLICES, "slice").mapInArrow(_add, schema).collect()
    table = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for r in rows:
        table[r.slice] += np.frombuffer(r.counts, np.int64)
    return table.ravel()


def _profile(words: int, percent: int, frequencies):
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int32()), ("same", pa.binary()), ("classes", pa.list_(pa.int32())), ("prefix", pa.list_(pa.int64()))])

    def run(batches):
        counts = frequencies.value
        for ids, sets in _each_set(batches, words):
            same, classes, prefix = [], [], []
            for s in sets:
                order = np.lexsort((s, counts[(s & np.uint64(COUNTERS - 1)).astype(np.int64)]))
                prefix.append(s[order[:len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64) if len(s) else np.zeros(0, np.int64))
                classes.append(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=CLASSES).astype(np.int32))
                same.append(np.array([_mix(s).sum(), _mix(s + np.uint64(1)).sum()], np.uint64).tobytes())
            yield pa.record_batch([ids, pa.array([len(s) for s in sets], pa.int32()), pa.array(same, pa.binary()),
                                   pa.array(classes, schema.field("classes").type), pa.array(prefix, schema.field("prefix").type)], schema=schema)
    return run


def _full_sets(words: int):
    def run(batches):
        for ids, sets in _each_set(batches, words):
            yield pa.record_batch([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "shingles"])
    return run


def _needed(a: Column, b: Column, percent: int) -> Column:
    """n-grams that sets of these sizes must share."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _may_link(percent: int) -> Column:
    """Size and place filters for posts ``x`` and ``y`` of one n-gram."""
    size = lambda s: F.col(f"{s}.size")
    left = F.least(size("x") - F.col("x.place"), size("y") - F.col("y.place"))
    return (100 * F.least(size("x"), size("y")) >= percent * F.greatest(size("x"), size("y"))) & (left >= _needed(size("x"), size("y"), percent))


def _verify(pairs: DataFrame, profiles: DataFrame, text: DataFrame, words: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose sets are similar. Full sets are made only of texts that the class filter leaves in a pair."""
    ends = ["a", "b", "component_a", "component_b"]
    both = lambda rows: store(rows.select(F.col("a").alias("doc_id")).union(rows.select("b")).distinct(), "shingle-paired")
    met = store(pairs, "shingle-meetings")
    known = profiles.select("doc_id", "size", "classes").join(both(met), "doc_id", "left_semi")
    side = lambda k: known.select(F.col("doc_id").alias(k), F.col("size").alias(f"size_{k}"), F.col("classes").alias(f"classes_{k}"))
    most = F.aggregate(F.zip_with("classes_a", "classes_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    close = store(met.join(side("a"), "a").join(side("b"), "b").where(most >= _needed(F.col("size_a"), F.col("size_b"), percent))
                  .select(*ends, "size_a", "size_b"), "shingle-pairs")
    sets = store(text.join(both(close), "doc_id", "left_semi").mapInArrow(_full_sets(words), "doc_id long, shingles array<long>"), "shingle-sets")
    full = lambda k: sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (close.join(full("a"), "a").join(full("b"), "b")
            .where(100 * shared >= percent * (F.col("size_a") + F.col("size_b") - shared)).select(*ends))


def _merge(components: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components that ``links`` connect; only those take part in the search."""
    edges = store(links.select(F.col("component_a").alias("src"), F.col("component_b").alias("dst")).distinct(), "shingle-links")
    merged = connected_components(edges.select(F.col("src").alias("v")).union(edges.select("dst")), edges).toDF("component", "merged")
    return store(components.join(merged, "component", "left").select("doc_id", F.coalesce("merged", "component").alias("component"), "weight"), "shingle-components")


def linked_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_shingles, component_id)``, one row per document.

    Documents link when their sets of ``words``-word runs are at least ``percent`` % alike. A-Z count as
    a-z, and words end at blanks. A text with fewer words is one run; one without words links with nothing.
    ``component_id`` is the smallest id that links reach. ``doc_id`` is unique and not null."""
    spark = docs.sparkSession
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("data"))
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(text, words))
    profiles = store(text.mapInArrow(_profile(words, percent, frequencies),
                                     "doc_id long, size int, same binary, classes array<int>, prefix array<long>"), "shingle-profiles")
    alike = profiles.where("size > 0").groupBy("size", "same").agg(F.min("doc_id").alias("one"))
    # small tables are stored before they are joined: once their size is known, the large side need not be shuffled for them
    member = store(profiles.select("doc_id", "size", "same").join(alike, ["size", "same"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("one", "doc_id").alias("one")), "shingle-members")
    copies = store(member.where("doc_id != one").select("doc_id"), "shingle-copies")
    single = profiles.select("doc_id", "size", "prefix").join(copies, "doc_id", "left_anti")

    of_shingle = Window.partitionBy("shingle")
    posts = single.select("doc_id", "size", F.posexplode("prefix").alias("place", "shingle"))
    posts = store(posts.withColumn("n", F.count(F.lit(1)).over(of_shingle)).where("n > 1"), "shingle-posts")
    # a document whose n-grams many others hold lies in the middle of its group, where most links are
    components = store(posts.groupBy("doc_id").agg(F.sum("n").alias("weight")).select("doc_id", F.col("doc_id").alias("component"), "weight"), "shingle-components")
    post = F.struct("doc_id", "size", "place", "component")
    for turn in range(LEADERS + 1):
        placed = posts.drop("n").join(components, "doc_id")
        apart = placed.withColumn("low", F.min("component").over(of_shingle)).withColumn("high", F.max("component").over(of_shingle))
        if turn < LEADERS:
            leader = F.max_by(post, F.struct("weight", "doc_id")).over(of_shingle)
            met_at = apart.select(post.alias("x"), leader.alias("y"), "low", "high").where("low < high")
        else:  # all that are still apart
            apart = apart.where("low < high").select("shingle", post.alias("x"))
            met_at = apart.join(apart.withColumnRenamed("x", "y"), "shingle")
        met_at = met_at.where(F.col("x.component") != F.col("y.component")).where(_may_link(percent))
        if turn < LEADERS:
            votes = met_at.groupBy("x.doc_id", "x.component", F.col("y.doc_id").alias("b"), F.col("y.component").alias("component_b")).count()
            pairs = votes.groupBy(F.col("doc_id").alias("a"), F.col("component").alias("component_a")).agg(
                F.max_by(F.struct("b", "component_b"), F.struct("count", "b")).alias("y")).select("a", "component_a", "y.*")
        else:
            pairs = met_at.where("x.doc_id < y.doc_id").select(
                F.col("x.doc_id").alias("a"), F.col("x.component").alias("component_a"), F.col("y.doc_id").alias("b"), F.col("y.component").alias("component_b")).distinct()
        components = _merge(components, _verify(pairs, profiles, text, words, percent))
    return member.join(components.select(F.col("doc_id").alias("one"), "component"), "one", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component", "one").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of 4-word shingles and the component of documents at least 85 % alike."""
    return linked_documents(read_documents(spark, data_dir))
