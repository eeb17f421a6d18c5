"""Near-duplicate vectors: equal labels, equal lengths and a cosine above a threshold.

Each length has cells of its own. Spherical k-means on a bounded sample gives cells. Every vector belongs to its nearest cell
and also visits cells whose border it is close to. Of two linked vectors on either side of a
border, one is always that close, so every pair meets. Cosines are computed in blocks within a cell; crowded cells are split into pairs of
blocks. A task returns link counts and one edge per vector towards its group, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.llm.documents import store
from servicelake.operators.graph import connected_components
from servicelake.sources.tables import read_table

COSINE = 0.93
SAMPLE = 20_000       # vectors that the cells are fitted on
CELL = 2_000          # vectors per cell aimed at
MOST_CELLS = 1_024    # beyond it cells grow and are split into blocks
PROBE = 4_096         # vectors that the work of a choice of cells is estimated on
BLOCK = 2_048         # vectors of one block


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of spherical k-means over unit vectors."""
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(sample[i:i + 4096] @ centres.T, axis=1) for i in range(0, len(sample), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def border_width(cosine: float) -> float:
    """Distance from a border within which a vector visits the cell behind it: half of that between two vectors at ``cosine``."""
    return float(np.sqrt(max(0.0, (1 - cosine) / 2)))


def choose_cells(sample: np.ndarray, cells: int, cosine: float) -> np.ndarray:
    """Centres of at most ``cells`` cells that leave the fewest pairs to compare, visitors included."""
    best, least = sample[:1], np.inf
    while True:
        centres = fit_cells(sample, cells)
        apart = []  # of centres that would link themselves one stays, as vectors of one would visit the other
        for i, near in enumerate(centres @ centres.T >= cosine):
            if not near[apart].any():
                apart.append(i)
        entered = _cells_of(sample[:PROBE], centres[apart], border_width(cosine))[1].mean(axis=0)
        if (entered ** 2).sum() < least:
            best, least = centres[apart], (entered ** 2).sum()
        if cells == 1:
            return best
        cells = (cells + 1) // 2


def _cells_of(units: np.ndarray, centres: np.ndarray, border: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells it enters (its own included)."""
    near = units @ centres.T
    own = np.argmax(near, axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    return own, near[np.arange(len(own)), own][:, None] - near <= border * apart[own] + 1e-7  # more than rounding can take away


def _units(column: pa.Array) -> np.ndarray:
    return np.asarray(column.values.to_numpy(zero_copy_only=False), float)[
        column.offsets[0].as_py():column.offsets[-1].as_py()].reshape(len(column), -1)


def _unit_vectors(batches):
    """Scale vectors to length 1; those without a direction, or with parts that are no finite numbers, go."""
    for batch in batches:
        units = []
        for row in batch.column(2):
            v = row.values.to_numpy(zero_copy_only=False)  # nulls become nan
            largest = np.abs(v).max()
            v = v / largest if 0 < largest < np.inf else None
            units.append(None if v is None else v / np.sqrt(v @ v) + 0.0)
        unit = pa.array(units, pa.list_(pa.float64()))
        keep = unit.is_valid()
        yield pa.record_batch([batch.column(0).filter(keep), batch.column(1).filter(keep), unit.filter(keep)], names=["vec_id", "label", "unit"])


def _assign(centres, border: float):
    """``centres``: per length, the number of its first cell and its centres. Other lengths are one cell each, numbered below 0."""
    def run(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2))
            for n in lengths.unique().to_pylist():
                part = batch.filter(pc.equal(lengths, n))
                if n in centres.value:
                    first, of_length = centres.value[n]
                    own, enters = _cells_of(_units(part.column(2)), of_length, border)
                else:
                    first, own, enters = -n, np.zeros(part.num_rows, int), np.ones((part.num_rows, 1), bool)
                row, cell = np.nonzero(enters)
                visits = pa.array([(np.flatnonzero(e) + first).astype(np.int32) for e in enters], pa.list_(pa.int32()))
                yield pa.record_batch([*(part.column(i).take(pa.array(row)) for i in range(4)), pa.array(own[row] + first, pa.int32()),
                                       pa.array(cell + first, pa.int32()), visits.take(pa.array(row))],
                                      names=["one", "label", "unit", "copies", "own", "cell", "visits"])
    return run


def _groups(linked: np.ndarray) -> np.ndarray:
    """Component number of each row, then of each column, of a matrix of links."""
    rows, columns = linked.shape
    group = np.full(rows + columns, -1)
    for seed in range(rows):
        if group[seed] >= 0:
            continue
        group[seed], waiting = seed, [seed]
        while waiting:
            at = waiting.pop()
            beside = np.flatnonzero(linked[at]) + rows if at < rows else np.flatnonzero(linked[:, at - rows])
            new = beside[group[beside] < 0]
            group[new] = seed
            waiting.extend(new.tolist())
    return group


def _compare(cosine: float):
    schema = pa.schema([("one", pa.int64()), ("links", pa.int64()), ("towards", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        cell, low, high = (table.column(c)[0].as_py() for c in ("cell", "low", "high"))
        column = lambda name, rows: table.column(name).to_numpy()[rows]
        block = table.column("block").to_numpy()
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(a) or not len(b):
            return schema.empty_table()
        units = np.stack(table.column("unit").to_pylist())
        ids_a, ids_b, own_a, own_b = column("one", a), column("one", b), column("own", a), column("own", b)
        linked = units[a] @ units[b].T >= cosine
        # two visitors meet in the cells they belong to; a pair that meets in both of them counts in the lower one
        linked &= (own_a == cell)[:, None] | (own_b == cell)[None]
        i, j = np.nonzero(linked & (own_a[:, None] != own_b[None]))
        if len(i):
            visits = table.column("visits").to_pylist()
            other = np.where(own_a[i] == cell, own_b[j], own_a[i])
            home = np.where(own_a[i] == cell, a[i], b[j])
            twice = np.array([o in visits[h] for o, h in zip(other.tolist(), home.tolist())]) & (other < cell)
            linked[i[twice], j[twice]] = False
        if low == high:
            np.fill_diagonal(linked, False)
        links_a, links_b = linked @ column("copies", b), linked.T @ column("copies", a)
        group, ids = _groups(linked), np.concatenate([ids_a, ids_b])
        if low == high:
            links_b = np.zeros_like(links_b)
        links = np.concatenate([links_a, links_b])
        towards = np.where(group >= 0, ids[np.maximum(group, 0)], ids)
        used = (links > 0) | (towards != ids)
        return pa.table([ids[used], links[used], towards[used]], schema=schema)
    return run


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vectors(vec_id, embedding, label)`` -> ``(vec_id, n_links, component_id, kept)``, one row per vector.

    Vectors link when their labels and lengths are equal and their cosine, in double precision, reaches ``cosine``.
    Those that are null or zero, or hold null or non-finite parts, and those without a label link with nothing.
    ``kept`` marks one vector of each component. ``vec_id`` is unique."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    units = rows.where("label IS NOT NULL AND size(v) > 0").mapInArrow(
        _unit_vectors, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, unit array<double>")
    same = store(units.groupBy("label", "unit").agg(F.min("vec_id").alias("one"), F.count(F.lit(1)).alias("copies"))
                 .select("one", "label", "unit", "copies"), "vectors")
    total = same.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = same.select("unit").sample(min(1.0, SAMPLE / total), seed=1).limit(SAMPLE).toPandas()["unit"]
    centres, first = {}, 0
    for n, part in sample.groupby(sample.map(len)):
        cells = min(len(part), MOST_CELLS, total * len(part) // len(sample) // CELL + 1)
        if cells > 1:
            centres[n] = first, choose_cells(np.stack(part.tolist()), cells, cosine)
            first += len(centres[n][1])
    centres = spark.sparkContext.broadcast(centres)
    assign = _assign(centres, border_width(cosine))

    placed = same.mapInArrow(assign, f"one long, label {same.schema['label'].dataType.simpleString()}, unit array<double>, "
                             "copies long, own int, cell int, visits array<int>")
    sizes = same.mapInArrow(assign, placed.schema).groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    met = (placed.join(sizes, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("one"), "blocks"))
           .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")))
    found = store(met.select("label", "cell", "low", "high", "block", "one", "unit", "copies", "own", "visits")
                  .groupBy("label", "cell", "low", "high").applyInArrow(_compare(cosine), "one long, links long, towards long"), "vector-links")
    components = connected_components(same.select(F.col("one").alias("v")), found.select(F.col("one").alias("src"), F.col("towards").alias("dst"))) \
        .toDF("one", "component")
    counts = same.select("one", "copies").join(found.groupBy("one").agg(F.sum("links").alias("links")), "one", "left").join(components, "one")
    member = units.join(same.select("label", "unit", "one"), ["label", "unit"]).select("vec_id", "one")
    return rows.select("vec_id").join(member, "vec_id", "left").join(counts, "one", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"), (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, how many others of its label lie at a cosine of 0.93 or more, and which one stands for its group."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
