"""Connected components over an edge list, as iterated DataFrame joins.

Each vertex starts labelled with itself. A round takes, per vertex, the
smallest label among itself and its neighbours, then jumps each label to its
own label (pointer jumping), so chains collapse in a logarithmic number of
rounds instead of one round per link. Rounds go on until no label changes and
are checkpointed to the shared checkpoint folder to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from servicelake.session import freeze


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(v)`` and undirected ``edges(src, dst)`` -> ``(v, component)``.

    ``component`` is the smallest vertex of the component (by the column's ordering).
    """
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))).where(F.col("a") != F.col("b")).distinct()
    both = freeze(both)
    labels = vertices.select("v").distinct().select("v", F.col("v").alias("label"), F.col("v").alias("before"))
    labels = freeze(labels)
    while True:
        known = labels.select("v", "label", F.col("label").alias("before"))
        spread = both.join(labels.select("v", "label"), both.a == labels.v).select(
            F.col("b").alias("v"), "label", F.lit(None).cast(known.schema["before"].dataType).alias("before"))
        best = known.unionByName(spread).groupBy("v").agg(F.min("label").alias("label"), F.max("before").alias("before"))
        hop = labels.select(F.col("v").alias("_lv"), F.col("label").alias("_ll"))
        labels = freeze(best.join(hop, best.label == hop._lv, "left").select(
            "v", F.least("label", F.coalesce("_ll", "label")).alias("label"), "before"))
        if labels.where(F.col("label") != F.col("before")).limit(1).count() == 0:
            return labels.select("v", F.col("label").alias("component"))
