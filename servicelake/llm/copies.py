"""Exact copies, found by sorting contents so that equals lie side by side.

Contents are ordered by their first characters and then a hash, which spreads texts that
only begin alike; sampled splitters range-partition that order, each partition is sorted
(spilling to disk where it must), and whole contents are compared within runs of equal keys.

A text with more copies than an even share of a partition's rows is counted first, from
hashes, and its rows are dealt over several slices. At most as many texts as there are
partitions can be that frequent, so their list is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from servicelake.llm.documents import lower_ascii, read_documents, text_or_empty

HEAD = 48  # leading characters that order the contents before the hash does


def mark_copies(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, keep_id, group_size, kept, text_sha256, carried)``, one row per input row.

    Texts are equal when they are identical after lower-casing A-Z; null is the empty text.
    The row with the largest ``doc_id`` of a group is kept, and one row only if that id is
    repeated. Null ids come after all others. ``carried`` is a struct of the columns named by ``carry``."""
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = lower_ascii(text_or_empty())
    rows = docs.select("doc_id", content.alias("content"), F.struct(F.lit(0).alias("_"), *carry).alias("carried")) \
        .withColumn("digest", F.sha2("content", 256))
    share = max(1, docs.count() // partitions)
    crowded = (docs.select("doc_id", F.sha2(content, 256).alias("digest")).groupBy("digest")
               .agg(F.count(F.lit(1)).alias("copies"), F.max("doc_id").alias("largest")).where(F.col("copies") > share))
    sliced = rows.join(F.broadcast(crowded), "digest", "left").withColumn(
        "slice", F.when(F.col("copies").isNull(), 0).otherwise(
            F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("copies") / share))))
    order = sliced.withColumn("head", F.substring("content", 1, HEAD)).withColumn("hash", F.xxhash64("content"))
    run = Window.partitionBy("head", "hash", "slice", "content")
    marked = (order.repartitionByRange("head", "hash", "slice")
              .withColumn("place", F.row_number().over(run.orderBy(F.col("doc_id").desc_nulls_last())))
              .withColumn("top", F.max("doc_id").over(run)).withColumn("n", F.count(F.lit(1)).over(run)))
    keep = F.coalesce("largest", "top")
    return marked.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", "n").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep)).alias("kept"),
        F.col("digest").alias("text_sha256"), F.col("carried").dropFields("_").alias("carried") if carry else F.lit(None).alias("carried"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the copy that stays for its text, the number of copies and the text's hash."""
    return mark_copies(read_documents(spark, data_dir)).drop("carried")
