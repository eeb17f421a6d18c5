"""Landing batches as Parquet and appending them to the raw store by column name.

The raw store is a Parquet folder partitioned by ``batch_id``. Writing a batch
replaces only its own partition (dynamic partition overwrite), so landing the
same batch twice leaves one copy: every write is keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from servicelake.schema import RAW_SCHEMA


def align_to_raw(df: DataFrame, allow_unknown: bool = False) -> DataFrame:
    """Align columns by name to the declared raw schema: missing ones become NULL.

    Columns the schema does not declare raise unless ``allow_unknown`` drops them.
    """
    declared = {f.name for f in RAW_SCHEMA.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown and not allow_unknown:
        raise ValueError(f"columns not in the raw schema: {unknown}")
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in RAW_SCHEMA.fields])


def land_batch(records: DataFrame, batch_id: str, landed_at: str) -> DataFrame:
    """Attach batch metadata to extracted records (all text) and align them to the raw schema."""
    return align_to_raw(records.withColumn("batch_id", F.lit(batch_id))
                        .withColumn("landed_at", F.lit(landed_at).cast("timestamp_ntz")))


def append_by_name(store_dir: str, batch: DataFrame) -> None:
    """Write ``batch`` rows into the raw store, replacing only their own batch partitions."""
    spark = batch.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (align_to_raw(batch).write.mode("overwrite").partitionBy("batch_id")
         .option("compression", "snappy").parquet(store_dir))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def landing_time(raw: DataFrame, not_before: str = "1970-01-01 00:00:00") -> str:
    """A time at which a new batch follows every landed one: ``not_before``, or a second after the newest if that is later."""
    after = F.date_trunc("second", F.max("landed_at")) + F.expr("INTERVAL 1 SECOND")
    given = F.lit(not_before).cast("timestamp_ntz")
    return raw.agg(F.greatest(after.cast("timestamp_ntz"), given).cast("string")).first()[0]


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The raw store with the declared schema (an empty store reads as no rows)."""
    return align_to_raw(spark.read.schema(RAW_SCHEMA).parquet(store_dir))
