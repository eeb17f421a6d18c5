"""Published tables kept in buckets of one key, so that joins and groupings on it need no shuffle.

The table's files lie at a path of the caller's choice. The session's catalog only notes how they are
dealt into buckets, under a name derived from the path; another session notes it again with ``read_buckets``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _table_name(path: str) -> str:
    return f"published_{hashlib.md5(path.rstrip('/').encode()).hexdigest()}"


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the session's shuffles have partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def publish_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at ``path`` in ``buckets`` buckets of ``key`` and return the stored table.

    Rows already partitioned by ``key`` into as many partitions are written as they lie, one file per bucket."""
    name = _table_name(path)
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")  # of a table with its own path, only the note in the catalog
    df.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def read_buckets(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """A table that ``publish_buckets`` wrote with the same ``key`` and ``buckets``, possibly in another session."""
    name, columns = _table_name(path), spark.read.parquet(path).schema
    if not spark.catalog.tableExists(name):
        typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({typed}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)
