"""Epoch-keyed state tables for ``foreachBatch`` sinks.

``foreachBatch`` delivers each micro-batch at least once, so every write is
keyed by the epoch id: a table's version for epoch ``e`` lives in partition
``epoch=e`` and an epoch counts only once its commit row is written. A
re-delivered epoch reads the state committed before it and rewrites its own
partition with the same content, so replays and restarts change nothing.

Tables of requests are kept in buckets by hash of the request id. An epoch writes only
the buckets that hold its requests; the commit row names them, so a bucket's contents are
those of the newest epoch that touched it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from servicelake.sources.buckets import bucket_count


NO_REQUEST = -1  # the bucket of rows without a request id


class EpochState:
    """State below ``root``. ``buckets`` counts for a new state only: a stored one keeps the number it began with."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._new_buckets = buckets

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stored(self, path: str) -> DataFrame | None:
        """The table at ``path``, or None if nothing was ever written there. Any other failure to read is an
        error: taking it for an empty table would commit the loss of everything stored so far."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def last_committed(self, before: int | None = None) -> int | None:
        commits = self._stored(self._path("_commits"))
        if commits is None:  # no commit written yet
            return None
        if before is not None:
            commits = commits.where(F.col("epoch") < before)
        row = commits.agg(F.max("epoch").alias("e")).first()
        return None if row is None or row["e"] is None else int(row["e"])

    def read(self, name: str, epoch: int | None, schema: str) -> DataFrame:
        """The table as committed at ``epoch`` (empty with ``schema`` when there is none)."""
        if epoch is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self._path(name)}/epoch={epoch}")

    def write(self, name: str, df: DataFrame, epoch: int) -> DataFrame:
        path = f"{self._path(name)}/epoch={epoch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, epoch: int, touched: Iterable[int] = ()) -> None:
        """Make what ``epoch`` wrote count, along with the buckets it ``touched``."""
        self.spark.createDataFrame([(epoch, sorted(touched), self.buckets)], "epoch bigint, touched array<int>, buckets int") \
            .write.mode("overwrite").parquet(f"{self._path('_commits')}/e={epoch}")

    def final(self, name: str, schema: str) -> DataFrame:
        return self.read(name, self.last_committed(), schema)

    # -------------------------------------------------------------- tables in buckets of the request id

    @cached_property
    def buckets(self) -> int:
        if (commits := self._stored(self._path("_commits"))) is not None:
            return commits.select("buckets").first()["buckets"]
        return self._new_buckets or bucket_count(self.spark)

    def bucket_of(self, request: Column) -> Column:
        """Where rows of ``request`` lie; as many hash partitions on it hold one bucket each."""
        return F.when(request.isNull(), NO_REQUEST).otherwise(F.pmod(F.hash(request), F.lit(self.buckets)))

    def newest(self, epoch: int | None) -> dict[int, int]:
        """For each bucket in use at ``epoch``, the epoch that wrote it last."""
        if epoch is None:
            return {}
        touched = self._stored(self._path("_commits")).where(F.col("epoch") <= epoch).select("epoch", F.explode("touched").alias("bucket"))
        return {r["bucket"]: r["epoch"] for r in touched.groupBy("bucket").agg(F.max("epoch").alias("epoch")).collect()}

    def append_buckets(self, name: str, df: DataFrame, request: Column, epoch: int) -> None:
        """Write ``df`` as what ``epoch`` adds to, or puts in the place of, its requests' buckets."""
        dealt = df.withColumn("bucket", self.bucket_of(request)).withColumn("epoch", F.lit(epoch))
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "epoch").parquet(self._path(name))

    def added(self, name: str, schema: str, buckets: Iterable[int]) -> DataFrame:
        """All that was ever written to ``buckets``, with the ``epoch`` of each row."""
        return self._parts(name, schema, [f"bucket={b}" for b in buckets])

    def contents(self, name: str, schema: str, newest: dict[int, int]) -> DataFrame:
        """A table whose buckets each epoch writes anew: of each bucket in ``newest``, what that epoch wrote."""
        return self._parts(name, schema, [f"bucket={b}/epoch={e}" for b, e in newest.items() if b != NO_REQUEST]).drop("epoch")

    def replaced(self, name: str, schema: str) -> DataFrame:
        """Such a table as of the last commit."""
        return self.contents(name, schema, self.newest(self.last_committed()))

    def _parts(self, name: str, schema: str, parts: list[str]) -> DataFrame:
        full = T.StructType(list(self.spark.createDataFrame([], schema).schema) + [T.StructField("epoch", T.LongType())])
        if not parts:
            return self.spark.createDataFrame([], full)
        root = self._path(name)
        return self.spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/{p}" for p in parts]).select(*full.names)
