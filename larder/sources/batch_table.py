"""Parquet tables written batch by batch that stay quick to read.

Each batch is one partition, so a replayed batch replaces its own rows.  Whenever ``compact_every`` batches have
gathered, their rows and those of the last base are combined into a new base.  A read takes the newest base and the
batches that it does not cover, however many there have been.

A base lists the batches that it covers in a file of its own, written last: an unfinished base is never read, and batches
of other writers that arrive meanwhile stay open.  Replaying a covered batch changes nothing.  Covered batches and
older bases are not deleted, since readers may still use them; retention is up to the owner of the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in order, from the cluster's file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(str(status.getPath().toString()) for status in found)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows as partition ``batch=batch_id``, replacing a replay."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


class BatchTable:
    """``combine`` reduces rows when a base is written; applying it again to its result must change nothing."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.combine = combine
        self.compact_every = compact_every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, self.path, batch_id)
        base, opened = self._parts()
        if len(opened) >= self.compact_every:
            self._compact(base, opened)

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the base and of open batches before ``before``."""
        base, opened = self._parts()
        return self._rows(base, [b for b in opened if before is None or b < before])

    def _parts(self) -> tuple[str | None, list[int]]:
        """Folder of the newest base, if any, and the batches that it does not cover."""
        batches = {int(p.rsplit("=", 1)[1]) for p in matching_paths(self.spark, f"{self.path}/{BATCH}=*")}
        finished = matching_paths(self.spark, f"{self.path}/_bases/*/covered/*.parquet")
        if not finished:
            return None, sorted(batches)
        base = finished[-1].rsplit("/covered/", 1)[0]
        covered = self.spark.read.schema(f"{BATCH} long").parquet(f"{base}/covered").toArrow()
        return base, sorted(batches.difference(covered[BATCH].to_pylist()))

    def _rows(self, base: str | None, batches: list[int]) -> DataFrame:
        rows = self.spark.createDataFrame([], self.schema)
        if base is not None:
            rows = self.spark.read.schema(self.schema).parquet(f"{base}/rows")
        if not batches:
            return rows
        added = self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{BATCH}={b}" for b in batches))
        return added if base is None else rows.unionByName(added)

    def _compact(self, base: str | None, opened: list[int]) -> None:
        known = [] if base is None else self.spark.read.parquet(f"{base}/covered").toArrow()[BATCH].to_pylist()
        covered = sorted({*known, *opened})
        # Names sort by the number of covered batches, so that the last one covers most.
        new = f"{self.path}/_bases/{len(covered):012d}-{uuid.uuid4().hex}"
        self.combine(self._rows(base, opened)).write.parquet(f"{new}/rows")
        self.spark.createDataFrame([(b,) for b in covered], f"{BATCH} long").coalesce(1).write.parquet(f"{new}/covered")
