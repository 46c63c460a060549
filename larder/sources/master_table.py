"""A merge-on-read master recipe table kept as Parquet.

Each merge writes the winning raw version of every recipe id it touched as one batch of a ``BatchTable``, which
combines batches now and then, so reads stay quick over any number of merges.  Reading takes the greatest version
per id, the same rule that a single merge applies; it is a maximum over a total order, so the result depends
neither on batch order nor on replays.  A version that is too slow is kept in the table as a tombstone and hides
the recipe on read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.functions.aliases import AliasLookup
from larder.operators import prepare
from larder.sources.batch_table import BatchTable
from larder.sources.tables import RAW_RECIPES


class MasterTable:
    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        versions = StructType([RAW_RECIPES[name] for name in ("id", *prepare.VERSION_FIELDS)])
        self.batches = BatchTable(spark, path, versions, prepare.current_versions, compact_every)

    def merge(self, raw_rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of raw rows: newer versions replace, new ids insert.

        A stream names its batches, so that a replay overwrites its own partition.  Without a
        ``batch_id`` the rows get a new partition; negative numbers keep it apart from streams.
        """
        self.batches.write(prepare.current_versions(raw_rows), -time.time_ns() if batch_id is None else batch_id)

    def state(self) -> DataFrame:
        """Current raw version per id, tombstones included."""
        return prepare.current_versions(self.batches.read())

    def master(self, aliases: AliasLookup, max_minutes: int | None = None) -> DataFrame:
        limit = aliases.cfg.max_minutes if max_minutes is None else max_minutes
        return prepare.build_master(prepare.filter_max_minutes(self.state(), limit), aliases, keep=["ingested_at"])
