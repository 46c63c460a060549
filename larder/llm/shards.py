"""Output shards of nearly equal size in which equal texts stay together.

Longest-processing-time scheduling: the largest group goes first, and each group goes to the shard
that is least loaded so far. Groups of equal texts are gathered by a hash of the text into at most
``units`` units, so the scheduler sees a bounded table however many documents there are. A very
large group makes its unit large, and the unit is then placed early.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.running_totals import with_running_total
from larder.session import materialize


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item: items from the largest down, each to the least-loaded shard.

    Ties go to the earlier item and to the shard with the smaller number.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + sizes[item], shard))
    return placed


def assign_shards(documents: DataFrame, shards: int = 16, units: int = 1 << 15) -> DataFrame:
    """Shard and gapless slot of every document.

    ``documents`` has a unique ``doc_id`` and ``text``. A document's ``size`` is its UTF-8 bytes
    plus one; null and empty texts have size 1 and stay together. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``; slots count from 0 in each shard. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("unit"),
        )
    )
    loads = rows.groupBy("unit").agg(F.sum("size").alias("size")).toArrow().sort_by("unit")
    placed = least_loaded(loads["size"].to_pylist(), shards)
    table = pa.table({"unit": loads["unit"], "shard": pa.array(np.array(placed, np.int32))})
    shard_of = documents.sparkSession.createDataFrame(table)
    dealt = rows.join(F.broadcast(shard_of), "unit").withColumn("one", F.lit(1))
    slots = with_running_total(dealt, "shard", "doc_id", "one", "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot")
