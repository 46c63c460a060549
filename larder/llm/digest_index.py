"""Exact deduplication against an index of digests already seen.

The index is a table of buckets. Each bucket holds a minimal perfect hash of its digests, which
gives every digest its own slot without gaps, and per slot the full digest, the id of the document
that stays and the number of copies. A lookup hashes to a slot and compares all 32 bytes there, so
a text that was never seen is never taken for a known one. Such texts are grouped by digest and
can be added to the index.

Lookups work on one row per distinct digest, so copies of one text never meet in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import mixed
from larder.session import materialize

_GROUPS = "digest binary, keep_id long, copies long"
_BUCKETS = "bucket int, sizes array<int>, bits binary, digests binary, keep_ids binary, copies binary"


def digest_of(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class PerfectHash:
    """Gives each of n distinct keys its own number below n.

    Level by level, keys are hashed into a bit array of about their number. A key that is alone at
    its position sets the bit there and is done; the others go on to the next level. A key's number
    is the count of bits set before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self._before = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        turned = mixed(keys[:, 0] + np.uint64(level + 1) * (keys[:, 1] | np.uint64(1)))
        return (turned % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` has one row of two 64-bit numbers per key; no row occurs twice."""
        sizes, levels = [], []
        while len(keys):
            size = len(keys) + len(keys) // 4 + 1
            at = cls._place(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a key that was not built in may get any number or -1."""
        found = np.full(len(keys), -1)
        todo, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + self._place(keys[todo], level, size)
            hit = self.bits[at]
            found[todo[hit]] = self._before[at[hit]]
            todo, base = todo[~hit], base + size
        return found


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _keys(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :16]).view(np.uint64)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def group_copies(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest ``doc_id`` stays, ``copies`` counts the rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The index over rows of distinct digests; use enough buckets for some 50,000 digests each."""

    def build(rows: pa.Table) -> pa.Table:
        digests = _digests(rows["digest"])
        table = PerfectHash.build(_keys(digests))
        order = np.argsort(table.slots(_keys(digests)))
        return pa.table(
            {
                "bucket": pa.array([rows["bucket"][0].as_py()], pa.int32()),
                "sizes": pa.array([table.sizes], pa.list_(pa.int32())),
                "bits": [np.packbits(table.bits).tobytes()],
                "digests": [digests[order].tobytes()],
                "keep_ids": [rows["keep_id"].to_numpy()[order].tobytes()],
                "copies": [rows["copies"].to_numpy()[order].tobytes()],
            }
        )

    return groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(build, _BUCKETS)


def merge_into_index(index: DataFrame, groups: DataFrame, buckets: int) -> DataFrame:
    """All distinct digests of the index and of ``groups``, with their copies added up.

    Digests that the index knows keep the larger of both ids; the others come as they are, with
    ``known`` false. ``buckets`` is the number the index was built with.
    """

    def merge(held: pa.Table, rows: pa.Table) -> pa.Table:
        digests = _digests(rows["digest"])
        keep_ids, copies = rows["keep_id"].to_numpy(), rows["copies"].to_numpy()
        if not len(held):
            return pa.table({"digest": rows["digest"], "keep_id": keep_ids, "copies": copies, "known": np.zeros(len(rows), bool)})
        row = held.to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
        slots = PerfectHash(row["sizes"], bits).slots(_keys(digests))
        stored = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
        known = (slots >= 0) & (stored[slots] == digests).all(axis=1)
        old_ids, old_copies = (np.frombuffer(row[name], np.int64).copy() for name in ("keep_ids", "copies"))
        old_ids[slots[known]] = np.maximum(old_ids[slots[known]], keep_ids[known])
        old_copies[slots[known]] += copies[known]
        new = [x.tobytes() for x in digests[~known]]
        return pa.table(
            {
                "digest": pa.array([x.tobytes() for x in stored] + new, pa.binary()),
                "keep_id": np.concatenate([old_ids, keep_ids[~known]]),
                "copies": np.concatenate([old_copies, copies[~known]]),
                "known": np.arange(len(stored) + len(new)) < len(stored),
            }
        )

    rows = groups.withColumn("bucket", _bucket(buckets))
    return index.groupBy("bucket").cogroup(rows.groupBy("bucket")).applyInArrow(merge, _GROUPS + ", known boolean")


def find_copies(documents: DataFrame, per_bucket: int = 50_000) -> DataFrame:
    """Which document of each group of equal texts stays.

    ``documents`` has a unique ``doc_id`` and ``text``; null counts as an empty text. The older half
    of the id range is indexed first, as an earlier delivery would have been, and the newer half is
    then looked up in that index. Returns one row per document: ``doc_id``, ``keep_id`` (the largest
    id of its group), ``group_size``, ``kept`` and ``text_sha256`` in hex. Other columns are ignored.
    """
    rows = materialize(documents.select("doc_id", digest_of(F.col("text")).alias("digest")))
    ends = rows.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    middle = ((ends["low"] or 0) + (ends["high"] or 0)) // 2
    buckets = ends["n"] // per_bucket + 1
    index = build_index(group_copies(rows.where(F.col("doc_id") <= middle)), buckets)
    groups = merge_into_index(index, group_copies(rows.where(F.col("doc_id") > middle)), buckets)
    return rows.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
