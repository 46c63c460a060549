"""Connected components of a graph of links: contraction within tasks, then alternating stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize


def contraction(chunk_rows: int):
    """Function that replaces each ``chunk_rows`` links by stars: every id with the smallest one of its chunk."""

    def stars(u: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
        ids, places = np.unique(np.concatenate([u, v]), return_inverse=True)
        a, b = places[: len(u)], places[len(u) :]
        lowest = np.arange(len(ids))
        while True:
            x, y = lowest[a], lowest[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(lowest, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (lowest[lowest] != lowest).any():
                lowest = lowest[lowest]
        moved = lowest != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[lowest[moved]])], names=["u", "v"])

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                piece = batch.slice(start, chunk_rows)
                if rows + len(piece) > chunk_rows:
                    yield stars(*map(np.concatenate, zip(*held, strict=True)))
                    held, rows = [], 0
                held.append((piece.column("u").to_numpy(), piece.column("v").to_numpy()))
                rows += len(piece)
        if rows:
            yield stars(*map(np.concatenate, zip(*held, strict=True)))

    return contract


def components(links: DataFrame, chunk_rows: int = 1 << 19) -> DataFrame:
    """Smallest id that each linked id can reach.

    ``links`` has two columns of whole numbers; direction, repeats, nulls and links to itself do not matter. Returns
    ``id`` and ``component`` for every id that is linked with another one. Tasks first contract chunks of at most
    ``chunk_rows`` links, which settles a graph of one chunk without a shuffle. What several chunks leave is joined in
    rounds: every id passes the smallest id it knows on to its neighbours, larger ones first and then smaller ones.
    The number of rounds grows with the logarithm of the longest path. Hubs are safe: smallest neighbours are
    combined before the shuffle, and joins may be split.
    """
    a, b = (F.col(name).cast("long") for name in links.columns)
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v"))
    chunks = edges.count() // chunk_rows + 1
    edges = materialize(edges.coalesce(chunks).mapInArrow(contraction(chunk_rows), "u long, v long"))
    state = None
    while chunks > 1:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, F.col("u") == F.col("w"))
        stars = larger.select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        lower = stars.join(least.withColumnRenamed("u", "w"), F.col("u") == F.col("w")).where("v > m")
        edges = materialize(lower.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
