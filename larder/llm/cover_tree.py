"""Near-duplicate embeddings by a dual traversal of cover trees.

A cover tree holds a set of unit vectors in nested levels: every level covers all vectors by balls
whose radius is half that of the level above. Two trees are compared from the top. A pair of balls
is dropped if even their nearest members are too far apart, and counted as a whole if even their
farthest members are near enough; only the others are split further. The lowest level compares
single vectors, so the result is exact, and a cluster of near copies is never listed pair by pair.

Across tasks the same bounds apply to blocks: vectors are dealt to the nearest of a few pivots, and
two blocks meet only if their balls allow a near pair. Blocks hold a bounded number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.components import components
from larder.session import materialize

_SLACK = 1e-6  # more than the rounding error of any distance
_FAR = 2.0  # no two unit vectors are farther apart


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Levels of balls over the rows of an array of unit vectors.

    A level is the centre and radius of each ball, each ball's parent and each vector's ball.
    """

    def __init__(self, rows: np.ndarray, finest: float) -> None:
        self.rows = rows
        apart = _apart(rows, rows)
        ball = np.zeros(len(rows), int)
        self.levels = [(np.zeros(1, int), apart[:1].max(axis=1), np.zeros(1, int), ball)]
        radius = _FAR / 2
        while radius > finest:
            centres, parents, below = [], [], np.zeros(len(rows), int)
            order = np.argsort(ball, kind="stable")
            cuts = np.searchsorted(ball[order], np.arange(1, len(self.levels[-1][0])))
            for parent, rest in enumerate(np.split(order, cuts)):
                centre = self.levels[-1][0][parent]  # a centre stays one on all lower levels
                while len(rest):
                    near = apart[centre, rest] <= radius
                    below[rest[near]] = len(centres)
                    centres.append(centre)
                    parents.append(parent)
                    rest = rest[~near]
                    centre = rest[0] if len(rest) else centre
            chosen = np.array(centres)
            reach = np.zeros(len(chosen))
            np.maximum.at(reach, below, apart[chosen[below], np.arange(len(rows))])
            self.levels.append((chosen, reach, np.array(parents), below))
            ball, radius = below, radius / 2
        every = np.arange(len(rows))
        self.levels.append((every, np.zeros(len(rows)), ball, every))


def near_pairs(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of near vectors of each row of ``a`` in ``b`` and the reverse, and connected groups.

    Groups are numbers, for the rows of ``a`` and then of ``b``, equal if links connect the rows.
    """
    reach = np.sqrt(2 - 2 * cosine)
    count_a, count_b = np.zeros(len(a.rows), int), np.zeros(len(b.rows), int)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    vertices = len(a.rows) + len(b.rows)
    alive = np.ones((1, 1), bool)
    last = len(a.levels) - 1
    for level, ((ca, ra, pa_, ball_a), (cb, rb, pb, ball_b)) in enumerate(zip(a.levels, b.levels, strict=True)):
        open_a, open_b = np.flatnonzero(alive.any(axis=1)[pa_]), np.flatnonzero(alive.any(axis=0)[pb])
        going = alive[np.ix_(pa_[open_a], pb[open_b])]
        if level == last:
            joined = going & (a.rows[open_a] @ b.rows[open_b].T >= cosine)
            going = np.zeros_like(joined)
        else:
            apart = _apart(a.rows[ca[open_a]], b.rows[cb[open_b]])
            both = ra[open_a][:, None] + rb[open_b][None, :]
            joined = going & (apart + both <= reach - _SLACK)
            going &= ~joined & (apart - both <= reach + _SLACK)
        if joined.any():
            size_a, size_b = np.bincount(ball_a, minlength=len(ca)), np.bincount(ball_b, minlength=len(cb))
            more_a, more_b = np.zeros(len(ca), int), np.zeros(len(cb), int)
            more_a[open_a], more_b[open_b] = joined @ size_b[open_b], size_a[open_a] @ joined
            count_a += more_a[ball_a]
            count_b += more_b[ball_b]
            i, j = np.nonzero(joined)
            links.append((vertices + open_a[i], vertices + len(ca) + open_b[j]))
            for ball, more, start in ((ball_a, more_a, 0), (ball_b, more_b, len(a.rows))):
                inside = np.flatnonzero(more[ball])
                links.append((start + inside, vertices + (len(ca) if start else 0) + ball[inside]))
            vertices += len(ca) + len(cb)
        alive = np.zeros((len(ca), len(cb)), bool)
        alive[np.ix_(open_a, open_b)] = going
    return count_a, count_b, _groups(links, vertices)[: len(a.rows) + len(b.rows)]


def _groups(links: list[tuple[np.ndarray, np.ndarray]], vertices: int) -> np.ndarray:
    """Lowest vertex that each vertex can reach."""
    lowest = np.arange(vertices)
    u = np.concatenate([x for x, _ in links]) if links else np.zeros(0, int)
    v = np.concatenate([x for _, x in links]) if links else np.zeros(0, int)
    while (lowest[u] != lowest[v]).any():
        least = np.minimum(lowest[u], lowest[v])
        np.minimum.at(lowest, lowest[u], least)
        np.minimum.at(lowest, lowest[v], least)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    return lowest


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors that have a direction, scaled to length one in double precision."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for vector in batch.column("embedding"):
                row = vector.values.to_numpy(zero_copy_only=False).astype(float)
                largest = np.abs(row).max() if len(row) else 0.0
                row = row / largest if 0 < largest < np.inf else row * np.nan
                found.append((row / np.linalg.norm(row)).tobytes() if len(row) and np.isfinite(row).all() else None)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "unit"])

    rows = embeddings.where("label is not null and embedding is not null").select("vec_id", F.col("label").cast("string"), "embedding")
    return rows.mapInArrow(scale, "vec_id long, label string, unit binary").where("unit is not null")


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _dealt(units: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the nearest pivot of each vector and the distance to it."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = np.zeros(len(batch), np.int32), np.full(len(batch), _FAR)
            size = batch.column("size").to_numpy()
            fits = np.flatnonzero(size == pivots.shape[1] * 8)
            if len(fits):
                apart = _apart(_rows(batch.column("unit").take(pa.array(fits))), pivots)
                cell[fits], away[fits] = apart.argmin(axis=1), apart.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    return units.mapInArrow(deal, "vec_id long, label string, unit binary, size int, cell int, away double")


def link_embeddings(embeddings: DataFrame, cosine: float = 0.93, block: int = 2048, most_pivots: int = 64) -> DataFrame:
    """Groups of embeddings with the same label that are linked by a high cosine.

    ``embeddings`` has a unique ``vec_id``, ``embedding`` and ``label``. Vectors of different length
    or label are never linked, nor are those that are null, zero or hold a null or non-finite
    component, nor those without a label. Returns one row per vector: ``vec_id``, ``n_links`` (other
    vectors with a cosine of at least ``cosine``), ``component_id`` (smallest id reachable by links)
    and ``kept`` (whether that is the vector itself). Other columns are ignored.
    """
    spark = embeddings.sparkSession
    units = materialize(unit_vectors(embeddings).withColumn("size", F.octet_length("unit")))
    kinds = units.groupBy("label", "size").count()
    largest = kinds.orderBy(F.desc("count"), "label", "size").first()
    wanted = min(most_pivots, -(-(largest["count"] if largest else 1) // block))
    sample = units.where(F.col("size") == (largest["size"] if largest else 0)).orderBy(F.xxhash64("vec_id")).limit(wanted)
    pivots = _rows(sample.select("unit").toArrow()["unit"]) if largest else np.zeros((1, 1))

    dealt = materialize(_dealt(units, pivots))
    cells = dealt.groupBy("label", "size", "cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"))
    parts = F.ceil(F.col("n") / block).cast("int")
    blocks = materialize(cells.select("label", "size", "cell", "radius", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    apart = _apart(pivots, pivots)
    table = [(i, j, float(apart[i, j])) for i in range(len(pivots)) for j in range(i, len(pivots))]
    near = F.broadcast(spark.createDataFrame(table, "cell int, cell_b int, between double"))
    other = blocks.select("label", "size", F.col("cell").alias("cell_b"), F.col("radius").alias("radius_b"), F.col("part").alias("part_b"))
    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK
    meetings = (
        blocks.join(near, "cell")
        .join(other, ["label", "size", "cell_b"])
        .where((F.col("cell") < F.col("cell_b")) | (F.col("part") <= F.col("part_b")))
        .where((F.col("between") - F.col("radius") - F.col("radius_b") <= reach) | (F.col("radius") >= _FAR) | (F.col("radius_b") >= _FAR))
        .select("label", "size", "cell", "part", "cell_b", "part_b")
    )
    key = ["label", "size", "cell", "part", "cell_b", "part_b"]
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    points = dealt.join(blocks.where("part = 0").select("label", "size", "cell", "parts"), ["label", "size", "cell"])
    points = points.select("vec_id", "unit", "label", "size", F.col("cell").alias("own"), part.alias("own_part"))
    first = points.withColumnsRenamed({"own": "cell", "own_part": "part"}).join(meetings, ["label", "size", "cell", "part"])
    second = points.withColumnsRenamed({"own": "cell_b", "own_part": "part_b"}).join(
        meetings.where("cell <> cell_b or part <> part_b"), ["label", "size", "cell_b", "part_b"]
    )
    sides = first.select(*key, "vec_id", "unit", F.lit(False).alias("second")).union(second.select(*key, "vec_id", "unit", F.lit(True)))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("second", "ascending"), ("vec_id", "ascending")])
        ids, vectors = rows["vec_id"].to_numpy(), _rows(rows["unit"])
        split = int((~rows["second"].to_numpy()).sum())
        a = CoverTree(vectors[:split], reach / 4)
        if split == len(ids):
            count, _, groups = near_pairs(a, a, cosine)
            count, groups = count - 1, groups[:split]
        else:
            *each, groups = near_pairs(a, CoverTree(vectors[split:], reach / 4), cosine)
            count = np.concatenate(each)
        return pa.table({"vec_id": ids, "n_links": count, "root": ids[groups]})

    found = materialize(sides.groupBy(*key).applyInArrow(compare, "vec_id long, n_links long, root long"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select("vec_id", "root"))
    component = F.coalesce("component", "vec_id")
    return (
        embeddings.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
