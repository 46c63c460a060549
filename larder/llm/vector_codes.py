"""Compressed embeddings: four bytes per vector, found with Orchard's search.

Vectors are cut into equal parts, and each part is replaced by the nearest entry of a codebook. Codebooks are
refined in rounds: parts are assigned to entries, then entries move to the mean of their parts. All arithmetic is
in whole numbers, so results do not depend on the order in which tasks add up.

Orchard's search keeps, for every entry, all entries sorted by their distance from it. It walks the list of the
best entry so far, jumps to the list of any better one, skips entries it has seen, and stops at the first entry
that is more than twice as far from the best one as the vector is: no later one can be nearer. All vectors of a
batch walk in step. Only codebooks travel through the driver; their size does not depend on the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.dimension import small_side
from larder.session import materialize

_LARGEST = 1 << 26  # keeps squared distances within 64 bits
_ROWS = 4096  # vectors that walk together


class Codebook:
    """Entries of one part position with their sorted neighbour lists."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)
        sums = entries.sum(axis=1)
        self._by_sum = np.argsort(sums, kind="stable")
        self._sums = sums[self._by_sum]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each part's nearest entry; of equal ones the lowest index."""
        size = len(self.entries)
        guess = np.minimum(np.searchsorted(self._sums, parts.sum(axis=1)), size - 1)
        best = self._by_sum[guess]
        far = ((parts - self.entries[best]) ** 2).sum(axis=1)
        seen = np.zeros((len(parts), size), bool)
        seen[np.arange(len(parts)), best] = True
        walking, place = np.arange(len(parts)), np.zeros(len(parts), np.int64)
        while len(walking):
            at = place[walking]
            inside = at < size
            inside[inside] = self.gaps[best[walking[inside]], at[inside]] <= 4 * far[walking[inside]]
            walking = walking[inside]
            other = self.lists[best[walking], place[walking]]
            place[walking] += 1
            new = ~seen[walking, other]
            tried, other = walking[new], other[new]
            seen[tried, other] = True
            distance = ((parts[tried] - self.entries[other]) ** 2).sum(axis=1)
            nearer = (distance < far[tried]) | ((distance == far[tried]) & (other < best[tried]))
            tried = tried[nearer]
            best[tried], far[tried], place[tried] = other[nearer], distance[nearer], 0
        return best, far


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable vectors as arrays of whole numbers: ``vec_id``, ``label``, ``numbers``."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            values = pc.list_flatten(column).cast(pa.float64())
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            x = values.to_numpy(zero_copy_only=False)  # nulls become NaN
            usable = sizes > 0
            usable[np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(x)]] = False
            x = x[np.repeat(usable, sizes)]
            whole = np.clip(np.floor(np.clip(x, -_LARGEST, _LARGEST) * scale), -_LARGEST, _LARGEST).astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes[usable])]).astype(np.int32)
            kept = batch.filter(pa.array(usable))
            numbers = pa.ListArray.from_arrays(pa.array(ends), pa.array(whole))
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("label"), numbers], names=["vec_id", "label", "numbers"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(convert, f"vec_id long, label {kind}, numbers array<int>")


def _parts(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The batch's vectors by part position, some thousand rows at a time: (first row, rows x parts x width)."""
    for i in range(0, len(batch), _ROWS):
        rows = batch.column("numbers")[i : i + _ROWS]
        yield i, rows.flatten().to_numpy().astype(np.int64).reshape(len(rows), parts, -1)


def refined(numbers: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Moves every entry to the mean of the parts it is nearest to; entries without parts stay."""
    width = books[0].entries.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book.entries), width + 1), np.int64) for book in books]
        for batch in batches:
            for _, rows in _parts(batch, len(books)):
                for p, book in enumerate(books):
                    best, _ = book.nearest(rows[:, p])
                    np.add.at(sums[p], best, np.column_stack([rows[:, p], np.ones(len(rows), np.int64)]))
        for p, found in enumerate(sums):
            used = np.flatnonzero(found[:, -1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), p)), pa.array(used), *(pa.array(found[used, k]) for k in range(width + 1))], names=columns
            )

    columns = ["part", "entry", *(f"s{k}" for k in range(width)), "n"]
    schema = ", ".join(f"{name} long" for name in columns)
    total = numbers.mapInArrow(add, schema).groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in columns[2:]))
    entries = [book.entries.copy() for book in books]
    for part, entry, *sums, n in total.collect():  # one row per entry at most
        entries[part][entry] = [s // n for s in sums]
    return [Codebook(found) for found in entries]


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Codes of all usable vectors and what they lose.

    ``vectors`` has a unique ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors that are null,
    empty or hold a null or non-finite component are left out, as are those whose length differs from that of
    the smallest usable ``vec_id`` or cannot be cut into ``parts``. A component x counts as floor(``scale`` * x), within
    plus or minus 2^26. Codebooks start as the parts of the first ``entries`` vectors by ``vec_id``, all of them if there
    are fewer. Returns ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared distance), ``label_error`` (errors
    summed over the label; nulls are one label) and ``codebooks_sha256``, a digest of all final entries.
    """
    numbers = materialize(whole_numbers(vectors, scale))
    first = numbers.orderBy("vec_id", "numbers").limit(1).select(F.size("numbers").alias("size")).first()
    size = first["size"] if first and first["size"] % parts == 0 else 0
    numbers = numbers.where(F.size("numbers") == size) if size else numbers.where("false")
    start = np.array([r["numbers"] for r in numbers.orderBy("vec_id", "numbers").limit(entries).collect()], np.int64)
    books = [Codebook(part) for part in start.reshape(len(start), parts, size // parts).transpose(1, 0, 2)] if size else []
    for _ in range(rounds if books else 0):
        books = refined(numbers, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, rows in _parts(batch, parts):
                found = [book.nearest(rows[:, p]) for p, book in enumerate(books)]
                code = np.column_stack([best for best, _ in found]).astype(np.uint8)
                here = batch.slice(i, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [here.column("vec_id"), here.column("label"), pa.array([x.tobytes().hex() for x in code], pa.string()), pa.array(sum(far for _, far in found))],
                    names=["vec_id", "label", "code", "error"],
                )

    kind = vectors.schema["label"].dataType.simpleString()
    coded = materialize(numbers.mapInArrow(encode, f"vec_id long, label {kind}, code string, error long"))
    of_label = small_side(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    listed = ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
    digest = hashlib.sha256(listed.encode()).hexdigest()
    joined = coded.join(of_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
