"""Removal of every passage that occurs more than once, by prefix doubling.

Two strings of 2h bytes are equal if both of their halves are, so ranks of h-byte strings, taken in
pairs at an offset of h, rank the strings of twice that length. Spark sorts such pairs; positions
whose string is unique drop out, and the rest go on to the next length until the threshold is
reached. Ranks are 64-bit names computed from the bytes, so a position can be ranked without
looking up the rank of another one. Two different strings share a name with a chance of 2^-64.

Most positions need no sorting at all:

* The lowest name among the half-length strings inside a window is an anchor. Equal windows have
  equal anchors, so only windows with a repeated anchor can be repeated. Anchors are ranked first.
* Where the windows at neighbouring anchors are repeated, all bytes between them are covered. Only
  windows that reach beyond such a stretch are open, and looked up one by one.
* Equal windows have their anchor at the same offset. So a covered window matters to others only if
  some document has an open one with the same anchor at that offset.
* Windows with one anchor at neighbouring offsets share a core of nearly their full length. Cores are
  ranked first, so most windows that hold a few bytes of their own drop out in groups.

A string that occurs often within one batch is sent to the sort once. So a passage that a third of
all documents share does not gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import Names, mixed, runs, utf8
from larder.session import materialize

_LOW = np.uint64(0xFFFFFFFF)
_STEP = np.uint64(0xD1B54A32D192ED03)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_BINS = 16


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


def anchors(names: Names, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` bytes inside a text, the anchor of each, and half names."""
    half = length // 2
    ranks = mixed(names.every(half))
    if len(ranks) <= length - half:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), ranks
    placed = (ranks & ~_LOW) | np.arange(len(ranks), dtype=np.uint64)
    lowest = (_lowest(placed, length - half + 1) & _LOW).astype(np.int64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    starts = np.flatnonzero(left[: len(lowest)] >= length)
    return starts, lowest[starts], ranks


def _dealt(names: np.ndarray, real: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How rows go to the sort: the first row of each name by its name, the others anywhere.

    Returns the place to sort by, whether a row is the first, and whether it is known to be repeated.
    Rows that are not ``real`` have no name.
    """
    _, at, inverse, times = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    first = np.zeros(len(names), bool)
    first[at] = True
    known = times[inverse] > 1
    if real is not None:
        first &= real
        known &= real
    place = np.where(first, names, mixed(names + np.arange(len(names), dtype=np.uint64) * _STEP))
    return place.view(np.int64), first, known


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})


# Rows on their way to a sort hold their varying bytes side by side, first the names, so that they compress well.
_DEALT = "first boolean, again boolean, doc_id long"


def _sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Marks as ``again`` each row that has the same name as the one before or after it."""
    last: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if last:
            rows = {name: np.concatenate([last[name], column]) for name, column in rows.items()}
        if not len(batch):
            continue
        place, first, again = rows["place"], rows["first"], rows["again"].copy()
        same = (place[1:] == place[:-1]) & first[1:] & first[:-1]
        again[1:] |= same
        again[:-1] |= same
        rows["again"] = again
        last = {name: column[-1:] for name, column in rows.items()}
        yield {name: column[:-1] for name, column in rows.items()}
    if last:
        yield last


def _sort(rows: DataFrame) -> DataFrame:
    return rows.repartition("place").sortWithinPartitions("place")


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Anchors whose half-length string is repeated; ``again`` tells whether their window is, too.

    ``name`` stands for the half-length string. The windows with this anchor start ``least`` to ``most``
    bytes before it, which ``reach`` holds as ``most * length + least``.
    """
    half = length // 2

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for i, j in runs(offsets, 3 << 20):
                part = offsets[i : j + 1] - offsets[i]
                names = Names(data[offsets[i] : offsets[j]])
                starts, at, ranks = anchors(names, part, length)
                new = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
                at, starts = at[new], (starts[new], starts[np.append(new, len(at))[1:] - 1])
                row = np.searchsorted(part, at, "right") - 1
                whole = at + length <= part[row + 1]
                other = np.where(whole, at + half, at)
                window = np.where(whole, mixed(ranks[at] * _STEP + ranks[other]), np.uint64(0))
                place, first, known = _dealt(ranks[at])
                yield _batch(
                    window=window.view(np.int64),
                    place=place,
                    at=(at - part[row]).astype(np.int32),
                    reach=(at - starts[0]) * length + (at - starts[1]),
                    name=np.where(first, 0, ranks[at].view(np.int64)),  # else it is the place
                    first=first,
                    again=known,
                    doc_id=ids[i + row],
                )

    def double(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sorted_rows(batches):
            keep = rows["again"]
            rows["name"] = np.where(rows["first"], rows["place"], rows["name"])
            window = rows["window"][keep]
            place, first, known = _dealt(window.view(np.uint64), window != 0)
            yield _batch(
                name=rows["name"][keep],
                place=place,
                at=rows["at"][keep],
                reach=rows["reach"][keep],
                first=first,
                again=known,
                doc_id=rows["doc_id"][keep],
            )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sorted_rows(batches):
            yield _batch(**{name: rows[name] for name in ("doc_id", "at", "name", "reach", "again")})

    sampled = texts.mapInArrow(sample, f"window long, place long, at int, reach long, name long, {_DEALT}")
    halves = _sort(sampled).mapInArrow(double, f"name long, place long, at int, reach long, {_DEALT}")
    return _sort(halves).mapInArrow(judge, "doc_id long, at int, name long, reach long, again boolean")


def _bin(offset: np.ndarray, half: int) -> np.ndarray:
    """One of 16 bins for each offset from 0 to ``half``."""
    return offset * _BINS // (half + 1)


def _bits(low: np.ndarray, high: np.ndarray, half: int) -> np.ndarray:
    """The bins of all offsets from ``low`` to ``high`` as bits of a number; none if ``low`` is larger."""
    first, last = _bin(np.maximum(low, 0), half), _bin(np.minimum(high, half), half)
    empty = np.maximum(low, 0) > np.minimum(high, half)
    first, last = np.where(empty, 0, first).astype(np.uint64), np.where(empty, 0, last).astype(np.uint64)
    return np.where(empty, np.uint64(0), (_ALL << first) & (_ALL >> (np.uint64(63) - last)))


def open_offsets(
    text: np.ndarray, at: np.ndarray, again: np.ndarray, most: np.ndarray, least: np.ndarray, length: int
) -> np.ndarray:
    """For each anchor the bins of offsets at which its windows are open.

    ``text`` numbers the text of each anchor; the rows may come in any order. The windows of an anchor
    start ``least`` to ``most`` bytes before it.
    """
    half = length - length // 2
    place = text.astype(np.int64) << 33
    repeated = np.sort((place + at)[again])
    if not len(repeated):
        return _bits(least, most, half)
    new = np.append(True, repeated[1:] > repeated[:-1] + length)
    # A window is covered if it starts between the first and the last window of a stretch. Stretches are
    # so far apart that the windows of one anchor meet one of them at most.
    begin, last = repeated[new], repeated[np.append(new[1:], True)]
    meets = np.minimum(np.searchsorted(last, place + at - most), len(last) - 1)
    begin, last = begin[meets], last[meets]
    apart = (begin > place + at - least) | (last < place + at - most)
    before = _bits(np.maximum(least, place + at - begin + 1), most, half)
    after = _bits(least, np.minimum(most, place + at - last - 1), half)
    return np.where(apart, _bits(least, most, half), before | after)


def wanted_offsets(found: DataFrame, length: int) -> DataFrame:
    """Adds to each anchor ``wanted``: the bins of offsets at which any text has an open window with it."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("anchors")
            text = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            flat = lists.flatten()
            at, name, reach, again = (flat.field(x).to_numpy(zero_copy_only=False) for x in ("at", "name", "reach", "again"))
            is_open = open_offsets(text, at.astype(np.int64), again, reach // length, reach % length, length)
            yield _batch(
                name=name, at=at, open=is_open.view(np.int64), again=again, doc_id=batch.column("doc_id").to_numpy()[text]
            )

    lists = found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "name", "reach", "again")).alias("anchors"))
    marked = materialize(lists.mapInArrow(mark, "name long, at int, open long, again boolean, doc_id long"))
    wanted = marked.where("open != 0").groupBy("name").agg(F.bit_or("open").alias("wanted"))
    return marked.join(wanted, "name", "left").select("doc_id", "at", "again", F.coalesce("wanted", F.lit(0)).alias("wanted"))


class _Windows:
    """Windows of a run of texts that are worth a look: those at a wanted offset from their anchor.

    ``covered`` tells of each byte whether repeated windows at anchors cover it; a window is open if they
    leave any of its bytes.
    """

    def __init__(
        self, data: np.ndarray, part: np.ndarray, known: np.ndarray, again: np.ndarray, bins: np.ndarray, length: int
    ) -> None:
        self.part, self.names = part, Names(data)
        starts, at, self.ranks = anchors(self.names, part, length)
        wanted = np.zeros(part[-1] + 1, np.uint16)
        np.bitwise_or.at(wanted, known, bins.astype(np.uint16))
        group = _bin(at - starts, length - length // 2)
        chosen = (wanted[at] >> group.astype(np.uint16)) & np.uint16(1) > 0
        self.starts, self.at, self.group = starts[chosen], at[chosen], group[chosen]
        change = np.zeros(part[-1] + 1, np.int32)
        np.add.at(change, known[again], 1)
        np.add.at(change, known[again] + length, -1)
        self.covered = np.cumsum(change)[:-1] > 0
        self.sums = np.zeros(len(self.covered) + 1, np.int32)
        np.cumsum(self.covered, out=self.sums[1:])
        self.is_open = self.sums[self.starts + length] - self.sums[self.starts] < length

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of every covered stretch; none crosses texts."""
        edge = self.covered.copy()
        edge[1:] &= ~self.covered[:-1]
        first = self.part[:-1][self.part[:-1] < self.part[-1]]
        edge[first] = self.covered[first]
        begin = np.flatnonzero(edge)
        return begin, np.diff(np.append(self.sums[begin], self.sums[-1]))


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, _Windows]]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        lists = batch.column("anchors")
        flat = lists.flatten()
        count = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        at = flat.field("at").to_numpy() + np.repeat(offsets[:-1], np.diff(count))
        again = flat.field("again").to_numpy(zero_copy_only=False)
        bins = flat.field("wanted").to_numpy().view(np.uint64)
        for i, j in runs(offsets, 3 << 20):
            mine = slice(count[i], count[j])
            part = offsets[i : j + 1] - offsets[i]
            yield ids[i:j], _Windows(
                data[offsets[i] : offsets[j]], part, at[mine] - offsets[i], again[mine], bins[mine], length
            )


def _with_anchors(texts: DataFrame, found: DataFrame) -> DataFrame:
    lists = found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "again", "wanted")).alias("anchors"))
    return texts.join(lists.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "anchors")


def repeated_cores(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Anchors as in ``found``, with those bins ``wanted`` whose core is repeated.

    The core of a bin is what all windows with their anchor at the bin's offsets have in common.
    """
    half = length - length // 2
    edges = -(-np.arange(_BINS + 1) * (half + 1) // _BINS)

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, w in _windows(batches, length):
            if not len(w.starts):
                continue
            new = np.flatnonzero(np.append(True, (w.at[1:] != w.at[:-1]) | (w.group[1:] != w.group[:-1])))
            at, group = w.at[new], w.group[new]
            is_open = np.add.reduceat(w.is_open.astype(np.int64), new) > 0
            # Of covered groups with the same bytes one is enough: it only has to be there for open ones.
            first, last = w.starts[new], w.starts[np.append(new[1:], len(w.starts)) - 1]
            extent = mixed(w.names.of(first, last + length)) + mixed((at - first).astype(np.uint64) * _STEP)
            sent = is_open.copy()
            closed = np.flatnonzero(~is_open)
            sent[closed[np.unique(extent[closed], return_index=True)[1]]] = True
            at, group = at[sent], group[sent]
            core = w.names.of(at - edges[group], at - edges[group + 1] + 1 + length)
            place, named, known = _dealt(mixed(core + group.astype(np.uint64) * _STEP))
            row = np.searchsorted(w.part, at, "right") - 1
            yield _batch(
                place=place,
                at=(at - w.part[row]).astype(np.int32),
                wanted=np.int64(1) << group,
                first=named,
                again=known,
                doc_id=ids[row],
            )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sorted_rows(batches):
            keep = rows["again"]
            yield _batch(doc_id=rows["doc_id"][keep], at=rows["at"][keep], again=~keep[keep], wanted=rows["wanted"][keep])

    ranked = _with_anchors(texts, found).mapInArrow(cores, f"place long, at int, wanted long, {_DEALT}")
    repeated = _sort(ranked).mapInArrow(judge, "doc_id long, at int, again boolean, wanted long")
    covering = found.where("again").select("doc_id", "at", "again", F.lit(0).cast("long").alias("wanted"))
    return repeated.unionByName(covering)


def repeated_spans(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Byte ranges covered by repeated windows; ranges of a document may overlap."""
    half = length // 2

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, w in _windows(batches, length):
            place, named, repeated = _dealt(mixed(w.ranks[w.starts] * _STEP + w.ranks[w.starts + half]))
            # A covered window is sent once, without a size: it may be the only other place of an open one.
            sent = w.is_open | named
            begin, size = w.stretches()
            first = np.concatenate([w.starts[sent], begin])
            row = np.searchsorted(w.part, first, "right") - 1
            yield _batch(
                place=np.concatenate([place[sent], begin * 7919]),
                begin=(first - w.part[row]).astype(np.int32),
                size=np.concatenate([np.where(w.is_open[sent], length, 0), size]).astype(np.int32),
                first=np.concatenate([named[sent], np.zeros(len(begin), bool)]),
                again=np.concatenate([repeated[sent], np.ones(len(begin), bool)]),
                doc_id=ids[row],
            )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sorted_rows(batches):
            keep = rows["again"] & (rows["size"] > 0)
            begin = rows["begin"][keep]
            yield _batch(doc_id=rows["doc_id"][keep], begin=begin, end=begin + rows["size"][keep])

    ranked = _with_anchors(texts, found).mapInArrow(rest, f"place long, begin int, size int, {_DEALT}")
    return _sort(ranked).mapInArrow(judge, "doc_id long, begin int, end int")


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Every text without the bytes of passages that occur more than once.

    ``documents`` has a unique ``doc_id`` and ``text``; null counts as empty. A byte goes if it lies
    in a string of ``length`` bytes (an even number) that also starts at another place in any text,
    the same one included; all places go, and overlapping ones count. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (the remaining bytes) and
    ``kept_sha256`` in hex. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    found = wanted_offsets(repeated_anchors(texts, length), length)
    spans = repeated_spans(texts, repeated_cores(texts, found, length), length)
    lists = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            lists = batch.column("spans")
            count = np.concatenate([[0], np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)))]).astype(int)
            flat = lists.flatten()
            first, end = flat.field("begin").to_numpy(), flat.field("end").to_numpy()
            rows = []
            for k in range(len(batch)):
                text = data[offsets[k] : offsets[k + 1]]
                a, b = first[count[k] : count[k + 1]], end[count[k] : count[k + 1]]
                if len(a):
                    reach = np.maximum.accumulate(b)
                    new = np.append(True, a[1:] > reach[:-1])
                    begin, stop = a[new], np.append(reach[:-1][new[1:]], reach[-1])
                    kept = b"".join(
                        text[x:y].tobytes() for x, y in zip(np.append(0, stop), np.append(begin, len(text)), strict=True)
                    )
                else:
                    begin, kept = a, text.tobytes()
                rows.append((len(text), len(text) - len(kept), len(begin), kept, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else []
            if rows:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    joined = texts.join(lists.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
