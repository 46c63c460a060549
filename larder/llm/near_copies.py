"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each document's set of word shingles gets a MinHash signature for each tree of the forest. A tree
is a sorted order of all signatures, and documents next to each other in it share the longest
prefixes there are, however crowded the region is: the depth adapts by itself. Neighbours that
share at least ``least_depth`` values are candidates, which are then compared on their full sets.

Documents with equal sets are one entry of the forest. Orders are range partitioned down to the
document, so a large group of near copies is spread over many tasks. Links cannot leave a set of
candidates that hang together, so each set is compared all with all, and every text travels once.

Sets of more than a thousand documents are crowded. There each tree cuts its order into regions: the
prefix that documents of a region share is as long as it has to be for a region to stay small. All
documents of a region are compared, in some trees at a time, until further trees add no link between
groups. Work grows with the documents times these rounds, not with the square of a crowd.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import mixed, runs, shingle_sets, utf8
from larder.operators.components import components
from larder.operators.dimension import small_side
from larder.session import materialize

_DEPTH = 8  # values of a tree's signature; each takes two bytes
_REGION = 1024  # documents that are compared all with all
_RARE = 64  # holders of a shingle up to which they are paired one by one


def signatures(documents: DataFrame, words: int, trees: int, seed: int = 0) -> DataFrame:
    """Size, fingerprint and MinHash signatures of each document's shingle set."""
    rng = np.random.default_rng(trees + seed)
    factors = (rng.integers(1, 2**62, trees * _DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in runs(offsets):
                sets = shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], words)
                prints, signed = [], []
                for found in sets:
                    prints.append(found.tobytes() if len(found) < 2 else (mixed(found).sum().tobytes() + np.bitwise_xor.reduce(mixed(found + factors[0])).tobytes()))
                    low = np.full(len(factors), 2**64 - 1, np.uint64)
                    for k in range(0, len(found), 2048):
                        low = np.minimum(low, (found[k : k + 2048] * factors).min(axis=1))
                    signed.append((mixed(low) >> np.uint64(48)).astype(">u2").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[i:j],
                        pa.array([len(found) for found in sets], pa.int64()),
                        pa.array(prints, pa.binary()),
                        pa.array(signed, pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "print", "signed"],
                )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, print binary, signed binary")


def neighbours(signed: DataFrame, trees: int, least_depth: int) -> DataFrame:
    """Pairs of documents that are adjacent in any sorted order and share enough values."""
    width = 2 * _DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    entries = signed.select("doc_id", tree, "signed").select(
        "tree", F.expr(f"substring(signed, tree * {width} + 1, {width})").alias("label"), "doc_id"
    )
    parts = max(int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = entries.repartitionByRange(parts, "tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id")
    share = 2 * least_depth

    def adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            trees_, ids = batch.column("tree").to_numpy(), batch.column("doc_id").to_numpy()
            labels = utf8(batch.column("label"))[0].reshape(-1, width)
            edge = [] if last else [0]
            if last:
                trees_, ids = np.append(last[0], trees_), np.append(last[1], ids)
                labels = np.vstack([last[2], labels])
            same = (trees_[1:] == trees_[:-1]) & (labels[1:, :share] == labels[:-1, :share]).all(axis=1)
            yield rows(trees_[:-1][same], labels[:-1][same], ids[:-1][same], ids[1:][same])
            last = (trees_[-1], ids[-1], labels[-1])
            if edge:
                yield rows(trees_[:1], labels[:1], ids[:1], None)
        if last:
            yield rows(np.array([last[0]]), last[2][None], np.array([last[1]]), None)

    def rows(trees_: np.ndarray, labels: np.ndarray, ids: np.ndarray, others: np.ndarray | None) -> pa.RecordBatch:
        found = [x.tobytes() for x in labels] if others is None else [None] * len(ids)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(trees_, pa.int32()),
                pa.array(found, pa.binary()),
                pa.array(ids, pa.int64()),
                pa.nulls(len(ids), pa.int64()) if others is None else pa.array(others, pa.int64()),
            ],
            names=["tree", "label", "a", "b"],
        )

    found = materialize(ordered.mapInArrow(adjacent, "tree int, label binary, a long, b long"))
    # The first and last entry of each partition meet those of the next one here: two rows a partition.
    order = Window.orderBy("tree", "label", "a")
    ends = found.where("b is null").select(
        "a",
        F.lead("a").over(order).alias("b"),
        (F.lead(F.struct("tree", F.substring("label", 1, share))).over(order) == F.struct("tree", F.substring("label", 1, share))).alias("same"),
    )
    return found.where("b is not null").select("a", "b").union(ends.where("same and a <> b").select("a", "b")).distinct()


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest position reachable by links among these sets.

    Two sets are linked if their intersection has at least ``percent`` percent of their union.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    rare = times[column] <= _RARE
    few, of = owner[rare], column[rare]
    common = np.zeros(len(sets) ** 2, np.int64)
    for k in range(1, min(_RARE, len(few))):
        same = of[k:] == of[:-k]
        if not same.any():
            break
        common += np.bincount(few[:-k][same] * len(sets) + few[k:][same], minlength=len(common))
    common = common.reshape(len(sets), -1).astype(float)
    common += common.T
    owner, column = owner[~rare], (np.cumsum(times > _RARE) - 1)[column[~rare]]
    for start in range(0, int((times > _RARE).sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table @ table.T
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, True)
    lowest = np.arange(len(sets))
    while True:
        found = np.where(links, lowest[None, :], len(sets)).min(axis=1)
        if (found == lowest).all():
            return lowest
        lowest = found


def confirmed(candidates: DataFrame, signed: DataFrame, documents: DataFrame, words: int, percent: int, trees: int) -> DataFrame:
    """Links between documents whose full shingle sets are similar enough.

    These connect all similar documents that candidates connect, directly or through others.
    """
    hang = components(candidates)
    sizes = hang.groupBy("component").agg(F.count("*").alias("n"))
    hang = materialize(hang.join(sizes, "component"))
    small = hang.where(F.col("n") <= _REGION).select(F.col("id").alias("doc_id"), F.xxhash64("component").alias("meeting"))
    links = materialize(compared(small, documents, words, percent))
    crowded = hang.where(F.col("n") > _REGION).select("id", "component")
    return links if crowded.isEmpty() else links.union(crowded_links(crowded, signed, documents, words, percent, trees))


def crowded_links(
    crowded: DataFrame, signed: DataFrame, documents: DataFrame, words: int, percent: int, trees: int, together: int = 8
) -> DataFrame:
    """Links among crowded documents (``id``, ``component``), from ``together`` trees at a time until they add none.

    Only groups that new links join are looked at again, so later rounds have little to connect.
    """
    texts = materialize(documents.select("doc_id", "text").join(small_side(crowded.select(F.col("id").alias("doc_id"))), "doc_id"))
    signed = materialize(signed.join(texts.select("doc_id"), "doc_id", "left_semi"))
    groups = materialize(crowded.select("id", "component", F.col("id").alias("group")))
    for tree in itertools.count(0, together):
        if tree and tree % trees == 0:
            signed = materialize(signatures(texts, words, trees, tree))
        split = groups.groupBy("component").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first <> last")
        labels = groups.select("id", "component").join(small_side(split.select("component")), "component")
        labels = labels.join(signed.select(F.col("doc_id").alias("id"), "signed"), "id")
        found = compared(regions(labels, [k % trees for k in range(tree, tree + together)]), texts, words, percent)
        known = small_side(groups.select("id", "group"))
        ends = found.join(known.toDF("a", "group"), "a").join(known.toDF("b", "other"), "b")
        new = materialize(ends.where("group <> other").select("group", "other").distinct())
        if new.isEmpty():
            return groups.where("id <> group").select("id", "group")
        joined = small_side(components(new)).toDF("group", "lowest")
        groups = materialize(groups.join(joined, "group", "left").select("id", groups["component"], F.coalesce("lowest", "group").alias("group")))


def regions(labels: DataFrame, trees: list[int], most: int = _REGION) -> DataFrame:
    """Where documents meet in each tree: those that share a prefix just long enough for at most ``most`` of them.

    ``labels`` has ``id``, ``component`` and ``signed``. Documents that share whole labels are dealt to regions by their id.
    Returns ``doc_id`` and ``meeting``.
    """
    width = 2 * _DEPTH
    rows = labels.select("id", "component", F.explode(F.array(*map(F.lit, trees))).alias("tree"), "signed").select(
        "id", "component", "tree", F.expr(f"substring(signed, tree * {width} + 1, {width})").alias("label")
    )
    key = F.xxhash64("component", "tree", F.expr("substring(label, 1, 2 * depth)")).alias("key")
    prefixes = rows.withColumn("depth", F.explode(F.sequence(F.lit(1), F.lit(_DEPTH)))).select("*", key)
    large = small_side(prefixes.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > most))
    placed = (
        prefixes.join(large, "key", "left")
        .groupBy("id", "component", "tree", "label")
        .agg(F.min(F.when(F.col("n").isNull(), F.col("depth"))).alias("depth"), F.min("n").alias("n"))
    )
    deal = F.when(F.col("depth").isNull(), F.pmod(F.xxhash64("id", "tree"), F.ceil(F.col("n") / most).cast("long")))
    place = F.expr(f"substring(label, 1, 2 * coalesce(depth, {_DEPTH}))")
    return placed.select(F.col("id").alias("doc_id"), F.xxhash64("component", "tree", place, deal).alias("meeting"))


def compared(meetings: DataFrame, documents: DataFrame, words: int, percent: int, per_bin: int = 256) -> DataFrame:
    """Links among the documents of each meeting; meetings of about ``per_bin`` documents share a task's memory."""
    meetings = materialize(meetings)
    bins = meetings.count() // per_bin + 1

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("meeting", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        ids, lowest = rows["doc_id"].to_numpy(), []
        cuts = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
        for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            data, offsets = utf8(rows["text"].chunk(0)[a:b])
            sets = shingle_sets(data, offsets, words)
            lowest.append(ids[a:b][linked_sets(sets, percent)])
        others = np.concatenate(lowest)
        linked = ids != others
        return pa.table({"a": ids[linked], "b": others[linked]})

    texts = documents.select("doc_id", "text").join(small_side(meetings), "doc_id")
    return texts.withColumn("bin", F.pmod("meeting", F.lit(bins))).groupBy("bin").applyInArrow(compare, "a long, b long")


def group_near_copies(
    documents: DataFrame, words: int = 5, percent: int = 80, trees: int = 24, least_depth: int = 3
) -> DataFrame:
    """Groups of documents that are linked by similar word shingles.

    ``documents`` has a unique ``doc_id`` and ``text``. Words are cut at ASCII white space and
    compared without the case of A-Z. Two documents are linked if the intersection of their sets of
    ``words``-word shingles has at least ``percent`` percent of the union; a shorter text has its
    whole word sequence as one shingle, and one without words is linked with nothing. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (whether
    that is the document itself). Other columns are ignored.
    """
    signed = materialize(signatures(documents, words, trees))
    filled = signed.where("n_shingles > 0")
    first = filled.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    equal = materialize(filled.select("doc_id", "print", "n_shingles").join(first, ["print", "n_shingles"]).select("doc_id", "first"))
    entries = signed.join(equal.where("doc_id = first").select("doc_id"), "doc_id")
    links = confirmed(neighbours(entries.select("doc_id", "signed"), trees, least_depth), signed, documents, words, percent, trees)
    groups = components(links)
    merged = equal.join(groups, F.col("first") == F.col("id"), "left")
    merged = merged.select("doc_id", F.coalesce("component", "first").alias("group"))
    return (
        signed.select("doc_id", "n_shingles")
        .join(merged, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
