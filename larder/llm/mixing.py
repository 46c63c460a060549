"""Mixing of sources to target weights by drawing fixed-length blocks of words.

The documents of a source, one after another, are cut into blocks of ``block_words`` words. Every
output shard draws how many blocks it takes from each source from a multinomial distribution. The
draws of a source are numbered across shards, and a pseudorandom permutation of the source's block
numbers, another one for each pass, turns each number into a block. So a block is used again only
after all the others were used, and any draw can be recomputed from its number alone.

Only one row per source and shard is handled by the driver. Equal inputs give equal mixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.running_totals import with_running_total
from larder.llm.text_arrays import mixed, runs, utf8, words
from larder.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_DRAWS = 1 << 16  # a task numbers so many draws at a time


def targets(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words wanted from each source: ``share`` times all words, split by weight.

    No source gives more than ``most`` times its size; the excess is split again by weight among
    the others until no source is above.
    """
    wanted = [0.0] * len(sizes)
    left, free = share * sum(sizes), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if unit * weights[k] > most * sizes[k]}
        for k in full or free:
            wanted[k] = most * sizes[k] if full else unit * weights[k]
        if not full:
            break
        left -= sum(wanted[k] for k in full)
        free -= full
    return wanted


def shard_counts(draws: list[int], shards: int, seed: int) -> np.ndarray:
    """Draws of each source [source, shard]; each source's draws add up to the given number.

    A shard's counts are multinomial with the draws still left as weights. What exceeds the draws
    left of a source is drawn again from the others. Shards get equal numbers of draws, up to one.
    """
    rng = np.random.default_rng(seed)
    left = np.array(draws, np.int64)
    counts = np.zeros((len(draws), shards), np.int64)
    for shard in range(shards):
        need = int(left.sum()) // (shards - shard)
        while need:
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            counts[:, shard] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Maps each index below ``size`` to another one below it, one to one for each size and key.

    Four Feistel rounds permute the next power of four; results that are too large are mapped again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2 + 1e-9).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    found = index.astype(np.uint64)
    todo = np.arange(len(found))
    while len(todo):
        high, low = found[todo] >> half[todo], found[todo] & mask[todo]
        for turn in range(4):
            scrambled = mixed(low + key[todo] * np.uint64(4) + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % 2**64))
            high, low = low, high ^ (scrambled & mask[todo])
        found[todo] = (high << half[todo]) | low
        todo = todo[found[todo] >= size[todo].astype(np.uint64)]
    return found.astype(np.int64)


def _drawn_blocks(parts: DataFrame, seed: int) -> DataFrame:
    """Turns ranges of draw numbers into blocks."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                number = np.arange(row["first"], row["end"])
                size = np.full(len(number), row["blocks"])
                turn = number // size
                key = (turn * 1_000_003 + row["part"] * 7919 + seed).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(number), row["part"], np.int32)),
                        pa.array(np.full(len(number), row["shard"], np.int32)),
                        pa.array(turn.astype(np.int32)),
                        pa.array(permuted(number % size, size, key)),
                    ],
                    names=["part", "shard", "turn", "block"],
                )

    return parts.mapInArrow(draw, "part int, shard int, turn int, block long")


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    block_words: int = 128,
    shards: int = 64,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Draws a mix of all documents.

    ``documents`` has a unique ``doc_id``, ``text`` and ``source``. Sources in code point order,
    null last, have the given weights, which repeat. The first result has one row per document:
    ``doc_id``, ``size`` (words; 0 for null), ``source_size``, ``target`` (both of its source) and
    ``taken`` (words drawn, repeats counted). The second has the pieces drawn: ``doc_id``, ``turn``
    (0 for first use), ``shard``, ``first`` and ``end`` (word numbers). Other columns are ignored.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = materialize(documents.select("doc_id", "source", size.alias("size")))
    sources = [(r["source"], r["size"]) for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    sources.sort(key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [n for _, n in sources]
    wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share, most)
    blocks = [-(-n // block_words) for n in sizes]
    draws = [min(most * b, round(t * b / n)) if n else 0 for n, t, b in zip(sizes, wanted, blocks, strict=True)]
    table = [(k, s, n, float(t)) for k, ((s, n), t) in enumerate(zip(sources, wanted, strict=True))]
    known = spark.createDataFrame(table, "part int, name string, source_size long, target double")
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")

    counts = shard_counts(draws, shards, seed)
    firsts = np.cumsum(counts, axis=1) - counts
    ranges = [
        (k, shard, int(firsts[k, shard]), int(firsts[k, shard] + counts[k, shard]), blocks[k])
        for k, shard in np.argwhere(counts).tolist()
    ]
    parts = spark.createDataFrame(ranges, "part int, shard int, start long, stop long, blocks long")
    step = F.explode(F.sequence("start", F.col("stop") - 1, F.lit(_DRAWS)))
    parts = parts.select("part", "shard", "stop", "blocks", step.alias("first"))
    parts = parts.withColumn("end", F.least("stop", F.col("first") + _DRAWS)).repartition("part", "shard", "first")
    drawn = _drawn_blocks(parts, seed)

    placed = with_running_total(rows, "part", "doc_id", "size", "start").where("size > 0")
    stop = F.col("start") + F.col("size")
    spans = placed.select(
        "doc_id",
        "part",
        "start",
        stop.alias("stop"),
        F.explode(F.sequence((F.col("start") / block_words).cast("long"), ((stop - 1) / block_words).cast("long"))).alias("block"),
    )
    pieces = spans.select(
        "doc_id",
        "part",
        "block",
        (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("first"),
        (F.least("stop", (F.col("block") + 1) * block_words) - F.col("start")).alias("end"),
    )
    # The draws grow with the corpus although the table they come from is small, which misleads the planner.
    pieces = pieces.join(drawn.hint("merge"), ["part", "block"]).select("doc_id", "turn", "shard", "first", "end")
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("end") - F.col("first")).alias("taken"))
    mixed_rows = rows.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return mixed_rows, pieces


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents as the mix uses them, with the columns of ``documents``.

    Each use of a document is a row: its text is what that pass over the source drew of it, in the
    document's order. A document without words or without drawn words has no row. ``n_chars``, if
    there is such a column, is counted anew.
    """
    pieces = mix(documents, **options)[1]
    drawn = pieces.groupBy("doc_id", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("_drawn"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            drawn = batch.column("_drawn").to_pylist()
            texts: list[str] = []
            for i, j in runs(offsets):
                part = offsets[i : j + 1] - offsets[i]
                piece = data[offsets[i] : offsets[j]]
                starts, _, of_text = words(piece, part)
                for k in range(j - i):
                    cuts = starts[of_text[k] : of_text[k + 1]].copy()
                    cuts[0] = part[k]
                    cuts = np.append(cuts, part[k + 1])
                    texts.append(b"".join(piece[cuts[x["first"]] : cuts[x["end"]]].tobytes() for x in drawn[i + k]).decode())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).select(columns)

    columns = documents.columns
    rows = documents.join(drawn.drop("turn"), "doc_id").select(*columns, "_drawn")
    found = rows.mapInArrow(cut, documents.schema)
    return found.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in columns else found
