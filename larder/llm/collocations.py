"""Frequent phrases and how much more often their words stand together than chance would have it.

A phrase that occurs ``least`` times consists of shorter phrases that occur at least as often. So
phrases are counted by length. Each pass over the texts gives every phrase a fingerprint, a
polynomial of its words' names taken from prefix sums over the whole text buffer, and leaves out those
with a part that is too rare. Only fingerprints and counts are shuffled. What passes is kept in a
*sieve*, a bit table of fixed size: two fingerprints may share a bit, which lets a rare phrase through,
but no frequent one is lost.

The last pass follows the first occurrence of each fingerprint that is left into the text, compares the
others with it word by word, and counts phrases by their text. Shared fingerprints therefore never
change a result, and only phrases that may be frequent ever become strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import LOWER, Names, mixed, runs, utf8, words
from larder.operators.dimension import small_side
from larder.session import materialize

_IS_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_GAP = _IS_BREAK | np.isin(np.arange(256), list(b" \t"))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIEVE_BITS = 27  # a sieve takes 16 MB, whatever the size of the corpus
_TILE_BITS = 15  # bits of a sieve that one row holds
_RUN = 1 << 21  # bytes of text that are looked at together
_PENDING = 1 << 21  # fingerprints that a task collects before it counts them


def _cell(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)


class _Words:
    """The lower-case words of several texts, and which of them follow each other within a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray) -> None:
        self.data = LOWER[data]
        self.starts, self.ends, of_text = words(self.data, offsets, _IS_GAP)
        self.names = mixed(Names(self.data).of(self.starts, self.ends))
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(of_text))
        self.salts = salts[self.text]
        breaks = np.cumsum(_IS_BREAK[self.data], dtype=np.int32)[self.starts]
        self.followed = (breaks[1:] == breaks[:-1]) & (self.text[1:] == self.text[:-1])

    def phrases(self, most: int, sieves: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words and fingerprints of all phrases of 1 to ``most`` words whose parts pass the sieves."""
        hashed = self.salts + self.names
        good = np.ones(len(hashed), bool)
        for size in range(1, most + 1):
            if size > 1:
                good = good[:-1] & good[1:] & self.followed[size - 2 :]
                hashed = hashed[:-1] * _STEP + self.names[size - 1 :]
            at = np.flatnonzero(good)
            keys = mixed(hashed[at])
            if size <= len(sieves):
                cell = _cell(keys)
                passed = (sieves[size - 1][cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0
                good[at[~passed]] = False
                at, keys = at[passed], keys[passed]
            yield at, keys

    def exact_ids(self) -> np.ndarray:
        """Numbers of the words: equal for equal words only, as read from the text."""
        _, first, ids = np.unique(self.names, return_index=True, return_inverse=True)
        model = first[ids]
        sizes = self.ends - self.starts
        same = sizes == sizes[model]
        inner = np.arange(int(sizes[same].sum())) - np.repeat(np.cumsum(sizes[same]) - sizes[same], sizes[same])
        differs = self.data[np.repeat(self.starts[same], sizes[same]) + inner] != self.data[np.repeat(self.starts[model[same]], sizes[same]) + inner]
        same[np.flatnonzero(same)[np.repeat(np.arange(int(same.sum())), sizes[same])[differs]]] = False
        others: dict[bytes, int] = {}
        for i in np.flatnonzero(~same):
            ids[i] = others.setdefault(self.data[self.starts[i] : self.ends[i]].tobytes(), len(first) + len(others))
        return ids

    def spelled(self, at: np.ndarray, size: int) -> list[str]:
        """The phrases of ``size`` words that begin with these words, with one space between words."""
        text = self.data.tobytes()
        parts = (zip(self.starts[at + k].tolist(), self.ends[at + k].tolist(), strict=True) for k in range(size))
        columns = [[text[a:b] for a, b in part] for part in parts]
        return [b" ".join(words).decode() for words in zip(*columns, strict=True)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, list[str]]]:
    """Words of each run of texts, and each text's language."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        codes = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        salts = np.array([codes[lang] for lang in langs], np.uint64)
        for i, j in runs(offsets, _RUN):
            yield _Words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], salts[i:j]), langs[i:j]


def _sieves(shared: list[Broadcast]) -> list[np.ndarray]:
    return [np.frombuffer(x.value, np.uint8) for x in shared]


def sieve(documents: DataFrame, size: int, least: int, shorter: list[Broadcast]) -> Broadcast:
    """Bit table of the phrases of ``size`` words that may occur ``least`` times in a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, pending, held = _sieves(shorter), [], 0
        for found, _ in _read(batches):
            *_, (_, keys) = found.phrases(size, tables)
            pending.append(keys)
            held += len(keys)
            if held > _PENDING:
                yield counted(pending)
                pending, held = [], 0
        if pending:
            yield counted(pending)

    def counted(pending: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(pending), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "n"])

    def tile(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _TILE_BITS, np.uint8)
        bits[rows["cell"].to_numpy() & ((1 << _TILE_BITS) - 1)] = 1
        return pa.table({"tile": rows["tile"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    frequent = documents.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    cells = frequent.select(F.shiftrightunsigned("key", 64 - _SIEVE_BITS).alias("cell")).distinct()
    tiles = cells.withColumn("tile", F.shiftright("cell", _TILE_BITS)).groupBy("tile").applyInArrow(tile, "tile long, bits binary")
    table = bytearray(1 << (_SIEVE_BITS - 3))
    width = 1 << (_TILE_BITS - 3)
    for row in tiles.toLocalIterator():  # at most 4,096 rows of 4 KB
        table[row["tile"] * width : (row["tile"] + 1) * width] = row["bits"]
    return documents.sparkSession.sparkContext.broadcast(bytes(table))


def phrase_counts(documents: DataFrame, most: int, least: int, sieved: int = 3) -> DataFrame:
    """All phrases of 1 to ``most`` words that occur ``least`` times in a language: ``lang``, ``phrase``, ``f``.

    The row without a phrase counts all words of its language.  ``sieved`` is the greatest length with a pass of its
    own; longer phrases are few once their parts of this length are known.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shared: list[Broadcast] = []
    for size in range(1, min(sieved, most) + 1):
        shared.append(sieve(texts, size, least, shared))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _sieves(shared)
        for found, langs in _read(batches):
            ids, names = found.exact_ids(), np.array(langs, object)
            every, times = np.unique(found.text, return_counts=True)
            yield rows(names[every], [None] * len(every), times)
            for size, (at, keys) in enumerate(found.phrases(most, tables), 1):
                _, first, group = np.unique(keys, return_index=True, return_inverse=True)
                model = at[first][group]
                same = found.salts[at] == found.salts[model]
                for k in range(size):
                    same &= ids[at + k] == ids[model + k]
                times = np.bincount(group[same], minlength=len(first))
                heads = np.concatenate([at[first], at[~same]])
                yield rows(
                    names[found.text[heads]],
                    found.spelled(heads, size),
                    np.concatenate([times, np.ones(len(heads) - len(first), np.int64)]),
                )

    def rows(langs: np.ndarray, phrases: list[str | None], times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(times, pa.int64())], names=["lang", "phrase", "f"]
        )

    found = texts.mapInArrow(spell, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    found = materialize(found.where((F.col("f") >= least) | F.col("phrase").isNull()))
    for table in shared:
        table.unpersist()
    return found


def score_phrases(counts: DataFrame) -> DataFrame:
    """Scores phrases of two words and more by the cut that explains them best.

    A phrase of frequency ``a`` that is cut into parts of frequencies ``l`` and ``r`` scores
    floor(1000 * a * n / (l * r)), where ``n`` counts the words of the language; the lowest score counts, then the
    earliest cut.  Phrases that never occur outside a longer one are left out.
    """
    long = "decimal(38,0)"
    totals = small_side(counts.where("phrase is null").select("lang", F.col("f").alias("n")))
    known = counts.where("phrase is not null")
    longer = known.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")

    def part(start: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right")
    )
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(totals, "lang")
    score = F.expr(f"(cast(1000 * cast(a as {long}) as {long}) * n) div (cast(l as {long}) * r)")
    best = (
        cuts.withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    inner = longer.where(size > 2).select(
        "lang", "a", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase")
    )
    return best.join(inner, ["lang", "phrase", "a"], "left_anti")


def mine_phrases(documents: DataFrame, most: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    ``documents`` has ``text`` and ``lang``; other columns are ignored.  A null text is empty and a null language is
    ``und``.  Texts are read without the case of A-Z and cut into pieces at ``.,;:!?`` and line ends; words lie between
    spaces and tabs, and phrases never leave a piece.  Every occurrence counts, also one within another.  Returns
    ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l``, ``r``, ``n`` and ``score`` as in
    ``score_phrases``; equal scores are ordered by ``a`` descending, then by phrase.  Without a phrase of ``least``
    occurrences, a language has no row.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrase_counts(documents, most, least)).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
