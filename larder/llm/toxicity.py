"""Toxicity scores from two class-conditional Kneser-Ney models of characters.

One model is counted over toxic texts, the other over ordinary texts. Each gives the probability of
a character, a whole code point, after the three before it in its word. Where a class has rarely or
never seen an expression, both models fall back on the same, shared counts, so that rareness alone
says nothing about the class. A word's log-likelihood ratio is divided by the word's length, and a
text scores as its most toxic word does: a single slur in a long text is not diluted. A logistic
curve, fitted on labelled rows that were not counted, turns this statistic into a probability.

The counts are a Spark table with a row for every sequence of four characters that any text holds,
so the models grow with the corpus, whatever its scripts. Smoothing is a chain of joins between that
table and its shorter sequences. The finished table goes to the tasks if it is small enough;
otherwise the distinct words are joined with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import Names, runs, utf8, words
from larder.session import materialize

ORDER = 4
CLASSES = ("ordinary", "toxic")
_DISCOUNT = 0.75
_RUN_BYTES = 4 << 20


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of the sequence that ends at each character of each word.

    Sequences have up to ``ORDER`` characters and begin no earlier than their word. Also returns for
    each word the index of its first sequence (end last), and for each text that of its first word.
    """
    starts, ends, of_text = words(data, offsets)
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    of_word = np.concatenate([[0], np.cumsum(last - first)])
    begin = np.repeat(first, last - first)
    at = np.arange(of_word[-1]) - np.repeat(of_word[:-1], last - first) + begin
    return chars[np.maximum(at - ORDER + 1, begin)], np.append(chars, len(data))[at + 1], of_word, of_text


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each sequence of characters occurs in ordinary and in toxic texts.

    ``texts`` has the columns ``text`` and ``toxic``: 0, 1 or null for texts that only add sequences with
    counts of 0. Sequences at the beginning of a word are filled up with spaces on the left.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            toxic = batch.column("toxic").fill_null(-1).to_numpy(zero_copy_only=False)
            for i, j in runs(offsets, _RUN_BYTES):
                part, piece = offsets[i : j + 1] - offsets[i], data[offsets[i] : offsets[j]]
                if not len(piece):
                    continue
                starts, ends, of_word, of_text = _grams(piece, part)
                _, at, which = np.unique(Names(piece).of(starts, ends), return_index=True, return_inverse=True)
                label = np.repeat(toxic[i:j], np.diff(of_word[of_text]))
                found = [np.bincount(which[label == kind], minlength=len(at)) for kind in (0, 1)]
                raw = piece.tobytes()
                grams = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(grams, pa.binary()), *map(pa.array, found)], names=["gram", *CLASSES])

    counted = texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        count, "gram binary, ordinary long, toxic long"
    )
    gram = F.lpad(F.col("gram").cast("string"), ORDER, " ").alias("gram")
    return counted.groupBy("gram").agg(*(F.sum(c).alias(c) for c in CLASSES)).select(gram, *CLASSES)


def _tail(gram: str = "gram") -> Column:
    """The sequence without its first character."""
    return F.expr(f"substring({gram}, 2)")


def _continuations(counts: DataFrame) -> DataFrame:
    """In how many contexts each sequence that is shorter by its first character occurs."""
    return counts.groupBy(_tail().alias("gram")).agg(*(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES))


def _smoothed(counts: DataFrame, lower: DataFrame) -> DataFrame:
    """Probability of each sequence's last character after the others, from discounted counts and the shorter model."""
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))

    def probability(c: str) -> Column:
        total, kinds = F.sum(c).over(context), F.count_if(F.col(c) > 0).over(context)
        seen = (F.greatest(F.col(c) - _DISCOUNT, F.lit(0.0)) + _DISCOUNT * kinds * F.col(f"low_{c}")) / total
        return F.when(total > 0, seen).otherwise(F.col(f"low_{c}")).alias(c)

    shorter = lower.select(F.col("gram").alias("tail"), *(F.col(c).alias(f"low_{c}") for c in CLASSES))
    return counts.withColumn("tail", _tail()).join(shorter, "tail").select("gram", *map(probability, CLASSES))


def log_ratios(counts: DataFrame) -> DataFrame:
    """Log of toxic over ordinary probability (``ratio``) for each row of ``gram_counts``."""
    three = _continuations(counts)
    both = F.col("ordinary") + F.col("toxic")
    any_three = _continuations(counts.select("gram", both.alias("ordinary"), both.alias("toxic")))
    two = _continuations(any_three)
    one = _continuations(two)
    everything = Window.partitionBy(F.length("gram"))
    base = one.select("gram", *(((F.col(c) + 0.5) / F.sum(F.col(c) + 0.5).over(everything)).alias(c) for c in CLASSES))
    found = _smoothed(counts, _smoothed(three, _smoothed(two, base)))
    return found.select("gram", F.log(F.col("toxic") / F.col("ordinary")).alias("ratio"))


def _scored_in_tasks(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    table = ratios.select(F.ltrim("gram").alias("gram"), "ratio").toArrow().combine_chunks()
    data, offsets = utf8(pa.concat_arrays(table["gram"].chunks or [pa.array([], pa.string())]))
    names = Names(data).of(offsets[:-1], offsets[1:])
    order = np.argsort(names)
    names, values = names[order], table["ratio"].to_numpy()[order]
    sent = texts.sparkSession.sparkContext.broadcast((names, values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = sent.value
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            found = np.zeros(len(batch))
            for i, j in runs(offsets, _RUN_BYTES):
                part, piece = offsets[i : j + 1] - offsets[i], data[offsets[i] : offsets[j]]
                starts, ends, of_word, of_text = _grams(piece, part)
                if not len(starts):
                    continue
                each = values[np.searchsorted(names, Names(piece).of(starts, ends))]
                per_word = np.add.reduceat(each, of_word[:-1]) / (np.diff(of_word) + 2.0)
                filled = np.flatnonzero(np.diff(of_text))
                found[i + filled] = np.maximum.reduceat(per_word, of_text[filled])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "ratio"])

    return texts.mapInArrow(score, "doc_id long, ratio double")


def _scored_by_join(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    held = F.array_distinct(F.split("text", "[\\x20\\x09-\\x0D]+"))
    of_text = texts.select("doc_id", F.explode(held).alias("word")).where("word != ''")
    gram = f"lpad(substring(word, greatest(i - {ORDER - 1}, 1), least(i, {ORDER})), {ORDER}, ' ')"
    grams = of_text.select("word").distinct().select("word", F.expr(f"explode(transform(sequence(1, length(word)), i -> {gram}))").alias("gram"))
    scored = grams.join(ratios, "gram").groupBy("word").agg((F.sum("ratio") / (F.count("ratio") + 2.0)).alias("ratio"))
    best = of_text.join(scored, "word").groupBy("doc_id").agg(F.max("ratio").alias("ratio"))
    return texts.select("doc_id").join(best, "doc_id", "left").select("doc_id", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))


def most_toxic_word(texts: DataFrame, ratios: DataFrame, most_sent: int = 1 << 23) -> DataFrame:
    """Adds ``ratio`` to ``doc_id``: the highest length-normalised log ratio of any word (0 if none).

    Up to ``most_sent`` rows of ``ratios`` (of 16 bytes) are sent to the tasks; a larger table is joined
    with the distinct words of the texts. Both ways give the same ratios.
    """
    few = ratios.limit(most_sent + 1).count() <= most_sent
    return (_scored_in_tasks if few else _scored_by_join)(texts.select("doc_id", "text"), ratios)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic curve, by Newton's method."""
    if not weight.sum():
        return 1.0, 0.0
    design, found = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 0.1 * found
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Probability that each text is toxic.

    ``documents`` has ``doc_id`` and ``text``; ``labelled`` has ``doc_id`` and ``toxic`` and names
    the training rows; rows without a label or document are ignored. A quarter of the labelled rows, by
    a hash of their id, fits the logistic curve and is left out of the counts. Returns ``doc_id``,
    ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5). An empty or null text, or any text
    if nothing is labelled, has a log ratio of 0. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.lower("text").alias("text"))
    labels = labelled.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    counted = texts.join(labels.where(~for_curve).hint("shuffle_hash"), "doc_id", "left")
    ratios = materialize(most_toxic_word(texts, materialize(log_ratios(materialize(gram_counts(counted))))))
    bins = ratios.join(labels.where(for_curve), "doc_id").groupBy(F.round(F.col("ratio") * 50).alias("bin"), "toxic").count().toArrow()
    slope, offset = _logistic(
        bins["bin"].to_numpy() / 50, bins["toxic"].to_numpy().astype(float), bins["count"].to_numpy().astype(float)
    )
    score = 1 / (1 + F.exp(-(F.col("ratio") * slope + offset)))
    return ratios.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
