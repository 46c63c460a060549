"""Keeps documents that are mostly content, line by line.

Counts of words, symbols and repeats settle the clear cases. For the others, a linear-chain conditional random
field marks each line as content or boilerplate: it weighs what a line looks like and which mark its neighbours
have. Viterbi decoding finds the best marks of a whole text, and the text stays if enough of its words lie in
content lines.

Only whole documents have labels. Lines of good documents are content. Lines of bad ones start as boilerplate,
and those that the fitted model takes for content are marked so before it is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import Names, mixed, runs, utf8, words

_SYMBOLS = b"#*$%&|<>"
_KINDS = np.full(256, 3, np.uint8)  # what a byte is: letter, digit, symbol, other mark, space
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 0
_KINDS[48:58] = 1
_KINDS[list(_SYMBOLS)] = 2
_KINDS[[0x20, *range(9, 14)]] = 4
_FEATURES = 9
_SECTION = 64  # lines of a training sequence


@dataclass
class Lines:
    """Counts of each text and a description of each of its lines with a word."""

    counts: dict[str, np.ndarray]
    described: np.ndarray
    n_words: np.ndarray
    of_text: np.ndarray


def _repeated(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each name occurs again in its text, and whether it occurred before."""
    _, first, group, times = np.unique(
        mixed(names) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_inverse=True, return_counts=True
    )
    return times[group] > 1, first[group] != np.arange(len(names))


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    texts = len(offsets) - 1
    starts, ends, first_word = words(data, offsets)
    text = np.repeat(np.arange(texts), np.diff(first_word))
    names = Names(data)
    word_names = mixed(names.of(starts, ends))
    windows = word_names[:-2] * np.uint64(3) + mixed(word_names[1:-1]) * np.uint64(5) + mixed(mixed(word_names[2:]))
    whole = np.flatnonzero(text[2:] == text[:-2])
    again = whole[_repeated(windows[whole], text[whole])[0]]
    marked = np.zeros(len(starts), bool)
    for k in range(3):
        marked[again + k] = True

    # A line ends before its \n or at the end of its text.
    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate([offsets, breaks + 1]))
    line_start, line_end = edges[:-1], edges[1:].copy()
    line_end[data[line_end - 1] == 10] -= 1
    n_words = np.diff(np.searchsorted(starts, edges))
    filled = n_words > 0
    line_start, line_end, n_words = line_start[filled], line_end[filled], n_words[filled]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    twice, earlier = _repeated(names.of(line_start, line_end), line_text)

    kinds = _KINDS[data]
    points = (data & 0xC0) != 0x80

    def within(mask: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[b] - total[a]

    size = np.maximum(line_end - line_start - within(kinds == 4, line_start, line_end), 1)
    upper = within((data >= 65) & (data <= 90), line_start, line_end)
    described = np.column_stack(
        [
            np.ones(len(size)),
            *(within(kinds == kind, line_start, line_end) / size for kind in range(4)),
            upper / size,
            np.log1p(n_words) / 5,
            np.minimum(size / n_words / 10, 3),
            twice,
        ]
    ).astype(np.float32)
    counts = {
        "n_words": np.diff(first_word),
        "word_chars": within(points & (kinds != 4), offsets[:-1], offsets[1:]),
        "n_symbols": within(kinds == 2, offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(line_text[earlier], minlength=texts),
        "n_repeat_words": np.bincount(text[marked], minlength=texts),
    }
    return Lines(counts, described, n_words, np.searchsorted(line_text, np.arange(texts + 1)))


@dataclass
class LineModel:
    """How strongly a line looks like boilerplate, and what it costs to change from one mark to the other."""

    weights: np.ndarray
    steps: np.ndarray

    def viterbi(self, described: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether each line is boilerplate, in the best labelling of each text; all texts are decoded in step."""
        seen = described @ self.weights
        marks = np.zeros(len(seen), bool)
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        order = order[sizes[order] > 0]
        starts, sizes = bounds[:-1][order], sizes[order]  # longest first
        score = np.zeros((len(order), 2))
        came = np.zeros((len(seen), 2), bool)
        alive = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
        for k, n in enumerate(alive.tolist()):
            at = starts[:n] + k
            if k:
                options = score[:n, :, None] + self.steps
                came[at] = options[:, 1] > options[:, 0]
                score[:n] = options.max(axis=1)
            score[:n, 1] += seen[at]
        mark = score[:, 1] > score[:, 0]
        for k in range(len(alive) - 1, -1, -1):
            n = alive[k]
            at = starts[:n] + k
            marks[at] = mark[:n]
            if k:
                mark[:n] = came[at, mark[:n].astype(int)]
        return marks


def fit(sequences: list[np.ndarray], marks: list[np.ndarray], rounds: int = 200, ridge: float = 1e-3) -> LineModel:
    """Maximises the likelihood of marked sequences with forward and backward sums over all of them in step."""
    longest = max(len(x) for x in sequences)
    every = np.concatenate(sequences).astype(float)
    centre, spread = every.mean(axis=0), np.maximum(every.std(axis=0), 1e-3)
    centre[0], spread[0] = 0, 1  # the constant
    x = np.zeros((longest, len(sequences), _FEATURES))
    y = np.zeros((longest, len(sequences)), int)
    real = np.zeros((longest, len(sequences)), bool)
    for i, (lines, known) in enumerate(zip(sequences, marks, strict=True)):
        x[: len(lines), i], y[: len(lines), i], real[: len(lines), i] = (lines - centre) / spread, known, True
    lines = real.sum()
    pair = real[1:]
    held_steps = np.zeros((2, 2))
    np.add.at(held_steps, (y[:-1][pair], y[1:][pair]), 1)
    held = np.concatenate([(x * (y * real)[..., None]).sum(axis=(0, 1)), held_steps.ravel()])
    theta, speed, power = np.zeros(_FEATURES + 4), np.zeros(_FEATURES + 4), np.zeros(_FEATURES + 4)
    for t in range(1, rounds + 1):
        steps = np.exp(theta[_FEATURES:].reshape(2, 2))
        lifted = np.exp(np.clip(x @ theta[:_FEATURES], -30, 30))
        emit = np.stack([np.ones_like(lifted), lifted], axis=-1)
        ahead = np.ones((longest, len(sequences), 2))
        ahead[0] = emit[0]
        behind = np.ones((longest, len(sequences), 2))
        for k in range(1, longest):
            ahead[k] = np.where(real[k][:, None], (ahead[k - 1] @ steps) * emit[k], ahead[k - 1])
            ahead[k] /= ahead[k].sum(axis=1, keepdims=True)
        for k in range(longest - 2, -1, -1):
            behind[k] = np.where(real[k + 1][:, None], (emit[k + 1] * behind[k + 1]) @ steps.T, behind[k + 1])
            behind[k] /= behind[k].sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance = chance[..., 1] / chance.sum(axis=-1)
        joint = ahead[:-1, :, :, None] * steps * (emit[1:] * behind[1:])[:, :, None, :]
        joint = joint / joint.sum(axis=(2, 3), keepdims=True)
        expected = np.concatenate([(x * (chance * real)[..., None]).sum(axis=(0, 1)), joint[pair].sum(axis=0).ravel()])
        slope = (held - expected) / lines - ridge * theta
        speed = 0.9 * speed + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        theta += 0.2 * (speed / (1 - 0.9**t)) / (np.sqrt(power / (1 - 0.99**t)) + 1e-8)
    weights = theta[:_FEATURES] / spread
    weights[0] -= weights @ centre
    return LineModel(weights, theta[_FEATURES:].reshape(2, 2))


def train(documents: DataFrame, labels: DataFrame, per_class: int = 1500, sections: int = 4) -> LineModel | None:
    """Fits a model on at most ``per_class`` documents of either quality, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad). Of a long document, up to ``sections`` runs of 64 lines
    are used, evenly spaced. Returns nothing if either kind is missing.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = [labels.where(F.col("quality") == q).select("doc_id", "quality").orderBy(*order).limit(per_class) for q in (0, 1)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in runs(offsets):
                found = read_lines(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                ids, good, packed = [], [], []
                for k in range(j - i):
                    a, b = found.of_text[k : k + 2]
                    cuts = np.arange(a, b, _SECTION)
                    for start in cuts[np.unique(np.linspace(0, len(cuts) - 1, min(sections, len(cuts))).astype(int))]:
                        ids.append(batch.column("doc_id")[i + k].as_py())
                        good.append(batch.column("quality")[i + k].as_py())
                        packed.append(found.described[start : min(start + _SECTION, b)].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(good, pa.int32()), pa.array(packed, pa.binary())], names=["doc_id", "quality", "lines"]
                )

    picked = F.broadcast(chosen[0].union(chosen[1]).select("doc_id", F.col("quality").cast("int").alias("quality")))
    rows = documents.select("doc_id", "text").join(picked, "doc_id").mapInArrow(describe, "doc_id long, quality int, lines binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("lines", "ascending")])
    sequences = [np.frombuffer(x, np.float32).reshape(-1, _FEATURES) for x in rows["lines"].to_pylist()]
    bad = [q == 0 for q in rows["quality"].to_pylist()]
    if len(set(bad)) < 2:
        return None
    marks = [np.full(len(x), b) for x, b in zip(sequences, bad, strict=True)]
    model = fit(sequences, marks)
    bounds = np.cumsum([0, *map(len, sequences)])
    for _ in range(2):
        found = model.viterbi(np.concatenate(sequences), bounds)
        marks = [found[a:b] & is_bad for a, b, is_bad in zip(bounds[:-1], bounds[1:], bad, strict=True)]
        model = fit(sequences, marks)
    return model


def judge(documents: DataFrame, model: LineModel | None, least_words: int = 50, most_repeated: int = 50, least_content: float = 0.5) -> DataFrame:
    """Counts of every text and whether it is worth keeping.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored and a null text has no words. Words lie between
    ASCII white space. Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in three-word windows that occur twice or
    more), ``content`` (share of words in content lines), ``base_failed`` (fewer than ``least_words`` words, or more than
    ``most_repeated`` percent repeated) and ``kept``: not failed, and ``content`` of at least ``least_content``. Without a
    model, every line is content.
    """
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in runs(offsets):
                found = read_lines(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                marks = model.viterbi(found.described, found.of_text) if model else np.zeros(len(found.n_words), bool)
                text = np.repeat(np.arange(j - i), np.diff(found.of_text))
                content = np.bincount(text, np.where(marks, 0, found.n_words), j - i) / np.maximum(found.counts["n_words"], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], *(pa.array(found.counts[name], pa.int64()) for name in numbers), pa.array(content)],
                    names=["doc_id", *numbers, "content"],
                )

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in numbers) + ", content double"
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = documents.select("doc_id", "text").mapInArrow(count, schema).withColumn("base_failed", failed)
    return counted.withColumn("kept", ~F.col("base_failed") & (F.col("content") >= least_content))
