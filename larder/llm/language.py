"""Language identification with a string kernel, Nystrom landmarks and kernel ridge regression.

Two texts are similar if they hold the same short byte sequences: the kernel counts the sequences
of two, three and four bytes present in both (a blended spectrum), normalised by how many each
has. A few training texts serve as landmarks, which turn the kernel into a short feature vector,
and one ridge regression per language is fitted on these vectors. Scoring a batch of texts is two
matrix products.

Only the fit uses a bounded sample of labelled rows (``per_language``); every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import LOWER, runs, utf8

UNDETERMINED = "und"
_WIDTH = 8192
_SHIFT = np.uint32(32 - 13)
_SCRAMBLE = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which of 8192 groups of two- to four-byte sequences each text holds, as a 0/1 matrix."""
    found = np.zeros((len(offsets) - 1, _WIDTH), np.float32)
    flat = found.reshape(-1)
    codes = LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) * _WIDTH, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    grams = codes
    for n, scramble in zip((2, 3, 4), _SCRAMBLE, strict=True):
        if len(codes) < n:
            break
        grams = grams[:-1] | (codes[n - 1 :] << np.uint32(8 * (n - 1)))
        inside = left[: len(grams)] >= n
        flat[(row[: len(grams)] + ((grams * scramble) >> _SHIFT))[inside]] = 1
    return found


def _unit(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmark texts and one column of ridge weights per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        return (_unit(found) @ self.landmarks.T) @ self.weights


def fit(found: np.ndarray, language: list[str], landmarks: int = 192, ridge: float = 1e-3) -> LanguageModel:
    """Fits one-versus-rest ridge regressions on the presence rows of labelled texts."""
    languages = sorted(set(language))
    unit = _unit(found)
    chosen = unit[np.linspace(0, len(unit) - 1, min(landmarks, len(unit))).astype(int)] if len(unit) else unit
    size, axes = np.linalg.eigh((chosen @ chosen.T).astype(float))
    keep = size > 1e-6
    whiten = axes[:, keep] / np.sqrt(size[keep])
    features = (unit @ chosen.T).astype(float) @ whiten
    targets = np.where(np.array(language)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    share = 1 / np.maximum((targets > 0).sum(axis=0), 1)  # every language weighs the same
    weight = share[np.argmax(targets, axis=1)] if len(languages) else np.zeros(0)
    gram = (features * weight[:, None]).T @ features + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, (features * weight[:, None]).T @ targets)
    return LanguageModel(languages, chosen.astype(np.float32), (whiten @ solved).astype(np.float32))


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fits a model on about ``per_language`` texts of each language, chosen by a hash of their ids.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or language are ignored.
    Executors send a kilobyte per sampled text, never the texts.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, _WIDTH), np.float32), np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in runs(offsets):
                found = presence(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                packed = [row.tobytes() for row in np.packbits(found.astype(bool), axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], batch.column("lang")[i:j], pa.array(packed, pa.binary())],
                    names=["doc_id", "lang", "found"],
                )

    sample = rows.where(draw < share[F.col("lang")]).mapInArrow(features, "doc_id long, lang string, found binary")
    sample = sample.toArrow().sort_by("doc_id")
    if not len(sample):
        return train(labelled, per_language * 10)
    found = np.unpackbits(np.frombuffer(b"".join(sample["found"].to_pylist()), np.uint8).reshape(len(sample), -1), axis=1)
    order = np.random.default_rng(1).permutation(len(sample))
    languages = sample["lang"].to_pylist()
    return fit(found[order].astype(np.float32), [languages[k] for k in order])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _predicted(model: LanguageModel, batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """Language and score of each row of a batch with the columns ``text`` and ``_letters``."""
    names = np.array([*model.languages, UNDETERMINED], object)
    data, offsets = utf8(batch.column("text"))
    best = np.full(len(batch), len(names) - 1)
    sure = np.zeros(len(batch))
    for i, j in runs(offsets) if model.languages else ():
        scores = model.scores(presence(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))
        best[i:j] = scores.argmax(axis=1)
        sure[i:j] = np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
    known = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
    best[~known], sure[~known] = len(names) - 1, 0
    return names[best].tolist(), sure


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, from 0 to 1. A text that is null, empty or
    has no letter is ``und`` with score 0, and so is every text if the model knows no language.
    Other columns of ``documents`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sure = _predicted(model, batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(sure)], names=["doc_id", "lang_pred", "score"]
            )

    rows = documents.select("doc_id", "text", has_letter(F.col("text")).alias("_letters"))
    return rows.mapInArrow(score, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, whose text has a letter.

    The model tells a language for each of these. If it knows none, they are kept all the same.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = [name != UNDETERMINED for name in _predicted(model, batch)[0]]
            yield batch.filter(pa.array(told, pa.bool_()) if model.languages else batch.column("_letters")).select(columns)

    columns = documents.columns
    return documents.withColumn("_letters", has_letter(F.col("text"))).mapInArrow(keep, documents.schema)
