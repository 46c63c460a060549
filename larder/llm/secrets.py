"""Secrets in texts: fixed patterns, and strings that look random to a Markov model.

Three patterns find assigned values, access keys and long hexadecimal strings. Other secrets have no
fixed form, but their characters follow one another like those of a random string. Two first-order
Markov models of characters, one of random strings and one of ordinary identifiers, are compared by
their log-likelihood ratio per character. The patterns label the training strings: what they find
is random, every other long identifier is ordinary.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
_SHORT = 20  # a string of fewer characters needs as high a log ratio in all as one of this length
_CLASS = np.zeros(128, np.int64)
for _k, _c in enumerate("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"):
    _CLASS[ord(_c)] = _k
_WIDTH = 67

Span = tuple[int, int, int]  # start, index of the kind, end


def pattern_spans(text: str) -> list[Span]:
    """What the three patterns match, by start."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_identifiers(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Identifiers of 12 characters or more that overlap none of the spans."""
    found = ((m.start(), m.end()) for m in _IDENTIFIER.finditer(text))
    return [(a, b) for a, b in found if all(b <= start or a >= end for start, _, end in spans)]


def steps(identifier: str) -> np.ndarray:
    """Table index of each character and the one before it."""
    codes = _CLASS[np.frombuffer(identifier.encode(), np.uint8)]
    return codes[:-1] * _WIDTH + codes[1:]


def step_counts(texts: DataFrame) -> DataFrame:
    """How often each character follows another in labelled random and ordinary strings."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, _WIDTH * _WIDTH), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text)
                values = (ASSIGN.fullmatch(text, a, b)[2] if kind == 0 else text[a:b] for a, kind, b in spans)
                for value in values:
                    np.add.at(table[0], steps(value), 1)
                for a, b in other_identifiers(text, spans):
                    np.add.at(table[1], steps(text[a:b]), 1)
        seen = np.flatnonzero(table.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(table[0, seen]), pa.array(table[1, seen])], names=["step", "random", "ordinary"]
        )

    counted = texts.select("text").where("text is not null").mapInArrow(count, "step long, random long, ordinary long")
    return counted.groupBy("step").agg(F.sum("random").alias("random"), F.sum("ordinary").alias("ordinary"))


def train(documents: DataFrame, sample: int = 20_000) -> np.ndarray:
    """Log ratio of random over ordinary probability for each character after another.

    Strings come from about ``sample`` documents chosen by a hash of their ids. Without any secret
    among them, random means uniform. A step that ordinary strings show only once does not count as
    ordinary, since it may come from the very secret that no pattern found.
    """
    share = min(1.0, sample / max(documents.count(), 1))
    drawn = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    counts = step_counts(drawn).toArrow()
    table = np.ones((2, _WIDTH * _WIDTH)) * np.array([[1.0], [0.05]])
    for kind, name in enumerate(("random", "ordinary")):
        table[kind, counts["step"].to_numpy()] += np.maximum(counts[name].to_numpy() - kind, 0)
    table = table.reshape(2, _WIDTH, _WIDTH)
    chance = np.log(table / table.sum(axis=2, keepdims=True))
    return (chance[0] - chance[1]).ravel()


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, ratios: np.ndarray, threshold: float = 0.75) -> DataFrame:
    """Spans of secrets in every whole text, in code points with the end exclusive.

    Returns ``doc_id``, the numbers of pattern matches ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (of the list of pattern matches, as in ``spans``) and ``spans``, which also has
    the strings of 12 characters or more whose log ratio per character is at least ``threshold``, or
    accordingly more in those under 20 characters. Null counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                looks = [
                    (a, 3, b)
                    for a, b in other_identifiers(text, spans)
                    if ratios[steps(text[a:b])].mean() >= threshold * max(1, _SHORT / (b - a))
                ]
                kinds = [kind for _, kind, _ in spans]
                digest = hashlib.sha256(_listed(spans).encode()).hexdigest()
                rows.append((*(kinds.count(k) for k in range(3)), digest, _listed(sorted(spans + looks))))
            columns = [pa.array(x) for x in zip(*rows, strict=True)]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    kinds = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(scan, kinds)
