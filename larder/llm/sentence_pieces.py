"""Encoding into and decoding from the pieces of a merge-type SentencePiece vocabulary.

A text starts as single characters. An agenda holds every adjacent pair of symbols whose join is
a piece, best score first and leftmost first among equals; the best pair is joined, and its new
neighbours enter the agenda, until it is empty. Characters outside the vocabulary become bytes.

No join can cross two characters that are adjacent in no piece. Texts are cut at such places, and a
worker encodes each distinct cut once, for as long as it remembers it. New cuts are encoded
together, one agenda per row of an array. They are compared with the ids of the sentencepiece
library in every Arrow batch, and a difference stops the job.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from larder.llm.text_arrays import runs, utf8

SPACE = "▁"
_ROW = 32  # longest cut that is joined as a row of an array
_NONE = np.iinfo(np.int32).max
_LEAD = "\ue000"  # a character of no vocabulary; the library puts its own leading space before it


class PieceModel:
    """Pieces, scores and joins read from a model, with the cuts encoded so far."""

    def __init__(self, model: bytes, most_cuts: int = 250_000) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._lead = self.library.encode(_LEAD)
        size = len(self.library)
        special = [
            k for k in range(size) if self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_unused(k)
        ]
        self._bytes = {int(self.library.id_to_piece(k)[3:5], 16): k for k in range(size) if self.library.is_byte(k)}
        pieces = {self.library.id_to_piece(k): k for k in range(size)}
        for k in [*special, *self._bytes.values()]:
            del pieces[self.library.id_to_piece(k)]
        self._symbols = dict(pieces)
        for piece in pieces:
            for c in piece:
                self._symbols.setdefault(c, size + len(self._symbols))
        self._joins: dict[tuple[int, int], tuple[float, int]] = {}
        for piece, k in pieces.items():
            for at in range(1, len(piece)):
                left, right = self._symbols.get(piece[:at]), self._symbols.get(piece[at:])
                if left is not None and right is not None:
                    self._joins[left, right] = (-self.library.get_score(k), k)
        self._text = {k: piece.replace(SPACE, " ") for piece, k in pieces.items()}
        self._size = size
        self.cuts = _cuts(pieces)
        self._most = most_cuts
        self.known: dict[str, tuple[str, int, str]] = {}  # of a cut: ids, their number, text

        # The same tables as arrays; a pair is its left symbol times _stride plus its right one.
        self._symbol_of = np.full(0x110000, -3, np.int64)
        for c, k in self._symbols.items():
            if len(c) == 1:
                self._symbol_of[ord(c)] = k
        self._stride = size + len(self._symbols) + 1
        pairs = sorted((left * self._stride + right, *found) for (left, right), found in self._joins.items())
        self._pairs = np.array([x[0] for x in pairs] + [2**62])
        self._ranks = np.append(np.unique([x[1] for x in pairs], return_inverse=True)[1], _NONE).astype(np.int32)
        self._joined = np.array([x[2] for x in pairs] + [0], np.int32)
        self._written = np.array([f",{k}" for k in range(size)], object)
        self._spoken = np.array([self._text.get(k, "") for k in range(size)], object)

    def join(self, cut: str) -> list[int]:
        """Piece ids of one cut, by the agenda."""
        symbols = [self._symbols.get(c, -1) for c in cut]
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        joins = self._joins.get
        agenda = []
        for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
            if (found := joins(pair)) is not None:
                agenda.append((found[0], at, found[1], pair))
        heapq.heapify(agenda)
        while agenda:
            _, at, joined, pair = heapq.heappop(agenda)
            right = after[at]
            if right >= end or symbols[at] != pair[0] or symbols[right] != pair[1]:
                continue
            symbols[at], symbols[right] = joined, -2
            after[at] = nearby = after[right]
            if nearby < end:
                before[nearby] = at
                if (found := joins(pair := (joined, symbols[nearby]))) is not None:
                    heapq.heappush(agenda, (found[0], at, found[1], pair))
            if (left := before[at]) >= 0 and (found := joins(pair := (symbols[left], joined))) is not None:
                heapq.heappush(agenda, (found[0], left, found[1], pair))
        ids, at = [], 0
        while at < end:
            if 0 <= symbols[at] < self._size:
                ids.append(symbols[at])
            elif self._bytes:
                ids.extend(self._bytes[b] for b in cut[at].encode())
            else:
                ids.append(self.library.unk_id())
            at = after[at]
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of a cut's ids, its leading space included."""
        if self._bytes and any(k not in self._text for k in ids):
            value = {k: bytes([b]) for b, k in self._bytes.items()}
            return b"".join(value[k] if k in value else self._text[k].encode() for k in ids).decode()
        return "".join(self._text.get(k, " ⁇ ") for k in ids)

    def _found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (low is first) and id of the join of each pair."""
        pair = left * self._stride + right
        at = np.searchsorted(self._pairs, pair)
        hit = (self._pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(hit, self._ranks[at], _NONE), self._joined[at]

    def join_rows(self, cuts: list[str]) -> np.ndarray:
        """Symbols left of each cut after all joins, as rows; negative entries are none.

        Does what ``join`` does, for cuts of at most 32 characters.
        """
        length = np.fromiter(map(len, cuts), np.int64, len(cuts))
        width = int(length.max())
        symbols = np.full((len(cuts), width + 1), -1, np.int64)
        codes = np.frombuffer("".join(cuts).encode("utf-32-le"), np.uint32)
        symbols[np.arange(width + 1) < length[:, None]] = self._symbol_of[codes]
        ranks, joined = self._found(symbols[:, :-1], symbols[:, 1:])
        after = np.tile(np.arange(1, width + 2), (len(cuts), 1))
        before = after - 2
        rows = np.arange(len(cuts))
        while width > 1:
            at = ranks[rows].argmin(axis=1)
            going = ranks[rows, at] < _NONE
            rows, at = rows[going], at[going]
            if not len(rows):
                break
            right = after[rows, at]
            symbols[rows, at] = joined[rows, at]
            symbols[rows, right] = -2
            if_last = right < width
            ranks[rows[if_last], right[if_last]] = _NONE
            follow = after[rows, right]
            after[rows, at] = follow
            before[rows, follow] = at
            ranks[rows, at], joined[rows, at] = self._found(symbols[rows, at], symbols[rows, follow])
            some = before[rows, at] >= 0
            row, this = rows[some], at[some]
            left = before[row, this]
            ranks[row, left], joined[row, left] = self._found(symbols[row, left], symbols[row, this])
        return symbols

    def learn(self, new: list[str]) -> None:
        """Encodes cuts and compares them with the library."""
        theirs = self.library.encode([_LEAD + cut for cut in new], num_threads=1)
        short = [k for k, cut in enumerate(new) if len(cut) <= _ROW]
        rest = set(range(len(new))).difference(short)
        short.sort(key=lambda k: len(new[k]))
        lead = len(self._lead)
        for start in range(0, len(short), 20_000):
            part = short[start : start + 20_000]
            symbols = self.join_rows([new[k] for k in part])
            plain = ~((symbols >= self._size) | (symbols == -3)).any(axis=1)
            rest.update(part[k] for k in np.flatnonzero(~plain))
            found = symbols >= 0
            ends = np.cumsum(found.sum(axis=1)).tolist()
            ids = symbols[found]
            safe = np.minimum(ids, self._size - 1)
            written, spoken, ids = self._written[safe].tolist(), self._spoken[safe].tolist(), ids.tolist()
            begin = 0
            for k, end, good in zip(part, ends, plain.tolist(), strict=True):
                if good:
                    self._check(new[k], ids[begin:end], theirs[k][lead:])
                    self.known[new[k]] = "".join(written[begin:end]), end - begin, "".join(spoken[begin:end])
                begin = end
        for k in rest:
            ids = self.join(new[k])
            self._check(new[k], ids, theirs[k][lead:])
            self.known[new[k]] = "".join([f",{x}" for x in ids]), len(ids), self.decode(ids)

    @staticmethod
    def _check(cut: str, ids: list[int], theirs: list[int]) -> None:
        if ids != theirs:
            raise ValueError(f"{cut!r} has the ids {ids} here and {theirs} in the sentencepiece library")

    def encode(self, texts: list[str]) -> Iterator[tuple[str, int, str]]:
        """Ids joined by commas, their number and the decoded text, of each text."""
        cuts = [self.cuts.findall(self.library.normalize(text)) for text in texts]
        new = set().union(*cuts).difference(self.known)
        if len(self.known) + len(new) > self._most:
            self.known.clear()
            new = set().union(*cuts)
        if new:
            self.learn(list(new))
        for each in cuts:
            ids, count, text = zip(*map(self.known.__getitem__, each), strict=True) if each else ((), (), ())
            yield "".join(ids)[1:], sum(count), "".join(text)[1:]


def _cuts(pieces: dict[str, int]) -> re.Pattern[str]:
    """Matches the parts of a text that can be encoded apart.

    Characters that adjoin in any piece are in one class; a part is a run of one class with the
    spaces before it. If a piece has a space after another character, a text is one part.
    """
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return re.compile("(?s).+")
    root: dict[str, str] = {}

    def find(c: str) -> str:
        while root.setdefault(c, c) != c:
            c = root[c]
        return c

    for piece in pieces:
        body = piece.lstrip(SPACE)
        for a, b in zip(body, body[1:], strict=False):
            root[find(a)] = find(b)
    classes: dict[str, list[str]] = {}
    for c in root:
        classes.setdefault(find(c), []).append(c)
    each = sorted(classes.values(), key=len, reverse=True)
    runs = "".join(f"[{re.escape(''.join(c))}]+|" for c in each)
    return re.compile(f"(?s){SPACE}*(?:{runs}[^{SPACE}])|{SPACE}+")


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every whole text and the text they decode to.

    ``model`` is the content of a SentencePiece model file of the merge type. Returns ``doc_id``,
    ``ids`` (decimal, joined by commas), ``n_tokens`` and ``decoded``, without begin or end ids. A
    null text counts as empty and has no ids. Other columns are ignored.
    """

    held = documents.sparkSession.sparkContext.broadcast({})  # a worker keeps its copy from task to task

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "model" not in held.value:
            held.value["model"] = PieceModel(model)
        for batch in batches:
            offsets = utf8(batch.column("text"))[1]
            for i, j in runs(offsets):
                texts = [text or "" for text in batch.column("text")[i:j].to_pylist()]
                ids, count, text = zip(*held.value["model"].encode(texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], pa.array(ids), pa.array(count, pa.int64()), pa.array(text)],
                    names=["doc_id", "ids", "n_tokens", "decoded"],
                )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids string, n_tokens long, decoded string")
