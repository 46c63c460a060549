"""Phrases, vector codes and line quality against plain computations on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import collocations, line_quality, text_arrays, vector_codes

WORDS = ["red", "Onion", "green", "salt", "é", "日本", "a b", "olive", "oil", "!"]


def phrase_texts() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(3)
    rows = []
    for k in range(120):
        words = rng.choices(WORDS, [9, 9, 5, 5, 2, 2, 1, 3, 3, 1], k=rng.randrange(60))
        gaps = rng.choices([" ", "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b"], [20, 2, 2, 1, 1, 1, 1, 1], k=len(words))
        rows.append((k, "".join(itertools.chain(*zip(words, gaps, strict=True))), ("en", "de", None, "und")[k % 4]))
    return rows + [(200, None, "en"), (201, "", "fr"), (202, "olive oil " * 3000, "en"), (203, "olive OIL", "fr")]


def plain_phrases(rows, most, least, top):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, most + 1):
                count[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in count.items():
        long = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {(q, a) for p, a in long.items() for n in range(2, len(p)) for q in (p[i : i + n] for i in range(len(p) - n + 1))}
        best = []
        for p, a in long.items():
            if (p, a) not in inner:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("top", [2000, 3])
def test_phrases_equal_brute_force(spark, top):
    rows = phrase_texts()
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("f", F.lit(1)).repartition(5)
    got = sorted(tuple(r) for r in collocations.mine_phrases(table, least=6, top=top).collect())
    assert got == plain_phrases(rows, 5, 6, top)
    assert collocations.mine_phrases(table.limit(0)).count() == 0


def test_shared_fingerprints_do_not_change_phrases(spark, monkeypatch):
    """With names of four bits, most fingerprints are shared by several words."""
    rows = phrase_texts()
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    class FewNames(text_arrays.Names):
        def of(self, starts, ends):
            return super().of(starts, ends) >> np.uint64(60)

    monkeypatch.setattr(collocations, "Names", FewNames)
    assert sorted(tuple(r) for r in collocations.mine_phrases(table, least=6).collect()) == plain_phrases(rows, 5, 6, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 10**11 + 7, 10**12 + 39, 3 * 10**12 + 1, 9 * 10**15 + 5
    counts = spark.createDataFrame([("en", None, n), ("en", "a", left), ("en", "b", right), ("en", "a b", a)], "lang string, phrase string, f long")
    (row,) = collocations.score_phrases(counts).collect()
    assert row.score == 1000 * a * n // (left * right) and (row.l, row.r, row.n) == (left, right, n)


def vectors(width: int = 8) -> list[tuple[int, list | None, int | None]]:
    rng = np.random.default_rng(2)
    rows = [(k, [float(x) for x in np.round(rng.normal(size=width), 2)], (k % 5) or None) for k in range(400, 0, -1)]
    rows += [(k, rows[k][1], 7) for k in (0, -1, -2)]  # the same vector again
    nan, inf = float("nan"), float("inf")
    return rows + [(901, None, 1), (902, [nan] * width, 1), (903, [inf] + [0.0] * (width - 1), 1), (904, [None] * width, 1), (905, [], 1), (906, [1.0], 1)]


def plain_codes(rows, entries):
    kept = {k: [math.floor(1024 * x) for x in v] for k, v, _ in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(kept)
    books = [[kept[k][2 * p : 2 * p + 2] for k in ids[:entries]] for p in range(4)]

    def nearest(p, part):
        return min((sum((x - y) ** 2 for x, y in zip(part, e, strict=True)), i) for i, e in enumerate(books[p]))

    for _ in range(4):
        for p in range(4):
            members = defaultdict(list)
            for k in ids:
                members[nearest(p, kept[k][2 * p : 2 * p + 2])[1]].append(kept[k][2 * p : 2 * p + 2])
            for i, found in members.items():
                books[p][i] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {k: [nearest(p, kept[k][2 * p : 2 * p + 2]) for p in range(4)] for k in ids}
    label, total = {k: label for k, _, label in rows}, Counter()
    for k, parts in found.items():
        total[label[k]] += sum(d for d, _ in parts)
    return {k: ("".join(f"{i:02x}" for _, i in x), sum(d for d, _ in x), total[label[k]], digest) for k, x in found.items()}


@pytest.mark.parametrize("entries", [16, 256, 1000])
def test_vector_codes_equal_brute_force(spark, entries):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("x")).repartition(4)
    entries = min(entries, 256)
    got = {r[0]: tuple(r)[1:] for r in vector_codes.compress(table, entries=entries).collect()}
    assert got == plain_codes(rows, entries)


def test_few_or_no_vectors_have_codes(spark):
    table = spark.createDataFrame(vectors(), "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(table.where("vec_id > 900")).count() == 0
    few = vector_codes.compress(table.where("vec_id between 1 and 9")).collect()
    assert len(few) == 9 and all(r.error == 0 for r in few)


def quality_texts() -> dict[int, str | None]:
    """Made-up pages: good prose, and bad ones made of menus, here and there with a line of prose."""
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("aeiounrstl", k=rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."

    def menu(n):
        return " | ".join("".join(rng.choices("aeiounrstl", k=5)) for _ in range(n)) + " $$$"

    found = {k: "\n".join(prose(rng.randrange(5, 30)) for _ in range(rng.randrange(6, 20))) for k in range(0, 200, 2)}
    return found | {k: "\n".join(menu(rng.randrange(5, 30)) if rng.random() < 0.8 else prose(6) for _ in range(rng.randrange(8, 20))) for k in range(1, 200, 2)}


@pytest.fixture(scope="module")
def trained(spark):
    rows = [(k, t) for k, t in quality_texts().items()]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(0, 160)], "doc_id long, quality int")
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return documents, labels, line_quality.train(documents, labels)


def test_unseen_documents_are_judged_by_their_lines(trained):
    documents, _, model = trained
    kept = {r.doc_id: r.kept for r in line_quality.judge(documents, model).collect()}
    unseen = [kept[k] == (k % 2 == 0) for k in range(160, 200)]
    assert sum(unseen) >= 39


def test_viterbi_finds_the_best_marks(trained):
    model = line_quality.LineModel(np.array([1.0]), np.array([[0.5, -0.7], [-0.2, 0.9]]))
    rng = np.random.default_rng(1)
    sizes = [3, 0, 7, 1, 5]
    bounds, seen = np.cumsum([0, *sizes]), rng.normal(size=(16, 1)) * 2
    marks = model.viterbi(seen, bounds)

    def value(y, x):
        return sum(v * s for v, s in zip(y, x, strict=True)) + sum(model.steps[a, b] for a, b in itertools.pairwise(y))

    for a, b in itertools.pairwise(bounds):
        if b > a:
            best = max(itertools.product([0, 1], repeat=b - a), key=lambda y: value(y, seen[a:b, 0]))
            assert marks[a:b].astype(int).tolist() == list(best)


def test_counts_equal_plain_ones(spark, trained):
    odd = {1: None, 2: "", 3: "\n\n \t", 4: "a b c a b c a b c", 5: "x\nx\n\nx \nx", 6: "日本 é#*$\x0b%&|<> \x1f", 7: "no end " * 9000 + "\n" + "b", 8: "a b", 9: "a b c\na b c"}
    rows = list((quality_texts() | odd).items())
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("x")).repartition(2)
    for r in line_quality.judge(table, trained[2]).collect():
        text = dict(rows)[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_without_labels_all_lines_are_content(spark, trained):
    documents, labels, _ = trained
    assert line_quality.train(documents, labels.where("quality = 1")) is None
    assert line_quality.judge(documents, None).where("kept = base_failed").count() == 0
    assert line_quality.judge(documents.limit(0), None).count() == 0
