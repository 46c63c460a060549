"""Embedding links, components and piece ids against plain computations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from larder.llm import cover_tree, sentence_pieces
from larder.llm.jobs import piece_model
from larder.operators.components import components


def lowest(ids, links):
    group = {k: k for k in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == lowest({x for pair in links for x in pair}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [2048, 40])
def test_links_equal_brute_force(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [centres[k % 12] + rng.normal(size=16) * (0.05 + 0.3 * (k % 5 == 0)) for k in range(240)]
    rows = [(k, [float(x) for x in v], k % 3, "x") for k, v in enumerate(vectors)]
    rows += [(300, rows[0][1], 0, "x"), (301, rows[0][1], None, "x"), (302, None, 0, "x"), (303, [0.0] * 16, 0, "x")]
    rows += [(304, [float("nan")] + [1.0] * 15, 0, "x"), (305, [None] + [1.0] * 15, 0, "x"), (306, [], 0, "x"), (307, [1.0, 0.0], 0, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, unit string")
    good = {k: (np.array(v) / np.linalg.norm(v), label) for k, v, label, _ in rows if k <= 300}
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93]
    group = lowest(good, links)
    got = {r.vec_id: r for r in cover_tree.link_embeddings(table, block=block).collect()}
    assert len(links) > 500 and len(got) == len(rows)
    for k, r in got.items():
        assert (r.n_links, r.component_id, r.kept) == (sum(k in x for x in links), group.get(k, k), group.get(k, k) == k)
    assert cover_tree.link_embeddings(table.limit(0)).count() == 0


def test_pieces_equal_the_library(spark):
    rng = random.Random(5)
    texts = ["", " ", "  a  b ", "a\nb\t", "x▁y", "<s> </s>", "\x00", "日本語 テキスト 😀", "é" * 70, "a" * 3000, "²_{x}", "don't"]
    texts += ["".join(rng.choice("abcdefo  \n\t_{}.,é日😀▁²") for _ in range(rng.randrange(90))) for _ in range(400)]
    rows = [*enumerate(texts), (9999, None)]
    got = {r.doc_id: r for r in sentence_pieces.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), piece_model()).collect()}
    library = sentence_pieces.PieceModel(piece_model()).library
    for k, text in rows:
        ids = library.encode(text or "")
        assert got[k].ids == ",".join(map(str, ids)) and got[k].n_tokens == len(ids)
        assert got[k].decoded == library.decode(ids)


def test_long_and_short_cuts_are_joined_alike():
    model = sentence_pieces.PieceModel(piece_model(), most_cuts=50)
    for cut in ("▁international", "ability", "▁▁▁▁▁", "ssssssss"):
        row = model.join_rows([cut])[0]
        assert [k for k in row.tolist() if k >= 0] == model.join(cut)
    first = list(model.encode(["some words here"] * 2))
    assert list(model.encode([" ".join(f"w{k}" for k in range(200)), "some words here"]))[1] == first[0]
