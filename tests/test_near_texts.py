"""Blocks of terms and names against comparing every pair of strings."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from larder.operators import fuzzy
from larder.operators.fuzzy import best_names, near_texts


def test_blocks_find_the_pairs_that_share_enough():
    dice = random.Random(3)
    terms, names = ([("".join(dice.choices("abcé ", k=dice.randint(1, 9)))) for _ in range(150)] for _ in range(2))

    def shared(a, b):
        return sum((Counter(a) & Counter(b)).values())

    want = set()
    for i, a in enumerate(terms):
        for j, b in enumerate(names):
            pairs, both = shared(zip(a, a[1:], strict=False), zip(b, b[1:], strict=False)), len(a) + len(b)
            if pairs and 5 * pairs >= both - 5 and 200 * shared(a, b) >= 80 * both:
                want.add((i, j))
    i, j = near_texts(terms, names, 80.0, chunk=100)
    assert len(i) == len(want) and set(zip(i.tolist(), j.tolist(), strict=True)) == want


def test_single_characters_share_no_pair():
    assert [len(side) for side in near_texts(["a"], ["a", "b"], 80.0)] == [0, 0]


def _plain_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = list(accumulate(range(len(b)), lambda left, k, row=row: row[k] + 1 if x == b[k] else max(left, row[k + 1]), initial=0))
    return row[-1]


def test_best_names_equal_scoring_every_pair():
    """Made-up strings of few letters, some longer than a machine word."""
    rng = random.Random(6)
    terms, names = ([" ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 7))) for _ in range(rng.choice([1, 2, 3, 30]))) for _ in range(n)] for n in (50, 80))
    terms.append("zzz")
    want = {}
    for i, a in enumerate(terms):
        scores = [(-200.0 * _plain_length(a, b) / (len(a) + len(b)), j) for j, b in enumerate(names) if not {*a.split(" ")} & {*b.split(" ")}]
        if scores and min(scores)[0] < 0:
            want[i] = min(scores)
    i, j, score = best_names(terms, names)
    assert {a: (-c, b) for a, b, c in zip(i.tolist(), j.tolist(), score.tolist(), strict=True)} == want


def test_best_reaching_equals_the_whole_join(spark):
    """Made-up names in few tokens, some with more tokens than are looked up by choices."""
    rng = random.Random(8)
    tokens = ["salt", "sea", "pepper", "peper", "black", "blak", "ground"]
    names = sorted({" ".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(25)})
    catalog = spark.createDataFrame([(name, order) for order, name in enumerate(names)], "food_normalized string, food_order int")
    words = sorted({" ".join(rng.choices([*tokens, "slat", "seaa", "x"], k=rng.randint(1, 4))) for _ in range(60)} | {""})
    rows = [(word, other, "original" if word == other else "synonym", 4 if word == other else 3) for word in words for other in {word, rng.choice(words)}]
    expansions = spark.createDataFrame(rows, "term string, expanded string, relation string, priority int")
    every = fuzzy.fuzzy_join(expansions.select(F.col("expanded").alias("term")), catalog, 80.0)
    want = Counter(map(tuple, fuzzy.best_matches(expansions, every).collect()))
    assert Counter(map(tuple, fuzzy.best_reaching(expansions, catalog, 80.0).collect())) == want

    t, n = fuzzy.tokenized_terms(expansions.select("term")), fuzzy.catalog_names(catalog)
    whole = every.where("score = 100").groupBy("term").agg(F.min("food_order").alias("food_order"))
    first = {(r.term, r.food_order) for r in whole.collect()}
    for most_tokens in (2, 8):
        assert {(r.term, r.food_order) for r in fuzzy.containing_names(t, n, most_tokens).collect()} == first


def test_only_words_without_a_containing_name_are_compared(spark, monkeypatch):
    catalog = spark.createDataFrame([("salt", 1), ("pepper", 2)], "food_normalized string, food_order int")
    rows = [(word, word, "original", 4) for word in ("sea salt", "salt", "peper")]
    expansions = spark.createDataFrame(rows, "term string, expanded string, relation string, priority int")
    compared, join = [], fuzzy.fuzzy_join
    monkeypatch.setattr(fuzzy, "fuzzy_join", lambda terms, *rest: compared.extend(r.term for r in terms.collect()) or join(terms, *rest))
    best = {r.item_norm: r.food_normalized for r in fuzzy.best_reaching(expansions, catalog).collect()}
    assert best == {"sea salt": "salt", "salt": "salt", "peper": "pepper"}
    assert compared == ["peper"]
