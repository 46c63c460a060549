"""Groups of similar recipes, pairings and the recipe history against plain computations."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from helpers import assert_same

from larder.operators import recipe_sets
from larder.operators.components import components

HISTORY = ["recipe_id", "version", "title", "ingredients", "instructions", "time", "valid_from", "valid_to", "in_master"]


def lowest(ids, links):
    group = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def plain_groups(sets):
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    group = lowest(sets, links)
    sizes = Counter(group.values())
    return [{"recipe_id": k, "group_id": g, "group_size": sizes[g]} for k, g in group.items()]


def term_sets(m):
    return {r["recipe_id"]: {m.canon(e) for e in r["ingredients_list"]} - {""} for r in m.current_master()}


@pytest.mark.parametrize("cell_rows", [4, 32_768])
def test_similar_sets_that_share_most_terms(spark, cell_rows):
    """Made-up recipes, each a few changes away from one of three lists; every one begins with few rare terms."""
    rng = random.Random(5)
    sets = {}
    for k in range(150):
        found = {f"w{k % 3}-{j}" for j in range(4 + k % 7)}
        for _ in range(rng.randrange(3)):
            found.add(f"x{rng.randrange(6)}")
        sets[k] = found if k % 50 else set()
    terms = spark.createDataFrame([(k, t) for k, found in sets.items() for t in [*found, ""]], "recipe_id long, term string")
    got = recipe_sets.similar_groups(spark.createDataFrame([(k,) for k in sets], "recipe_id long"), terms, cell_rows=cell_rows)
    assert_same(got, plain_groups(sets), ["recipe_id", "group_id", "group_size"])


def test_sets_that_share_few_terms_hardly_meet(spark, monkeypatch):
    """Made-up recipes of few common ingredients: most share a term or two with many others, and none is similar to many."""
    rng = random.Random(8)
    rows = [(k, sorted(f"w{j}" for j in rng.sample(range(24), rng.randrange(8, 11)))) for k in range(600)]
    met, join = [], recipe_sets.spread_join
    monkeypatch.setattr(recipe_sets, "spread_join", lambda *args: met.append(join(*args)) or met[-1])
    got = {tuple(sorted(r)) for r in recipe_sets.similar_sets(spark.createDataFrame(rows, "set_id long, terms array<string>"), 80).collect()}
    near = {(a, b) for (a, x), (b, y) in combinations(rows, 2) if 5 * len({*x} & {*y}) >= 4 * len({*x} | {*y})}
    assert got == near
    assert met[0].where("a != b").count() < 10 * len(rows)


def test_large_sets_that_differ_in_many_terms(spark):
    """Made-up recipes of up to 90 ingredients around the limit of four shared terms in five."""
    rng = random.Random(9)
    rows = []
    for k, size in enumerate([12, 17, 25, 40, 72, 90] * 12):
        kept = rng.sample(range(size), size - rng.randrange(size // 6 + 1))
        rows.append((k, sorted([f"w{j}" for j in kept] + [f"x{k}-{j}" for j in range(rng.randrange(size // 8 + 1))])))
    got = {tuple(sorted(r)) for r in recipe_sets.similar_sets(spark.createDataFrame(rows, "set_id long, terms array<string>"), 80).collect()}
    near = {(a, b) for (a, x), (b, y) in combinations(rows, 2) if 5 * len({*x} & {*y}) >= 4 * len({*x} | {*y})}
    assert got == near and 0 < len(near) < len(rows) * (len(rows) - 1) // 2


@pytest.mark.parametrize("chunk_rows", [7, 1 << 19])
def test_components_in_one_and_in_many_chunks(spark, chunk_rows):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (300, None)]
    random.Random(3).shuffle(links)
    got = [tuple(r) for r in components(spark.createDataFrame(links, "a long, b long"), chunk_rows).collect()]
    known = [pair for pair in links if pair[1] is not None]
    assert sorted(got) == sorted(lowest({x for pair in known for x in pair}, known).items())
