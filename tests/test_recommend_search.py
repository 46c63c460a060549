"""The search for the best recipes against counting every covered pair, and reports built on it."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from helpers import spark_rows

from larder.operators import recommend
from larder.plans import jobs
from larder.plans.inputs import Inputs

RANKED = ["pantry_id", "rank", "recipe_id", "match_score"]


@pytest.mark.parametrize("top_n", [1, 5])
def test_best_recipes_equal_the_full_count(spark, mid_dir, top_n):
    inp = Inputs(spark, mid_dir)
    every = recommend.coverage(inp.pantry_terms, inp.recipe_terms)
    full = recommend.top_recipes(every, top_n)
    assert spark_rows(recommend.best_recipes(inp.pantry_terms, inp.recipe_terms, top_n), RANKED) == spark_rows(full, RANKED)


def test_recommendations_do_not_depend_on_the_size_check(spark, small_dir, monkeypatch):
    inp = Inputs(spark, small_dir)
    given = inp.matching_terms, inp.recipe_terms, inp.current_master
    columns = [*RANKED, "title", "time", "instructions", "ingredients_list", "matched_relationships"]
    few = spark_rows(recommend.recommend(*given), columns)
    monkeypatch.setattr(recommend, "fits", lambda *_: False)
    assert few and spark_rows(recommend.recommend(*given), columns) == few


def test_best_recipes_with_ties_repeats_and_few_recipes(spark):
    words = [(1, "a"), (1, "b"), (2, "a"), (3, "rare"), (4, "nothing"), (5, "")]
    lists = {k: ["a", "b", "c"] for k in range(20, 0, -1)}
    lists |= {30: ["a", "a", "x", "x"], 31: ["rare"] + ["y"] * 40, 32: ["b"], 33: ["", "z"]}
    pantry_terms = spark.createDataFrame(words, "pantry_id long, expanded string")
    rows = [(k, p, t, t, len(ts)) for k, ts in lists.items() for p, t in enumerate(ts)]
    terms = spark.createDataFrame(rows, "recipe_id long, pos int, ingredient string, term string, total int")
    got = {(r.pantry_id, r.rank): r.recipe_id for r in recommend.best_recipes(pantry_terms, terms, 3).collect()}
    assert got == {(1, 1): 32, (1, 2): 1, (1, 3): 2, (2, 1): 30, (2, 2): 1, (2, 3): 2, (3, 1): 31, (5, 1): 33}


def test_search_counts_few_pairs(spark, mid_dir):
    inp = Inputs(spark, mid_dir)
    every = recommend.coverage(inp.pantry_terms, inp.recipe_terms).count()
    assert recommend.promising_pairs(inp.pantry_terms, inp.recipe_terms, 5).count() * 3 < every


def test_search_leaves_out_equal_scores_of_later_recipes(spark):
    pantry_terms = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b")], "pantry_id long, expanded string")
    rows = [(k, p, t, t, 2) for k in range(400) for p, t in enumerate("ab")]
    terms = spark.createDataFrame(rows, "recipe_id long, pos int, ingredient string, term string, total int")
    pairs = [(r.pantry_id, r.recipe_id) for r in recommend.promising_pairs(pantry_terms, terms, 3).collect()]
    assert sorted(pairs) == [(pantry, recipe) for pantry in (1, 2) for recipe in range(3)]


def test_search_finds_partly_covered_recipes_by_two_terms(spark):
    """Pantries that cover no recipe whole are not compared with each recipe that has one of their terms."""
    lists = {k: ["a", f"x{k}", f"y{k}"] for k in range(300)} | {300 + k: ["b", f"x{k}", f"y{k}"] for k in range(300)}
    lists |= {900: ["a", "b", "z"], 901: ["b", "b", "z", "z"], 902: ["a", "b", "b", "z", "z"], 903: ["a", "b", "z", "z"]}
    pantry_terms = spark.createDataFrame([(1, "a"), (1, "b")], "pantry_id long, expanded string")
    rows = [(k, p, t, t, len(ts)) for k, ts in lists.items() for p, t in enumerate(ts)]
    terms = spark.createDataFrame(rows, "recipe_id long, pos int, ingredient string, term string, total int")
    pairs = recommend.promising_pairs(pantry_terms, terms, 4).collect()
    assert len(pairs) == 4
    best = sorted(pairs, key=lambda r: (-r.match_score, r.recipe_id))
    assert [(r.recipe_id, r.match_score) for r in best] == [(900, 2 / 3), (902, 0.6), (901, 0.5), (903, 0.5)]


def test_whole_recipes_are_compared_up_to_the_reached_one_only(spark):
    lists = spark.createDataFrame([(k, 2, [1, 2]) for k in range(4096)], "recipe_id long, total int, entries array<long>")
    pantries = spark.createDataFrame([(1, [1, 2], 1.0, 5), (2, [2], 1.0, 5)], "pantry_id long, owned array<long>, reached double, reached_id long")
    found = recommend.covered_recipes(pantries, lists)
    assert sorted((r.pantry_id, r.recipe_id) for r in found.collect()) == [(1, k) for k in range(6)]


def test_matching_words_are_those_that_recipes_use(spark, small_dir):
    inp = Inputs(spark, small_dir)
    used = {r.term for r in inp.recipe_terms.select("term").distinct().collect()}
    every = Counter(map(tuple, inp.pantry_terms.collect()))
    matching = Counter(map(tuple, inp.matching_terms.collect()))
    assert matching == Counter({row: n for row, n in every.items() if row[1] in used})
    assert len(matching) < len(every)


def test_missing_ingredients_complete_the_matched_ones(spark, small_dir):
    lists = {(r.pantry_id, r.rank): r for r in jobs.recommend_recipes(spark, small_dir).collect()}
    missing = {(r.pantry_id, r.rank): r.missing_ingredients for r in jobs.recipe_missing_ingredients(spark, small_dir).collect()}
    assert lists.keys() == missing.keys()
    for key, row in lists.items():
        assert Counter(row.matched_ingredients) + Counter(missing[key]) == Counter(row.ingredients_list)
        assert not set(row.matched_ingredients) & set(missing[key])


def test_ingredients_to_buy_equal_a_plain_count(spark, small_dir):
    inp = Inputs(spark, small_dir)
    owned, needed = defaultdict(set), defaultdict(set)
    for r in inp.pantry_terms.collect():
        owned[r.pantry_id].add(r.expanded)
    for r in inp.recipe_terms.collect():
        needed[r.recipe_id].add(r.term)
    want = Counter()
    for pantry, words in owned.items():
        for terms in needed.values():
            lacking = terms - words
            if len(lacking) == 1 and len(terms) > 1 and lacking != {""}:
                want[pantry, *lacking] += 1
    rows = jobs.rank_ingredients_to_buy(spark, small_dir).collect()
    assert {(r.pantry_id, r.term): r.recipes for r in rows} == want
    ranks = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.pantry_id, -r.recipes, r.term.encode())):
        ranks[r.pantry_id].append(r.rank)
    assert all(found == list(range(1, len(found) + 1)) for found in ranks.values())


def test_expansion_report_flags_used_words(spark, small_dir):
    inp = Inputs(spark, small_dir)
    recipes = {r.term for r in inp.recipe_terms.select("term").distinct().collect()}
    foods = {r.food_normalized for r in inp.catalog.collect()}
    words = defaultdict(set)
    for r in inp.pantry_expansions.collect():
        words[r.term].add((r.expanded, r.relation))
    want = Counter(
        (i.pantry_id, i.item_pos, i["item"], word, relation, word in recipes, word in foods)
        for i in inp.recommend_items.collect()
        for word, relation in words[i.term]
    )
    assert Counter(map(tuple, jobs.pantry_expansion_report(spark, small_dir).collect())) == want
    assert any(row[5] for row in want) and not all(row[5] for row in want)


@pytest.mark.parametrize("cell_rows", [3, 32_768])
def test_purchases_meet_only_recipes_that_they_nearly_complete(spark, monkeypatch, cell_rows):
    """Made-up lists with repeats, blank entries and words that no pantry has."""
    rng = random.Random(4)
    lists = {k: rng.choices(["", "a", "b", "c", "d", "e", "f", "g", "h", "never", f"odd{k % 9}"], k=rng.randrange(1, 8)) for k in range(400)}
    owned = {k: {*rng.choices(["", "a", "b", "c", "d", "e", "f", "g", "h"], k=rng.randrange(1, 6))} for k in range(60)}
    want, pairs = Counter(), 0
    for pantry, has in owned.items():
        for terms in lists.values():
            lacking = {*terms} - has
            pairs += bool(has & {*terms})
            if len(lacking) == 1 and lacking != {""} and has & {*terms}:
                want[pantry, *lacking] += 1
    met, join = [], recommend.spread_join
    monkeypatch.setattr(recommend, "spread_join", lambda *args: met.append(join(*args)) or met[-1])
    words = spark.createDataFrame([(k, w) for k, has in owned.items() for w in has], "pantry_id long, expanded string")
    terms = spark.createDataFrame([(k, t) for k, ts in lists.items() for t in ts], "recipe_id long, term string")
    got = recommend.completing_terms(words, terms, cell_rows=cell_rows).collect()
    assert Counter({(r["pantry_id"], r["term"]): r["recipes"] for r in got}) == want
    for pantry in owned:
        ranked = sorted((r for r in got if r["pantry_id"] == pantry), key=lambda r: r["rank"])
        assert [(n + 1, r["term"]) for n, r in enumerate(sorted(ranked, key=lambda r: (-r["recipes"], r["term"])))] == [(r["rank"], r["term"]) for r in ranked]
    assert 3 * met[0].count() < pairs
