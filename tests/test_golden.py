"""A small end-to-end case with hand-derived results.

The tables below are made up for the test: two recipe shards sharing one
repeated row, a catalog with only two nutrient columns (the other seven are
absent and count as 0), an invented noun lexicon and six pantries.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.plans import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


ALIASES = [("scallion", "green onion"), ("spring onion", "green onion"), ("cilantro", "coriander"), ("confectioners sugar", "powdered sugar")]
FAMILIES = [("dairy", ("milk", "cheese", "butter")), ("eggs", ("egg",))]


def _raw_rows():
    shard_a = [
        ("Fresh Tomato Salad", 1, 10, "['toss']", "['fresh tomato', 'scallions', 'olive oil']"),
        ("Slow Stew", 2, 31, "['simmer']", "['tomato', 'beef']"),
        ("Omelette (Large)", 3, 30, None, "['large eggs', 'cheddar', 'butter', 'eggs']"),
        (None, 4, None, "['wait']", None),
    ]
    shard_b = [
        ("Fresh Tomato Salad", 1, 10, "['toss']", "['fresh tomato', 'scallions', 'olive oil']"),
        ("Strawberry Ice-Cream", 5, 5, "['blend']", "['strawberries', \"confectioners' sugar\", 'milk']"),
        ("Green Bowl", 6, 0, "['mix']", "['watercress', 'vegetable', 'raw', 'fresh']"),
    ]
    rows = []
    for shard, (name, rows_) in enumerate([("a.csv", shard_a), ("b.csv", shard_b)]):
        for i, (title, rid, minutes, steps, ingredients) in enumerate(rows_):
            rows.append(
                {
                    "id": rid, "name": title, "minutes": minutes, "contributor_id": 7, "submitted": T0,
                    "tags": "[]", "nutrition": "[]", "n_steps": 1, "steps": steps, "description": None,
                    "ingredients": ingredients, "n_ingredients": 1, "source_file": name,
                    "ingested_at": T0 + dt.timedelta(days=shard, minutes=i),
                }
            )
    return rows


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="larder-golden-")

    def write(name, rows, schema):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{d}/{name}.parquet")

    raw_schema = pa.schema(
        [("id", pa.int64()), ("name", pa.string()), ("minutes", pa.int64()), ("contributor_id", pa.int64()),
         ("submitted", pa.timestamp("us", tz="UTC")), ("tags", pa.string()), ("nutrition", pa.string()),
         ("n_steps", pa.int64()), ("steps", pa.string()), ("description", pa.string()),
         ("ingredients", pa.string()), ("n_ingredients", pa.int64()), ("source_file", pa.string()),
         ("ingested_at", pa.timestamp("us", tz="UTC"))]
    )
    write("raw_recipes", _raw_rows(), raw_schema)
    catalog = [("Milk", 61.0, 3.125), ("cheese", 402.0, 25.0), ("Raw Milk", 70.0, 3.5), ("Eggs", 143.0, 12.5),
               ("Tomatoes", 18.0, 0.9), ("green onion tops", 27.0, 1.0), ("green onion", 32.0, 1.8),
               ("eggplant", 25.0, None)]
    write(
        "food_catalog",
        [{"food_order": 10 * (i + 1), "food_normalized": n, "Calories (kcal per 100g)": c, "Protein (g per 100g)": p}
         for i, (n, c, p) in enumerate(catalog)],
        pa.schema([("food_order", pa.int64()), ("food_normalized", pa.string()),
                   ("Calories (kcal per 100g)", pa.float64()), ("Protein (g per 100g)", pa.float64())]),
    )
    lexicon = [(1, "tomato love_apple", 2), (2, "vegetable veggie", None), (3, "cheese", 5),
               (4, "Cheddar cheddar_cheese", 3), (5, "dairy_product", None), (6, "eggplant aubergine", 2),
               (7, "green_onion scallion", 2)]
    write(
        "lexicon_senses",
        [{"synset_id": s, "lemma": lemma, "pos": "n", "lemma_order": k}
         for s, lemmas, _ in lexicon for k, lemma in enumerate(lemmas.split())],
        pa.schema([("synset_id", pa.int64()), ("lemma", pa.string()), ("pos", pa.string()), ("lemma_order", pa.int32())]),
    )
    write(
        "lexicon_links",
        [{"child_id": s, "parent_id": p, "link": "is_a"} for s, _, p in lexicon if p is not None],
        pa.schema([("child_id", pa.int64()), ("parent_id", pa.int64()), ("link", pa.string())]),
    )
    write("lexicon_exceptions", [], pa.schema([("form", pa.string()), ("base", pa.string())]))
    write(
        "ingredient_families",
        [{"family": f, "family_order": i + 1, "member": m, "member_order": j + 1}
         for i, (f, members) in enumerate(FAMILIES) for j, m in enumerate(members)],
        pa.schema([("family", pa.string()), ("family_order", pa.int32()), ("member", pa.string()),
                   ("member_order", pa.int32())]),
    )
    write("ingredient_aliases", [{"alias": a, "canonical": c} for a, c in ALIASES],
          pa.schema([("alias", pa.string()), ("canonical", pa.string())]))
    pantries = ["Tomato, spring onions, eggs, cheese", "cheese, cheddar, milk", "watercress,", "aubergine, quinoa",
                "xyz", "scallion, milk"]
    write(
        "pantries",
        [{"pantry_id": i + 1, "user_id": 1, "pantry_text": t, "created_at": T0, "received_at": T0}
         for i, t in enumerate(pantries)],
        pa.schema([("pantry_id", pa.int64()), ("user_id", pa.int64()), ("pantry_text", pa.string()),
                   ("created_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC"))]),
    )
    return d


def test_master_and_counts(spark, folder):
    stats = jobs.prep_stats(spark, folder).first().asDict()
    assert stats == {"raw_rows": 7, "raw_columns": 14, "distinct_rows": 6, "skipped_rows": 1, "kept_rows": 5}
    got = {r.recipe_id: (r.title, r.time, r.ingredients, r.ingredients_list)
           for r in jobs.prepare_master_recipes(spark, folder).collect()}
    assert got == {
        1: ("tomato salad", 10, "' tomato', 'scallions', 'olive oil'", ["tomato", "green onion", "olive oil"]),
        3: ("omelette", 30, "' eggs', 'cheddar', 'butter', 'eggs'", ["egg", "cheddar", "butter", "egg"]),
        4: ("", None, "", []),
        5: ("strawberry icecream", 5, "'strawberries', \"confectioners' sugar\", 'milk'",
            ["stberrie", "powdered sugar", "milk"]),
        6: ("green bowl", 0, "'watercress', 'vegetable', 'raw', ''", ["watercres", "vegetable", ""]),
    }


def test_recommendations(spark, folder):
    rows = jobs.recommend_recipes(spark, folder).collect()
    got = {(r.pantry_id, r.rank): (r.recipe_id, round(r.match_score, 6),
                                   {k: tuple(v) for k, v in r.matched_relationships.items()})
           for r in rows}
    assert got == {
        (1, 1): (3, 0.75, {"egg": ("egg", "original"), "cheddar": ("cheese", "hyponym")}),
        (1, 2): (1, round(2 / 3, 6), {"tomato": ("tomato", "original"), "green onion": ("green onion", "original")}),
        (1, 3): (6, round(1 / 3, 6), {"vegetable": ("tomato", "hypernym")}),
        (2, 1): (5, round(1 / 3, 6), {"milk": ("milk", "original")}),
        (2, 2): (3, 0.25, {"cheddar": ("cheddar", "original")}),
        (3, 1): (6, round(2 / 3, 6), {"watercres": ("watercres", "original"), "": ("", "original")}),
        (4, 1): (6, round(1 / 3, 6), {"vegetable": ("aubergine", "hypernym")}),
        (6, 1): (1, round(1 / 3, 6), {"green onion": ("green onion", "original")}),
        (6, 2): (5, round(1 / 3, 6), {"milk": ("milk", "original")}),
    }
    matched = {(r.pantry_id, r.rank): r.matched_ingredients for r in rows}
    assert matched[(1, 1)] == ["egg", "cheddar", "egg"]


def test_nutrition(spark, folder):
    got = {(r.pantry_id, r.ingredient): (r.match, r.calories, r.protein, r.fat)
           for r in jobs.lookup_nutrition(spark, folder).collect()}
    assert got == {
        (1, "Tomato"): ("tomatoe", 18.0, 0.9, 0.0),
        (1, "spring onions"): ("green onion top", 27.0, 1.0, 0.0),
        (1, "eggs"): ("egg family", 143.0, 12.5, 0.0),
        (1, "cheese"): ("cheese family", 463.0, 28.12, 0.0),
        (2, "cheese"): ("cheese family", 463.0, 28.12, 0.0),
        (2, "cheddar"): ("cheese", 402.0, 25.0, 0.0),
        (2, "milk"): ("milk family", 463.0, 28.12, 0.0),
        (3, "watercress"): (None, None, None, None),
        (4, "aubergine"): ("eggplant", 25.0, None, 0.0),
        (4, "quinoa"): (None, None, None, None),
        (5, "xyz"): (None, None, None, None),
        (6, "scallion"): ("green onion top", 27.0, 1.0, 0.0),
        (6, "milk"): ("milk family", 463.0, 28.12, 0.0),
    }
    totals = {r.pantry_id: (r.matched_items, r.calories, r.protein)
              for r in jobs.total_nutrition(spark, folder).collect()}
    assert totals == {1: (4, 651.0, 42.52), 2: (3, 1328.0, 81.24), 3: (0, 0.0, 0.0), 4: (1, 25.0, None),
                      5: (0, 0.0, 0.0), 6: (2, 490.0, 29.12)}
