"""Text forms, rounding and similarity on hand-written vectors and random strings."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions import similarity, text

ALIASES = [("scallion", "green onion"), ("bean sprout", "mung bean"), ("confectioners sugar", "powdered sugar")]

# (input, basic form, canonical form, canonical form applied twice)
FORMS = [
    (" Fresh Basil (Chopped) ", "basil", "basil", "basil"),
    ("freshly ground pepper", "ly ground pepper", "ly ground pepper", "ly ground pepper"),
    ("all-purpose flour", "allpurpose flour", "allpurpose flour", "allpurpose flour"),
    ("red diced onion", "red  onion", "red  onion", "red  onion"),
    ("strawberries", "strawberries", "stberrie", "stberrie"),
    ("prawns", "prawns", "pns", "pns"),
    ("tomatoes", "tomatoes", "tomatoe", "tomatoe"),
    ("watercress", "watercress", "watercres", "watercre"),
    ("eggs, raw", "eggs raw", "eggs", "egg"),
    ("Scallions", "scallions", "green onion", "green onion"),
    ("bean sprouts", "bean sprouts", "mung bean", "mung bean"),
    ("smfreshall", "", "", ""),
    ("raw", "raw", "", ""),
    (" Tofu　silken\x1c", "tofu　silken", "tofu　silken", "tofu　silken"),
    ("gas", "gas", "gas", "gas"),
    ("glass", "glass", "glas", "gla"),
]


@pytest.fixture(scope="module")
def alias_map(spark):
    rows = spark.createDataFrame(ALIASES, "alias string, canonical string")
    return text.alias_map_column(rows)


def test_forms(spark, alias_map):
    df = spark.createDataFrame([(x,) for x, *_ in FORMS], "x string")
    once = df.select("x", text.basic_form("x").alias("basic"), text.canonical_form("x", alias_map).alias("c1"))
    twice = once.select("*", text.canonical_form("c1", alias_map).alias("c2"))
    got = {r.x: (r.basic, r.c1, r.c2) for r in twice.collect()}
    for x, basic, c1, c2 in FORMS:
        assert got[x] == (basic, c1, c2), x


def test_basic_form_of_null_is_empty(spark):
    df = spark.createDataFrame([(None,)], "x string")
    assert df.select(text.basic_form("x")).first()[0] == ""


def test_ingredient_list_parsing(spark, alias_map):
    cases = [
        ("' tomato', 'scallions', 'olive oil'", ["tomato", "green onion", "olive oil"]),
        ("' eggs', 'cheddar', 'butter', 'eggs'", ["egg", "cheddar", "butter", "egg"]),
        ("'watercress', 'vegetable', 'raw', ''", ["watercres", "vegetable", ""]),
        ("'strawberries', \"confectioners' sugar\", 'milk'", ["stberrie", "powdered sugar", "milk"]),
        ("", []),
        (None, []),
    ]
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(cases)], "i int, m string")
    df = df.select("i", alias_map.alias("am"), "m")
    got = {r.i: r.l for r in df.select("i", text.parse_ingredient_list(F.col("m"), F.col("am")).alias("l")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want


def test_master_ingredient_text(spark):
    df = spark.createDataFrame([("['fresh tomato', 'scallions', 'olive oil']",), ("[]",), (None,)], "x string")
    got = [r[0] for r in df.select(text.normalize_delimited("x")).collect()]
    assert got == ["' tomato', 'scallions', 'olive oil'", "", ""]


SCORES = [
    ("green onion", "green onion top", 100.0),
    ("oil olive", "olive oil", 100.0),
    ("tomato", "tomatoe", 1200 / 13),
    ("plate", "slate", 80.0),
    ("red onion", "green onion", 80.0),
    ("egg", "eggplant", 600 / 11),
    ("", "milk", 0.0),
]


WORDS = st.text(alphabet="abcdeo rté中", min_size=0, max_size=14)
