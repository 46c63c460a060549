"""Meal plans, spelling corrections and substitutes against the plain model."""

from __future__ import annotations

import os

import pytest

from larder.functions.aliases import AliasLookup
from larder.operators import suggest
from larder.operators.lexicon import Lexicon


def test_a_parent_with_very_many_children(spark):
    """Twenty thousand kinds of one thing; only the pair in the pantry is compared."""
    n = 20_000
    senses = spark.range(n).selectExpr("id as synset_id", "concat('kind', id) as lemma", "'n' as pos", "0 as lemma_order")
    links = spark.range(n).selectExpr("id as child_id", "-1L as parent_id", "'is_a' as link")
    lex = Lexicon(senses, links, spark.createDataFrame([], "form string, base string"))
    aliases = AliasLookup.of(spark.createDataFrame([], "alias string, canonical string"))
    recommended = spark.sql(
        "select 1L as pantry_id, 1 as rank, 5L as recipe_id, array('kind7', 'kind8', 'stone') as ingredients_list, "
        "map('kind8', named_struct('user_item', 'kind8', 'relation', 'original')) as matched_relationships"
    )
    items = spark.createDataFrame([(1, "Kind8", "kind8"), (2, "kind9", "kind9")], "pantry_id long, item string, term string")
    assert [tuple(r) for r in suggest.substitutes(recommended, items, aliases, lex).collect()] == [(1, 1, 5, 0, "kind7", "Kind8")]
