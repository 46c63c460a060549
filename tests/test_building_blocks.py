"""The smaller jobs against the plain-Python model on the small and odd tables."""

from __future__ import annotations

import os

import pytest

from larder.operators.catalog import clean_column_names
from larder.plans import jobs


def test_clean_column_names(spark):
    headers = ["food_normalized", " Protein (g per 100g)", "Iron_mg_per_100g", "Notes (Old) "]
    got = [tuple(r) for r in clean_column_names(spark, headers).orderBy("position").collect()]
    assert got == [
        (1, "food_normalized", "food_normalized", None),
        (2, " Protein (g per 100g)", "protein_g_per_100g", "protein"),
        (3, "Iron_mg_per_100g", "iron_mg_per_100g", "iron"),
        (4, "Notes (Old) ", "notes_old", None),
    ]
