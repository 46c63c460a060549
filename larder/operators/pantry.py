"""Pantry requests split into items.

A pantry is one comma-separated text.  Rows with the same ``pantry_id`` are
repeated deliveries of one request, so pantries are deduplicated by id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import text
from larder.functions.aliases import AliasLookup


def unique_pantries(pantries: DataFrame) -> DataFrame:
    """One row per pantry id (repeats are identical copies)."""
    return pantries.select("pantry_id", "pantry_text").dropDuplicates(["pantry_id"])


def pantry_pieces(pantries: DataFrame) -> DataFrame:
    """Every comma piece with its 0-based position; null text gives no rows."""
    return pantries.select(
        "pantry_id", F.posexplode(F.split(F.col("pantry_text"), ",", -1)).alias("item_pos", "piece")
    )


def nutrition_items(pantries: DataFrame) -> DataFrame:
    """Stripped, non-blank items with original case, as nutrition lookup uses them."""
    pieces = pantry_pieces(unique_pantries(pantries))
    return pieces.select("pantry_id", "item_pos", text.py_strip(F.col("piece")).alias("item")).where(
        F.col("item") != F.lit("")
    )


def recommend_items(pantries: DataFrame, aliases: AliasLookup) -> DataFrame:
    """Canonical items (shown) and terms (matched) for recommendation, blanks kept."""
    pieces = pantry_pieces(unique_pantries(pantries))
    items = aliases.with_canonical(pieces, "piece", "item")
    terms = aliases.with_canonical(items, "item", "term")
    return terms.select("pantry_id", "item_pos", "item", "term")


def alias_items(pantries: DataFrame, aliases: AliasLookup) -> DataFrame:
    """Lower-cased, stripped, non-blank items and their alias substitution."""
    pieces = pantry_pieces(unique_pantries(pantries))
    items = pieces.select("pantry_id", "item_pos", text.lower_strip(F.col("piece")).alias("item")).where(
        F.col("item") != F.lit("")
    )
    if aliases.inline:
        return items.withColumn("resolved", text.substitute_alias(F.col("item"), aliases.alias_map))
    table = aliases.aliases.select(F.col("alias"), F.col("canonical"))
    joined = items.join(table, items["item"] == table["alias"], "left")
    return joined.select("pantry_id", "item_pos", "item", F.coalesce(F.col("canonical"), F.col("item")).alias("resolved"))
