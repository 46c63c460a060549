"""Nutrition catalog preparation: header names, rounded measures, one row per name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from larder.config import NUTRIENT_SOURCES, NUTRIENTS
from larder.functions import text
from larder.functions.aliases import AliasLookup
from larder.functions.numeric import round2
from larder.session import materialize


def clean_header(name: str) -> str:
    """Strip, lower-case, spaces to '_', parentheses deleted."""
    return name.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


def clean_column_names(spark: SparkSession, columns: list[str]) -> DataFrame:
    """One row per header in table order with its clean name and nutrient name."""
    nutrient_of = {src: name for name, src in NUTRIENT_SOURCES}
    rows = []
    for i, c in enumerate(columns, start=1):
        clean = clean_header(c)
        rows.append((i, c, clean, nutrient_of.get(clean)))
    schema = StructType(
        [
            StructField("position", IntegerType()),
            StructField("source", StringType()),
            StructField("clean", StringType()),
            StructField("nutrient", StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def with_clean_headers(catalog: DataFrame) -> DataFrame:
    return catalog.toDF(*[clean_header(c) for c in catalog.columns])


def nutrient_columns(catalog: DataFrame) -> list:
    """The nine measures under short names, rounded; NaN is null, an absent column gives 0."""
    present = set(catalog.columns)
    cols = []
    for name, src in NUTRIENT_SOURCES:
        if src in present:
            value = F.col(src).cast("double")
            cols.append(round2(F.when(~F.isnan(value), value)).alias(name))
        else:
            cols.append(F.lit(0.0).alias(name))
    return cols


def project_nutrients(catalog: DataFrame) -> DataFrame:
    return with_clean_headers(catalog).select(F.col("food_order"), *nutrient_columns(with_clean_headers(catalog)))


def canonical_names(catalog: DataFrame, aliases: AliasLookup) -> DataFrame:
    """food_order, food_normalized as stored and its canonical form; null names dropped."""
    named = catalog.where(F.col("food_normalized").isNotNull()).select("food_order", "food_normalized")
    return aliases.with_canonical(named, "food_normalized", "canonical").select(
        "food_order", "food_normalized", "canonical"
    )


def prepare_catalog(catalog: DataFrame, aliases: AliasLookup) -> DataFrame:
    """One row per canonical name from its earliest row, with rounded measures."""
    cat = with_clean_headers(catalog).where(F.col("food_normalized").isNotNull())
    staged = cat.select("food_order", "food_normalized", *nutrient_columns(cat))
    canon = aliases.with_canonical(staged, "food_normalized", "canonical")
    best = canon.groupBy("canonical").agg(F.min(F.struct("food_order", *NUTRIENTS)).alias("b"))
    return best.select(
        F.col("canonical").alias("food_normalized"),
        F.col("b.food_order").alias("food_order"),
        *[F.col(f"b.{n}").alias(n) for n in NUTRIENTS],
    )


def first_row_per_food(catalog: DataFrame, aliases: AliasLookup) -> DataFrame:
    names = canonical_names(catalog, aliases)
    return names.groupBy("canonical").agg(F.min("food_order").alias("food_order"), F.count(F.lit(1)).alias("rows"))


def plural_rule(catalog: DataFrame, aliases: AliasLookup) -> DataFrame:
    named = catalog.where(F.col("food_normalized").isNotNull())
    base = named.select("food_order", text.basic_form(F.col("food_normalized"), aliases.cfg).alias("base"))
    return base.select("food_order", "base", text.strip_plural(F.col("base")).alias("singular"))


def canonical_fixpoint(catalog: DataFrame, aliases: AliasLookup) -> DataFrame:
    """Apply the canonical form until it no longer changes; count changing passes.

    Each round transforms only the rows still changing and is checkpointed; the
    loop length is the largest number of passes, not the data size.  Aliases
    that lead back to an earlier value have no end, which raises an error.
    """
    moving = catalog.where(F.col("food_normalized").isNotNull()).select(
        "food_order", F.col("food_normalized").alias("value"), F.array().cast("array<string>").alias("earlier")
    )
    done = []
    while True:
        active = materialize(aliases.with_canonical(moving, "value", "next"))
        ended = F.col("next") == F.col("value")
        done.append(active.where(ended).select("food_order", F.col("value").alias("fixpoint"), F.size("earlier").alias("passes")))
        going = active.where(~ended)
        loop = going.where(F.array_contains("earlier", F.col("next"))).select("value", "next").first()
        if loop:
            raise ValueError(f"aliases lead in a circle: {loop['value']!r} becomes {loop['next']!r} again")
        if going.isEmpty():
            return reduce(DataFrame.unionByName, done)
        moving = going.select(
            "food_order", F.col("next").alias("value"), F.array_append("earlier", F.col("value")).alias("earlier")
        )
