"""Explicit schemas and readers of the service's Parquet tables.

Every reader takes the folder holding the tables as an argument and applies an
explicit schema, so a shard with reordered or missing columns is aligned by
name rather than by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from larder.config import NUTRIENT_SOURCES


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_RECIPES = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("minutes", LongType()),
    ("contributor_id", LongType()),
    ("submitted", TimestampType()),
    ("tags", StringType()),
    ("nutrition", StringType()),
    ("n_steps", LongType()),
    ("steps", StringType()),
    ("description", StringType()),
    ("ingredients", StringType()),
    ("n_ingredients", LongType()),
    ("source_file", StringType()),
    ("ingested_at", TimestampType()),
)

PANTRIES = _schema(
    ("pantry_id", LongType()),
    ("user_id", LongType()),
    ("pantry_text", StringType()),
    ("created_at", TimestampType()),
    ("received_at", TimestampType()),
)

FOOD_CATALOG = _schema(
    ("food_order", LongType()),
    ("food_normalized", StringType()),
    *[(src, DoubleType()) for _, src in NUTRIENT_SOURCES],
)

LEXICON_SENSES = _schema(
    ("synset_id", LongType()), ("lemma", StringType()), ("pos", StringType()), ("lemma_order", IntegerType())
)
LEXICON_LINKS = _schema(("child_id", LongType()), ("parent_id", LongType()), ("link", StringType()))
LEXICON_EXCEPTIONS = _schema(("form", StringType()), ("base", StringType()))
INGREDIENT_FAMILIES = _schema(
    ("family", StringType()), ("family_order", IntegerType()), ("member", StringType()), ("member_order", IntegerType())
)
INGREDIENT_ALIASES = _schema(("alias", StringType()), ("canonical", StringType()))

SCHEMAS: dict[str, StructType] = {
    "raw_recipes": RAW_RECIPES,
    "pantries": PANTRIES,
    "food_catalog": FOOD_CATALOG,
    "lexicon_senses": LEXICON_SENSES,
    "lexicon_links": LEXICON_LINKS,
    "lexicon_exceptions": LEXICON_EXCEPTIONS,
    "ingredient_families": INGREDIENT_FAMILIES,
    "ingredient_aliases": INGREDIENT_ALIASES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shard_glob(data_dir: str, name: str) -> str:
    """Glob of the files that ``read_table`` reads, for file streams.

    A stream takes a folder or a glob, never the path of one file, and a table may be either.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table of ``data_dir`` with its explicit schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_catalog_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with the columns it actually has, for header handling."""
    return spark.read.parquet(table_path(data_dir, "food_catalog"))
