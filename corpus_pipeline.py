"""Turns raw documents into token ids for model training, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return documents with
the columns they came with; the last returns their token ids. ``run`` writes each stage's result as
Parquet under the session's shared folder, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import digest_index, jobs, language, mixing, near_copies, sentence_pieces
from larder.session import new_table_path


def _kept(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents without those that were decided against; these are fewer than the kept ones."""
    return docs.join(decided.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: null and empty texts, and those without letters.

    Only the prediction ``und`` rejects a document, and only if the table has labels to learn languages from;
    without any, every document with a letter stays.
    """
    return language.keep_identified(docs, language.train(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return _kept(docs, digest_index.find_copies(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, by shingles of five words."""
    return _kept(docs, near_copies.group_near_copies(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws the sources by their weights; a document that is used twice has two rows."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return sentence_pieces.encode_documents(docs, jobs.piece_model()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
