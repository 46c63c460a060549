"""Corpus jobs over a folder of Parquet tables.

Each job reads whole tables of ``data_dir`` and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    collocations,
    cover_tree,
    digest_index,
    language,
    line_quality,
    mixing,
    near_copies,
    repeated_passages,
    secrets,
    sentence_pieces,
    shards,
    toxicity,
    vector_codes,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Deals documents into folds by their id, so that models can be tested on rows they did not see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """Content of the SentencePiece model in ``tokenizer_dir``, by default the folder TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label and the one of each group that stays."""
    return cover_tree.link_embeddings(_table(spark, data_dir, "embeddings"), cosine=0.93)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that occur elsewhere."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents"), length=200).drop("kept")


def output_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 16 shards of nearly equal bytes, equal texts together."""
    found = shards.assign_shards(_table(spark, data_dir, "documents"), shards=16)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    documents = _table(spark, data_dir, "documents")
    labelled = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    found = toxicity.score_toxicity(documents, labelled)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    documents = _table(spark, data_dir, "documents")
    return secrets.find_secrets(documents, secrets.train(documents))


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of what they decode to."""
    found = sentence_pieces.encode_documents(_table(spark, data_dir, "documents"), piece_model(tokenizer_dir))
    digests = (F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return found.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of its sources to target weights takes."""
    return mixing.mix(_table(spark, data_dir, "documents"))[0]


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays."""
    return digest_index.find_copies(_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs and the one that stays."""
    return near_copies.group_near_copies(_table(spark, data_dir, "documents"), words=2, percent=80)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    documents = _table(spark, data_dir, "documents")
    found = language.identify(documents, language.train(documents.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that tell poor texts, and which documents are mostly content."""
    documents = _table(spark, data_dir, "documents")
    return line_quality.judge(documents, line_quality.train(documents, _table(spark, data_dir, "labels")))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.mine_phrases(_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings and the error that they make."""
    return vector_codes.compress(_table(spark, data_dir, "embeddings"))
