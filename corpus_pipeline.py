"""Preparation of a text corpus for training, in five stages.

Each stage takes the documents that the one before it left and returns documents with the same
columns; the last one returns tokens.  ``run`` writes every stage's result and reads it again,
so a lost executor never leads back past the last finished stage.  Documents are told apart by
``doc_id``, which must be there and unique; any other column may be null.  An empty table stays empty.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import byte_bpe, decontamination, languages, near_duplicates, substring_dedup
from cartlens.session import materialize

# Stands for texts that no learned language explains.
NO_LANGUAGE = "none of these"
# How sure that must be before a text goes.  A few rare words, as in a short text, don't reach it.
SURE = 1 - 1e-6


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, whatever their length.

    A text goes if it has no letter, or if it is a million times likelier when all pieces of the
    vocabulary are equally common than in any learned language.  Without labelled documents, all go.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    langs, likely = languages.learn_languages(docs, vocabulary)
    even = np.full((len(likely), 1), 1 / max(len(likely), 1))
    found = languages.predict_languages(docs, langs and [*langs, NO_LANGUAGE], np.hstack([likely, even]), vocabulary)
    unknown = (F.col("lang_pred") == "und") | (F.col("lang_pred") == NO_LANGUAGE) & (F.col("score") >= SURE)
    return found.filter(~unknown).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group of near duplicates.

    Documents without words are no duplicates and stay.
    """
    kept = near_duplicates.near_duplicate_groups(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents left without a word go.

    A document that loses nothing keeps its text as it was, with its line breaks.
    """
    cut = substring_dedup.remove_repeats(docs).filter("n_words > n_removed")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    rest = docs.drop("text", "n_chars")
    joined = cut.select("doc_id", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")).join(rest, "doc_id")
    return joined.select(docs.columns)


def without_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_contamination(docs, items).filter("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; ``intact`` tells whether decoding gives the text back."""
    model = byte_bpe.tokenizer_from_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"), model, decoded=True)
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("shared passages", without_shared_passages),
    ("test passages", without_test_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
