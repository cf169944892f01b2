"""A corpus made ready for training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays, documents
that hold benchmark passages go, personal data is replaced, and what is left is packed
into training sequences.  Each stage works on all that the one before it kept; its
result is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import attach, materialize, table
from lotwise.llm.decontamination import contamination
from lotwise.llm.ngram_join import similar_documents
from lotwise.llm.packing import pack_documents
from lotwise.llm.privacy import replace_personal_data, surrogate_key
from lotwise.llm.toxicity import held_out, score_documents, train_model


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the documents whose doc_id is in ``rejected``."""
    marked = materialize(rejected.select("doc_id").distinct().withColumn("__rejected", F.lit(True)), "rejected")
    return attach(docs, marked, "doc_id").where("__rejected is null").select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds toxic."""
    model = train_model(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return _without(docs, score_documents(docs, model).where("score >= 0.5"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, similar_documents(docs).where("doc_id != component_id"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth or more."""
    return _without(docs, contamination(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; n_chars follows the new text."""
    new = replace_personal_data(docs, surrogate_key())
    if "n_chars" in docs.columns:
        changed = F.length("text").cast(docs.schema["n_chars"].dataType)
        new = new.withColumn("n_chars", F.when(F.col("n_replaced") > 0, changed).otherwise(F.col("n_chars")))
    return new.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("personal_data", replace_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
