"""Turns raw documents into encoded training text in five stages.

Each stage takes the documents that the stage before it kept and returns a
DataFrame, which is written as Parquet and read again by the next stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from discflow.llm.mixing import mixed_documents
from discflow.llm.near_duplicates import keep_one_of_each
from discflow.llm.pieces import encoded_documents
from discflow.llm.rules import keep_good
from discflow.llm.toxicity import drop_toxic
from discflow.session import job_dir


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents by the weighted lexicon learned from the labels."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail a quality rule."""
    return keep_good(docs)


def keep_one_document_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares, repeating documents where needed."""
    return mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into pieces, with a check that they decode again."""
    return encoded_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic_documents),
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_document_of_each),
    ("source_mix", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's output stays below the
    session's shared folder, in a folder of this run."""
    folder = f"{job_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
