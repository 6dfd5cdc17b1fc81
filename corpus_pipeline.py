"""From raw documents to training sequences, in five stored stages.

Each stage reads what the one before it kept and writes a Parquet table in the
session's shared folder, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.near_duplicates import keep_one_of_each_group
from ledgerflow.llm.packing import WORD_TOKENIZER, pack_documents
from ledgerflow.llm.quality import keep_good_documents
from ledgerflow.llm.repeated_passages import cut_repeated_passages
from ledgerflow.llm.storage import stored
from ledgerflow.llm.toxicity import drop_toxic_documents, train_on_folder
from ledgerflow.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model of the folder's labels."""
    return drop_toxic_documents(docs, train_on_folder(spark, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the corpus policy."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    return cut_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and cut them into full sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("toxicity", toxicity),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
