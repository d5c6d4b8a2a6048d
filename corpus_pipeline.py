"""Prepares a folder's documents for training: good ones, each once, mixed by source and packed into sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundflow.llm import exact_copies, mixing, near_copies, packing, quality
from fundflow.llm.shared import new_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are too short, repeat themselves or are strewn with symbols."""
    return quality.keep_good(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one of the documents that are equal but for white space."""
    return exact_copies.keep_first(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group linked by similar texts."""
    return near_copies.keep_first(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, as often as the mix of sources uses them."""
    return mixing.training_order(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, which follow the order of the mix."""
    order = packing.file_order() if docs.inputFiles() else None
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k", batch=order)


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the documents, each reading what the one before has written to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
