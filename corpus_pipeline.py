"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns the documents it keeps with all their columns.
The last stage returns the places of all pieces in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorcount.llm.exact_dedup import first_copies
from doorcount.llm.mixing import chosen_documents
from doorcount.llm.near_dedup import distinct_documents
from doorcount.llm.packing import pack
from doorcount.llm.shared import read, scratch_folder
from doorcount.llm.tokens import tokenizer_file
from doorcount.llm.toxicity import civil_documents


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, learnt from the labelled ones, finds toxic."""
    return civil_documents(docs, read(spark, folder, "documents"), read(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of documents with equal texts."""
    return first_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return distinct_documents(docs, shingle=5, percent=80)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards flatter shares of sources, languages and topics."""
    return chosen_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("toxicity", toxicity), ("exact dedup", exact_dedup), ("near dedup", near_dedup), ("mixing", mixing),
          ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each one's result written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
