"""Clean a corpus and pack it into training sequences.

Each stage takes the documents that the stage before it kept.  All stages but
the last return documents; the last returns where each document's tokens lie in
the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loomkit.llm.decontamination import without_benchmark_text
from loomkit.llm.near_duplicates import one_of_each_group
from loomkit.llm.repeated_passages import first_occurrences
from loomkit.llm.sequence_packing import pack_documents
from loomkit.llm.shared_tables import stored
from loomkit.llm.token_ids import tokenizer_path
from loomkit.llm.toxicity import without_toxic_documents
from loomkit.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    return without_toxic_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one further up, already holds."""
    return first_occurrences(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of equal capacity."""
    return pack_documents(docs, tokenizer_path())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
