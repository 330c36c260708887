"""From raw documents to token ids of clean, distinct training texts.

Each stage takes the documents that the one before kept, as a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import bpe, decontamination, near_duplicates, quality
from skyledger.llm.storage import stored
from skyledger.tables import table_path


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a quality model, trained on the labelled ones, accepts."""
    return quality.accepted_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (5-word shingles, similarity 0.8)."""
    return near_duplicates.first_of_each_group(docs)


def unseen_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(
        docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("quality classifier", good_texts),
    ("near-duplicate removal", distinct_texts),
    ("benchmark decontamination", unseen_texts),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "-"))
    return docs
