"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents its predecessor kept and
the folder of tables. ``run`` writes each stage's result to the checkpoint folder
and reads it back for the next, so a lost executor repeats one stage's work only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climawatch import workspace
from climawatch.llm import contamination, near_duplicates, packing, personal_data, tokens, toxicity
from climawatch.sources import tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model learned from the labels calls toxic."""
    return toxicity.without_toxic(docs, tables.read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    return contamination.without_benchmark(docs, tables.read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return personal_data.without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack_documents(docs, tokens.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = workspace.new_location(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
