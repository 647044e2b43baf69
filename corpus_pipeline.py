"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes what the one before kept. Its result is written as Parquet and read again, so a stage that
fails can be run again on its own and no plan grows over several stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kmpost.llm import curve_packing, near_duplicates, personal_data, source_mixing, toxicity
from kmpost.llm.queries import TOXIC_FROM
from kmpost.llm.tokenization import tokenizer_file
from kmpost.session import scratch_dir
from kmpost.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.clean_documents(docs, model, TOXIC_FROM)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates: the one with the smallest doc_id."""
    return near_duplicates.distinct_documents(spark, docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts; keeps all documents."""
    return personal_data.redacted_documents(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's share of words, repeating documents of small sources."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return curve_packing.pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed sequences."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
