"""From raw documents to packed training sequences, stage by stage.

Every stage is written under the session's shared folder and read back before
the next one, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import mixing, near_duplicates, packing, personal_data, toxicity
from feedloom.plans._io import persist
from feedloom.tables import table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with toxic spans, as the labels beside the documents teach."""
    labels = table(spark, folder, "labels")
    return toxicity.drop_toxic(docs, toxicity.fitted(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents until the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces of full training sequences, with their token ids."""
    return packing.pack(spark, docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the pieces of the packed sequences, with their token ids."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = persist(spark, stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs
