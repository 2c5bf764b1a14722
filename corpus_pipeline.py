"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.exact_copies import drop_copies
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.near_copies import drop_near_copies
from ledgerflow.llm.packing import pack_texts
from ledgerflow.llm.quality import keep_good
from ledgerflow.llm.text import written
from ledgerflow.tables import table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return keep_good(docs)


def exact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of the documents whose texts are equal but for the case of A to Z."""
    return drop_copies(docs)


def near(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group linked by five-word shingles that are 80 % alike."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share of the words."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence."""
    return pack_texts(docs)


STAGES = [("quality rules", quality), ("exact copies", exact), ("near copies", near), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the ``documents`` of a tables folder; each is written before the next reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
