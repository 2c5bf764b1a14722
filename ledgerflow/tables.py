"""Loading the input tables of a tables folder and building the shared stages from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.enrich import gold_rows, silver_rows
from ledgerflow.operators.gate import clean_rows, with_verdict
from ledgerflow.operators.ingest import bronze_sources, null_token_sources
from ledgerflow.sources.feeds import read_feeds

SOURCES = ["tech", "retail"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds as text with null tokens replaced."""
    return null_token_sources(read_feeds(spark, tables_dir))


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds typed."""
    return bronze_sources(read_feeds(spark, tables_dir))


def verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with the gate's verdict columns."""
    return with_verdict(bronze(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_rows(verdict(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(clean(spark, tables_dir))


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_rows(silver(spark, tables_dir))
