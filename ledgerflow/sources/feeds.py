"""Reading the raw sales feeds as text.

Feeds arrive either as CSV drops or as a Parquet table that keeps every CSV
field as text. Both are read with an explicit all-text schema bound by column
name, so a reordered file can never shift values into the wrong column, and
nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import DELIVERY_COLUMNS, FEED_CSV_COLUMNS, RUN_COLUMNS
from ledgerflow.sources.deliveries import MALFORMED_COLUMN, csv_fields

# Source name -> table name of its feed.
FEED_TABLES = {"tech": "feed_tech", "retail": "feed_retail"}

# How delivery metadata travels inside CSV files: arrival instants as ISO-8601
# text with their offset, so they read back to the same instant in any zone.
ARRIVAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV dialect shared by the writer and the reader: RFC 4180 quoting, values
# kept byte for byte (no whitespace trimming), UTF-8.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


class MissingColumnsError(ValueError):
    """A feed lacks columns the run needs; raised before anything is written."""


def feed_text_schema(columns: Iterable[str]) -> T.StructType:
    """All-text schema in the given column order; ``recebido_em`` stays a TIMESTAMP."""
    return T.StructType(
        [
            T.StructField(c, T.TimestampType() if c == "recebido_em" else T.StringType())
            for c in columns
        ]
    )


def parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in a Parquet dataset, read from its footer."""
    return spark.read.parquet(path).columns


def csv_header(spark: SparkSession, path: str, multi_line: bool = False) -> list[str]:
    """Column names from the header line of a CSV dataset."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
        .columns
    )


def missing_columns(columns: Iterable[str], required: Iterable[str] = RUN_COLUMNS) -> list[str]:
    """Required names absent from ``columns``, compared exactly, in required order."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(name: str, columns: Iterable[str], required: Iterable[str] = RUN_COLUMNS) -> None:
    missing = missing_columns(columns, required)
    if missing:
        raise MissingColumnsError(f"feed {name!r} lacks required columns: {', '.join(missing)}")


def read_feed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A feed stored as Parquet text columns plus delivery metadata, read by name."""
    present = parquet_columns(spark, path)
    wanted = [c for c in FEED_CSV_COLUMNS + DELIVERY_COLUMNS if c in present]
    return spark.read.schema(feed_text_schema(wanted)).parquet(path)


def read_feed_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """CSV files with a header, every column as text, bound by the header's names.

    A record with more fields than the header keeps its text in ``registro`` and has
    nulls in all columns, so the quality gate rejects it instead of passing a trimmed row.
    Fields that a record lacks are null.

    ``arquivo`` comes from the file name and ``recebido_em`` from the file's
    modification time unless the files carry them as columns. ``multi_line``
    allows quoted line breaks, which feeds may hold, but stops Spark from splitting
    a file; turn it off for large files known to have none.
    """
    header = csv_header(spark, path, multi_line)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*header, MALFORMED_COLUMN)])
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("mode", mode)
        .option("columnNameOfCorruptRecord", MALFORMED_COLUMN)
        .option("columnPruning", "false")  # a record's fields are only counted when all are read
        .schema(schema)
        .csv(path)
    )
    malformed = F.size(csv_fields(F.col(MALFORMED_COLUMN))) > len(header)
    df = df.select(
        *[F.when(malformed, None).otherwise(F.col(f"`{c}`")).alias(c) for c in header],
        F.when(malformed, F.col(MALFORMED_COLUMN)).alias(MALFORMED_COLUMN),
        "_metadata",
    )
    if "arquivo" not in header:
        df = df.withColumn("arquivo", F.col("_metadata.file_name"))
    if "recebido_em" in header:
        df = df.withColumn("recebido_em", F.to_timestamp("recebido_em", ARRIVAL_FORMAT))
    else:
        df = df.withColumn("recebido_em", F.col("_metadata.file_modification_time"))
    return df.drop("_metadata")


def feed_paths(tables_dir: str) -> dict[str, str]:
    """Source name -> Parquet path of its feed inside a tables folder."""
    return {source: f"{tables_dir}/{table}.parquet" for source, table in FEED_TABLES.items()}


def read_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both feeds of a tables folder, as text, keyed by source name."""
    return {source: read_feed_parquet(spark, path) for source, path in feed_paths(tables_dir).items()}


def header_report(spark: SparkSession, columns_by_source: Mapping[str, Iterable[str]]) -> DataFrame:
    """One row per source with the required column names it lacks (empty when none)."""
    rows = [(source, missing_columns(cols)) for source, cols in columns_by_source.items()]
    schema = T.StructType(
        [T.StructField("fonte", T.StringType()), T.StructField("faltando", T.ArrayType(T.StringType()))]
    )
    return spark.createDataFrame(rows, schema)
