"""Partitioned Parquet datasets: month-scoped overwrite, snapshots, append, and typed read-back.

Overwrites are always dynamic and set on the writer, never on the session:
only the partitions present in the batch are replaced and every other
partition stays. A static overwrite would delete the whole dataset.

Before a partitioned write the rows are rebalanced on the partition columns.
With adaptive execution on, Spark splits a large partition into several
tasks and merges small ones, so a month holding a third of the batch is
written by many tasks in files of the advisory size instead of by one task,
and no task writes one small file per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.session import fresh_dir


#: Codec of every file written: zstd files are about a quarter smaller than those of Spark's default, snappy.
COMPRESSION = "zstd"
#: Options for files that are kept and read often: this level makes them another 4 % smaller than zstd's default, 3.
KEPT_FILES = {"compression": COMPRESSION, "parquet.compression.codec.zstd.level": "9"}


class StreamedDatasetError(ValueError):
    """A batch write was aimed at a dataset that a stream has written."""


def refuse_streamed(spark: SparkSession, path: str) -> None:
    """Raise if a stream has written ``path``.

    Readers of such a dataset follow the stream's own list of files: they would
    miss what a batch adds and fail on what it replaces.
    """
    log = spark._jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata")
    if log.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(log):
        raise StreamedDatasetError(f"{path} was written by a stream; give the batch run a root of its own")


def staged(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to the cluster's shared folder, for several outputs to read.

    Unlike cached rows they outlive lost executors, and filters and column selections reach the files.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_columns(schema: T.StructType, names: Sequence[str]) -> T.StructType:
    """The schema with further columns of text, as feeds with columns of their own bring them."""
    return T.StructType([*schema.fields, *[T.StructField(name, T.StringType()) for name in names]])


def rebalanced(df: DataFrame, partition_cols: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Rows of one partition value together, so that it gets few files; large ones are split again at run time."""
    if tasks:
        return df.repartition(tasks, *partition_cols)
    return df.hint("rebalance", *partition_cols)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], tasks: int | None = None, together: bool = False) -> None:
    """Replace exactly the partitions of ``path`` that occur in ``df``; a null value is a partition of its own.

    ``tasks`` is for tables with few rows per partition value but many
    values, such as report snapshots of a backfill: the rows are hashed on
    the partition columns into that many tasks, which adaptive execution
    keeps apart, so the one file per value is written by many tasks at once
    rather than all by one merged task. Each value still goes to one task,
    so this only suits tables whose partitions are small.

    ``together`` says that the rows of a partition are in few tasks already; they are not shuffled then.
    """
    refuse_streamed(df.sparkSession, path)
    (
        (df if together else rebalanced(df, partition_cols, tasks))
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Add the rows of ``df`` to ``path``; existing files are never touched."""
    refuse_streamed(df.sparkSession, path)
    rebalanced(df, partition_cols).write.mode("append").option("compression", COMPRESSION).partitionBy(*partition_cols).parquet(path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A dataset read back with an explicit schema, columns in schema order.

    Partition values come back with the schema's types, so a snapshot date
    stays text and the null partition reads as null. A dataset that was
    never written reads as an empty table of that schema.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])
