"""Words, letter case and written intermediate tables, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import fresh_dir

#: What separates words: the space and the control characters from tab to carriage return.
SEPARATORS = " \\t-\\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character alone.

    In a text of single-byte characters ``lower`` does just that, at a third of the cost.
    """
    one_byte_each = F.octet_length(text) == F.char_length(text)
    return F.when(one_byte_each, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, separators: str = SEPARATORS) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the cluster's shared folder and read back.

    Lost executors then cost no more than their own tasks, the rows are computed once for several
    readers, and Spark knows their true size when it picks a join.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of ``text``, a longer text in one of its own, so that memory stays bounded."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:], strict=False) if start < end)
