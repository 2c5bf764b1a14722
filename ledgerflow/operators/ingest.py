"""Bronze: raw feed text with null tokens replaced and the five typed columns cast.

All work is one projection per source followed by a UNION ALL, so the scan,
the token replacement and the casts run in a single code-generated stage with
no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.casting import lenient_double, lenient_timestamp_ntz, null_token_literals, null_tokens_to_null
from ledgerflow.schema import (
    DATE_COLUMN,
    DELIVERY_COLUMNS,
    FEED_CSV_COLUMNS,
    NULL_TOKENS,
    NUMERIC_COLUMNS,
    SOURCE_COLUMN,
)


def scan_null_tokens(text: DataFrame, source: str) -> DataFrame:
    """One source's text rows tagged with ``fonte``, null tokens turned into nulls, nothing cast.

    A CSV column the file lacks is null; the batch run checks beforehand
    that every column it needs is present.
    """
    present = set(text.columns)
    tokens = null_token_literals()
    missing = F.lit(None).cast("string")

    def field(c: str):
        return null_tokens_to_null(F.col(c), tokens) if c in present else missing

    return text.select(
        F.lit(source).alias(SOURCE_COLUMN),
        *[field(c).alias(c) for c in FEED_CSV_COLUMNS],
        *[F.col(c) for c in DELIVERY_COLUMNS],
    )


def cast_columns(df: DataFrame) -> DataFrame:
    """Cast the numeric columns and the sale date leniently; every other column is untouched."""
    casts = {c: lenient_double(F.col(c)) for c in NUMERIC_COLUMNS}
    casts[DATE_COLUMN] = lenient_timestamp_ntz(F.col(DATE_COLUMN))
    return df.withColumns(casts)


def bronze(text: DataFrame, source: str) -> DataFrame:
    """Typed bronze rows of one source."""
    return cast_columns(scan_null_tokens(text, source))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from one input is null there."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def bronze_sources(texts: Mapping[str, DataFrame]) -> DataFrame:
    """Typed bronze rows of every source, stacked."""
    return union_all([bronze(df, source) for source, df in texts.items()])


def null_token_sources(texts: Mapping[str, DataFrame]) -> DataFrame:
    """Text rows of every source with null tokens replaced, stacked."""
    return union_all([scan_null_tokens(df, source) for source, df in texts.items()])


# DuckDB statements of the same results over views named after the tables,
# used by the tests as an independent statement of what the code computes.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _null_token_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


def numeric_cast_sql(expr: str) -> str:
    """DuckDB expression of :func:`lenient_double` applied to ``expr``."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def date_cast_sql(expr: str) -> str:
    """DuckDB expression of :func:`lenient_timestamp_ntz` applied to ``expr``."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN CASE WHEN length({expr}) = 19 THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') "
        f"ELSE try_strptime({expr}, '%Y-%m-%d') END END)"
    )


def _tokens_select(table: str, source: str) -> str:
    cols = ", ".join(_null_token_sql(c) for c in FEED_CSV_COLUMNS)
    return f"SELECT '{source}' AS fonte, {cols}, arquivo, recebido_em FROM {table}"


NULL_TOKEN_SCAN_SQL = f"{_tokens_select('feed_tech', 'tech')} UNION ALL {_tokens_select('feed_retail', 'retail')}"

_CAST_LIST = ", ".join(
    [SOURCE_COLUMN]
    + [
        f"{numeric_cast_sql(c)} AS {c}" if c in NUMERIC_COLUMNS else (f"{date_cast_sql(c)} AS {c}" if c == DATE_COLUMN else c)
        for c in FEED_CSV_COLUMNS
    ]
    + list(DELIVERY_COLUMNS)
)

BRONZE_INGEST_SQL = f"SELECT {_CAST_LIST} FROM ({NULL_TOKEN_SCAN_SQL}) AS tokens"
