"""Records of CSV deliveries through the quality gate, and what becomes of each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.enrich import with_calendar
from ledgerflow.operators.gate import verdict_sql, with_verdict
from ledgerflow.operators.ingest import cast_columns, date_cast_sql, numeric_cast_sql
from ledgerflow.schema import (
    BRONZE_COLUMNS,
    DATE_COLUMN,
    FEED_CSV_COLUMNS,
    MALFORMED,
    MALFORMED_REASON,
    NULL_TOKENS,
    NUMERIC_COLUMNS,
    QUARANTINE_COLUMNS,
    REJECTION_REASON,
    SILVER_COLUMNS,
)
from ledgerflow.sources.deliveries import DELIVERED_FIELDS_SQL, MALFORMED_COLUMN, delivered_text


def judged_deliveries(deliveries: DataFrame, extras: Mapping[str, str]) -> DataFrame:
    """Every data record of the deliveries, typed, with the gate's verdict.

    A record with too many fields has only nulls, so the gate rejects it; it is reported as malformed alone.
    """
    verdict = with_verdict(cast_columns(delivered_text(deliveries, extras)))
    malformed = F.col(MALFORMED_COLUMN).isNotNull()
    return with_calendar(verdict).withColumn("failed_rules", F.when(malformed, F.array(F.lit(MALFORMED))).otherwise(F.col("failed_rules")))


def accepted_records(judged: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """The accepted records in the silver layout, followed by the columns that only some files have."""
    return judged.where("not rejeitada").select(*SILVER_COLUMNS, *extras)


def refused_records(judged: DataFrame, run_date: str, extras: Sequence[str] = ()) -> DataFrame:
    """The rejected records as the quarantine keeps them, each with its reason and a malformed one with its text."""
    malformed = F.col(MALFORMED_COLUMN).isNotNull()
    reason = F.when(malformed, F.lit(MALFORMED_REASON)).otherwise(F.lit(REJECTION_REASON))
    stamped = judged.where("rejeitada").withColumns({"motivo_rejeicao": reason, "execution_date": F.lit(run_date)})
    return stamped.select(*QUARANTINE_COLUMNS, *extras, MALFORMED_COLUMN)


def destinations(silver: DataFrame, quarantine: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Stored silver and quarantine rows of deliveries in one table; ``destino`` names the dataset that holds the row."""
    columns = [*SILVER_COLUMNS, *extras]
    accepted = silver.select(*columns, F.lit("silver").alias("destino"), F.array().cast("array<string>").alias("failed_rules"))
    return accepted.unionByName(with_calendar(quarantine).select(*columns, F.lit("quarantine").alias("destino"), "failed_rules"))


# DuckDB statement of the same result for the columns that the headers of ``feed_files`` have, used by the tests.

_EXTRAS = ("canal_venda", "observacao")
_TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _typed_sql(c: str) -> str:
    if c in NUMERIC_COLUMNS:
        return f"{numeric_cast_sql(c)} AS {c}"
    return f"{date_cast_sql(c)} AS {c}" if c == DATE_COLUMN else c


_CLEARED_SQL = ", ".join(f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in (*FEED_CSV_COLUMNS, *_EXTRAS))
_TYPED_SQL = f"""
SELECT {", ".join(map(_typed_sql, (*BRONZE_COLUMNS, *_EXTRAS)))}, malformado
FROM (SELECT fonte, arquivo, recebido_em, malformado, {_CLEARED_SQL} FROM ({DELIVERED_FIELDS_SQL}) AS fields) AS cleared
"""

CSV_DELIVERY_RUN_SQL = f"""
SELECT {", ".join(BRONZE_COLUMNS)}, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes, canal_venda, observacao,
       CASE WHEN rejeitada THEN 'quarantine' ELSE 'silver' END AS destino,
       CASE WHEN malformado THEN ['malformed'] ELSE failed_rules END AS failed_rules
FROM ({verdict_sql(_TYPED_SQL)}) AS v
"""
