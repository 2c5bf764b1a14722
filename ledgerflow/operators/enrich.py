"""Silver and gold rows: calendar columns, stacking of sources, line cost and margin.

All projections and a UNION ALL; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import sale_month, sale_year
from ledgerflow.operators.gate import QUALITY_GATE_SQL
from ledgerflow.operators.ingest import BRONZE_INGEST_SQL, union_all
from ledgerflow.schema import GOLD_COLUMNS, SILVER_COLUMNS


def with_calendar(clean: DataFrame) -> DataFrame:
    """Adds ``ano`` and ``mes`` of the sale date, both null for undated rows."""
    return clean.withColumns({"ano": sale_year(F.col("data")), "mes": sale_month(F.col("data"))})


def silver_rows(clean: DataFrame) -> DataFrame:
    """Clean rows in the silver layout."""
    return with_calendar(clean).select(*SILVER_COLUMNS)


def with_margin(silver: DataFrame) -> DataFrame:
    """Adds ``custo_total`` = unit cost x quantity and ``margem_bruta_valor`` = stated total - line cost."""
    line_cost = F.col("custo_unitario") * F.col("quantidade")
    return silver.withColumns(
        {"custo_total": line_cost, "margem_bruta_valor": F.col("valor_total_transacao") - line_cost}
    )


def gold_rows(silver: DataFrame) -> DataFrame:
    """Silver rows of all sources with line cost and margin, in the gold layout."""
    return with_margin(silver).select(*GOLD_COLUMNS)


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL of any number of tables aligned by column name, duplicates kept.

    The output has every column of any input; a row is null in the columns
    its input lacks. Nothing is cast or de-duplicated.
    """
    return union_all(list(frames))


# DuckDB statements of the same results, used by the tests.

SILVER_BUILD_SQL = f"""
SELECT *, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes
FROM ({QUALITY_GATE_SQL}) AS clean
"""

GOLD_CONSOLIDATED_SQL = f"""
SELECT *, custo_unitario * quantidade AS custo_total,
       valor_total_transacao - custo_unitario * quantidade AS margem_bruta_valor
FROM ({SILVER_BUILD_SQL}) AS silver
"""

UNION_SOURCES_SQL = f"""
SELECT * FROM ({BRONZE_INGEST_SQL}) AS b
UNION ALL BY NAME
SELECT * FROM silver_archive
"""
