"""Audit tables over the ingest and the gate: what failed, where and why.

Every audit is a grouped aggregation with map-side partial aggregation, or a
projection; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_index, utc_month_index
from ledgerflow.functions.casting import lenient_double, lenient_timestamp_ntz
from ledgerflow.operators.enrich import SILVER_BUILD_SQL
from ledgerflow.operators.gate import BRONZE_VERDICT_SQL, QUALITY_GATE_SQL, verdict_sql
from ledgerflow.operators.ingest import NULL_TOKEN_SCAN_SQL, date_cast_sql, numeric_cast_sql
from ledgerflow.schema import CAST_COLUMNS, NUMERIC_COLUMNS, RULE_NAMES, RUN_COLUMNS, SILVER_COLUMNS


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def reject_counts(verdict: DataFrame, sources: list[str]) -> DataFrame:
    """Per source: rows read, clean and rejected; every listed source appears, zero or not."""
    counts = verdict.groupBy("fonte").agg(
        F.count(F.lit(1)).alias("linhas"), _count_if(F.col("rejeitada")).alias("rejeitadas")
    )
    listed = verdict.sparkSession.createDataFrame([(s,) for s in sources], "fonte string")
    return (
        listed.join(counts, "fonte", "left")
        .select(
            "fonte",
            F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
            (F.coalesce("linhas", F.lit(0)) - F.coalesce("rejeitadas", F.lit(0))).cast("bigint").alias("limpas"),
            F.coalesce("rejeitadas", F.lit(0)).cast("bigint").alias("rejeitadas"),
        )
    )


def rule_failure_counts(verdict: DataFrame, sources: list[str], rules: tuple[str, ...] = RULE_NAMES) -> DataFrame:
    """Per source and rule: rows failing that rule; a row failing several counts under each."""
    wide = verdict.groupBy("fonte").agg(*[_count_if(F.col(f"falha_{r}")).alias(r) for r in rules])
    stacked = wide.select(
        "fonte",
        F.explode(F.array(*[F.struct(F.lit(r).alias("regra"), F.col(r).alias("linhas")) for r in rules])).alias("x"),
    ).select("fonte", "x.regra", "x.linhas")
    spark = verdict.sparkSession
    grid = spark.createDataFrame([(s, r) for s in sources for r in rules], "fonte string, regra string")
    return grid.join(stacked, ["fonte", "regra"], "left").select(
        "fonte", "regra", F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas")
    )


def file_reject_summary(verdict: DataFrame) -> DataFrame:
    """Per source file: arrival, rows read, clean, rejected, and failures per rule."""
    return verdict.groupBy("fonte", "arquivo").agg(
        F.min("recebido_em").alias("recebido_em"),
        F.count(F.lit(1)).alias("linhas"),
        _count_if(~F.col("rejeitada")).alias("limpas"),
        _count_if(F.col("rejeitada")).alias("rejeitadas"),
        _count_if(F.col("falha_required")).alias("falhas_required"),
        _count_if(F.col("falha_positive")).alias("falhas_positive"),
        _count_if(F.col("falha_reconcile")).alias("falhas_reconcile"),
    )


def cast_failure_profile(tokens: DataFrame, sources: list[str]) -> DataFrame:
    """Per source and cast column: values present as text, and how many of them the cast nulls."""
    casts = {c: (lenient_timestamp_ntz(F.col(c)) if c == "data" else lenient_double(F.col(c))) for c in CAST_COLUMNS}
    aggs = []
    for c in CAST_COLUMNS:
        aggs.append(F.count(F.col(c)).alias(f"{c}__com_texto"))
        aggs.append(_count_if(F.col(c).isNotNull() & casts[c].isNull()).alias(f"{c}__falhas"))
    wide = tokens.groupBy("fonte").agg(*aggs)
    stacked = wide.select(
        "fonte",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("coluna"),
                        F.col(f"{c}__com_texto").alias("com_texto"),
                        F.col(f"{c}__falhas").alias("falhas"),
                    )
                    for c in CAST_COLUMNS
                ]
            )
        ).alias("x"),
    ).select("fonte", "x.*")
    spark = tokens.sparkSession
    grid = spark.createDataFrame([(s, c) for s in sources for c in CAST_COLUMNS], "fonte string, coluna string")
    return grid.join(stacked, ["fonte", "coluna"], "left").select(
        "fonte",
        "coluna",
        F.coalesce("com_texto", F.lit(0)).cast("bigint").alias("com_texto"),
        F.coalesce("falhas", F.lit(0)).cast("bigint").alias("falhas"),
    )


def numeric_cast_map(tokens: DataFrame) -> DataFrame:
    """Every distinct non-null text of the numeric columns with its parsed value and row count.

    Each row is unpivoted into (column, text) pairs and counted: the
    partial aggregation collapses repeated texts inside each task before
    the shuffle, so a text that fills a third of the table costs one row
    per task.
    """
    pairs = tokens.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("texto")) for c in NUMERIC_COLUMNS])).alias("x")
    ).select("x.coluna", "x.texto")
    return (
        pairs.filter(F.col("texto").isNotNull())
        .groupBy("coluna", "texto")
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select("coluna", "texto", lenient_double(F.col("texto")).alias("valor"), "linhas")
    )


def date_cast_map(tokens: DataFrame) -> DataFrame:
    """Every distinct non-null sale-date text with its parsed timestamp and row count."""
    return (
        tokens.filter(F.col("data").isNotNull())
        .groupBy(F.col("data").alias("texto"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select("texto", lenient_timestamp_ntz(F.col("texto")).alias("valor"), "linhas")
    )


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Per source and sale month: clean rows whose file arrived in a later UTC month."""
    late = silver.filter(
        F.col("data").isNotNull()
        & (month_index(F.col("ano"), F.col("mes")) < utc_month_index(F.col("recebido_em")))
    )
    return late.groupBy("fonte", "ano", "mes").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("arquivo").alias("arquivos"),
        F.min("recebido_em").alias("primeira_chegada"),
        F.max("recebido_em").alias("ultima_chegada"),
    )


def duplicate_transactions(clean: DataFrame) -> DataFrame:
    """Transaction ids on more than one clean row: rows, distinct versions and sources.

    A version is a row without its delivery metadata, shuffled as a 64-bit
    hash instead of its columns and only compared with versions of its own id.
    Both steps are partial aggregations, so an id repeated on a third of all
    rows never lands in one task as raw rows.
    """
    version_cols = [c for c in clean.columns if c not in ("arquivo", "recebido_em")]
    # The hash passes over nulls, so it also gets which columns are null.
    version = F.xxhash64(*version_cols, *[F.isnull(c) for c in version_cols])
    versions = clean.groupBy("id_transacao", "fonte", version.alias("versao")).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id_transacao")
        .agg(
            F.sum("n").cast("bigint").alias("ocorrencias"),
            F.count(F.lit(1)).alias("versoes"),
            # At most one entry per source feed, so the set stays small, and
            # unlike a distinct count it needs no extra shuffle by (id, source).
            F.size(F.collect_set("fonte")).cast("bigint").alias("fontes"),
        )
        .filter(F.col("ocorrencias") > 1)
    )


def overwrite_impact(batch_silver: DataFrame, archive: DataFrame) -> DataFrame:
    """Per source and month of the batch: batch rows, and archive rows the month overwrite removes.

    Both sides are aggregated to one row per (fonte, ano, mes) before the
    join, so the join is between two small tables; null months match each
    other through a null-safe key.
    """
    keys = ["fonte", "ano", "mes"]
    batch = batch_silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("linhas_lote"))
    stored = archive.groupBy(*keys).agg(F.count(F.lit(1)).alias("linhas_substituidas"))
    cond = [batch[k].eqNullSafe(stored[k]) for k in keys]
    return batch.join(stored, cond, "left").select(
        batch["fonte"],
        batch["ano"],
        batch["mes"],
        batch["linhas_lote"],
        F.coalesce(stored["linhas_substituidas"], F.lit(0)).cast("bigint").alias("linhas_substituidas"),
    )


def silver_revalidation(archive_verdict: DataFrame) -> DataFrame:
    """Stored silver rows that break a rule, with the names of the rules they break."""
    return archive_verdict.filter(F.col("rejeitada")).select(*SILVER_COLUMNS, "failed_rules")


# DuckDB statements of the same results, used by the tests.

REJECT_COUNTS_SQL = f"""
SELECT s.fonte, coalesce(COUNT(v.fonte), 0) AS linhas,
       coalesce(COUNT(v.fonte) FILTER (WHERE NOT v.rejeitada), 0) AS limpas,
       coalesce(COUNT(v.fonte) FILTER (WHERE v.rejeitada), 0) AS rejeitadas
FROM (VALUES ('tech'), ('retail')) AS s(fonte) LEFT JOIN ({BRONZE_VERDICT_SQL}) AS v ON v.fonte = s.fonte
GROUP BY s.fonte
"""

RULE_FAILURE_COUNTS_SQL = f"""
SELECT s.fonte, r.regra,
       COUNT(v.fonte) FILTER (WHERE (r.regra = 'required' AND v.falha_required)
                              OR (r.regra = 'positive' AND v.falha_positive)
                              OR (r.regra = 'reconcile' AND v.falha_reconcile)) AS linhas
FROM (VALUES ('tech'), ('retail')) AS s(fonte)
CROSS JOIN (VALUES ('required'), ('positive'), ('reconcile')) AS r(regra)
LEFT JOIN ({BRONZE_VERDICT_SQL}) AS v ON v.fonte = s.fonte
GROUP BY s.fonte, r.regra
"""

FILE_REJECT_SUMMARY_SQL = f"""
SELECT fonte, arquivo, min(recebido_em) AS recebido_em, COUNT(*) AS linhas,
       COUNT(*) FILTER (WHERE NOT rejeitada) AS limpas, COUNT(*) FILTER (WHERE rejeitada) AS rejeitadas,
       COUNT(*) FILTER (WHERE falha_required) AS falhas_required,
       COUNT(*) FILTER (WHERE falha_positive) AS falhas_positive,
       COUNT(*) FILTER (WHERE falha_reconcile) AS falhas_reconcile
FROM ({BRONZE_VERDICT_SQL}) AS v
GROUP BY fonte, arquivo
"""


def _cast_failure_sql() -> str:
    parts = []
    for c in CAST_COLUMNS:
        cast = date_cast_sql(f"t.{c}") if c == "data" else numeric_cast_sql(f"t.{c}")
        parts.append(
            f"SELECT s.fonte, '{c}' AS coluna, COUNT(t.{c}) AS com_texto, "
            f"COUNT(*) FILTER (WHERE t.{c} IS NOT NULL AND ({cast}) IS NULL) AS falhas "
            f"FROM (VALUES ('tech'), ('retail')) AS s(fonte) LEFT JOIN ({NULL_TOKEN_SCAN_SQL}) AS t "
            f"ON t.fonte = s.fonte GROUP BY s.fonte"
        )
    return " UNION ALL ".join(parts)


CAST_FAILURE_PROFILE_SQL = _cast_failure_sql()


def _numeric_cast_sql() -> str:
    parts = [
        f"SELECT '{c}' AS coluna, {c} AS texto, COUNT(*) AS linhas FROM ({NULL_TOKEN_SCAN_SQL}) AS t "
        f"WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in NUMERIC_COLUMNS
    ]
    return f"SELECT coluna, texto, {numeric_cast_sql('texto')} AS valor, linhas FROM ({' UNION ALL '.join(parts)}) AS m"


NUMERIC_CAST_SQL = _numeric_cast_sql()

DATE_CAST_SQL = f"""
SELECT texto, {date_cast_sql('texto')} AS valor, linhas
FROM (SELECT data AS texto, COUNT(*) AS linhas FROM ({NULL_TOKEN_SCAN_SQL}) AS t
      WHERE data IS NOT NULL GROUP BY data) AS m
"""

LATE_ARRIVALS_SQL = f"""
SELECT fonte, ano, mes, COUNT(*) AS linhas, COUNT(DISTINCT arquivo) AS arquivos,
       min(recebido_em) AS primeira_chegada, max(recebido_em) AS ultima_chegada
FROM ({SILVER_BUILD_SQL}) AS s
WHERE data IS NOT NULL
  AND ano * 12 + mes - 1 < year(timezone('UTC', recebido_em)) * 12 + month(timezone('UTC', recebido_em)) - 1
GROUP BY fonte, ano, mes
"""

DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT id_transacao, SUM(n) AS ocorrencias, COUNT(*) AS versoes, COUNT(DISTINCT fonte) AS fontes
FROM (
  SELECT fonte, holding, id_transacao, timestamp, id_cliente, cpf_cliente, nome_cliente, email, id_vendedor,
         id_produto, item_vendido, quantidade, valor_unitario, custo_unitario, valor_total_transacao,
         metodo_pagamento, data, COUNT(*) AS n
  FROM ({QUALITY_GATE_SQL}) AS c
  GROUP BY ALL
) AS versions
GROUP BY id_transacao
HAVING SUM(n) > 1
"""

OVERWRITE_IMPACT_SQL = f"""
SELECT b.fonte, b.ano, b.mes, b.linhas_lote, coalesce(a.n, 0) AS linhas_substituidas
FROM (SELECT fonte, ano, mes, COUNT(*) AS linhas_lote FROM ({SILVER_BUILD_SQL}) AS s GROUP BY ALL) AS b
LEFT JOIN (SELECT fonte, ano, mes, COUNT(*) AS n FROM silver_archive GROUP BY ALL) AS a
  ON b.fonte = a.fonte AND b.ano IS NOT DISTINCT FROM a.ano AND b.mes IS NOT DISTINCT FROM a.mes
"""

SILVER_REVALIDATION_SQL = f"""
SELECT fonte, holding, id_transacao, timestamp, id_cliente, cpf_cliente, nome_cliente, email, id_vendedor,
       id_produto, item_vendido, quantidade, valor_unitario, custo_unitario, valor_total_transacao,
       metodo_pagamento, data, arquivo, recebido_em, ano, mes, failed_rules
FROM ({verdict_sql('SELECT * FROM silver_archive')}) AS v
WHERE rejeitada
"""


def _header_check_sql(source: str, table: str) -> str:
    required = ", ".join(f"({i}, '{c}')" for i, c in enumerate(RUN_COLUMNS))
    return f"""
SELECT '{source}' AS fonte,
       coalesce(list(r.name ORDER BY r.pos) FILTER (WHERE c.column_name IS NULL), []) AS faltando
FROM (VALUES {required}) AS r(pos, name)
LEFT JOIN (SELECT column_name FROM information_schema.columns WHERE table_name = '{table}') AS c
  ON c.column_name = r.name
"""


HEADER_SCHEMA_CHECK_SQL = _header_check_sql("tech", "feed_tech") + " UNION ALL " + _header_check_sql("retail", "feed_retail")
