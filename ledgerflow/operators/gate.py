"""The quality gate: flags every row against named rules and splits clean from rejected.

The verdict is one projection; clean and rejected rows are two complementary
filters over it, so clean + rejected is exactly the input multiset and the
gate needs no shuffle. Rules are named ``Column`` predicates that are never
null, so the gate works on any table and the three sales rules are only its
defaults.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.functions.rules import computed_total, default_rules, failed_rule_names
from ledgerflow.operators.ingest import BRONZE_INGEST_SQL
from ledgerflow.schema import QUARANTINE_COLUMNS, REJECTION_REASON

FLAG_PREFIX = "falha_"
VERDICT_COLUMNS = ("valor_calculado", "failed_rules", "rejeitada")


def flag_columns(rules: Mapping[str, Column]) -> list[str]:
    return [FLAG_PREFIX + name for name in rules]


def with_verdict(
    df: DataFrame, rules: Mapping[str, Column] | None = None, metrics: str | Observation | None = None
) -> DataFrame:
    """Adds ``valor_calculado``, one ``falha_<rule>`` flag per rule, ``failed_rules`` and ``rejeitada``.

    The gate also publishes ``linhas`` (rows seen) and ``rejeitadas`` (rows
    rejected) as observed metrics of whatever action runs over it, under
    ``metrics``: an ``Observation`` to read after a batch action, or a name
    that streaming progress reports carry; by default a fresh unique name.
    The observation also keeps the optimizer from copying the casts and
    rules into every filter placed after the gate, so each row is cast and
    judged once, however many filters read the verdict.
    """
    rules = dict(rules or default_rules())
    flagged = df.withColumns({FLAG_PREFIX + name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()})
    flags = {name: F.col(FLAG_PREFIX + name) for name in rules}
    any_failed = F.lit(False)
    for flag in flags.values():
        any_failed = any_failed | flag
    verdict = flagged.withColumns(
        {
            "valor_calculado": computed_total(),
            "failed_rules": failed_rule_names(flags),
            "rejeitada": any_failed,
        }
    )
    return verdict.observe(
        metrics or f"quality_gate_{uuid.uuid4().hex}",
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("rejeitada")).alias("rejeitadas"),
    )


def drop_verdict(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    return df.drop(*flag_columns(rules or default_rules()), *VERDICT_COLUMNS)


def clean_rows(verdict: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows that passed every rule, with the input columns unchanged."""
    return drop_verdict(verdict.filter(~F.col("rejeitada")), rules)


def rejected_rows(verdict: DataFrame) -> DataFrame:
    """Rows that failed at least one rule, verdict columns kept."""
    return verdict.filter(F.col("rejeitada"))


def quality_gate(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """The clean rows of ``df``; rejected rows are obtained with :func:`quarantine_rows`."""
    return clean_rows(with_verdict(df, rules), rules)


def quarantine_rows(verdict: DataFrame, run_date: str) -> DataFrame:
    """Rejected rows as stored in the quarantine: input columns, computed total, reason, rules, run date."""
    return rejected_rows(verdict).withColumns(
        {"motivo_rejeicao": F.lit(REJECTION_REASON), "execution_date": F.lit(run_date)}
    ).select(*QUARANTINE_COLUMNS)


def verdict_report(verdict: DataFrame) -> DataFrame:
    """Per row: source, file, id, computed total, each rule's flag, failed rules and the verdict."""
    return verdict.select(
        "fonte",
        "arquivo",
        "id_transacao",
        "valor_calculado",
        "falha_required",
        "falha_positive",
        "falha_reconcile",
        "failed_rules",
        "rejeitada",
    )


# DuckDB statements of the same results, used by the tests.


def _num(c: str) -> str:
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


def verdict_sql(source_sql: str) -> str:
    """Rows of ``source_sql`` with the gate's flags, computed total and failed rule list."""
    p, q, c, t = _num("valor_unitario"), _num("quantidade"), _num("custo_unitario"), _num("valor_total_transacao")
    v = f"(round_even({p} * {q} * 100.0, 0) / 100.0)"
    return f"""
    SELECT *, ({v}) AS valor_calculado,
      list_filter([CASE WHEN falha_required THEN 'required' END,
                   CASE WHEN falha_positive THEN 'positive' END,
                   CASE WHEN falha_reconcile THEN 'reconcile' END], lambda x: x IS NOT NULL) AS failed_rules,
      (falha_required OR falha_positive OR falha_reconcile) AS rejeitada
    FROM (
      SELECT *,
        (id_transacao IS NULL OR {p} IS NULL OR {q} IS NULL OR {t} IS NULL OR {c} IS NULL) AS falha_required,
        (coalesce({p} <= 0, false) OR coalesce({q} <= 0, false)) AS falha_positive,
        coalesce(abs({v} - {t}) > 0.05, false) AS falha_reconcile
      FROM ({source_sql}) AS src
    ) AS flagged
    """


BRONZE_VERDICT_SQL = verdict_sql(BRONZE_INGEST_SQL)

_BRONZE_COLS = (
    "fonte, holding, id_transacao, timestamp, id_cliente, cpf_cliente, nome_cliente, email, id_vendedor, "
    "id_produto, item_vendido, quantidade, valor_unitario, custo_unitario, valor_total_transacao, "
    "metodo_pagamento, data, arquivo, recebido_em"
)

QUALITY_GATE_SQL = f"SELECT {_BRONZE_COLS} FROM ({BRONZE_VERDICT_SQL}) AS v WHERE NOT rejeitada"

GATE_VERDICT_SQL = f"""
SELECT fonte, arquivo, id_transacao, valor_calculado, falha_required, falha_positive, falha_reconcile,
       failed_rules, rejeitada
FROM ({BRONZE_VERDICT_SQL}) AS v
"""

QUARANTINE_ROWS_SQL = f"""
SELECT {_BRONZE_COLS}, valor_calculado, '{REJECTION_REASON}' AS motivo_rejeicao, failed_rules,
       '2026-01-05' AS execution_date
FROM ({BRONZE_VERDICT_SQL}) AS v WHERE rejeitada
"""
