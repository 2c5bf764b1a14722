"""Backfill: many daily batches in one distributed pass, with the end state of running them in order.

Running one batch job per arrival day is exact but serial: a year of files
means hundreds of small jobs. Because every output of a run is either an
append or a month-scoped overwrite, the end state of the sequence is known
in closed form:

* the quarantine holds every rejected row of every batch once, stamped with
  its batch date;
* a silver month of a source holds the rows of the latest batch that had a
  clean row of that source in that month;
* a gold month holds the rows of the latest batch that had a clean row of
  any source in that month;
* the report datasets hold one snapshot per batch date, computed over that
  batch's gold rows.

So the whole backfill is one aggregation that finds the winning batch per
month, a join against that small table, and one write per dataset. The
winner table has one row per source and calendar month, a domain bounded by
the calendar, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import utc_date
from ledgerflow.operators.enrich import SILVER_BUILD_SQL, with_calendar, with_margin
from ledgerflow.operators.gate import clean_rows, rejected_rows
from ledgerflow.operators.reports import DEFAULT_COMMISSION_RATE, monthly_pnl, seller_commissions
from ledgerflow.plans.batch import (
    Layout,
    gated,
    write_gold,
    write_quarantine,
    write_silver,
    write_snapshot,
)
from ledgerflow.schema import GOLD_COLUMNS, QUARANTINE_COLUMNS, REJECTION_REASON, SILVER_COLUMNS

BATCH_COLUMN = "lote"


def arrival_batch(recebido_em: Column) -> Column:
    """Batch of a row: the UTC arrival date of its file, as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_date(recebido_em), "yyyy-MM-dd")


def latest_batch_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose batch is the latest one present for their ``keys`` (null keys match each other)."""
    winners = rows.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias("_winner"))
    cond = [rows[k].eqNullSafe(winners[k]) for k in keys] + [rows[BATCH_COLUMN] == winners["_winner"]]
    return rows.join(F.broadcast(winners), cond, "left_semi")


def run_backfill(
    texts: Mapping[str, DataFrame],
    root: str,
    rate: float = DEFAULT_COMMISSION_RATE,
) -> Layout:
    """Write the end state of running one batch per UTC arrival day, in day order, into an empty ``root``."""
    layout = Layout(root)
    verdict = gated(texts).withColumn(BATCH_COLUMN, arrival_batch(F.col("recebido_em")))
    verdict = verdict.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = rejected_rows(verdict).withColumns(
            {"motivo_rejeicao": F.lit(REJECTION_REASON), "execution_date": F.col(BATCH_COLUMN)}
        )
        write_quarantine(rejected.select(*QUARANTINE_COLUMNS), layout)

        silver = with_calendar(clean_rows(verdict))
        final_silver = latest_batch_rows(silver, ["fonte", "ano", "mes"]).select(*SILVER_COLUMNS)
        for source in texts:
            write_silver(final_silver, layout, source)

        gold = with_margin(silver)
        write_gold(latest_batch_rows(gold, ["ano", "mes"]).select(*GOLD_COLUMNS), layout)

        # One snapshot per batch date: hundreds of small partitions, written
        # by as many tasks as there are dates, up to the shuffle width.
        batches = verdict.select(BATCH_COLUMN).distinct().count()
        tasks = max(1, min(batches, int(verdict.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        write_snapshot(seller_commissions(gold, None, rate, batch=BATCH_COLUMN), layout.gold_commissions, tasks)
        write_snapshot(monthly_pnl(gold, None, batch=BATCH_COLUMN), layout.gold_pnl, tasks)
    finally:
        verdict.unpersist()
    return layout


# DuckDB statement of the final silver state, used by the tests.

DAILY_INCREMENTAL_RUNS_SQL = f"""
SELECT fonte, holding, id_transacao, timestamp, id_cliente, cpf_cliente, nome_cliente, email, id_vendedor,
       id_produto, item_vendido, quantidade, valor_unitario, custo_unitario, valor_total_transacao,
       metodo_pagamento, data, arquivo, recebido_em, ano, mes
FROM (SELECT *, strftime(timezone('UTC', recebido_em), '%Y-%m-%d') AS lote FROM ({SILVER_BUILD_SQL}) AS s) AS s
QUALIFY lote = max(lote) OVER (PARTITION BY fonte, ano, mes)
"""
