"""How often a batch run shuffles its rows. The sales are made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerflow.plans import batch
from ledgerflow.schema import CALENDAR_COLUMNS, DELIVERY_COLUMNS, FEED_CSV_COLUMNS
from ledgerflow.sources import datasets

SALE = {"holding": "H", "id_transacao": "a", "quantidade": "2", "valor_unitario": "5", "custo_unitario": "1", "valor_total_transacao": "10", "data": "2025-01-05"}


def test_rows_are_brought_together_by_month_once(spark, workdir, monkeypatch):
    rebalanced, calls = datasets.rebalanced, []

    def counted(df, partition_cols, tasks=None):
        calls.append(tuple(partition_cols))
        return rebalanced(df, partition_cols, tasks)

    monkeypatch.setattr(datasets, "rebalanced", counted)
    monkeypatch.setattr(batch, "rebalanced", counted, raising=False)
    arrival = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
    rows = [(*(sale.get(c) for c in FEED_CSV_COLUMNS), "a.csv", arrival) for sale in (SALE, SALE | {"id_transacao": "b", "data": None}, SALE | {"quantidade": None})]
    schema = ", ".join(f"{c} {'timestamp' if c == 'recebido_em' else 'string'}" for c in (*FEED_CSV_COLUMNS, *DELIVERY_COLUMNS))
    layout = batch.run_batch({"tech": spark.createDataFrame(rows, schema)}, workdir, "2025-01-07")
    assert calls.count(tuple(CALENDAR_COLUMNS)) == 1
    found = {row.dataset: row.linhas for row in batch.dataset_counts(spark, layout, ["tech"]).collect()}
    assert (found["silver_tech"], found["gold_consolidated"], found["quarantine"]) == (2, 2, 1)
