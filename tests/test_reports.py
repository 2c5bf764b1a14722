"""Reports over the edge rows, with the values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from edge_rows import write_edge_csv
from ledgerflow.functions.money import exact_sum
from ledgerflow.operators import reports
from ledgerflow.operators.audits import duplicate_transactions
from ledgerflow.operators.enrich import gold_rows, silver_rows
from ledgerflow.operators.gate import clean_rows, with_verdict
from ledgerflow.operators.ingest import bronze
from ledgerflow.sources.feeds import read_feed_csv


@pytest.fixture()
def gold(spark, workdir):
    text = read_feed_csv(spark, write_edge_csv(workdir))
    return gold_rows(silver_rows(clean_rows(with_verdict(bronze(text, "edge")))))


def approx_rows(rows):
    return sorted(tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in rows)


def test_clean_totals(gold):
    assert gold.count() == 10
    assert sum(r.valor_total_transacao for r in gold.collect()) == pytest.approx(265.04)


def test_seller_commissions(gold):
    rows = [tuple(r) for r in reports.seller_commissions(gold, "2026-01-05", 0.01).collect()]
    expected = [
        ("S1", "A", 140.05, 3, 1.4005, "2026-01-05"),
        ("S1", "B", 9.99, 2, 0.0999, "2026-01-05"),
        ("S2", "A", 45.0, 3, 0.45, "2026-01-05"),
    ]
    assert sorted(rows) == approx_rows(expected)


def test_monthly_pnl(gold):
    rows = sorted(tuple(r)[:6] for r in reports.monthly_pnl(gold, "2026-01-05").collect())
    expected = [("A", 2025, 1, 140.05, 56.0, 84.05), ("A", 2025, 2, 65.0, 19.0, 46.0), ("B", 2025, 1, 9.99, 15.0, -5.01)]
    assert rows == approx_rows(expected)


def test_daily_finance(gold):
    rows = sorted(tuple(r) for r in reports.daily_finance(gold).collect())
    expected = [
        (dt.datetime(2025, 1, 5), "A", 140.05, 48.0, 3),
        (dt.datetime(2025, 1, 5), "B", 9.99, 15.0, 2),
        (dt.datetime(2025, 2, 1), "A", 65.0, 5.0, 3),
    ]
    assert rows == approx_rows(expected)


def test_product_ranking(gold):
    ranked = reports.product_ranking(reports.product_sales(gold)).orderBy("holding", "posicao").collect()
    assert [tuple(r) for r in ranked] == [
        ("A", "pen", 11.5, 115.0, 1),
        ("A", "ink", 1.0, 100.05, 2),
        ("B", "pen", 1.0, 10.0, 1),
        ("B", "pin", 1.0, -0.01, 2),
    ]


def test_top_products_keeps_at_most_k(gold):
    top = reports.top_products(reports.product_ranking(reports.product_sales(gold)), 1).collect()
    assert sorted((r.holding, r.item_vendido) for r in top) == [("A", "pen"), ("B", "pen")]


def test_reconciliation_shows_what_null_keys_leave_out(gold):
    rows = {r.holding: r for r in reports.report_reconciliation(gold).collect()}
    assert rows["A"].receita_consolidada == pytest.approx(215.05)
    assert rows["A"].receita_comissoes == pytest.approx(185.05)
    assert rows["A"].receita_pnl == pytest.approx(205.05)


def test_key_order_positions(gold):
    rows = reports.report_key_order(reports.monthly_pnl(gold, "2026-01-05")).collect()
    assert [(r.holding, r.mes, r.posicao) for r in rows] == [("A", 1, 1), ("A", 2, 2), ("B", 1, 3)]


def test_sums_do_not_depend_on_partitioning(gold):
    one = sorted(tuple(r) for r in reports.monthly_pnl(gold.coalesce(1), "d").collect())
    many = sorted(tuple(r) for r in reports.monthly_pnl(gold.repartition(7), "d").collect())
    assert one == many


def test_a_sum_holds_values_beyond_the_decimal_type(spark):
    values = spark.createDataFrame([("a", 1e25), ("a", 0.25), ("b", 0.1), ("b", 0.2), ("c", None), ("d", -1e25)], "k string, v double")
    sums = {r.k: r.s for r in values.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert sums == {"a": 1e25, "b": 0.3, "c": None, "d": -1e25}


def test_versions_with_a_null_in_another_column_differ(spark):
    rows = [("T1", "tech", "x", None, "a.csv"), ("T1", "tech", None, "x", "b.csv"), ("T1", "tech", None, "x", "c.csv"), ("T2", "tech", "x", "x", "a.csv")]
    clean = spark.createDataFrame(rows, "id_transacao string, fonte string, produto string, vendedor string, arquivo string")
    assert [tuple(r) for r in duplicate_transactions(clean).collect()] == [("T1", 3, 2, 1)]
