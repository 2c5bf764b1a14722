"""Roster and catalog checks and the month-over-month P&L, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow import jobs
from ledgerflow.operators import lookups, reports

GOLD_DDL = (
    "id_vendedor STRING, holding STRING, id_produto STRING, data TIMESTAMP_NTZ, "
    "valor_unitario DOUBLE, custo_unitario DOUBLE, valor_total_transacao DOUBLE"
)
D = dt.datetime


@pytest.fixture()
def sales(spark):
    rows = [
        # A hot seller: most rows, half of them before the start date.
        ("S1", "A", "P1", D(2024, 12, 31), 10.0, 4.0, 10.0),
        ("S1", "A", "P1", D(2024, 12, 31), 10.0, 4.0, 10.0),
        ("S1", "A", "P1", D(2025, 1, 1), 10.004, 4.0, 10.0),
        ("S1", "A", "P1", D(2025, 1, 2), 10.0, 4.5, 10.0),
        ("S1", "A", "P2", None, 7.0, 1.0, 7.0),
        # The same seller credited under another unit.
        ("S1", "B", "P2", D(2025, 3, 1), 8.0, 1.0, 8.0),
        # A re-cased id is not the roster's id.
        ("s1", "A", "p1", D(2025, 1, 5), 10.0, 4.0, 10.0),
        # Rows without a seller or a unit are outside the seller check.
        (None, "A", "P1", D(2025, 1, 5), 10.0, 4.0, 10.0),
        ("S2", None, "P1", D(2025, 1, 5), 10.0, 4.0, 10.0),
    ]
    return spark.createDataFrame(rows, GOLD_DDL)


@pytest.fixture()
def roster(spark):
    rows = [("S1", "A", "Seller One", dt.date(2025, 1, 1)), ("S9", "B", "Seller Nine", dt.date(2020, 1, 1))]
    return spark.createDataFrame(rows, "id_vendedor STRING, holding STRING, nome_vendedor STRING, ativo_desde DATE")


@pytest.fixture()
def catalog(spark):
    rows = [("P1", "A", "Produto Um", 10.0, 4.0), ("P2", "B", "Produto Dois", 8.0, 1.0)]
    return spark.createDataFrame(
        rows, "id_produto STRING, holding STRING, item_vendido STRING, valor_unitario DOUBLE, custo_unitario DOUBLE"
    )


def test_seller_activity(sales, roster):
    got = sorted(tuple(r) for r in lookups.seller_activity(sales, roster).collect())
    assert got == [
        ("S1", "A", True, "A", "Seller One", dt.date(2025, 1, 1), 5, 47.0, 2, 20.0, 1),
        ("S1", "B", True, "A", "Seller One", dt.date(2025, 1, 1), 1, 8.0, 0, 0.0, 0),
        ("s1", "A", False, None, None, None, 1, 10.0, 0, 0.0, 0),
    ]


def test_seller_activity_without_broadcast(sales, roster):
    capped = lookups.bounded_broadcast(roster, max_rows=1)
    assert "broadcast" not in capped._jdf.queryExecution().analyzed().toString().lower()
    assert sorted(lookups.seller_activity(sales, roster).collect()) == sorted(
        lookups.seller_activity(sales, capped).collect()
    )


def test_catalog_price_drift(sales, catalog):
    got = {(r.id_produto, r.holding): r for r in lookups.catalog_price_drift(sales, catalog).collect()}
    assert set(got) == {("P1", "A"), ("P2", "A"), ("P2", "B"), ("p1", "A")}
    p1 = got[("P1", "A")]
    # 10.004 is within half a cent of 10.0; the 4.5 cost is not.
    assert (p1.no_catalogo, p1.qtd_vendas, p1.qtd_preco_divergente, p1.qtd_custo_divergente) == (True, 5, 0, 1)
    assert p1.maior_desvio_preco == pytest.approx(0.004)
    assert p1.maior_desvio_custo == pytest.approx(0.5)
    p2 = got[("P2", "A")]
    assert (p2.holding_catalogo, p2.qtd_vendas, p2.qtd_preco_divergente, p2.qtd_custo_divergente) == ("B", 1, 1, 0)
    unknown = got[("p1", "A")]
    assert (unknown.no_catalogo, unknown.preco_catalogo, unknown.qtd_vendas, unknown.qtd_preco_divergente) == (
        False, None, 1, 0,
    )


def test_monthly_pnl_change(spark):
    pnl = spark.createDataFrame(
        [
            ("A", 2024, 12, 100.0, 40.0, 60.0),
            ("A", 2025, 1, 150.0, 50.0, 100.0),
            ("A", 2025, 3, 90.0, 30.0, 60.0),
            ("B", 2025, 1, 0.0, 0.0, 0.0),
            ("B", 2025, 2, 20.0, 5.0, 15.0),
        ],
        "holding STRING, ano INT, mes INT, receita_total DOUBLE, custo_total DOUBLE, margem_bruta_consolidada DOUBLE",
    )
    got = {(r.holding, r.ano, r.mes): r for r in reports.monthly_pnl_change(pnl).collect()}
    jan = got[("A", 2025, 1)]
    assert (jan.receita_mes_anterior, jan.variacao_receita, jan.variacao_margem) == (100.0, 50.0, 40.0)
    assert jan.variacao_receita_pct == pytest.approx(50.0)
    # February is missing, so March has no previous month.
    march = got[("A", 2025, 3)]
    assert (march.receita_mes_anterior, march.variacao_receita, march.variacao_receita_pct) == (None, None, None)
    assert got[("A", 2024, 12)].receita_mes_anterior is None
    feb = got[("B", 2025, 2)]
    assert (feb.variacao_receita, feb.variacao_receita_pct) == (20.0, None)


def test_seller_activity_covers_the_commission_report(spark, data_root):
    folder = f"{data_root}/sf0.001"
    audit = {(r.id_vendedor, r.holding): r.qtd_vendas for r in jobs.seller_activity(spark, folder).collect()}
    report = {(r.id_vendedor, r.holding): r.quantidade_pedidos for r in jobs.seller_commissions(spark, folder).collect()}
    assert audit == report
