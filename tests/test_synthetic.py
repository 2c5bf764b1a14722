"""The generator and the fault injector: distributions, determinism and what the gate catches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.gate import quality_gate, with_verdict
from ledgerflow.operators.synthetic import (
    FAULT_RATES,
    PAYMENT_METHODS,
    fault_audit,
    generate_transactions,
    inject_faults,
)
from ledgerflow.schema import FEED_CSV_COLUMNS


@pytest.fixture(scope="module")
def dims(spark):
    # Made-up catalog and roster for the test: two units, cost below price.
    catalog = spark.createDataFrame(
        [
            ("P1", "U1", "Produto Um", 10.5, 4.0),
            ("P2", "U1", "Produto Dois", 99.9, 50.0),
            ("P3", "U1", "Produto Três", 1200.0, 700.0),
            ("P4", "U2", "Outro", 5.0, 1.0),
        ],
        "id_produto string, holding string, item_vendido string, valor_unitario double, custo_unitario double",
    )
    roster = spark.createDataFrame(
        [("S1", "U1", "Ana"), ("S2", "U1", "Bia"), ("S3", "U2", "Caio")],
        "id_vendedor string, holding string, nome_vendedor string",
    )
    return catalog, roster


def gen(spark, dims, n=20000, partitions=None, seed=7):
    catalog, roster = dims
    return generate_transactions(spark, catalog, roster, "U1", n, "2025-01-01", "2025-03-31", seed, partitions)


def test_schema_and_ranges(spark, dims):
    df = gen(spark, dims)
    assert df.columns == list(FEED_CSV_COLUMNS)
    assert dict(df.dtypes)["data"] == "timestamp_ntz"
    row = df.agg(
        F.count("*").alias("n"),
        F.count_distinct("id_transacao").alias("ids"),
        F.min("quantidade").alias("qmin"),
        F.max("quantidade").alias("qmax"),
        F.min("data").alias("dmin"),
        F.max("data").alias("dmax"),
        F.avg((F.col("id_cliente").cast("int") <= 999).cast("int")).alias("frequent"),
        F.count_distinct(F.when(F.col("id_cliente").cast("int") <= 999, F.col("id_cliente"))).alias("pool"),
    ).collect()[0]
    assert row.n == 20000 and row.ids == 20000
    assert (row.qmin, row.qmax) == (1.0, 5.0)
    assert str(row.dmin.date()) == "2025-01-01" and str(row.dmax.date()) == "2025-03-31"
    assert abs(row.frequent - 0.6) < 0.01
    assert row.pool == 50
    assert set(r.holding for r in df.select("holding").distinct().collect()) == {"U1"}


@pytest.mark.parametrize("column,values", [("id_produto", 3), ("id_vendedor", 2), ("metodo_pagamento", len(PAYMENT_METHODS)), ("quantidade", 5)])
def test_uniform_draws(spark, dims, column, values):
    counts = [r["count"] for r in gen(spark, dims).groupBy(column).count().collect()]
    assert len(counts) == values
    expected = 20000 / values
    assert all(abs(c - expected) <= 0.1 * expected for c in counts)


def test_every_generated_row_passes_the_gate(spark, dims):
    df = gen(spark, dims)
    assert quality_gate(df).count() == df.count()


def test_same_rows_for_any_partitioning(spark, dims):
    one = gen(spark, dims, 5000, partitions=1)
    four = gen(spark, dims, 5000, partitions=4)
    assert one.exceptAll(four).count() == 0 and four.exceptAll(one).count() == 0


def test_fault_shares_and_gate_catches_them(spark, dims):
    faulted = inject_faults(gen(spark, dims, 40000), seed=42, key=F.col("id_transacao"))
    audit = {r.falha: r for r in fault_audit(with_verdict(faulted)).collect()}
    for name, rate in FAULT_RATES.items():
        assert abs(audit[name].linhas / 40000 - rate) <= 0.003
        assert audit[name].rejeitadas == audit[name].linhas
    assert audit["nenhuma"].rejeitadas == 0
    assert sum(r.linhas for r in audit.values()) == 40000


def test_faults_do_not_depend_on_partitioning(spark, dims):
    base = gen(spark, dims, 5000)
    a = inject_faults(base.coalesce(1), seed=3)
    b = inject_faults(base.repartition(5), seed=3)
    assert a.exceptAll(b).count() == 0


def test_at_most_one_fault_per_row(spark, dims):
    faulted = inject_faults(gen(spark, dims, 20000), seed=42, key=F.col("id_transacao"))
    v = with_verdict(faulted).filter(F.col("falha_injetada").isNotNull())
    assert v.filter(F.size("failed_rules") != 1).count() == 0
