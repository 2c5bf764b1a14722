"""The quality gate: the four-row parity fixture, the edge rows, and the gate's laws."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from edge_rows import EXPECTED_FAILURES, write_edge_csv
from ledgerflow.operators.gate import clean_rows, quality_gate, quarantine_rows, rejected_rows, with_verdict
from ledgerflow.operators.ingest import bronze
from ledgerflow.schema import REJECTION_REASON
from ledgerflow.sources.feeds import read_feed_csv


# Made up for the test: one sale that passes, and one for each way to fail a rule.
SALES = {
    "passes": (12.5, 4, 9.0, 50.0),
    "price below zero": (-7.0, 3, 2.5, -21.0),
    "quantity of zero": (7.0, 0, 2.5, 0.0),
    "no cost": (19.9, 1, None, 19.9),
    "total off by six cents": (30.0, 2, 11.0, 60.06),
}


def typed_sales(spark):
    # Already typed rows with integer quantities, as a caller may pass them.
    columns = "id_transacao string, valor_unitario double, quantidade bigint, custo_unitario double, valor_total_transacao double"
    return spark.createDataFrame([(name, *values) for name, values in SALES.items()], columns)


def test_each_rule_rejects_its_sale(spark):
    failed = {r.id_transacao: list(r.failed_rules) for r in with_verdict(typed_sales(spark)).collect()}
    assert failed == {
        "passes": [],
        "price below zero": ["positive"],
        "quantity of zero": ["positive"],
        "no cost": ["required"],
        "total off by six cents": ["reconcile"],
    }


def test_clean_rows_keep_their_columns_and_types(spark):
    clean = quality_gate(typed_sales(spark))
    assert [r.id_transacao for r in clean.collect()] == ["passes"]
    assert clean.dtypes == typed_sales(spark).dtypes


def edge_verdict(spark, workdir):
    return with_verdict(bronze(read_feed_csv(spark, write_edge_csv(workdir)), "edge"))


def test_edge_rows_get_the_expected_rules(spark, workdir):
    got = {}
    for r in edge_verdict(spark, workdir).collect():
        got.setdefault(r.id_transacao, []).append(list(r.failed_rules))
    for key, rules in EXPECTED_FAILURES.items():
        assert all(v == rules for v in got[key]), (key, got[key])
    assert sum(len(v) for v in got.values()) == 18


def test_flags_are_never_null(spark, workdir):
    v = edge_verdict(spark, workdir)
    for flag in ("falha_required", "falha_positive", "falha_reconcile", "rejeitada"):
        assert v.filter(F.col(flag).isNull()).count() == 0


def test_clean_plus_rejected_is_the_input(spark, workdir):
    v = edge_verdict(spark, workdir)
    clean = clean_rows(v)
    rejected = rejected_rows(v).select(*clean.columns)
    assert clean.count() == 10
    assert rejected.count() == 8
    whole = v.select(*clean.columns)
    assert clean.unionAll(rejected).exceptAll(whole).count() == 0
    assert whole.exceptAll(clean.unionAll(rejected)).count() == 0


def test_gate_rejects_nothing_from_its_own_output(spark, workdir):
    clean = clean_rows(edge_verdict(spark, workdir))
    assert quality_gate(clean).count() == clean.count()


def test_quarantine_rows_carry_reason_rules_and_date(spark, workdir):
    q = quarantine_rows(edge_verdict(spark, workdir), "2026-01-05").collect()
    assert len(q) == 8
    assert {r.motivo_rejeicao for r in q} == {REJECTION_REASON}
    assert {r.execution_date for r in q} == {"2026-01-05"}
    assert all(len(r.failed_rules) > 0 for r in q)
    e04 = [r for r in q if r.id_transacao == "E04"][0]
    assert e04.quantidade is None and e04.valor_calculado is None


def test_rounding_is_half_even_in_double(spark):
    df = spark.createDataFrame(
        [("R1", 1.015, 1.0, 1.0, 1.01)],
        "id_transacao string, valor_unitario double, quantidade double, custo_unitario double, valor_total_transacao double",
    )
    row = with_verdict(df).collect()[0]
    assert row.valor_calculado == 1.01
    assert not row.rejeitada


def test_nan_in_typed_input_counts_as_missing(spark):
    df = spark.createDataFrame(
        [("N1", 10.0, 1.0, float("nan"), 10.0), ("N2", 10.0, 1.0, 1.0, float("nan"))],
        "id_transacao string, valor_unitario double, quantidade double, custo_unitario double, valor_total_transacao double",
    )
    rows = {r.id_transacao: list(r.failed_rules) for r in with_verdict(df).collect()}
    assert rows == {"N1": ["required"], "N2": ["required"]}


def test_gate_reports_rows_and_rejects_as_observed_metrics(spark):
    observation = Observation("gate_fixture")
    clean = clean_rows(with_verdict(typed_sales(spark), metrics=observation))
    assert [r.id_transacao for r in clean.collect()] == ["passes"]
    assert observation.get == {"linhas": 5, "rejeitadas": 4}


def test_each_gate_gets_its_own_metrics_name(spark):
    left = clean_rows(with_verdict(typed_sales(spark)))
    right = rejected_rows(with_verdict(typed_sales(spark)))
    assert left.unionByName(right, allowMissingColumns=True).count() == 5


def test_csv_records_with_too_many_fields_are_rejected_whole(spark, workdir):
    with open(f"{workdir}/feed.csv", "w", encoding="utf-8", newline="") as file:
        file.write('id_transacao,holding,item_vendido\nT1,A,"pen, blue"\nT2,A,pen, blue\nT3,A\n')
    text = read_feed_csv(spark, workdir)
    rows = {(r.id_transacao, r.holding, r.item_vendido, r.registro) for r in text.collect()}
    assert rows == {("T1", "A", "pen, blue", None), (None, None, None, "T2,A,pen, blue"), ("T3", "A", None, None)}
    assert text.select("id_transacao").where("id_transacao = 'T2'").count() == 0
