"""The merged sales history: corrections, repeats, stopped runs and stored summaries. All sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

import compare
from ledgerflow import delivery_jobs
from ledgerflow.operators.merge import latest_sales, latest_sales_by_month, moved_sales
from ledgerflow.operators.rejects import reject_rate_alarm
from ledgerflow.plans import history
from ledgerflow.schema import SILVER_SCHEMA
from ledgerflow.sources import versions
from ledgerflow.sources.versions import PublishedMeanwhileError, Version, current_version, publish


def sales(spark, *rows: tuple):
    """Silver rows from (id, day of sale or None, total, day of arrival)."""
    made = []
    for name, day, total, arrival in rows:
        date = dt.datetime.fromisoformat(day) if day else None
        values = {
            "fonte": "tech", "holding": "H", "id_transacao": name, "id_cliente": "c-" + name, "id_vendedor": "v", "quantidade": 1.0, "valor_unitario": total,
            "custo_unitario": 1.0, "valor_total_transacao": total, "data": date, "arquivo": arrival,
            "recebido_em": dt.datetime.fromisoformat(arrival + "T00:00:00+00:00"), "ano": date and date.year, "mes": date and date.month,
        }
        made.append(tuple(values.get(c) for c in SILVER_SCHEMA.names))
    return spark.createDataFrame(made, SILVER_SCHEMA)


def stored(spark, version):
    rows = history.read_silver_history(spark, version, ["tech"]).collect()
    return sorted((row.id_transacao, row.ano, row.mes, row.valor_total_transacao) for row in rows)


def test_corrected_sale_leaves_its_old_month(spark, workdir):
    start = history.restore_history(spark, workdir, sales(spark, ("a", "2025-01-05", 10.0, "2025-01-06"), ("b", "2025-02-05", 7.0, "2025-02-06"), ("u", None, 3.0, "2025-02-06")), ["tech"])
    untouched = [f for f in start.folders["silver_tech"] if f.endswith("ano=2025/mes=2")]
    incoming = sales(spark, ("a", "2025-03-05", 12.0, "2025-03-06"), ("a", "2025-03-05", 12.0, "2025-03-06"), ("c", "2025-03-01", 1.0, "2025-03-06"), ("b", "2025-04-05", 9.0, "2025-01-01"))
    merged = publish(spark, history.merge_sales(start, incoming, None, ["tech"]).version)
    expected = [("a", 2025, 3, 12.0), ("b", 2025, 2, 7.0), ("c", 2025, 3, 1.0), ("u", None, None, 3.0)]
    assert stored(spark, merged) == expected
    assert not any(f.endswith(("mes=1", "mes=4")) for f in merged.folders["silver_tech"])
    again = publish(spark, history.merge_sales(merged, incoming, None, ["tech"]).version)
    assert stored(spark, again) == expected
    only_c = history.merge_sales(start, sales(spark, ("c", "2025-03-01", 1.0, "2025-03-06")), None, ["tech"]).version
    assert set(untouched) <= set(only_c.folders["silver_tech"])


def test_stopped_run_changes_nothing_and_summaries_equal_a_full_count(spark, workdir):
    start = history.restore_history(spark, workdir, sales(spark, ("a", "2025-01-05", 10.0, "2025-01-06"), ("b", "2025-02-05", 7.0, "2025-02-06")), ["tech"])
    first = history.merge_and_report(spark, start, sales(spark, ("c", "2025-02-07", 5.0, "2025-02-08")), None, "2025-02-09", ["tech"], 0.1)
    assert {(r.mes, r.receita_total) for r in history.read_summary(spark, first, "resumo_pnl").collect()} == {(1, 10.0), (2, 12.0)}
    draft = history.merge_sales(first, sales(spark, ("a", "2025-02-05", 1e25, "2025-03-06")), None, ["tech"])
    assert current_version(spark, workdir) == first
    second = history.finish_run(draft, spark, "2025-03-07", ["tech"], 0.1)
    assert current_version(spark, workdir) == second
    assert {(r.mes, r.receita_total) for r in history.read_summary(spark, second, "resumo_pnl").collect()} == {(2, 1e25 + 12.0)}
    report = history.read_folders(spark, second, history.COMMISSIONS, history.COMMISSIONS_SCHEMA).collect()
    assert {(r.execution_date, r.quantidade_pedidos, r.venda_bruta_total) for r in report} == {("2025-02-09", 3, 22.0), ("2025-03-07", 3, 1e25 + 12.0)}
    with pytest.raises(PublishedMeanwhileError):
        publish(spark, first)


@pytest.mark.parametrize("pieces", [1, 3])
def test_sales_merged_by_month_equal_those_merged_at_once(spark, pieces):
    draw = random.Random(5)
    made = [(draw.choice("abcdefgh"), draw.choice(["2025-01-05", "2025-02-05", "2025-03-05", None]), draw.choice([1.0, 2.0]), f"2025-04-{draw.randint(1, 9):02d}") for _ in range(60)]
    rows = sales(spark, *made)
    moved = moved_sales(rows.limit(0), rows)
    merged = latest_sales_by_month(rows, moved, pieces)
    assert Counter(merged.collect()) == Counter(latest_sales(rows).collect())
    shuffled_once = latest_sales_by_month(rows, moved.localCheckpoint(), pieces)._jdf.queryExecution().executedPlan().toString()
    assert shuffled_once.count("Exchange ") == 1


@pytest.mark.parametrize(("most_files", "dealt"), [(32, 3), (0, 5)])
def test_only_sales_that_came_again_are_shuffled(spark, workdir, monkeypatch, most_files, dealt):
    monkeypatch.setattr(history, "MOST_FILES", most_files)
    merge, seen = history.latest_sales_by_month, []
    start = history.restore_history(spark, workdir, sales(spark, *[(name, "2025-01-05", 10.0, "2025-01-06") for name in "abc"]), ["tech"])
    monkeypatch.setattr(history, "latest_sales_by_month", lambda rows, *rest: seen.append(rows.count()) or merge(rows, *rest))
    merged = history.merge_sales(start, sales(spark, ("a", "2025-01-07", 11.0, "2025-01-08"), ("d", "2025-01-07", 1.0, "2025-01-08")), None, ["tech"])
    assert stored(spark, merged.version) == [("a", 2025, 1, 11.0), ("b", 2025, 1, 10.0), ("c", 2025, 1, 10.0), ("d", 2025, 1, 1.0)]
    assert seen == [dealt]


def test_gold_is_written_without_a_shuffle(spark, workdir, monkeypatch):
    rebalanced, shuffled = versions.rebalanced, []
    monkeypatch.setattr(versions, "rebalanced", lambda df, columns: shuffled.append(df.columns) or rebalanced(df, columns))
    start = history.restore_history(spark, workdir, sales(spark, ("a", "2025-01-05", 10.0, "2025-01-06"), ("u", None, 3.0, "2025-02-06")), ["tech"])
    version = history.update_gold(history.Draft(start), spark, ["tech"]).version
    assert history.GOLD_SCHEMA.names not in shuffled
    assert history.read_folders(spark, version, history.GOLD, history.GOLD_SCHEMA).count() == 2


def test_nothing_to_merge(spark, workdir):
    empty = sales(spark, ("a", None, 1.0, "2025-01-01")).limit(0)
    version = history.merge_and_report(spark, Version(workdir), empty, None, "2025-01-01", ["tech"])
    assert {row.linhas for row in history.dataset_sizes(spark, version, ["tech"]).collect()} == {0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_buyer_estimates_are_close(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    _, exact = compare.duckdb_rows(history.BUYERS_BY_PERIOD_SQL, folder)
    estimates = {tuple(row[:3]): row[3] for row in delivery_jobs.buyers_by_period(spark, folder).collect()}
    assert len(estimates) == len(exact)
    for *key, buyers in exact:
        assert abs(estimates[tuple(key)] - buyers) <= 0.02 * buyers


def test_alarm_looks_back_over_days_not_rows(spark):
    days = {"2025-01-01": 5, "2025-01-10": 2, "2025-01-29": 1, "2025-01-30": 3, "2025-03-15": 9}
    rows = [("tech", dt.datetime.fromisoformat(day + "T23:59:00+00:00"), at < bad) for day, bad in days.items() for at in range(10)]
    found = reject_rate_alarm(spark.createDataFrame(rows, "fonte string, recebido_em timestamp, rejeitada boolean")).orderBy("dia").collect()
    assert [(row.taxa_minima, row.taxa_maxima, row.alarme) for row in found] == [
        (None, None, False), (0.5, 0.5, True), (0.2, 0.5, True), (0.1, 0.2, True), (None, None, False),
    ]
