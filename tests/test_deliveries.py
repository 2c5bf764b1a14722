"""CSV deliveries against Python's own CSV reader, and what a stopped or repeated load leaves behind. All files are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest

from ledgerflow.plans.delivery import read_deliveries, run_deliveries
from ledgerflow.schema import FEED_CSV_COLUMNS, NULL_TOKENS
from ledgerflow.sources.datasets import read_dataset, with_text_columns
from ledgerflow.schema import QUARANTINE_SCHEMA
from ledgerflow.sources.deliveries import DELIVERY_SCHEMA, delivered_text, extra_columns
from ledgerflow.streaming import deliveries as stream

ARRIVAL = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def files(spark, *texts: str | None, source: str = "tech"):
    return spark.createDataFrame([(f"{source}-{i}.csv", source, ARRIVAL, text) for i, text in enumerate(texts)], DELIVERY_SCHEMA)


def sale(number: int, total: str = "20.0", note: str = "") -> str:
    return f"id-{number},10,2,5,{total},2025-02-0{number % 9 + 1},{note}\n"


HEADER = "id_transacao,valor_unitario,quantidade,custo_unitario,valor_total_transacao,data,observacao\n"


def test_fields_match_the_csv_reader(spark):
    draw = random.Random(4)
    values = ["", "a", " b ", "x,y", 'say ""yes""', "two\nlines", "two\r\nlines", "é", "NA", "1.5", "   "]
    texts, expected = [], []
    for number in range(40):
        header = draw.sample(FEED_CSV_COLUMNS, 12) + draw.sample(["canal", "Nota livre"], draw.randrange(3))
        rows = [[draw.choice(values) for _ in range(draw.choice((1, len(header) - 1, len(header), len(header) + 1)))] for _ in range(draw.randrange(8))]
        out = io.StringIO()
        writer = csv.writer(out, lineterminator=draw.choice(("\n", "\r\n")), quoting=draw.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL)))
        writer.writerows([header, *rows])
        text = out.getvalue()
        texts.append(text if draw.random() < 0.5 else text.rstrip("\r\n"))
        for row in [r for r in csv.reader(io.StringIO(texts[-1], newline="")) if r][1:]:
            fits = len(row) <= len(header)
            fields = {name: None if value in NULL_TOKENS else value for name, value in zip(header, row)} if fits else {}
            expected.append((f"tech-{number}.csv", not fits, tuple(sorted((k, v) for k, v in fields.items() if v is not None))))
    deliveries = files(spark, *texts)
    extras = extra_columns(deliveries)
    assert extras == {"Nota livre": "Nota livre", "canal": "canal"}
    got = []
    for row in delivered_text(deliveries, extras).collect():
        fields = {c: row[c] for c in (*FEED_CSV_COLUMNS, *extras.values()) if row[c] is not None}
        got.append((row.arquivo, row.registro is not None, tuple(sorted(fields.items()))))
    assert sorted(got) == sorted(expected)


def test_odd_files(spark):
    deliveries = files(
        spark, None, "", "\n\r\n", HEADER, "﻿id_transacao,Fonte,\n1,f,blank\n", 'id_transacao\n"never closed\n2\n', "id_transacao\n" + '"' + 'long ""text""\n' * 20_000 + '"\n3'
    )
    extras = extra_columns(deliveries)
    assert extras == {"": "sem_nome", "Fonte": "Fonte_csv", "observacao": "observacao"}
    rows = {row.id_transacao: row for row in delivered_text(deliveries, extras).collect()}
    assert set(rows) == {"1", '"never closed', "2", 'long "text"\n' * 20_000, "3"}
    assert (rows["1"].Fonte_csv, rows["1"].sem_nome, rows["1"].fonte) == ("f", "blank", "tech")


def test_malformed_record_is_kept_with_its_text(spark, workdir):
    text = HEADER + sale(1) + "id-2,10,2,5,20.0,2025-02-01,one, two\n" + sale(3, "99") + sale(4, note='"a\nb"') + "id-5,10,2,5,20.0,2025-02-01,,\n"
    run = run_deliveries(files(spark, text), workdir, "2025-03-02")
    rows = {row.id_transacao: row for row in read_deliveries(spark, run).where("not array_contains(failed_rules, 'malformed')").collect()}
    assert {name: row.destino for name, row in rows.items()} == {"id-1": "silver", "id-3": "quarantine", "id-4": "silver"}
    assert rows["id-4"].observacao == "a\nb"
    stored = read_dataset(spark, run.layout.quarantine, with_text_columns(QUARANTINE_SCHEMA, ["observacao", "registro"]))
    kept = {row.registro: row for row in stored.where("registro is not null").collect()}
    assert set(kept) == {"id-2,10,2,5,20.0,2025-02-01,one, two", "id-5,10,2,5,20.0,2025-02-01,,"}
    assert {(row.motivo_rejeicao, row.arquivo, row.id_transacao, *row.failed_rules) for row in kept.values()} == {("Registro Malformado", "tech-0.csv", None, "malformed")}


def test_stopped_and_repeated_batches_store_each_record_once(spark, workdir, monkeypatch):
    first, second = files(spark, HEADER + sale(1) + sale(2, "99")), files(spark, HEADER + sale(3) + sale(3), source="retail")
    stream.load_batch(first, workdir, "s", 0, "2025-03-02")

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(stream, "publish", stopped)
        with pytest.raises(InterruptedError):
            stream.load_batch(second, workdir, "s", 1, "2025-03-02")
    assert stream.read_loaded(spark, workdir, ["tech", "retail"]).count() == 2
    for batch, number in ((second, 1), (second, 1), (first, 0)):
        stream.load_batch(batch, workdir, "s", number, "2025-03-02")
    rows = stream.read_loaded(spark, workdir, ["tech", "retail"], ["observacao"]).collect()
    assert sorted((row.id_transacao, row.destino) for row in rows) == [("id-1", "silver"), ("id-2", "quarantine"), ("id-3", "silver"), ("id-3", "silver")]


def test_stream_keeps_the_number_of_its_last_batch(spark, workdir):
    landing = f"{workdir}/landing"
    folder = "fonte=tech/recebido_em=2025-03-01T12%3A00%3A00.000000Z/arquivo=a.csv"
    spark.createDataFrame([(HEADER + sale(1, note='"a\nb"'),)], "value string").coalesce(1).write.text(f"{landing}/{folder}")
    query = stream.start_deliveries(spark, landing, f"{workdir}/lake", f"{workdir}/checkpoint", "2025-03-02")
    query.awaitTermination()
    assert stream.current_version(spark, f"{workdir}/lake").batches == {query.id: 0}
    (row,) = stream.read_loaded(spark, f"{workdir}/lake", ["tech"], ["observacao"]).collect()
    assert (row.arquivo, row.observacao, row.destino) == ("a.csv", "a\nb", "silver")
    assert row.recebido_em.timestamp() == ARRIVAL.timestamp()
