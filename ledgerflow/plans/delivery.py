"""The batch run on CSV deliveries as sent: the same datasets as the run on feeds, with each file's own columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.deliveries import accepted_records, destinations, judged_deliveries, refused_records
from ledgerflow.operators.enrich import with_margin
from ledgerflow.operators.ingest import union_all
from ledgerflow.operators.reports import DEFAULT_COMMISSION_RATE
from ledgerflow.plans.batch import Layout, publish_reports, write_gold, write_quarantine, write_silver
from ledgerflow.schema import GOLD_COLUMNS, QUARANTINE_SCHEMA, SILVER_SCHEMA
from ledgerflow.sources.datasets import read_dataset, staged, with_text_columns
from ledgerflow.sources.deliveries import MALFORMED_COLUMN, extra_columns


@dataclass(frozen=True)
class DeliveryRun:
    """What a run on deliveries wrote: where, for which sources, and the columns that only some files have."""

    layout: Layout
    sources: tuple[str, ...]
    extras: tuple[str, ...]


def run_deliveries(
    deliveries: DataFrame, root: str, run_date: str, rate: float = DEFAULT_COMMISSION_RATE, expected: Sequence[str] = ()
) -> DeliveryRun:
    """Read, gate and store every record of ``deliveries`` (arquivo, fonte, recebido_em, conteudo) below ``root``.

    Silver and gold have all columns of all files; ``expected`` names further ones to have even if no file does.
    Rejected records go to the quarantine with their reason, those with too many fields also with their text.
    Files are split into records once; all datasets are written from the staged records.
    """
    names = {name: name for name in expected} | extra_columns(deliveries)
    extras = tuple(names.values())
    judged = staged(judged_deliveries(deliveries, names), "deliveries")
    sources = tuple(sorted(row.fonte for row in judged.select("fonte").distinct().toLocalIterator()))
    layout = Layout(root)
    write_quarantine(refused_records(judged, run_date, extras), layout)
    silver = accepted_records(judged, extras)
    for source in sources:
        write_silver(silver, layout, source)
    gold = with_margin(silver).select(*GOLD_COLUMNS, *extras)
    write_gold(gold, layout)
    publish_reports(gold, layout, run_date, rate)
    return DeliveryRun(layout, sources, extras)


def read_deliveries(spark: SparkSession, run: DeliveryRun) -> DataFrame:
    """Every record that a run stored, with the dataset that holds it and the rules it fails."""
    schema = with_text_columns(SILVER_SCHEMA, run.extras)
    none = spark.createDataFrame([], schema)
    silver = union_all([none, *[read_dataset(spark, run.layout.silver(source), schema) for source in run.sources]])
    quarantine = read_dataset(spark, run.layout.quarantine, with_text_columns(QUARANTINE_SCHEMA, [*run.extras, MALFORMED_COLUMN]))
    return destinations(silver, quarantine, run.extras)
