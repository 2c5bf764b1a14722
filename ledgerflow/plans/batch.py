"""The batch run: raw feeds in, six datasets out.

::

    feed text per source -> cast -> gate -+-> rejected -> quarantine (append, by motivo_rejeicao)
                                          +-> clean -> ano, mes -+-> silver_<source> (month overwrite)
                                                                 +-> union -> cost, margin -+-> gold_consolidated
                                                                                            +-> gold_commissions
                                                                                            +-> gold_pnl

Every feed is checked for the columns the run needs before anything is
written. The gated rows are brought together by month and persisted once, so
each feed is read, cast and shuffled a single time although six datasets are
written from it. Gold is built from
this run's rows, never by reading silver back, which would pull in months of
older runs. A failed write fails the run.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.enrich import gold_rows, silver_rows, with_calendar, with_margin
from ledgerflow.operators.gate import clean_rows, quarantine_rows, with_verdict
from ledgerflow.operators.ingest import bronze, union_all
from ledgerflow.operators.reports import DEFAULT_COMMISSION_RATE, monthly_pnl, seller_commissions
from ledgerflow.schema import (
    CALENDAR_COLUMNS,
    COMMISSIONS_SCHEMA,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    PNL_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
)
from ledgerflow.sources.datasets import append_partitions, overwrite_partitions, read_dataset, rebalanced
from ledgerflow.sources.feeds import require_columns

QUARANTINE_PARTITIONS = ("motivo_rejeicao",)
SNAPSHOT_PARTITIONS = ("execution_date",)


@dataclass(frozen=True)
class Layout:
    """Where a run's datasets live below one root folder."""

    root: str

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def silver(self, source: str) -> str:
        return f"{self.root}/silver_{source}"

    @property
    def gold_consolidated(self) -> str:
        return f"{self.root}/gold_consolidated"

    @property
    def gold_commissions(self) -> str:
        return f"{self.root}/gold_commissions"

    @property
    def gold_pnl(self) -> str:
        return f"{self.root}/gold_pnl"


def gated(texts: Mapping[str, DataFrame]) -> DataFrame:
    """Typed rows of every source with the gate's verdict; each source is cast and gated on its own."""
    for source, df in texts.items():
        require_columns(source, df.columns)
    return union_all([with_verdict(bronze(df, source)) for source, df in texts.items()])


def write_quarantine(rejected: DataFrame, layout: Layout) -> None:
    append_partitions(rejected, layout.quarantine, QUARANTINE_PARTITIONS)


def write_silver(silver: DataFrame, layout: Layout, source: str, together: bool = False) -> None:
    overwrite_partitions(silver.filter(F.col("fonte") == source), layout.silver(source), CALENDAR_COLUMNS, together=together)


def write_gold(gold: DataFrame, layout: Layout, together: bool = False) -> None:
    overwrite_partitions(gold, layout.gold_consolidated, CALENDAR_COLUMNS, together=together)


def write_snapshot(report: DataFrame, path: str, tasks: int | None = None) -> None:
    """Store a report as the snapshot of its execution_date; other dates stay.

    ``tasks`` spreads many dates over that many writing tasks (see
    :func:`overwrite_partitions`).
    """
    overwrite_partitions(report, path, SNAPSHOT_PARTITIONS, tasks)


def run_batch(
    texts: Mapping[str, DataFrame],
    root: str,
    run_date: str,
    rate: float = DEFAULT_COMMISSION_RATE,
) -> Layout:
    """Run the whole batch job on the given feed texts and write its six datasets below ``root``."""
    layout = Layout(root)
    verdict = rebalanced(with_calendar(gated(texts)), CALENDAR_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(quarantine_rows(verdict, run_date), layout)
        silver = silver_rows(clean_rows(verdict))
        for source in texts:
            write_silver(silver, layout, source, together=True)
        gold = gold_rows(silver)
        write_gold(gold, layout, together=True)
        publish_reports(gold, layout, run_date, rate)
    finally:
        verdict.unpersist()
    return layout


def publish_reports(gold: DataFrame, layout: Layout, run_date: str, rate: float = DEFAULT_COMMISSION_RATE) -> None:
    """Write the commission and P&L reports of ``gold`` as the snapshots of ``run_date``."""
    write_snapshot(seller_commissions(gold, run_date, rate), layout.gold_commissions)
    write_snapshot(monthly_pnl(gold, run_date), layout.gold_pnl)


def restore_archive(archive: DataFrame, layout: Layout, sources: list[str]) -> None:
    """Store archived silver rows as the prior state of each silver dataset and of gold consolidated."""
    stored = archive.select(*SILVER_COLUMNS)
    for source in sources:
        write_silver(stored, layout, source)
    write_gold(with_margin(stored).select(*GOLD_COLUMNS), layout)


def read_quarantine(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_dataset(spark, layout.quarantine, QUARANTINE_SCHEMA)


def read_silver(spark: SparkSession, layout: Layout, source: str) -> DataFrame:
    return read_dataset(spark, layout.silver(source), SILVER_SCHEMA)


def read_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_dataset(spark, layout.gold_consolidated, GOLD_SCHEMA)


def read_commissions(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_dataset(spark, layout.gold_commissions, COMMISSIONS_SCHEMA)


def read_pnl(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_dataset(spark, layout.gold_pnl, PNL_SCHEMA)


def dataset_counts(spark: SparkSession, layout: Layout, sources: list[str]) -> DataFrame:
    """One row per dataset with the number of rows read back from it (0 when empty)."""
    datasets = [("quarantine", read_quarantine(spark, layout))]
    datasets += [(f"silver_{s}", read_silver(spark, layout, s)) for s in sources]
    datasets += [
        ("gold_consolidated", read_gold(spark, layout)),
        ("gold_commissions", read_commissions(spark, layout)),
        ("gold_pnl", read_pnl(spark, layout)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("dataset"), "linhas") for name, df in datasets]
    return union_all(counts)
