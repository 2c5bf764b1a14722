"""Runnable jobs: each takes a SparkSession and a folder of input tables and returns a DataFrame.

The folder holds ``feed_tech``, ``feed_retail``, ``silver_archive``,
``product_catalog`` and ``seller_roster`` as Parquet. Jobs that write
datasets do so below a fresh folder inside the session's checkpoint
directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import tables as t
from pyspark.sql import functions as F

from ledgerflow.operators import audits, lookups, reports, synthetic
from ledgerflow.operators.enrich import union_sources
from ledgerflow.operators.gate import clean_rows, quarantine_rows, verdict_report, with_verdict
from ledgerflow.operators.ingest import union_all
from ledgerflow.plans import runs
from ledgerflow.plans.backfill import run_backfill
from ledgerflow.plans.batch import (
    Layout,
    dataset_counts,
    read_commissions,
    read_gold,
    read_pnl,
    read_quarantine,
    read_silver,
    run_batch,
    write_gold,
    write_quarantine,
    write_silver,
    write_snapshot,
)
from ledgerflow.schema import FEED_CSV_COLUMNS
from ledgerflow.session import fresh_dir
from ledgerflow.sources.csv_files import export_csv, read_csv_text
from ledgerflow.sources.feeds import feed_paths, header_report, parquet_columns, read_feed_csv, read_feed_parquet, read_feeds

# Run parameters of the standard daily job.
RUN_DATE = "2026-01-05"
COMMISSION_RATE = 0.01


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw feeds read as text, null tokens nulled, the five typed columns cast leniently."""
    return t.bronze(spark, tables_dir)


def null_token_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw feeds read as text with empty fields and null tokens turned into nulls."""
    return t.tokens(spark, tables_dir)


def numeric_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw text of the numeric columns with its parsed value and row count."""
    return audits.numeric_cast_map(t.tokens(spark, tables_dir))


def date_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw sale-date text with its parsed date and row count."""
    return audits.date_cast_map(t.tokens(spark, tables_dir))


def cast_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and cast column: values present, and values the lenient cast turns into null."""
    return audits.cast_failure_profile(t.tokens(spark, tables_dir), t.SOURCES)


def header_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the columns a run needs that its feed lacks."""
    return header_report(
        spark, {source: parquet_columns(spark, path) for source, path in feed_paths(tables_dir).items()}
    )


def _fresh_layout(spark: SparkSession, label: str) -> Layout:
    return Layout(fresh_dir(spark, label))


def gate_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed row: each rule's outcome, the computed total and the failed rules."""
    return verdict_report(t.verdict(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows of both feeds, columns unchanged; the rejected ones go to the quarantine."""
    verdict = t.verdict(spark, tables_dir)
    write_quarantine(quarantine_rows(verdict, RUN_DATE), _fresh_layout(spark, "quality_gate"))
    return clean_rows(verdict)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected rows of one run, read back from the quarantine they are appended to."""
    layout = _fresh_layout(spark, "quarantine_rows")
    write_quarantine(quarantine_rows(t.verdict(spark, tables_dir), RUN_DATE), layout)
    return read_quarantine(spark, layout)


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and rule: rows failing that rule."""
    return audits.rule_failure_counts(t.verdict(spark, tables_dir), t.SOURCES)


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows read, clean and rejected."""
    return audits.reject_counts(t.verdict(spark, tables_dir), t.SOURCES)


def file_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows read, clean, rejected and failures per rule."""
    return audits.file_reject_summary(t.verdict(spark, tables_dir))


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of each source with sale year and month, read back from the dataset of each source."""
    layout = _fresh_layout(spark, "silver_build")
    for source in t.SOURCES:
        write_silver(t.silver(spark, tables_dir), layout, source)
    return union_all([read_silver(spark, layout, source) for source in t.SOURCES])


def gold_consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of all sources stacked, with line cost and gross margin, as stored by month."""
    layout = _fresh_layout(spark, "gold_consolidated")
    write_gold(t.gold(spark, tables_dir), layout)
    return read_gold(spark, layout)


def union_feeds_and_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of both feeds and the silver archive stacked by column name."""
    feeds = t.bronze(spark, tables_dir)
    return union_sources(feeds, t.table(spark, tables_dir, "silver_archive"))


def seller_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller and unit: gross sales, number of sales and commission, as the snapshot of the run date."""
    layout = _fresh_layout(spark, "seller_commissions")
    write_snapshot(reports.seller_commissions(t.gold(spark, tables_dir), RUN_DATE, COMMISSION_RATE), layout.gold_commissions)
    return read_commissions(spark, layout)


def monthly_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and sale month: revenue, line cost and gross margin, as the snapshot of the run date."""
    layout = _fresh_layout(spark, "monthly_pnl")
    write_snapshot(reports.monthly_pnl(t.gold(spark, tables_dir), RUN_DATE), layout.gold_pnl)
    return read_pnl(spark, layout)


def daily_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale day and unit: revenue, sum of unit costs and number of sales."""
    return reports.daily_finance(t.gold(spark, tables_dir))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and product name: units sold and revenue."""
    return reports.product_sales(t.gold(spark, tables_dir))


def product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of each unit ranked by units sold."""
    return reports.product_ranking(reports.product_sales(t.gold(spark, tables_dir)))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling products of each unit."""
    return reports.top_products(reports.product_ranking(reports.product_sales(t.gold(spark, tables_dir))), 3)


def report_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly P&L in ascending key order with an explicit position."""
    return reports.report_key_order(reports.monthly_pnl(t.gold(spark, tables_dir), RUN_DATE))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: revenue of the detail, of the commission report and of the P&L."""
    return reports.report_reconciliation(t.gold(spark, tables_dir))


def monthly_pnl_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly P&L with the previous calendar month's revenue and margin and the change from it."""
    return reports.monthly_pnl_change(reports.monthly_pnl(t.gold(spark, tables_dir), RUN_DATE))


def seller_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credited seller and unit: roster status and sales dated before the seller's start date."""
    return lookups.seller_activity(t.gold(spark, tables_dir), t.table(spark, tables_dir, "seller_roster"))


def catalog_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and unit as sold: catalog status and sales priced or costed off the catalog."""
    return lookups.catalog_price_drift(t.gold(spark, tables_dir), t.table(spark, tables_dir, "product_catalog"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows delivered in a later month than their sale month."""
    return audits.late_arrivals(t.silver(spark, tables_dir))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids found on more than one clean row."""
    return audits.duplicate_transactions(t.clean(spark, tables_dir))


def overwrite_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and batch month: rows written and stored rows the month overwrite removes."""
    return audits.overwrite_impact(t.silver(spark, tables_dir), t.table(spark, tables_dir, "silver_archive"))


def silver_revalidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver rows that break a quality rule."""
    return audits.silver_revalidation(with_verdict(t.table(spark, tables_dir, "silver_archive")))


# Jobs that write datasets. Each writes below a fresh folder of the session's
# shared folder and returns what it reads back, so the result shows the state
# the sinks leave behind.


def _feeds(spark: SparkSession, tables_dir: str):
    return read_feeds(spark, tables_dir)


def medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full batch run into an empty root: rows read back from each of its six datasets."""
    layout = run_batch(_feeds(spark, tables_dir), fresh_dir(spark, "medallion_run"), RUN_DATE, COMMISSION_RATE)
    return dataset_counts(spark, layout, t.SOURCES)


def rerun_same_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full batch run twice on the same date into one root: rows read back per dataset."""
    layout = runs.rerun(_feeds(spark, tables_dir), fresh_dir(spark, "rerun_same_day"), RUN_DATE, COMMISSION_RATE)
    return dataset_counts(spark, layout, t.SOURCES)


def quarantine_append_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine after two runs on different dates append their rejected rows."""
    layout = runs.quarantine_runs(_feeds(spark, tables_dir), fresh_dir(spark, "quarantine_twice"), [RUN_DATE, "2026-01-06"])
    return read_quarantine(spark, layout)


def consolidated_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored month of gold consolidated after one run into an empty root."""
    layout = run_batch(_feeds(spark, tables_dir), fresh_dir(spark, "consolidated_partitions"), RUN_DATE, COMMISSION_RATE)
    return runs.partition_sizes(read_gold(spark, layout))


def _run_over_archive(spark: SparkSession, tables_dir: str, label: str):
    archive = t.table(spark, tables_dir, "silver_archive")
    return runs.run_over_archive(_feeds(spark, tables_dir), archive, fresh_dir(spark, label), RUN_DATE, COMMISSION_RATE)


def silver_month_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both silver datasets after this run's month overwrite on top of the stored archive."""
    layout = _run_over_archive(spark, tables_dir, "silver_month_overwrite")
    return union_sources(*[read_silver(spark, layout, s) for s in t.SOURCES])


def consolidated_month_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold consolidated after this run's month overwrite on top of a prior state built from the archive."""
    return read_gold(spark, _run_over_archive(spark, tables_dir, "consolidated_month_overwrite"))


def stored_consolidated_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly P&L a dashboard computes from the stored gold consolidated dataset after this run."""
    return runs.stored_pnl(spark, _run_over_archive(spark, tables_dir, "stored_consolidated_pnl"))


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission snapshots after three runs: both feeds on day 1, retail then both feeds on day 2."""
    feeds = _feeds(spark, tables_dir)
    series = [(feeds, RUN_DATE), ({"retail": feeds["retail"]}, "2026-01-06"), (feeds, "2026-01-06")]
    layout = runs.snapshot_series(series, fresh_dir(spark, "snapshot_history"), COMMISSION_RATE)
    return read_commissions(spark, layout)


def daily_incremental_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final silver state of one run per UTC arrival day, in day order, from an empty root."""
    layout = run_backfill(_feeds(spark, tables_dir), fresh_dir(spark, "daily_runs"), COMMISSION_RATE)
    return union_sources(*[read_silver(spark, layout, s) for s in t.SOURCES])


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feed_tech's CSV columns and file name exported as CSV and read back as text."""
    path = fresh_dir(spark, "csv_export")
    columns = [*FEED_CSV_COLUMNS, "arquivo"]
    export_csv(read_feed_parquet(spark, feed_paths(tables_dir)["tech"]).select(*columns), path)
    return read_csv_text(spark, path).select(*columns)


# Synthetic data: the generator and the fault injector, and the load test
# that runs the whole batch job on generated CSV feeds.

GENERATOR_SEED = 42
GENERATOR_START = "2025-01-01"
GENERATOR_END = "2025-12-31"
# Business unit of each source, as the catalog and the roster name it.
SOURCE_UNITS = {"tech": "ZENTA TECH", "retail": "ZENTA VAREJO"}


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One million seeded, fault-free retail sales drawn from the catalog and the seller roster."""
    return synthetic.generate_transactions(
        spark,
        t.table(spark, tables_dir, "product_catalog"),
        t.table(spark, tables_dir, "seller_roster"),
        SOURCE_UNITS["retail"],
        1_000_000,
        GENERATOR_START,
        GENERATOR_END,
        GENERATOR_SEED,
    )


def inject_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows of both feeds with the three faults injected at their rates, seed 42."""
    return synthetic.inject_faults(t.clean(spark, tables_dir), GENERATOR_SEED)


def fault_injection_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per injected fault: rows carrying it and rows the gate rejects."""
    faulted = synthetic.inject_faults(t.clean(spark, tables_dir), GENERATOR_SEED)
    return synthetic.fault_audit(with_verdict(faulted))


def generated_feed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate both units' feeds with faults, export them as CSV and run the batch job on them."""
    catalog = t.table(spark, tables_dir, "product_catalog")
    roster = t.table(spark, tables_dir, "seller_roster")
    root = fresh_dir(spark, "generated_feed_run")
    sizes = {"tech": 400_000, "retail": 800_000}
    texts = {}
    for source, n in sizes.items():
        sales = synthetic.generate_transactions(
            spark, catalog, roster, SOURCE_UNITS[source], n, GENERATOR_START, GENERATOR_END, GENERATOR_SEED
        )
        faulted = synthetic.inject_faults(sales, GENERATOR_SEED, key=F.col("id_transacao")).drop("falha_injetada")
        faulted = faulted.withColumn("data", F.date_format("data", "yyyy-MM-dd"))
        landing = f"{root}/landing/{source}"
        export_csv(faulted, landing)
        texts[source] = read_feed_csv(spark, landing)
    layout = run_batch(texts, f"{root}/lake", RUN_DATE, COMMISSION_RATE)
    return dataset_counts(spark, layout, t.SOURCES)
