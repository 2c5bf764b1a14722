"""Runnable jobs over CSV deliveries and the stored sales history.

Each takes a SparkSession and a folder that holds, besides the tables of :mod:`ledgerflow.jobs`, ``feed_files``: delivered
CSV files, each whole as text. Jobs that write datasets do so below a fresh folder of the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs import COMMISSION_RATE, RUN_DATE
from ledgerflow.operators import rejects, sales_history
from ledgerflow.operators.deliveries import accepted_records, judged_deliveries, refused_records
from ledgerflow.operators.enrich import silver_rows
from ledgerflow.operators.gate import clean_rows, quarantine_rows
from ledgerflow.operators.ingest import union_all
from ledgerflow.operators.merge import latest_sales
from ledgerflow.plans import history
from ledgerflow.plans.delivery import read_deliveries, run_deliveries
from ledgerflow.plans.history import (
    Draft,
    dataset_sizes,
    merge_and_report,
    merge_sales,
    pnl_changes,
    read_silver_history,
    read_summary,
    restore_history,
    update_gold,
)
from ledgerflow.schema import SILVER_COLUMNS
from ledgerflow.session import fresh_dir
from ledgerflow.sources.datasets import staged
from ledgerflow.sources.versions import Version, current_version, publish
from ledgerflow.tables import SOURCES, silver, table, tokens, verdict

NEXT_RUN_DATE = "2026-01-06"

#: Columns that deliveries may have besides those of the feeds; others are kept as well.
DELIVERY_EXTRAS = ("canal_venda", "observacao")


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the delivered files with the gate's verdict, in the columns of the feeds."""
    return judged_deliveries(table(spark, tables_dir, "feed_files"), {})


def csv_delivery_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch run on delivered files: every record with its destination, read back from silver and quarantine."""
    files = table(spark, tables_dir, "feed_files")
    return read_deliveries(spark, run_deliveries(files, fresh_dir(spark, "csv_delivery_run"), RUN_DATE, COMMISSION_RATE, DELIVERY_EXTRAS))


def accepted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted rows of both feeds and of the delivered files, in the silver layout."""
    return silver(spark, tables_dir).unionByName(accepted_records(deliveries(spark, tables_dir)))


def silver_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver of both sources after new and corrected sales were merged into it."""
    archive = table(spark, tables_dir, "silver_archive")
    start = restore_history(spark, fresh_dir(spark, "silver_merge"), archive, SOURCES)
    merged = publish(spark, merge_sales(start, accepted_sales(spark, tables_dir), None, SOURCES).version)
    return read_silver_history(spark, merged, SOURCES)


def full_history_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three attempts on top of the archive: the feeds, the deliveries stopped before gold, the deliveries again; rows that readers find after each."""
    root = fresh_dir(spark, "full_history_run")
    start = restore_history(spark, root, table(spark, tables_dir, "silver_archive"), SOURCES)
    feeds, files = verdict(spark, tables_dir), staged(deliveries(spark, tables_dir), "judged_deliveries")
    merge_and_report(spark, start, silver_rows(clean_rows(feeds)), quarantine_rows(feeds, RUN_DATE), RUN_DATE, SOURCES, COMMISSION_RATE)
    sizes = [dataset_sizes(spark, current_version(spark, root), SOURCES)]

    refused = refused_records(files, NEXT_RUN_DATE)
    merge_sales(current_version(spark, root), accepted_records(files), refused, SOURCES)  # stopped here: never published
    sizes.append(dataset_sizes(spark, current_version(spark, root), SOURCES))

    merge_and_report(spark, current_version(spark, root), accepted_records(files), refused, NEXT_RUN_DATE, SOURCES, COMMISSION_RATE)
    sizes.append(dataset_sizes(spark, current_version(spark, root), SOURCES))
    return union_all([found.select(F.lit(attempt).alias("tentativa"), "dataset", "linhas") for attempt, found in enumerate(sizes, 1)])


def _merged_history(spark: SparkSession, tables_dir: str, label: str) -> tuple[Version, Version]:
    """The archive with its monthly summaries, and the same after this run's accepted sales were merged in."""
    start = restore_history(spark, fresh_dir(spark, label), table(spark, tables_dir, "silver_archive"), SOURCES)
    before = publish(spark, update_gold(Draft(start), spark, SOURCES).version)
    draft = merge_sales(before, accepted_sales(spark, tables_dir), None, SOURCES)
    return before, publish(spark, update_gold(draft, spark, SOURCES).version)


def report_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored monthly P&L after new and corrected sales came in, beside what each month read before."""
    before, after = _merged_history(spark, tables_dir, "report_update")
    return pnl_changes(read_summary(spark, before, "resumo_pnl"), read_summary(spark, after, "resumo_pnl"))


def buyers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per unit and month, quarter and year, from one stored sketch per unit and month."""
    _, merged = _merged_history(spark, tables_dir, "buyers_by_period")
    return history.buyers_by_period(read_summary(spark, merged, "resumo_compradores"))


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the feeds and the delivered files with the gate's verdict."""
    columns = ["fonte", "id_transacao", "recebido_em", "failed_rules", "rejeitada"]
    return verdict(spark, tables_dir).select(*columns).unionByName(deliveries(spark, tables_dir).select(*columns))


def open_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected sales that no accepted row of the feeds, the delivered files or the archive has put right."""
    stored = table(spark, tables_dir, "silver_archive").select(
        "fonte", "id_transacao", "recebido_em", F.array().cast("array<string>").alias("failed_rules"), F.lit(False).alias("rejeitada")
    )
    return rejects.open_rejections(_judged(spark, tables_dir).unionByName(stored))


def reject_rate_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and delivery day the share of rejected rows, flagged when it leaves the range of the 28 days before."""
    return rejects.reject_rate_alarm(_judged(spark, tables_dir))


def _all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted row ever received: the archive, the feeds and the delivered files."""
    return table(spark, tables_dir, "silver_archive").select(*SILVER_COLUMNS).unionByName(accepted_sales(spark, tables_dir))


def commission_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commissions by payroll month: each sale paid once, later corrections credited or taken back."""
    return sales_history.commission_settlement(_all_sales(spark, tables_dir), COMMISSION_RATE)


def catalog_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per catalog product over the merged sales, whatever spelling of its name they have."""
    return sales_history.catalog_product_sales(latest_sales(_all_sales(spark, tables_dir)), table(spark, tables_dir, "product_catalog"))


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and month of first purchase the buyers who come back in each later month, and what they spend."""
    return sales_history.buyer_retention(latest_sales(_all_sales(spark, tables_dir)))


def local_format_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that were rejected or left undated only because of a decimal comma or a dd/MM/yyyy date."""
    return sales_history.local_format_recovery(tokens(spark, tables_dir))
