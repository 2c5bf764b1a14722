"""The stored sales history: new and corrected sales merged in, everything built on it brought up to date and published at once.

::

    accepted rows -> merge by sale -> silver_<source> --+-> gold_consolidated --+-> monthly summaries -> gold_pnl, gold_commissions
    rejected rows -------------------> quarantine       |   (touched months)    |   (touched months)     (snapshot of the run date)

A month is touched if an incoming sale lies in it or a stored row of the same sale does. Only touched months are read and written
again, at every step. The reports add up the stored monthly summaries, so they cost the same however
long the history is. Nothing is visible before :func:`ledgerflow.sources.versions.publish`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.money import exact_sum_state, large_sum, sum_sql
from ledgerflow.operators.deliveries import CSV_DELIVERY_RUN_SQL
from ledgerflow.operators.enrich import gold_rows
from ledgerflow.operators.gate import QUARANTINE_ROWS_SQL
from ledgerflow.operators.ingest import union_all
from ledgerflow.operators.merge import SILVER_MERGE_SQL, STORED_AND_FEEDS_SQL, incoming_sales, latest_sales_by_month, latest_sales_sql, moved_sales, with_mark
from ledgerflow.operators.reports import DEFAULT_COMMISSION_RATE, daily_finance, monthly_pnl
from ledgerflow.schema import CALENDAR_COLUMNS, COMMISSIONS_SCHEMA, GOLD_SCHEMA, PNL_SCHEMA, QUARANTINE_SCHEMA, SILVER_SCHEMA
from ledgerflow.sources.datasets import staged
from ledgerflow.sources.versions import Version, files_by_folder, partition, publish, read_folders, write_folders

QUARANTINE = "quarantine"
GOLD = "gold_consolidated"
COMMISSIONS = "gold_commissions"
PNL = "gold_pnl"

#: Size of a buyer sketch as a power of two. The standard error of an estimate is then below half a percent.
SKETCH_BITS = 16
#: Larger months than this, in rows, are merged and written by several tasks.
TASK_ROWS = 1_000_000
#: A month of silver with more files than this is gathered into few when it is next merged.
MOST_FILES = 32


def silver_dataset(source: str) -> str:
    return f"silver_{source}"


def month_partitions(months: DataFrame) -> set[str]:
    """The partition of each different month in ``months`` (ano, mes): as many as the history has months."""
    rows = months.select(*CALENDAR_COLUMNS).distinct().toLocalIterator()
    return {"/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in CALENDAR_COLUMNS) for row in rows}


def seller_month_sums(gold: DataFrame) -> DataFrame:
    """Per seller, unit and month what a commission report adds up, exact in any order."""
    return gold.dropna(subset=["id_vendedor", "holding"]).groupBy("id_vendedor", "holding", *CALENDAR_COLUMNS).agg(
        exact_sum_state("valor_total_transacao").alias("soma"), large_sum("valor_total_transacao").alias("soma_grande"), F.count("*").alias("pedidos")
    )


def buyer_sketches(gold: DataFrame) -> DataFrame:
    """Per unit and month of sale a HyperLogLog sketch of its buyers; sketches of several months merge to one of the whole period."""
    buyers = gold.dropna(subset=["holding", "id_cliente", "data"]).withColumn("inicio", F.trunc("data", "month"))
    return buyers.groupBy("holding", "inicio", *CALENDAR_COLUMNS).agg(F.hll_sketch_agg("id_cliente", F.lit(SKETCH_BITS)).alias("compradores"))


#: Summaries kept by month: dataset -> how it follows from the gold rows of a month.
SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "resumo_pnl": lambda gold: monthly_pnl(gold, None).drop("execution_date"),
    "resumo_vendedores": seller_month_sums,
    "resumo_diario": lambda gold: daily_finance(gold, CALENDAR_COLUMNS),
    "resumo_compradores": buyer_sketches,
}


@dataclass(frozen=True)
class Draft:
    """A version in the making, and the months that its silver differs in from the published one."""

    version: Version
    months: frozenset[str] = frozenset()


def merge_source(draft: Draft, source: str, incoming: DataFrame) -> Draft:
    """``incoming`` silver rows of one source merged into its stored sales, sale by sale.

    Only the keys of stored rows are read to find the touched months, and only these months are rewritten. A month
    that all its sales have left goes. Merging the same rows again gives the same state.

    Stored rows of sales that did not come again are copied where they are read; only the others are shuffled. That leaves
    a month with more files each time, so one with many is shuffled whole.
    """
    spark, dataset = incoming.sparkSession, silver_dataset(source)
    stored, sent = read_folders(spark, draft.version, dataset, SILVER_SCHEMA), staged(incoming_sales(incoming), "sent")
    moved = staged(moved_sales(with_mark(stored, sent).where("marcada"), incoming), "moved")
    months = month_partitions(incoming) | month_partitions(moved)
    if not months:
        return draft
    crowded = {partition(folder) for folder, files in files_by_folder(stored, dataset).items() if files > MOST_FILES}
    crowded_rows = read_folders(spark, draft.version.only(dataset, months & crowded), dataset, SILVER_SCHEMA)
    others = with_mark(read_folders(spark, draft.version.only(dataset, months - crowded), dataset, SILVER_SCHEMA), sent)
    rows = union_all([crowded_rows, others.where("marcada").drop("marcada"), incoming])
    largest = rows.groupBy(*CALENDAR_COLUMNS).count().agg(F.max("count")).first()[0]
    merged = latest_sales_by_month(rows, moved, 1 + largest // TASK_ROWS).unionByName(others.where("not marcada").drop("marcada"))
    folders = write_folders(merged, draft.version, dataset, CALENDAR_COLUMNS, together=True)
    return Draft(draft.version.replaced(dataset, folders, months), draft.months | months)


def merge_sources(draft: Draft, accepted: DataFrame, sources: Sequence[str]) -> Draft:
    """``accepted`` merged source by source; it is read several times."""
    for source in sources:
        draft = merge_source(draft, source, accepted.select(*SILVER_SCHEMA.names).where(F.col("fonte") == source))
    return draft


def merge_sales(version: Version, accepted: DataFrame, rejected: DataFrame | None, sources: Sequence[str]) -> Draft:
    """Accepted rows (silver layout) merged into stored silver, rejected rows (quarantine layout) appended to the quarantine."""
    draft = merge_sources(Draft(version), staged(accepted.select(*SILVER_SCHEMA.names), "accepted"), sources)
    if rejected is None:
        return draft
    folders = write_folders(rejected.select(*QUARANTINE_SCHEMA.names), version, QUARANTINE, ["motivo_rejeicao"])
    return Draft(draft.version.added(QUARANTINE, folders), draft.months)


def update_gold(draft: Draft, spark: SparkSession, sources: Sequence[str]) -> Draft:
    """Gold and the monthly summaries of the touched months, and of those that gold lacks, built anew from merged silver."""
    version, stored = draft.version, {partition(folder) for folder in draft.version.folders.get(GOLD, [])}
    months = draft.months | {partition(folder) for source in sources for folder in version.folders.get(silver_dataset(source), [])} - stored
    if not months:
        return draft
    silver = union_all([read_folders(spark, version.only(silver_dataset(s), months), silver_dataset(s), SILVER_SCHEMA) for s in sources])
    # The files of silver hold a month each, so its rows need no shuffle.
    version = version.replaced(GOLD, write_folders(gold_rows(silver), version, GOLD, CALENDAR_COLUMNS, together=True), months)
    gold = read_folders(spark, version.only(GOLD, months), GOLD, GOLD_SCHEMA)
    for dataset, summary in SUMMARIES.items():
        version = version.replaced(dataset, write_folders(summary(gold), version, dataset, CALENDAR_COLUMNS), months)
    return Draft(version, months)


def read_summary(spark: SparkSession, version: Version, dataset: str) -> DataFrame:
    schema = SUMMARIES[dataset](spark.createDataFrame([], GOLD_SCHEMA)).schema
    return read_folders(spark, version, dataset, T.StructType([T.StructField(f.name, f.dataType) for f in schema]))


def commissions(sums: DataFrame, rate: float) -> DataFrame:
    """Seller, unit, gross sales, number of sales and commission from the stored monthly sums."""
    sales: Column = F.coalesce(F.sum("soma").cast("double"), F.lit(0.0)) + F.sum("soma_grande")
    totals = sums.groupBy("id_vendedor", "holding").agg(sales.alias("venda_bruta_total"), F.sum("pedidos").alias("quantidade_pedidos"))
    return totals.withColumn("comissao_pagar", F.col("venda_bruta_total") * F.lit(rate))


def update_reports(draft: Draft, spark: SparkSession, run_date: str, rate: float = DEFAULT_COMMISSION_RATE) -> Draft:
    """The commission and P&L reports over the whole history as the snapshots of ``run_date``; other dates stay."""
    version, stamp = draft.version, F.lit(run_date).alias("execution_date")
    for dataset, report, schema in (
        (COMMISSIONS, commissions(read_summary(spark, version, "resumo_vendedores"), rate), COMMISSIONS_SCHEMA),
        (PNL, read_summary(spark, version, "resumo_pnl"), PNL_SCHEMA),
    ):
        folders = write_folders(report.select("*", stamp).select(*schema.names), version, dataset, ["execution_date"])
        version = version.replaced(dataset, folders, [f"execution_date={run_date}"])
    return Draft(version, draft.months)


def finish_run(draft: Draft, spark: SparkSession, run_date: str, sources: Sequence[str], rate: float = DEFAULT_COMMISSION_RATE) -> Version:
    """Everything that follows from a merge, then all of it published in one step."""
    return publish(spark, update_reports(update_gold(draft, spark, sources), spark, run_date, rate).version)


def merge_and_report(
    spark: SparkSession, version: Version, accepted: DataFrame, rejected: DataFrame | None, run_date: str, sources: Sequence[str],
    rate: float = DEFAULT_COMMISSION_RATE,
) -> Version:
    """A whole run on top of ``version``: sales merged, rejects kept, gold and reports renewed, all published in one step."""
    return finish_run(merge_sales(version, accepted, rejected, sources), spark, run_date, sources, rate)


def pnl_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per unit and month the P&L before and after a run; the side that has no sales there is null."""
    old = before.toDF("holding", "ano", "mes", "receita_anterior", "custo_anterior", "margem_anterior")
    return old.join(after, ["holding", "ano", "mes"], "full").select(*old.columns, "receita_total", "custo_total", "margem_bruta_consolidada")


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct buyers per unit and month, quarter and year, estimated from the stored monthly sketches alone."""
    periods = {"mes": "month", "trimestre": "quarter", "ano": "year"}
    starts = F.explode(F.array(*[F.struct(F.lit(name).alias("periodo"), F.trunc("inicio", unit).alias("inicio")) for name, unit in periods.items()]))
    merged = sketches.select("holding", "compradores", starts.alias("p")).groupBy("holding", "p.periodo", "p.inicio").agg(F.hll_union_agg("compradores").alias("todos"))
    return merged.select("holding", "periodo", "inicio", F.hll_sketch_estimate("todos").cast("double").alias("compradores"))


def restore_history(spark: SparkSession, root: str, archive: DataFrame, sources: Sequence[str]) -> Version:
    """A new root whose silver holds the sales of ``archive``, a stored table."""
    return publish(spark, merge_sources(Draft(Version(root)), archive, sources).version)


def read_silver_history(spark: SparkSession, version: Version, sources: Sequence[str]) -> DataFrame:
    return union_all([read_folders(spark, version, silver_dataset(source), SILVER_SCHEMA) for source in sources])


def dataset_sizes(spark: SparkSession, version: Version, sources: Sequence[str]) -> DataFrame:
    """Rows that a reader finds in each of the six datasets, 0 included."""
    schemas = {silver_dataset(source): SILVER_SCHEMA for source in sources}
    schemas |= {QUARANTINE: QUARANTINE_SCHEMA, GOLD: GOLD_SCHEMA, COMMISSIONS: COMMISSIONS_SCHEMA, PNL: PNL_SCHEMA}
    return union_all([
        read_folders(spark, version, name, schema).agg(F.count("*").alias("linhas")).select(F.lit(name).alias("dataset"), "linhas")
        for name, schema in schemas.items()
    ])


# DuckDB statements of the same results, used by the tests.

_GOLD = "SELECT *, custo_unitario * quantidade AS custo, valor_total_transacao - custo_unitario * quantidade AS margem FROM ({}) AS s"


def _sums_sql(rows_sql: str, names: tuple[str, str, str]) -> str:
    sums = ", ".join(f"{sum_sql(c)} AS {name}" for c, name in zip(("valor_total_transacao", "custo", "margem"), names, strict=True))
    return f"SELECT holding, ano, mes, {sums} FROM ({_GOLD.format(rows_sql)}) AS g WHERE holding IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL GROUP BY ALL"


REPORT_UPDATE_SQL = f"""
SELECT holding, ano, mes, receita_anterior, custo_anterior, margem_anterior, receita_total, custo_total, margem_bruta_consolidada
FROM ({_sums_sql(latest_sales_sql("SELECT * FROM silver_archive"), ("receita_anterior", "custo_anterior", "margem_anterior"))}) AS b
FULL JOIN ({_sums_sql(SILVER_MERGE_SQL, ("receita_total", "custo_total", "margem_bruta_consolidada"))}) AS a USING (holding, ano, mes)
"""


def _sizes_sql(attempt: int, silver: str, refused: str, earlier: str | None = None) -> str:
    def reports(rows: str, keys: str, dataset: str) -> str:
        return f"SELECT '{dataset}' AS dataset, {keys} FROM {rows} WHERE {' AND '.join(f'{key} IS NOT NULL' for key in keys.split(', '))} GROUP BY ALL"

    snapshots = [reports(rows, keys, name) for rows in (silver, earlier) if rows for keys, name in (("id_vendedor, holding", COMMISSIONS), ("ano, mes, holding", PNL))]
    return " UNION ALL ".join([
        f"SELECT {attempt} AS tentativa, 'silver_' || f AS dataset, (SELECT COUNT(*) FROM {silver} WHERE fonte = f) AS linhas FROM (VALUES ('tech'), ('retail')) AS v(f)",
        f"SELECT {attempt}, '{GOLD}', COUNT(*) FROM {silver}", f"SELECT {attempt}, '{QUARANTINE}', ({refused})",
        *[f"SELECT {attempt}, '{name}', {' + '.join(f'(SELECT COUNT(*) FROM ({s}) AS r)' for s in snapshots if name in s)}" for name in (COMMISSIONS, PNL)],
    ])


_REFUSED = f"SELECT COUNT(*) FROM ({QUARANTINE_ROWS_SQL}) AS q"
_REFUSED_FILES = f"({_REFUSED}) + (SELECT COUNT(*) FROM ({CSV_DELIVERY_RUN_SQL}) AS d WHERE destino = 'quarantine')"
FULL_HISTORY_RUN_SQL = f"""
WITH feeds AS ({latest_sales_sql(STORED_AND_FEEDS_SQL)}), everything AS ({SILVER_MERGE_SQL})
{_sizes_sql(1, "feeds", _REFUSED)} UNION ALL {_sizes_sql(2, "feeds", _REFUSED)}
UNION ALL {_sizes_sql(3, "everything", f"SELECT {_REFUSED_FILES}", "feeds")}
"""

BUYERS_BY_PERIOD_SQL = f"""
SELECT holding, periodo, CAST(date_trunc(CASE periodo WHEN 'mes' THEN 'month' WHEN 'trimestre' THEN 'quarter' ELSE 'year' END, data) AS DATE) AS inicio,
       CAST(COUNT(DISTINCT id_cliente) AS DOUBLE) AS compradores
FROM ({SILVER_MERGE_SQL}) AS s, (VALUES ('mes'), ('trimestre'), ('ano')) AS p(periodo)
WHERE holding IS NOT NULL AND id_cliente IS NOT NULL AND data IS NOT NULL
GROUP BY ALL
"""
