"""Gold reports over the consolidated detail rows.

Each report is one grouped aggregation: Spark computes partial sums inside
every task and shuffles only one row per group and task, so a hot seller or
product costs no more than a cold one. Rows with a null in a report's own
keys are left out of that report only. Money is summed as fixed-point
decimal so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_index
from ledgerflow.functions.money import exact_sum
from ledgerflow.operators.enrich import GOLD_CONSOLIDATED_SQL

DEFAULT_COMMISSION_RATE = 0.01


def _keyed(gold: DataFrame, keys: list[str]) -> DataFrame:
    return gold.dropna(how="any", subset=keys)


def seller_sales(gold: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per seller and unit (and per ``by`` columns): sum of stated totals and number of rows."""
    keys = ["id_vendedor", "holding"]
    return (
        _keyed(gold, keys)
        .groupBy(*by, *keys)
        .agg(exact_sum("valor_total_transacao").alias("venda_bruta_total"), F.count(F.lit(1)).alias("quantidade_pedidos"))
    )


def _stamp(run_date: str | None, batch: str | None) -> F.Column:
    return F.col(batch) if batch else F.lit(run_date)


def seller_commissions(
    gold: DataFrame, run_date: str | None, rate: float = DEFAULT_COMMISSION_RATE, batch: str | None = None
) -> DataFrame:
    """Seller sales with ``comissao_pagar`` = gross sales x rate, unrounded, stamped with the run date.

    With ``batch`` naming a column, one report per value of that column is
    computed in the same aggregation and stamped with that value instead.
    """
    by = (batch,) if batch else ()
    return seller_sales(gold, by).select(
        "id_vendedor",
        "holding",
        "venda_bruta_total",
        "quantidade_pedidos",
        (F.col("venda_bruta_total") * F.lit(rate)).alias("comissao_pagar"),
        _stamp(run_date, batch).alias("execution_date"),
    )


def monthly_pnl(gold: DataFrame, run_date: str | None, batch: str | None = None) -> DataFrame:
    """Per unit and sale month: revenue, line cost and gross margin, stamped with the run date.

    ``batch`` works as in :func:`seller_commissions`.
    """
    keys = ["holding", "ano", "mes"]
    by = (batch,) if batch else ()
    return (
        _keyed(gold, keys)
        .groupBy(*by, *keys)
        .agg(
            exact_sum("valor_total_transacao").alias("receita_total"),
            exact_sum("custo_total").alias("custo_total"),
            exact_sum("margem_bruta_valor").alias("margem_bruta_consolidada"),
        )
        .select(*keys, "receita_total", "custo_total", "margem_bruta_consolidada",
                _stamp(run_date, batch).alias("execution_date"))
    )


def daily_finance(gold: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per sale day and unit (and per ``by`` columns): revenue, sum of unit costs (not times quantity) and number of rows."""
    keys = ["data", "holding"]
    return (
        _keyed(gold, keys)
        .groupBy(*by, *keys)
        .agg(
            exact_sum("valor_total_transacao").alias("receita_bruta"),
            exact_sum("custo_unitario").alias("custo_unitario"),
            F.count(F.lit(1)).alias("qtd_transacoes"),
        )
    )


def product_sales(gold: DataFrame) -> DataFrame:
    """Per unit and product name as stored: units sold and revenue."""
    keys = ["holding", "item_vendido"]
    return (
        _keyed(gold, keys)
        .groupBy(*keys)
        .agg(exact_sum("quantidade").alias("quantidade"), exact_sum("valor_total_transacao").alias("valor_total_transacao"))
    )


def product_ranking(sales: DataFrame) -> DataFrame:
    """Products of each unit ranked 1..n by units sold, ties broken by name in code-point order.

    The window is partitioned by unit over the already aggregated table, so
    each task ranks the products of a few units.
    """
    order = Window.partitionBy("holding").orderBy(F.desc("quantidade"), F.asc("item_vendido"))
    return sales.withColumn("posicao", F.row_number().over(order).cast("bigint"))


def top_products(ranking: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each unit (fewer when a unit has fewer)."""
    return ranking.filter(F.col("posicao") <= k)


def report_key_order(pnl: DataFrame) -> DataFrame:
    """The monthly P&L with ``posicao`` = 1..n in ascending (holding, ano, mes) order.

    The P&L has one row per unit and month, a table that stays small at any
    data volume, so a global ordering over it is cheap.
    """
    order = Window.orderBy(F.asc("holding"), F.asc("ano"), F.asc("mes"))
    return pnl.withColumn("posicao", F.row_number().over(order).cast("bigint")).orderBy("posicao")


def monthly_pnl_change(pnl: DataFrame) -> DataFrame:
    """The monthly P&L with the previous calendar month's revenue and margin and the change from it.

    The previous month is the calendar month before, not the previous row:
    when a unit has no sales in that month its values and the changes are
    null. ``variacao_receita_pct`` is the revenue change in percent of the
    previous revenue, null when that is null or zero. The window runs over
    the P&L, one row per unit and month, so it stays small at any volume.
    """
    order = Window.partitionBy("holding").orderBy("ano", "mes")
    idx = month_index(F.col("ano"), F.col("mes"))
    adjacent = F.lag(idx).over(order) == idx - 1

    def previous(name: str) -> F.Column:
        return F.when(adjacent, F.lag(name).over(order))

    with_previous = pnl.select(
        "holding", "ano", "mes", "receita_total", "custo_total", "margem_bruta_consolidada",
        previous("receita_total").alias("receita_mes_anterior"),
        previous("margem_bruta_consolidada").alias("margem_mes_anterior"),
    )
    prior = F.col("receita_mes_anterior")
    return with_previous.withColumns(
        {
            "variacao_receita": F.col("receita_total") - prior,
            "variacao_margem": F.col("margem_bruta_consolidada") - F.col("margem_mes_anterior"),
            "variacao_receita_pct": F.when(prior != 0, (F.col("receita_total") - prior) / prior * 100),
        }
    )


def report_reconciliation(gold: DataFrame) -> DataFrame:
    """Per unit: revenue of the detail, of rows with a seller and of dated rows, in one pass."""
    total = F.col("valor_total_transacao")
    return (
        gold.filter(F.col("holding").isNotNull())
        .groupBy("holding")
        .agg(
            exact_sum(total).alias("receita_consolidada"),
            exact_sum(F.when(F.col("id_vendedor").isNotNull(), total)).alias("receita_comissoes"),
            exact_sum(F.when(F.col("data").isNotNull(), total)).alias("receita_pnl"),
        )
    )


# DuckDB statements of the same results, used by the tests.


def _dsum(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(28,6))) AS DOUBLE)"


SELLER_COMMISSIONS_SQL = f"""
SELECT id_vendedor, holding, {_dsum('valor_total_transacao')} AS venda_bruta_total,
       COUNT(*) AS quantidade_pedidos,
       {_dsum('valor_total_transacao')} * 0.01 AS comissao_pagar, '2026-01-05' AS execution_date
FROM ({GOLD_CONSOLIDATED_SQL}) AS gold
WHERE id_vendedor IS NOT NULL AND holding IS NOT NULL
GROUP BY id_vendedor, holding
"""

MONTHLY_PNL_SQL = f"""
SELECT holding, ano, mes, {_dsum('valor_total_transacao')} AS receita_total,
       {_dsum('custo_total')} AS custo_total, {_dsum('margem_bruta_valor')} AS margem_bruta_consolidada,
       '2026-01-05' AS execution_date
FROM ({GOLD_CONSOLIDATED_SQL}) AS gold
WHERE holding IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL
GROUP BY holding, ano, mes
"""

DAILY_FINANCE_SQL = f"""
SELECT data, holding, {_dsum('valor_total_transacao')} AS receita_bruta,
       {_dsum('custo_unitario')} AS custo_unitario, COUNT(*) AS qtd_transacoes
FROM ({GOLD_CONSOLIDATED_SQL}) AS gold
WHERE data IS NOT NULL AND holding IS NOT NULL
GROUP BY data, holding
"""

PRODUCT_SALES_SQL = f"""
SELECT holding, item_vendido, {_dsum('quantidade')} AS quantidade,
       {_dsum('valor_total_transacao')} AS valor_total_transacao
FROM ({GOLD_CONSOLIDATED_SQL}) AS gold
WHERE holding IS NOT NULL AND item_vendido IS NOT NULL
GROUP BY holding, item_vendido
"""

PRODUCT_RANKING_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY holding ORDER BY quantidade DESC, item_vendido COLLATE "binary" ASC)
       AS posicao
FROM ({PRODUCT_SALES_SQL}) AS sales
"""

TOP_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCT_RANKING_SQL}) AS ranked WHERE posicao <= 3"

REPORT_KEY_ORDER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY holding COLLATE "binary", ano, mes) AS posicao
FROM ({MONTHLY_PNL_SQL}) AS pnl
"""

REPORT_RECONCILIATION_SQL = f"""
SELECT holding, {_dsum('valor_total_transacao')} AS receita_consolidada,
       {_dsum('CASE WHEN id_vendedor IS NOT NULL THEN valor_total_transacao END')} AS receita_comissoes,
       {_dsum('CASE WHEN data IS NOT NULL THEN valor_total_transacao END')} AS receita_pnl
FROM ({GOLD_CONSOLIDATED_SQL}) AS gold
WHERE holding IS NOT NULL
GROUP BY holding
"""

MONTHLY_PNL_CHANGE_SQL = f"""
SELECT p.holding, p.ano, p.mes, p.receita_total, p.custo_total, p.margem_bruta_consolidada,
       q.receita_total AS receita_mes_anterior, q.margem_bruta_consolidada AS margem_mes_anterior,
       p.receita_total - q.receita_total AS variacao_receita,
       p.margem_bruta_consolidada - q.margem_bruta_consolidada AS variacao_margem,
       CASE WHEN q.receita_total <> 0 THEN (p.receita_total - q.receita_total) / q.receita_total * 100 END
         AS variacao_receita_pct
FROM ({MONTHLY_PNL_SQL}) AS p
LEFT JOIN ({MONTHLY_PNL_SQL}) AS q
  ON q.holding = p.holding AND q.ano * 12 + q.mes = p.ano * 12 + p.mes - 1
"""
