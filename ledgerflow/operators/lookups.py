"""Checks of the sales against the seller roster and the product catalog.

Sales are first reduced to one row per key and value the check needs
(seller, unit and sale day; or product, unit, price and cost). Spark does
that with partial aggregation inside every task, so a hot seller or
product leaves each task as a handful of rows and the join afterwards
sees a table bounded by keys x days (or keys x price variants), not by
sales. The dimension is broadcast only after its row count is checked;
a larger one is joined with a shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import exact_sum_state, large_sum
from ledgerflow.operators.enrich import GOLD_CONSOLIDATED_SQL

# A roster or catalog joined by broadcast must stay below this many rows,
# about 10 MB at some 100 bytes per row (Spark's default broadcast size);
# a larger one is joined with a shuffle on its key instead.
BROADCAST_MAX_ROWS = 100_000

# Two money values differ when they are this far apart or more: half a cent.
PRICE_TOLERANCE = 0.005


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def seller_activity(gold: DataFrame, roster: DataFrame) -> DataFrame:
    """Per seller id and unit as credited in the sales: roster status and sales before the start date.

    The scope is the commission report's: rows with both a seller id and a
    unit. Ids are matched to the roster exactly as written, so an id the
    roster does not hold (including a re-cased one) has ``no_cadastro``
    false and null roster columns. ``qtd_antes_inicio`` and
    ``receita_antes_inicio`` count sales dated before ``ativo_desde``;
    undated sales are counted in ``qtd_sem_data`` and never as early.
    """
    keys = ["id_vendedor", "holding"]
    daily = (
        gold.dropna(how="any", subset=keys)
        .groupBy(*keys, "data")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum_state("valor_total_transacao").alias("receita"), large_sum("valor_total_transacao").alias("alta"))
    )
    staff = roster.select(
        "id_vendedor", F.col("holding").alias("holding_cadastro"), "nome_vendedor", "ativo_desde", F.lit(True).alias("no_cadastro")
    )
    # The roster columns depend on the id alone, so grouping by them keeps
    # the groups and lets the aggregate stay a hash aggregate.
    joined = daily.join(bounded_broadcast(staff), "id_vendedor", "left").fillna(False, subset=["no_cadastro"])
    early = F.col("data") < F.col("ativo_desde")
    return (
        joined.groupBy(*keys, "no_cadastro", "holding_cadastro", "nome_vendedor", "ativo_desde")
        .agg(
            F.sum("n").cast("bigint").alias("qtd_vendas"),
            (F.coalesce(F.sum("receita"), F.lit(0)).cast("double") + F.sum("alta")).alias("receita"),
            F.coalesce(F.sum(F.when(early, F.col("n"))), F.lit(0)).cast("bigint").alias("qtd_antes_inicio"),
            (F.coalesce(F.sum(F.when(early, F.col("receita"))), F.lit(0)).cast("double") + F.coalesce(F.sum(F.when(early, F.col("alta"))), F.lit(0.0))).alias("receita_antes_inicio"),
            F.coalesce(F.sum(F.when(F.col("data").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("qtd_sem_data"),
        )
    )


def catalog_price_drift(gold: DataFrame, catalog: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Per product id and unit as sold: catalog status and sales whose price or cost differs from the catalog.

    Rows with a product id and a unit are checked; ids are matched to the
    catalog exactly as written. A sale's unit price (or unit cost) differs
    when it is ``tolerance`` or more away from the catalog's. ``maior_desvio_preco``
    and ``maior_desvio_custo`` are the largest absolute differences seen.
    Sales of an id the catalog lacks have ``no_catalogo`` false and are
    counted, but never as divergent.
    """
    keys = ["id_produto", "holding"]
    variants = (
        gold.dropna(how="any", subset=keys)
        .groupBy(*keys, "valor_unitario", "custo_unitario")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = catalog.select(
        "id_produto",
        F.col("holding").alias("holding_catalogo"),
        F.col("item_vendido").alias("item_catalogo"),
        F.col("valor_unitario").alias("preco_catalogo"),
        F.col("custo_unitario").alias("custo_catalogo"),
        F.lit(True).alias("no_catalogo"),
    )
    joined = variants.join(bounded_broadcast(listed), "id_produto", "left").fillna(False, subset=["no_catalogo"])
    price_gap = F.abs(F.col("valor_unitario") - F.col("preco_catalogo"))
    cost_gap = F.abs(F.col("custo_unitario") - F.col("custo_catalogo"))
    listed_columns = ["no_catalogo", "holding_catalogo", "item_catalogo", "preco_catalogo", "custo_catalogo"]
    return (
        joined.groupBy(*keys, *listed_columns)
        .agg(
            F.sum("n").cast("bigint").alias("qtd_vendas"),
            F.coalesce(F.sum(F.when(F.round(price_gap, 6) >= tolerance, F.col("n"))), F.lit(0)).cast("bigint").alias("qtd_preco_divergente"),
            F.coalesce(F.sum(F.when(F.round(cost_gap, 6) >= tolerance, F.col("n"))), F.lit(0)).cast("bigint").alias("qtd_custo_divergente"),
            F.max(price_gap).alias("maior_desvio_preco"),
            F.max(cost_gap).alias("maior_desvio_custo"),
        )
    )


# DuckDB statements of the same results, used by the tests.

SELLER_ACTIVITY_SQL = f"""
SELECT g.id_vendedor, g.holding,
       bool_or(r.id_vendedor IS NOT NULL) AS no_cadastro,
       any_value(r.holding) AS holding_cadastro, any_value(r.nome_vendedor) AS nome_vendedor,
       any_value(r.ativo_desde) AS ativo_desde,
       COUNT(*) AS qtd_vendas,
       CAST(SUM(CAST(g.valor_total_transacao AS DECIMAL(28,6))) AS DOUBLE) AS receita,
       COUNT(*) FILTER (WHERE g.data < r.ativo_desde) AS qtd_antes_inicio,
       COALESCE(CAST(SUM(CAST(g.valor_total_transacao AS DECIMAL(28,6))) FILTER (WHERE g.data < r.ativo_desde) AS DOUBLE), 0)
         AS receita_antes_inicio,
       COUNT(*) FILTER (WHERE g.data IS NULL) AS qtd_sem_data
FROM ({GOLD_CONSOLIDATED_SQL}) AS g
LEFT JOIN seller_roster AS r ON g.id_vendedor = r.id_vendedor
WHERE g.id_vendedor IS NOT NULL AND g.holding IS NOT NULL
GROUP BY g.id_vendedor, g.holding
"""

CATALOG_PRICE_DRIFT_SQL = f"""
SELECT g.id_produto, g.holding,
       bool_or(c.id_produto IS NOT NULL) AS no_catalogo,
       any_value(c.holding) AS holding_catalogo, any_value(c.item_vendido) AS item_catalogo,
       any_value(c.valor_unitario) AS preco_catalogo, any_value(c.custo_unitario) AS custo_catalogo,
       COUNT(*) AS qtd_vendas,
       COUNT(*) FILTER (WHERE round(abs(g.valor_unitario - c.valor_unitario), 6) >= {PRICE_TOLERANCE}) AS qtd_preco_divergente,
       COUNT(*) FILTER (WHERE round(abs(g.custo_unitario - c.custo_unitario), 6) >= {PRICE_TOLERANCE}) AS qtd_custo_divergente,
       max(abs(g.valor_unitario - c.valor_unitario)) AS maior_desvio_preco,
       max(abs(g.custo_unitario - c.custo_unitario)) AS maior_desvio_custo
FROM ({GOLD_CONSOLIDATED_SQL}) AS g
LEFT JOIN product_catalog AS c ON g.id_produto = c.id_produto
WHERE g.id_produto IS NOT NULL AND g.holding IS NOT NULL
GROUP BY g.id_produto, g.holding
"""

