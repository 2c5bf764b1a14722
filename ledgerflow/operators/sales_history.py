"""Reports over the merged sales history: commissions paid by month, products by catalog name, buyers that come back, and sales saved by reading local formats."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.calendar import utc_date
from ledgerflow.functions.casting import lenient_double, lenient_timestamp_ntz
from ledgerflow.functions.money import exact_sum, sum_sql
from ledgerflow.functions.rules import default_rules
from ledgerflow.operators.enrich import with_calendar
from ledgerflow.operators.gate import verdict_sql, with_verdict
from ledgerflow.operators.ingest import NULL_TOKEN_SCAN_SQL, cast_columns, date_cast_sql, numeric_cast_sql
from ledgerflow.operators.merge import ALL_SALES_SQL, SALE_KEY, SILVER_MERGE_SQL
from ledgerflow.schema import BRONZE_COLUMNS, CAST_COLUMNS, DATE_COLUMN, NUMERIC_COLUMNS, SILVER_COLUMNS

#: A share of a sale that moves by less than half a cent has not changed.
HALF_CENT = 0.005
#: Characters that a product name may differ in from the catalog's.
MOST_EDITS = 2


def commission_settlement(sales: DataFrame, rate: float) -> DataFrame:
    """Per seller, unit and payroll month what is credited and taken back, from every accepted row ever received.

    At the end of each UTC month a sale counts as the rows received last by then say. A state adds its shares in its own
    month and takes them back in the month of the sale's next state, so the sum over a month is the change, also for a seller who lost the sale.
    """
    month = F.trunc(utc_date(F.col("recebido_em")), "month")
    last = Window.partitionBy(*SALE_KEY, "mes_folha").orderBy(F.desc("recebido_em"))
    states = sales.withColumn("mes_folha", month).withColumn("posto", F.rank().over(last)).where("posto = 1").drop("posto").distinct()
    shares = states.groupBy(*SALE_KEY, "mes_folha", "id_vendedor", "holding").agg(exact_sum("valor_total_transacao").alias("parte"))
    # The sale's next month with rows, whoever sold it then: the first later month among all its shares.
    later = Window.partitionBy(*SALE_KEY).orderBy(F.months_between("mes_folha", F.lit("2000-01-01")).cast("int")).rangeBetween(1, Window.unboundedFollowing)
    shares = shares.withColumn("seguinte", F.min("mes_folha").over(later)).dropna(subset=["id_vendedor", "holding"])
    moves = F.array(F.struct("mes_folha", F.col("parte").alias("valor")), F.struct(F.col("seguinte").alias("mes_folha"), (-F.col("parte")).alias("valor")))
    moved = shares.select(*SALE_KEY, "id_vendedor", "holding", F.inline(moves)).where("mes_folha is not null")
    changes = moved.groupBy(*SALE_KEY, "id_vendedor", "holding", "mes_folha").agg(exact_sum("valor").alias("mudanca")).where(F.abs("mudanca") >= HALF_CENT)

    def paid(amount: Column) -> Column:
        return F.lit(rate) * F.coalesce(exact_sum(F.when(amount > 0, amount)), F.lit(0.0))

    return changes.groupBy("id_vendedor", "holding", "mes_folha").agg(
        F.count("*").alias("vendas"), paid(F.col("mudanca")).alias("comissao_creditada"), paid(-F.col("mudanca")).alias("comissao_estornada")
    )


@F.pandas_udf(T.StringType())
def folded(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Names without accents, case and surplus white space."""
    for batch in names:
        plain = batch.map(lambda name: "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M")))
        yield plain.map(lambda name: " ".join(name.lower().split()))


def catalog_product_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units and revenue per catalog product, whatever spelling of its name the sales have; unknown names each on their own.

    A stored name belongs to the nearest catalog name at most ``MOST_EDITS`` characters away, and to none if two products are
    equally near. Sales are added up by stored name first, so only different names are folded and compared,
    each with the catalog names of about its length.
    """
    names = sales.where("item_vendido is not null").groupBy(F.col("item_vendido").alias("nome")).agg(
        exact_sum("quantidade").alias("quantidade"), exact_sum("valor_total_transacao").alias("valor_total_transacao")
    ).withColumn("dobrado", folded("nome"))
    products = catalog.select("item_vendido", "id_produto", "holding", folded("item_vendido").alias("produto"))
    lengths = F.sequence(F.length("produto") - MOST_EDITS, F.length("produto") + MOST_EDITS)
    products = products.withColumn("tamanho", F.explode(lengths))
    pairs = names.select("nome", "dobrado").join(products, F.length("dobrado") == F.col("tamanho"))
    near = pairs.withColumn("distancia", F.levenshtein("dobrado", "produto", MOST_EDITS)).where("distancia >= 0")
    product = F.struct("item_vendido", "id_produto", "holding")
    nearest = near.groupBy("nome", "distancia").agg(F.count("*").alias("produtos"), F.min(product).alias("produto"))
    best = nearest.groupBy("nome").agg(F.min_by(F.when(F.col("produtos") == 1, F.col("produto")), "distancia").alias("produto"))
    known = names.join(best, "nome", "left")
    return known.groupBy(F.coalesce("produto.item_vendido", "nome").alias("item_vendido"), "produto.id_produto", "produto.holding").agg(
        F.count("*").alias("grafias"), exact_sum("quantidade").alias("quantidade"), exact_sum("valor_total_transacao").alias("valor_total_transacao")
    )


def buyer_retention(sales: DataFrame) -> DataFrame:
    """Per unit and month of first purchase: the buyers of that month, those who buy again in each later month, and what they spend."""
    bought = sales.dropna(subset=["holding", "id_cliente", "data"]).withColumn("mes_venda", F.trunc("data", "month"))
    monthly = bought.groupBy("holding", "id_cliente", "mes_venda").agg(exact_sum("valor_total_transacao").alias("gasto"))
    entered = monthly.withColumn("mes_entrada", F.min("mes_venda").over(Window.partitionBy("holding", "id_cliente")))
    later = F.months_between("mes_venda", "mes_entrada").cast("int")
    months = entered.groupBy("holding", "mes_entrada", later.alias("meses_depois")).agg(F.count("*").alias("compradores"), exact_sum("gasto").alias("receita"))
    group = F.max(F.when(F.col("meses_depois") == 0, F.col("compradores"))).over(Window.partitionBy("holding", "mes_entrada"))
    return months.select("holding", "mes_entrada", "meses_depois", group.alias("grupo"), "compradores", "receita")


def local_format_recovery(text: DataFrame) -> DataFrame:
    """Rows that pass the gate only, or have a date only, if decimal commas and dd/MM/yyyy dates are read as such.

    ``text`` has the feeds' fields as text. Returns them in the silver layout, with ``rejeitada_antes``: whether the plain reading was rejected.
    """
    def wide(name: str) -> Column:
        value = F.col(name)
        if name == DATE_COLUMN:
            local = F.regexp_replace(value, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
            return F.coalesce(lenient_timestamp_ntz(value), lenient_timestamp_ntz(local))
        return F.coalesce(lenient_double(value), lenient_double(F.regexp_replace(F.trim(value), r"^([+-]?[0-9]+),([0-9]+)\z", "$1.$2")))

    both = text.withColumns({f"largo_{c}": wide(c) for c in CAST_COLUMNS})
    failed = F.lit(False)
    for rule in default_rules().values():
        failed = failed | rule
    plain = cast_columns(both).withColumn("rejeitada_antes", failed)
    differs = F.lit(False)
    for c in CAST_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"largo_{c}"))
    read = plain.where(differs).withColumns({c: F.col(f"largo_{c}") for c in CAST_COLUMNS})
    accepted = with_verdict(read).where("not rejeitada")
    return with_calendar(accepted).select(*SILVER_COLUMNS, "rejeitada_antes")


# DuckDB statements of the same results, used by the tests.

COMMISSION_SETTLEMENT_SQL = f"""
WITH sales AS (SELECT *, CAST(date_trunc('month', recebido_em AT TIME ZONE 'UTC') AS DATE) AS chegada FROM ({ALL_SALES_SQL}) AS s),
closings AS (SELECT DISTINCT chegada AS mes_folha FROM sales),
states AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM closings JOIN sales ON chegada <= mes_folha
    QUALIFY rank() OVER (PARTITION BY mes_folha, fonte, id_transacao ORDER BY recebido_em DESC) = 1) AS r
),
shares AS (
  SELECT mes_folha, fonte, id_transacao, id_vendedor, holding, {sum_sql("valor_total_transacao")} AS parte
  FROM states WHERE id_vendedor IS NOT NULL AND holding IS NOT NULL GROUP BY ALL
),
numbered AS (SELECT mes_folha, row_number() OVER (ORDER BY mes_folha) AS n FROM closings),
moves AS (
  SELECT n, fonte, id_transacao, id_vendedor, holding, parte FROM shares JOIN numbered USING (mes_folha)
  UNION ALL SELECT n + 1, fonte, id_transacao, id_vendedor, holding, -parte FROM shares JOIN numbered USING (mes_folha)
),
changes AS (SELECT n, fonte, id_transacao, id_vendedor, holding, {sum_sql("parte")} AS mudanca FROM moves GROUP BY ALL)
SELECT id_vendedor, holding, mes_folha, COUNT(*) AS vendas, 0.01::DOUBLE * coalesce({sum_sql("(CASE WHEN mudanca > 0 THEN mudanca END)")}, 0) AS comissao_creditada,
       0.01::DOUBLE * coalesce({sum_sql("(CASE WHEN mudanca < 0 THEN -mudanca END)")}, 0) AS comissao_estornada
FROM changes JOIN numbered USING (n) WHERE abs(mudanca) >= 0.005 GROUP BY ALL
"""

_FOLDED_SQL = r"trim(regexp_replace(lower(strip_accents(nfc_normalize({}))), '\s+', ' ', 'g'))"
CATALOG_PRODUCT_SALES_SQL = f"""
WITH sales AS (SELECT * FROM ({SILVER_MERGE_SQL}) AS s WHERE item_vendido IS NOT NULL),
near AS (
  SELECT nome, p.*, levenshtein({_FOLDED_SQL.format("nome")}, {_FOLDED_SQL.format("p.item_vendido")}) AS distancia
  FROM (SELECT DISTINCT item_vendido AS nome FROM sales) AS n, product_catalog AS p
),
best AS (
  SELECT * FROM (SELECT * FROM near WHERE distancia <= 2 QUALIFY rank() OVER (PARTITION BY nome ORDER BY distancia) = 1) AS r
  QUALIFY COUNT(*) OVER (PARTITION BY nome) = 1
)
SELECT coalesce(b.item_vendido, s.item_vendido) AS item_vendido, b.id_produto, b.holding, COUNT(DISTINCT s.item_vendido) AS grafias,
       {sum_sql("s.quantidade")} AS quantidade, {sum_sql("s.valor_total_transacao")} AS valor_total_transacao
FROM sales AS s LEFT JOIN best AS b ON nome = s.item_vendido GROUP BY 1, 2, 3
"""

BUYER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT *, CAST(date_trunc('month', data) AS DATE) AS mes_venda, CAST(date_trunc('month', MIN(data) OVER (PARTITION BY holding, id_cliente)) AS DATE) AS mes_entrada
  FROM ({SILVER_MERGE_SQL}) AS s WHERE holding IS NOT NULL AND id_cliente IS NOT NULL AND data IS NOT NULL
)
SELECT holding, mes_entrada, CAST(date_diff('month', mes_entrada, mes_venda) AS INTEGER) AS meses_depois,
       (SELECT COUNT(DISTINCT id_cliente) FROM bought AS g WHERE g.holding = b.holding AND g.mes_entrada = b.mes_entrada) AS grupo,
       COUNT(DISTINCT id_cliente) AS compradores, {sum_sql("valor_total_transacao")} AS receita
FROM bought AS b GROUP BY ALL
"""


def _wide_sql(c: str) -> str:
    if c == DATE_COLUMN:
        return f"coalesce({date_cast_sql(c)}, CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%d/%m/%Y') END)"
    return f"coalesce({numeric_cast_sql(c)}, CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+,[0-9]+') THEN TRY_CAST(replace(trim({c}), ',', '.') AS DOUBLE) END)"


def _read_sql(reading) -> str:
    columns = ", ".join(f"{reading(c)} AS {c}" if c in CAST_COLUMNS else c for c in BRONZE_COLUMNS)
    return verdict_sql(f"SELECT linha, {columns} FROM texts")


LOCAL_FORMAT_RECOVERY_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS linha, * FROM ({NULL_TOKEN_SCAN_SQL}) AS t)
SELECT {", ".join(f"w.{c}" for c in BRONZE_COLUMNS)}, CAST(year(w.data) AS INTEGER) AS ano, CAST(month(w.data) AS INTEGER) AS mes, p.rejeitada AS rejeitada_antes
FROM ({_read_sql(_wide_sql)}) AS w JOIN ({_read_sql(lambda c: numeric_cast_sql(c) if c in NUMERIC_COLUMNS else date_cast_sql(c))}) AS p USING (linha)
WHERE NOT w.rejeitada AND ({" OR ".join(f"w.{c} IS DISTINCT FROM p.{c}" for c in CAST_COLUMNS)})
"""
