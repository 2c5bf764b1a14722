"""Seeded synthetic sales and controlled fault injection, for testing the gate at any scale.

Every random draw is a hash of (seed, field name, row key), so a row's values
depend only on the parameters and the row itself, never on partitioning or
on the order in which tasks run: the same parameters give the same rows on
one core or a thousand executors. Rows come from ``spark.range`` and the
product and seller dimensions are joined on a drawn index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.rules import expected_total
from ledgerflow.operators.lookups import BROADCAST_MAX_ROWS
from ledgerflow.schema import FEED_CSV_COLUMNS

# Payment method codes used by the business units' feeds.
PAYMENT_METHODS = ("TRANSF_INSTANTANEA", "CARTAO_CRED", "CARTAO_DEB", "BOLETO_BANC", "CARTEIRA_DIGITAL")

# Customer draws: this share of sales goes to a fixed pool of frequent buyers.
FREQUENT_SHARE = 0.6
FREQUENT_POOL = 50
FREQUENT_RANGE = (100, 999)
OTHER_RANGE = (1000, 9000)

# Faults injected into sales, with their default rates: the stated total
# multiplied by 1.5, the unit cost removed, price and total both negated.
FAULT_RATES = {"total": 0.02, "custo": 0.01, "negativo": 0.005}

_TWO_53 = 9007199254740992


def uniform(seed: int, field: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) drawn from (seed, field, keys)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *keys)
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))


def uniform_int(seed: int, field: str, n: int | Column, *keys: Column) -> Column:
    """A uniform integer in [0, n)."""
    return F.floor(uniform(seed, field, *keys) * n).cast("bigint")


def _indexed(dim: DataFrame, order_col: str) -> tuple[DataFrame, int]:
    """The dimension with a 0-based ``idx`` in ``order_col`` order, and its row count."""
    size = dim.count()
    if size == 0:
        raise ValueError("empty dimension: nothing to draw from")
    indexed = dim.withColumn("idx", (F.row_number().over(Window.partitionBy("holding").orderBy(order_col)) - 1).cast("bigint"))
    return (F.broadcast(indexed) if size <= BROADCAST_MAX_ROWS else indexed), size


def _uuid(seed: int, unit: str, row_id: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(unit), row_id.cast("string")))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def generate_transactions(
    spark: SparkSession,
    catalog: DataFrame,
    roster: DataFrame,
    unit: str,
    n: int,
    start: str,
    end: str,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` fault-free sales of one business unit with sale dates in [start, end].

    Product, seller, quantity 1-5, payment method and day are uniform; a
    ``FREQUENT_SHARE`` of customers come from a fixed pool. The total is
    price x quantity rounded to cents exactly as the gate computes it, so
    every generated row passes the gate. Names, tax ids and e-mails are
    placeholders derived from the customer number.
    """
    products, n_products = _indexed(catalog.filter(F.col("holding") == unit), "id_produto")
    sellers, n_sellers = _indexed(roster.filter(F.col("holding") == unit).select("holding", "id_vendedor"), "id_vendedor")
    days = F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1
    seconds = days.cast("bigint") * 86400

    rid = F.col("id")
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    frequent = uniform(seed, "frequent", rid) < F.lit(FREQUENT_SHARE)
    pool_member = uniform_int(seed, "pool_member", FREQUENT_POOL, rid)
    # Steps of 17 through the range from a seeded start never meet within a pool of 50.
    pool_value = F.lit(FREQUENT_RANGE[0]) + F.pmod(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("pool")), F.lit(1 << 30)) + pool_member * 17, F.lit(FREQUENT_RANGE[1] - FREQUENT_RANGE[0] + 1)
    )
    other_value = F.lit(OTHER_RANGE[0]) + uniform_int(seed, "customer", OTHER_RANGE[1] - OTHER_RANGE[0] + 1, rid)
    customer = F.when(frequent, pool_value).otherwise(other_value)
    tax_id = uniform_int(seed, "cpf", 10**11, rid)

    draws = base.select(
        rid,
        uniform_int(seed, "product", n_products, rid).alias("product_idx"),
        uniform_int(seed, "seller", n_sellers, rid).alias("seller_idx"),
        (uniform_int(seed, "quantity", 5, rid) + 1).cast("double").alias("quantidade"),
        F.element_at(F.array(*[F.lit(m) for m in PAYMENT_METHODS]), (uniform_int(seed, "payment", len(PAYMENT_METHODS), rid) + 1).cast("int")).alias("metodo_pagamento"),
        F.date_add(F.to_date(F.lit(start)), uniform_int(seed, "day", days, rid).cast("int")).alias("dia"),
        (F.to_timestamp_ntz(F.lit(start)) + F.make_dt_interval(secs=uniform_int(seed, "moment", seconds, rid).cast("decimal(18,6)"))).alias("momento"),
        customer.cast("string").alias("id_cliente"),
        tax_id.alias("tax_id"),
    )
    p = products.select(
        F.col("idx").alias("product_idx"), "id_produto", "item_vendido", "valor_unitario", "custo_unitario"
    )
    s = sellers.select(F.col("idx").alias("seller_idx"), "id_vendedor")
    joined = draws.join(p, "product_idx").join(s, "seller_idx")
    cpf = F.lpad(F.col("tax_id").cast("string"), 11, "0")
    return joined.select(
        F.lit(unit).alias("holding"),
        _uuid(seed, unit, rid).alias("id_transacao"),
        F.col("momento").cast("string").alias("timestamp"),
        "id_cliente",
        F.concat(F.substring(cpf, 1, 3), F.lit("."), F.substring(cpf, 4, 3), F.lit("."), F.substring(cpf, 7, 3), F.lit("-"), F.substring(cpf, 10, 2)).alias("cpf_cliente"),
        F.concat(F.lit("Cliente "), F.col("id_cliente")).alias("nome_cliente"),
        F.concat(F.lit("cliente"), F.col("id_cliente"), F.lit("@example.com")).alias("email"),
        "id_vendedor",
        "id_produto",
        "item_vendido",
        "quantidade",
        "valor_unitario",
        "custo_unitario",
        expected_total(F.col("valor_unitario"), F.col("quantidade")).alias("valor_total_transacao"),
        "metodo_pagamento",
        F.col("dia").cast("timestamp_ntz").alias("data"),
    ).select(*FEED_CSV_COLUMNS)


def row_key(df: DataFrame) -> Column:
    """A content hash of a row, used as its key for draws when a table has no id. It tells which columns are null."""
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])


def inject_faults(df: DataFrame, seed: int = 42, rates: dict[str, float] | None = None, key: Column | None = None) -> DataFrame:
    """Each row gets at most one fault, named in ``falha_injetada`` (null when none).

    One uniform draw per row picks a band: ``total`` multiplies the stated
    total by 1.5 and rounds to cents, ``custo`` removes the unit cost,
    ``negativo`` negates price and total, which then still reconcile.
    The draw is keyed on ``key``, by default the row's content and the number
    of its copy, so identical rows draw independently.
    """
    rates = dict(rates or FAULT_RATES)
    columns = df.columns
    if key is None:
        copies = Window.partitionBy("row_key_").orderBy(F.lit(0))
        df = df.withColumn("row_key_", row_key(df)).withColumn("copy_", F.row_number().over(copies))
        key = F.xxhash64("row_key_", "copy_")
    u = uniform(seed, "fault", key)
    t_hi = rates["total"]
    c_hi = t_hi + rates["custo"]
    n_hi = c_hi + rates["negativo"]
    fault = F.when(u < t_hi, F.lit("total")).when(u < c_hi, F.lit("custo")).when(u < n_hi, F.lit("negativo"))
    tagged = df.withColumn("falha_injetada", fault).select(*columns, "falha_injetada")

    def is_(name: str) -> Column:
        return F.col("falha_injetada") == F.lit(name)

    total = F.col("valor_total_transacao")
    return tagged.withColumns(
        {
            "valor_total_transacao": F.when(is_("total"), F.round(total * F.lit(1.5), 2))
            .when(is_("negativo"), -total)
            .otherwise(total),
            "custo_unitario": F.when(is_("custo"), F.lit(None).cast("double")).otherwise(F.col("custo_unitario")),
            "valor_unitario": F.when(is_("negativo"), -F.col("valor_unitario")).otherwise(F.col("valor_unitario")),
        }
    )


def fault_audit(faulted_verdict: DataFrame) -> DataFrame:
    """Per injected fault (``nenhuma`` for none): rows carrying it and rows the gate rejects."""
    spark = faulted_verdict.sparkSession
    names = [*FAULT_RATES, "nenhuma"]
    counts = (
        faulted_verdict.withColumn("falha", F.coalesce(F.col("falha_injetada"), F.lit("nenhuma")))
        .groupBy("falha")
        .agg(F.count(F.lit(1)).alias("linhas"), F.count_if(F.col("rejeitada")).alias("rejeitadas"))
    )
    grid = spark.createDataFrame([(n,) for n in names], "falha string")
    return grid.join(counts, "falha", "left").select(
        "falha",
        F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
        F.coalesce("rejeitadas", F.lit(0)).cast("bigint").alias("rejeitadas"),
    )
