"""Which row of a sale counts when the sale was sent more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.deliveries import CSV_DELIVERY_RUN_SQL
from ledgerflow.operators.enrich import SILVER_BUILD_SQL
from ledgerflow.schema import CALENDAR_COLUMNS, SILVER_COLUMNS

#: A sale: the source and the id it gave, as stored.
SALE_KEY = ("fonte", "id_transacao")
#: Size of the bitmap that tells which sales may have come again: 8 MB at most, however many come.
SALE_BITS = 1 << 26


def latest_sales(rows: DataFrame) -> DataFrame:
    """Of the rows of each sale those received last, equal ones once.

    Ranks are taken before the shuffle as well, so older rows of a sale sent many times stay behind, and equal rows
    meet where the sale's rows already are.
    """
    newest = Window.partitionBy(*SALE_KEY).orderBy(F.desc("recebido_em"))
    return rows.withColumn("posto", F.rank().over(newest)).where("posto = 1").drop("posto").distinct()


def _sale_hash() -> Column:
    return F.xxhash64(*SALE_KEY)


def sales_bitmap(hashes: DataFrame) -> DataFrame:
    """A bitmap (bloco, marcados) with the bit of each sale set whose hash is in ``hashes`` (venda)."""
    bit = F.pmod("venda", F.lit(SALE_BITS))
    return hashes.groupBy(F.bitmap_bucket_number(bit).alias("bloco")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("marcados"))


def incoming_sales(incoming: DataFrame) -> DataFrame:
    """The bitmap of the sales in ``incoming``."""
    return sales_bitmap(incoming.select(_sale_hash().alias("venda")))


def with_mark(rows: DataFrame, bitmap: DataFrame) -> DataFrame:
    """``rows`` with ``marcada``, false only where the bitmap lacks the sale.

    Sales that share a bit with one of its sales are marked as well. Nothing but the bitmap is sent between tasks.
    """
    bit = F.pmod(_sale_hash(), F.lit(SALE_BITS))
    placed = rows.withColumns({"bloco": F.bitmap_bucket_number(bit), "bit": F.bitmap_bit_position(bit)}).join(F.broadcast(bitmap), "bloco", "left")
    byte = F.conv(F.hex(F.substring("marcados", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return placed.select(*rows.columns, F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False)).alias("marcada"))


def moved_sales(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """A mark (sale, ano, mes, recebido_em) for each month with rows of a sale that has them in several, if ``incoming`` has the sale.

    ``recebido_em`` is the latest of all its rows. Only hashes of sales are shuffled, and the keys of those that seem to have several months.
    """
    columns, sale, month = [*SALE_KEY, *CALENDAR_COLUMNS, "recebido_em"], Window.partitionBy(*SALE_KEY), F.struct(*CALENDAR_COLUMNS)
    rows = stored.select(*columns, F.lit(False).alias("novo")).unionByName(incoming.select(*columns, F.lit(True).alias("novo")))
    number = F.coalesce(F.col("ano") * 100 + F.col("mes"), F.lit(-1))
    months = rows.groupBy(_sale_hash().alias("venda")).agg(F.min(number).alias("primeiro"), F.max(number).alias("ultimo"))
    several = with_mark(rows, sales_bitmap(months.where("primeiro <> ultimo"))).where("marcada")
    seen = several.withColumns({"varios": ~F.min(month).over(sale).eqNullSafe(F.max(month).over(sale)), "enviado": F.max("novo").over(sale), "ultimo": F.max("recebido_em").over(sale)})
    return seen.where("varios and enviado").select(*SALE_KEY, *CALENDAR_COLUMNS, F.col("ultimo").alias("recebido_em")).distinct()


def latest_sales_by_month(rows: DataFrame, moved: DataFrame, pieces: int) -> DataFrame:
    """The rows that :func:`latest_sales` keeps, those of a month together in ``pieces`` tasks at most, ready to be written by month.

    The marks of :func:`moved_sales` take part as rows, so a sale that was sent again with another month
    loses its older rows although no task sees both months. Whole rows are shuffled only once.
    """
    both = rows.withColumn("marca", F.lit(False)).unionByName(moved.withColumn("marca", F.lit(True)), allowMissingColumns=True)
    dealt = both.withColumn("parte", F.pmod(F.xxhash64(*SALE_KEY), F.lit(pieces))).repartition(*CALENDAR_COLUMNS, "parte")
    newest = Window.partitionBy(*CALENDAR_COLUMNS, "parte", *SALE_KEY).orderBy(F.desc("recebido_em"))
    return dealt.withColumn("posto", F.rank().over(newest)).where("posto = 1 and not marca").distinct().select(*rows.columns)


# DuckDB statement of the merge of ``silver_archive`` with the accepted rows of feeds and deliveries, used by the tests.

_COLUMNS = ", ".join(SILVER_COLUMNS)

STORED_AND_FEEDS_SQL = f"SELECT {_COLUMNS} FROM silver_archive UNION ALL SELECT {_COLUMNS} FROM ({SILVER_BUILD_SQL}) AS s"

ALL_SALES_SQL = f"""
{STORED_AND_FEEDS_SQL}
UNION ALL SELECT {_COLUMNS} FROM ({CSV_DELIVERY_RUN_SQL}) AS d WHERE destino = 'silver'
"""


def latest_sales_sql(rows_sql: str) -> str:
    """The rows that :func:`latest_sales` keeps of a statement's rows."""
    return f"SELECT DISTINCT * FROM (SELECT * FROM ({rows_sql}) AS r QUALIFY rank() OVER (PARTITION BY fonte, id_transacao ORDER BY recebido_em DESC) = 1) AS newest"


SILVER_MERGE_SQL = latest_sales_sql(ALL_SALES_SQL)
