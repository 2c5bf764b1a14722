"""What became of rejected rows over all deliveries: sales nobody has put right, and days with an unusual share of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import utc_date
from ledgerflow.operators.deliveries import CSV_DELIVERY_RUN_SQL
from ledgerflow.operators.gate import BRONZE_VERDICT_SQL
from ledgerflow.schema import RULE_NAMES

#: Days before a delivery day whose reject shares are its usual range.
USUAL_DAYS = 28


def open_rejections(judged: DataFrame) -> DataFrame:
    """Per sale that was rejected and never accepted: how often, first and last arrival, and every rule it fails.

    ``judged`` has all rows ever received: fonte, id_transacao, recebido_em, failed_rules, rejeitada. Rows
    without an id are left out. One aggregation decides whether a sale is open, so a sale sent millions of times is counted
    where its rows are and travels as one row per task.
    """
    refused = F.col("rejeitada")
    rules = [F.bool_or(refused & F.array_contains("failed_rules", name)).alias(name) for name in RULE_NAMES]
    sales = judged.where("id_transacao is not null").groupBy("fonte", "id_transacao").agg(
        F.count_if(refused).alias("recusas"),
        F.min(F.when(refused, F.col("recebido_em"))).alias("primeira_recusa"),
        F.max(F.when(refused, F.col("recebido_em"))).alias("ultima_recusa"),
        F.bool_or(~refused).alias("aceita"),
        *rules,
    )
    failed = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in RULE_NAMES]))
    return sales.where("not aceita").select("fonte", "id_transacao", "recusas", "primeira_recusa", "ultima_recusa", failed.alias("regras"))


def reject_rate_alarm(judged: DataFrame, days: int = USUAL_DAYS) -> DataFrame:
    """Per source and UTC delivery day the share of rejected rows, and whether it leaves the range of the ``days`` before.

    Days without rows have no share and do not make the range reach further back. The window runs over one row per source and day.
    """
    daily = judged.groupBy("fonte", utc_date(F.col("recebido_em")).alias("dia")).agg(F.count("*").alias("linhas"), F.count_if("rejeitada").alias("rejeitadas"))
    before = Window.partitionBy("fonte").orderBy(F.unix_date("dia")).rangeBetween(-days, -1)
    rated = daily.withColumn("taxa", F.col("rejeitadas") / F.col("linhas"))
    ranged = rated.withColumns({"taxa_minima": F.min("taxa").over(before), "taxa_maxima": F.max("taxa").over(before)})
    outside = (F.col("taxa") < F.col("taxa_minima")) | (F.col("taxa") > F.col("taxa_maxima"))
    return ranged.withColumn("alarme", F.coalesce(outside, F.lit(False)))


# DuckDB statements of the same results, used by the tests.

_JUDGED_SQL = f"""
SELECT fonte, id_transacao, recebido_em, failed_rules, rejeitada FROM ({BRONZE_VERDICT_SQL}) AS b
UNION ALL SELECT fonte, id_transacao, recebido_em, failed_rules, destino = 'quarantine' FROM ({CSV_DELIVERY_RUN_SQL}) AS d
"""

OPEN_REJECTIONS_SQL = f"""
WITH judged AS ({_JUDGED_SQL})
SELECT fonte, id_transacao, COUNT(*) AS recusas, MIN(recebido_em) AS primeira_recusa, MAX(recebido_em) AS ultima_recusa,
       [r FOR r IN ['required', 'positive', 'reconcile'] IF list_contains(flatten(list(failed_rules)), r)] AS regras
FROM judged AS q
WHERE rejeitada AND id_transacao IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM judged AS a WHERE NOT a.rejeitada AND a.fonte = q.fonte AND a.id_transacao = q.id_transacao)
  AND NOT EXISTS (SELECT 1 FROM silver_archive AS s WHERE s.fonte = q.fonte AND s.id_transacao = q.id_transacao)
GROUP BY fonte, id_transacao
"""

REJECT_RATE_ALARM_SQL = f"""
SELECT *, coalesce(taxa < taxa_minima OR taxa > taxa_maxima, false) AS alarme
FROM (
  SELECT *, MIN(taxa) OVER before AS taxa_minima, MAX(taxa) OVER before AS taxa_maxima
  FROM (
    SELECT fonte, CAST(recebido_em AT TIME ZONE 'UTC' AS DATE) AS dia, COUNT(*) AS linhas, COUNT(*) FILTER (rejeitada) AS rejeitadas,
           COUNT(*) FILTER (rejeitada) / COUNT(*) AS taxa
    FROM ({_JUDGED_SQL}) AS judged GROUP BY ALL
  ) AS daily
  WINDOW before AS (PARTITION BY fonte ORDER BY dia RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
) AS ranged
"""
