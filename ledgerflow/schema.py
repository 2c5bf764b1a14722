"""Column lists, null tokens and the schemas of every stored dataset.

Column names are Portuguese because they are the data contract shared with
the business units' feeds and with the dashboards that read the outputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text tokens that count as a missing value when they are the whole field,
# compared case-sensitively and untrimmed (the null tokens of the common CSV
# readers, plus the empty field).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The sixteen fields of a raw sales CSV line, in file order.
FEED_CSV_COLUMNS = (
    "holding",
    "id_transacao",
    "timestamp",
    "id_cliente",
    "cpf_cliente",
    "nome_cliente",
    "email",
    "id_vendedor",
    "id_produto",
    "item_vendido",
    "quantidade",
    "valor_unitario",
    "custo_unitario",
    "valor_total_transacao",
    "metodo_pagamento",
    "data",
)

# Delivery metadata attached to each line: the file it came in and its arrival.
DELIVERY_COLUMNS = ("arquivo", "recebido_em")

NUMERIC_COLUMNS = ("quantidade", "valor_unitario", "custo_unitario", "valor_total_transacao")
DATE_COLUMN = "data"
CAST_COLUMNS = NUMERIC_COLUMNS + (DATE_COLUMN,)

# Columns the quality gate needs present.
REQUIRED_COLUMNS = ("id_transacao", "valor_unitario", "quantidade", "valor_total_transacao", "custo_unitario")

# Columns a full batch run needs in each feed, checked before any write.
RUN_COLUMNS = (
    "holding",
    "id_transacao",
    "id_vendedor",
    "quantidade",
    "valor_unitario",
    "custo_unitario",
    "valor_total_transacao",
    "data",
)

SOURCE_COLUMN = "fonte"
CALENDAR_COLUMNS = ("ano", "mes")

REJECTION_REASON = "Falha de Integridade ou Nulos"
# Why a CSV record with more fields than its header is in the quarantine, and the name of that failure.
MALFORMED_REASON = "Registro Malformado"
MALFORMED = "malformed"

# Names of the three integrity rules, in the order they are reported.
RULE_NAMES = ("required", "positive", "reconcile")


def _field(name: str) -> T.StructField:
    if name in NUMERIC_COLUMNS:
        return T.StructField(name, T.DoubleType())
    if name == DATE_COLUMN:
        return T.StructField(name, T.TimestampNTZType())
    return T.StructField(name, T.StringType())


FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_CSV_COLUMNS])

TYPED_SALE_SCHEMA = T.StructType([_field(c) for c in FEED_CSV_COLUMNS])

BRONZE_SCHEMA = T.StructType(
    [T.StructField(SOURCE_COLUMN, T.StringType())]
    + [_field(c) for c in FEED_CSV_COLUMNS]
    + [T.StructField("arquivo", T.StringType()), T.StructField("recebido_em", T.TimestampType())]
)

SILVER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField("ano", T.IntegerType()), T.StructField("mes", T.IntegerType())]
)

GOLD_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [T.StructField("custo_total", T.DoubleType()), T.StructField("margem_bruta_valor", T.DoubleType())]
)

QUARANTINE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [
        T.StructField("valor_calculado", T.DoubleType()),
        T.StructField("motivo_rejeicao", T.StringType()),
        T.StructField("failed_rules", T.ArrayType(T.StringType())),
        T.StructField("execution_date", T.StringType()),
    ]
)

COMMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("id_vendedor", T.StringType()),
        T.StructField("holding", T.StringType()),
        T.StructField("venda_bruta_total", T.DoubleType()),
        T.StructField("quantidade_pedidos", T.LongType()),
        T.StructField("comissao_pagar", T.DoubleType()),
        T.StructField("execution_date", T.StringType()),
    ]
)

PNL_SCHEMA = T.StructType(
    [
        T.StructField("holding", T.StringType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("receita_total", T.DoubleType()),
        T.StructField("custo_total", T.DoubleType()),
        T.StructField("margem_bruta_consolidada", T.DoubleType()),
        T.StructField("execution_date", T.StringType()),
    ]
)

BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)
QUARANTINE_COLUMNS = tuple(f.name for f in QUARANTINE_SCHEMA.fields)
