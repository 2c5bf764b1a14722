"""CSV deliveries kept whole as text, split into records and fields by the header of each file.

A delivery is one row: the file's name, source, arrival and full text. Spark's own CSV reader binds
every file of a folder to one schema, drops fields beyond it and lets a record span files of one header only.
Here each file follows its own header, columns that nobody planned for are kept, and a record with
too many fields is set apart with its text instead of being cut.

Records and fields are found by two patterns without backtracking, inside code-generated stages. A file is split in
the task that reads it, and its records are spread afterwards by whatever shuffles them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.casting import null_token_literals, null_tokens_to_null
from ledgerflow.schema import DELIVERY_COLUMNS, FEED_CSV_COLUMNS, GOLD_COLUMNS, QUARANTINE_COLUMNS, SOURCE_COLUMN

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("fonte", T.StringType()),
        T.StructField("recebido_em", T.TimestampType()),
        T.StructField("conteudo", T.StringType()),
    ]
)

#: Text of a record that has more fields than its header; null for every other record.
MALFORMED_COLUMN = "registro"

#: A field in double quotes, which may hold commas, line breaks and doubled quotes, or one without. A quote that is never closed is a plain character.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
RECORD = rf"{FIELD}(?:,{FIELD})*+(?:\n|\z)"

#: Names, in lower case, that a run gives to its own columns.
TAKEN_NAMES = frozenset(c.lower() for c in (*GOLD_COLUMNS, *QUARANTINE_COLUMNS, MALFORMED_COLUMN, "rejeitada", "destino", "versao"))


def csv_records(text: Column) -> Column:
    """The records of a CSV text as ARRAY<STRING>, line breaks inside quotes kept; empty lines are none."""
    records = F.regexp_extract_all(F.regexp_replace(text, r"^\x{FEFF}", ""), F.lit(RECORD), F.lit(0))
    for blank in ("", "\n", "\r\n"):
        records = F.array_remove(records, blank)
    return records


def csv_fields(record: Column) -> Column:
    """The fields of a record as ARRAY<STRING>, still with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))


def without_line_end(record: Column) -> Column:
    return F.regexp_replace(record, r"\r?\n\z", "")


def unquoted(field: Column) -> Column:
    """The value of a field: without its outer quotes, doubled ones single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(quoted, F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def with_header(deliveries: DataFrame) -> DataFrame:
    """Adds ``registros``, the records of each file with the header first, and ``cabecalho``, the names in the header."""
    split = deliveries.withColumn("registros", csv_records(F.col("conteudo"))).drop("conteudo")
    names = F.transform(csv_fields(without_line_end(F.get("registros", F.lit(0)))), unquoted)
    return split.withColumn("cabecalho", names)


def extra_columns(deliveries: DataFrame) -> dict[str, str]:
    """Columns of any file that the feeds do not have: name in the header -> name in the datasets, by name.

    The two differ where a name is blank or, but for case, taken by another column.
    """
    names = with_header(deliveries).select(F.explode("cabecalho").alias("nome")).distinct()
    unknown = sorted(row.nome for row in names.where(~F.col("nome").isin(*FEED_CSV_COLUMNS)).toLocalIterator())
    extras: dict[str, str] = {}
    for name in unknown:
        column = name.strip() or "sem_nome"
        while column.lower() in TAKEN_NAMES | {c.lower() for c in extras.values()}:
            column += "_csv"
        extras[name] = column
    return extras


def delivered_text(deliveries: DataFrame, extras: Mapping[str, str]) -> DataFrame:
    """One row per data record of ``deliveries`` (``DELIVERY_SCHEMA``), all fields as text, null tokens turned into nulls.

    ``extras`` comes from :func:`extra_columns`. Fields that a record or its header lacks are null; of a name that a
    header repeats, the first counts. A record with more fields than its header has its text in ``registro``
    and only nulls in the fields.
    """
    columns = {c: c for c in FEED_CSV_COLUMNS} | dict(extras)
    places = F.struct(*[F.array_position("cabecalho", F.lit(name)).cast("int").alias(f"c{i}") for i, name in enumerate(columns)])
    files = with_header(deliveries).select(SOURCE_COLUMN, *DELIVERY_COLUMNS, F.size("cabecalho").alias("largura"), places.alias("lugar"), "registros")
    records = (
        files.select("*", F.posexplode_outer("registros").alias("numero", "registro"))  # outer, or the optimizer splits each file once more to skip empty ones
        .where("numero > 0")
        .withColumn("registro", without_line_end(F.col("registro")))
        .withColumn("campos", csv_fields(F.col("registro")))
    )
    tokens = null_token_literals()
    malformed = F.size("campos") > F.col("largura")

    def value(i: int) -> Column:
        return F.when(~malformed, null_tokens_to_null(unquoted(F.get("campos", F.col(f"lugar.c{i}") - 1)), tokens))

    return records.select(
        SOURCE_COLUMN,
        *[value(i).alias(column) for i, column in enumerate(columns.values())],
        *DELIVERY_COLUMNS,
        F.when(malformed, F.col("registro")).alias(MALFORMED_COLUMN),
    )


# DuckDB statement of the records of ``feed_files`` with the columns that its headers have, used by the tests.

_FIELD_SQL = r'''(?:"(?:[^"]|"")*"[^,\n]*|[^,\n]*)'''


def _value_sql(column: str) -> str:
    raw = f"campos[list_position(cabecalho, '{column}')]"
    return f"CASE WHEN len(campos) <= len(cabecalho) THEN CASE WHEN {raw} LIKE '\"%\"' THEN replace({raw}[2:-2], '\"\"', '\"') ELSE {raw} END END AS {column}"


DELIVERED_FIELDS_SQL = f"""
SELECT fonte, {", ".join(_value_sql(c) for c in (*FEED_CSV_COLUMNS, "canal_venda", "observacao"))}, arquivo, recebido_em,
       len(campos) > len(cabecalho) AS malformado
FROM (
  SELECT fonte, arquivo, recebido_em, regexp_extract_all(',' || registros[1], ',({_FIELD_SQL})', 1) AS cabecalho,
         unnest([regexp_extract_all(',' || r, ',({_FIELD_SQL})', 1) FOR r IN registros[2:]]) AS campos
  FROM (
    SELECT fonte, arquivo, recebido_em, [regexp_replace(r, '\\r?\\n$', '') FOR r
           IN regexp_extract_all(conteudo, '{_FIELD_SQL}(?:,{_FIELD_SQL})*(?:\\n|$)') IF r NOT IN ('', chr(10), chr(13) || chr(10))] AS registros
    FROM feed_files
  ) AS files
) AS records
"""
