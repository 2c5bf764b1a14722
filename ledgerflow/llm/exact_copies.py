"""Exact copies, found by the recipes of content-defined chunks instead of moving whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import ascii_lower, written
from ledgerflow.tables import table

#: A chunk ends at the first sentence end, comma or "n " after its 512th character, or else after 8,192 characters.
CHUNK = "(?s).{512,8191}?(?:[.,]\\s|n |\\z)|.{1,8192}"


def chunks(text: Column) -> Column:
    """Cuts a text where its own characters say so; joined again, the chunks are the text.

    An insertion moves only the cuts near it, so texts that share a passage share its chunks.
    """
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def occurrences(docs: DataFrame) -> DataFrame:
    """Every chunk of every document: (doc_id, text_sha256, position, chunk). Null counts as empty; an empty text has no chunk."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    return (
        docs.select("doc_id", text.alias("norm"))
        .select("doc_id", F.sha2("norm", 256).alias("text_sha256"), F.posexplode(chunks(F.col("norm"))).alias("position", "chunk"))
    )


def chunk_store(docs: DataFrame) -> DataFrame:
    """Every different chunk once, with its identifier and the number of places that hold it.

    Rows are grouped by the chunk itself, so an identifier stands for one content only.
    """
    return occurrences(docs).groupBy("chunk").agg(F.count("*").alias("places")).withColumn("chunk_id", F.sha2("chunk", 256))


def recipes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: (doc_id, text_sha256, recipe), the recipe being the ordered identifiers of the chunks.

    An identifier is the SHA-256 digest of its chunk, which verifies it: no two contents are known to
    share one. Chunks are cut and named within the row, so no text leaves the task that reads it.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    named = F.transform(chunks(F.col("norm")), lambda chunk: F.unhex(F.sha2(chunk, 256)))
    return docs.select("doc_id", text.alias("norm")).select("doc_id", F.sha2("norm", 256).alias("text_sha256"), named.alias("recipe"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when their recipes are: identical after lower-casing A to Z. Of equal texts the
    largest ``doc_id`` stays. Rows that repeat both id and text are one document and stay or go
    together; rows without an id stay only where no copy has one.

    Recipes are compared as lists, packed to one digest each. Copies are counted within tasks before
    they meet, so a text with thousands of copies makes no large group.
    """
    packed = F.unhex(F.sha2(F.array_join(F.transform("recipe", F.hex), ","), 256))
    rows = written(recipes(docs).select("doc_id", "text_sha256", packed.alias("recipe_id")), "recipes")
    groups = rows.groupBy("recipe_id").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe_id").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``copy_groups`` keeps. Of rows equal in id and text one stays, the first by its other columns."""
    groups = copy_groups(docs)
    text = F.sha2(ascii_lower(F.coalesce(docs["text"], F.lit(""))), 256)

    def same(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["doc_id"]) & (text == rows["text_sha256"])

    gone = groups.where("not kept")
    left = docs.join(gone, same(gone), "left_anti")
    again = groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    if again.isEmpty():
        return left
    row = F.struct(*docs.columns)
    once = left.join(again, same(again), "left_semi").groupBy(docs["doc_id"], text).agg(F.min_by(row, F.to_json(row)).alias("row"))
    return left.join(again, same(again), "left_anti").unionByName(once.select("row.*"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the copy of its text that stays, the number of copies and the text's digest."""
    return copy_groups(table(spark, tables_dir, "documents"))
