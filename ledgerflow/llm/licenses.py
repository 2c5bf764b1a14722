"""Scanning texts for license statements by diagonal voting of word k-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import ascii_lower, split_words
from ledgerflow.tables import table

#: Words are runs of digits, letters a to z and any character beyond ASCII; these separate them.
SEPARATORS = "\\x00-/:-`{-\\x7F"

#: Short phrases that name a license wherever their words stand in a row.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Sentences of license texts and notices, found with small changes too, and the words that must stand
#: there unchanged because they tell a license from its relatives.
STATEMENTS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ""),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ""),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl-2", "gnu library general public license version 2", "gnu library general public license version 2"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1", "gnu lesser general public license version 2 1"),
    ("lgpl-3", "gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("agpl-3", "gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu library general public license", "gnu library general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that", ""),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", ""),
    ("cc-by-sa", "creative commons attribution sharealike", ""),
]

#: Words of a k-gram; no template may have fewer, nor more than 63.
GRAM = 3
#: A changed statement counts if this share of its words is found, in order.
LEAST_COVER = 0.8
#: Diagonals at most so far apart are one statement with words put in or left out.
NEAR = 2


def deciding_grams(text: str, deciding: str) -> int:
    """A bit for each place of ``text`` where a k-gram of its part ``deciding`` starts."""
    words, part = text.split(), deciding.split()
    first = next(at for at in range(len(words)) if words[at : at + len(part)] == part)
    return sum(1 << first + at for at in range(len(part) - GRAM + 1))


def template_grams(spark: SparkSession) -> DataFrame:
    """Every k-gram of every template: (template, label, exact, length, deciding, at, gram), with the hash to join on."""
    templates = [(label, True, text, "") for label, text in PHRASES] + [(label, False, text, deciding) for label, text, deciding in STATEMENTS]
    rows = [
        (number, label, exact, len(words), deciding_grams(text, deciding), at, words[at : at + GRAM])
        for number, (label, exact, text, deciding) in enumerate(templates)
        for words in [text.split()]
        for at in range(len(words) - GRAM + 1)
    ]
    schema = "template int, label string, exact boolean, length int, deciding long, at int, gram array<string>"
    return spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64(*[F.col("gram")[i] for i in range(GRAM)]))


def license_spans(docs: DataFrame) -> DataFrame:
    """Where documents state a license: (doc_id, text_hash, label, exact, first_word, last_word, score).

    Every rolling k-gram of a text votes, for each place of a template that has the same words, for
    the diagonal (place in the text minus place in the template). Votes are counted by diagonal, and
    neighbouring diagonals merge, as a word put in or left out shifts the rest. A phrase counts where
    one diagonal has all its k-grams; a statement where the merged votes cover ``LEAST_COVER`` of its
    words, its deciding ones unchanged, within a span that is not much longer. Words count from 0; score
    is the share covered.

    The templates are a fixed list, so they are broadcast; only votes leave the task that reads a text.
    Rows are told apart by id and text; a null text has no words.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), split_words(ascii_lower(F.col("text")), SEPARATORS).alias("words"))
    placed = words.select("doc_id", "text_hash", "words", F.posexplode("words").alias("place", "word"))
    gram = [F.get("words", F.col("place") + i) for i in range(GRAM)]
    same = [F.get("words", F.col("place") + i) == F.col("gram")[i] for i in range(GRAM)]
    votes = placed.where(F.col("place") + GRAM <= F.size("words")).withColumn("own_hash", F.xxhash64(*gram))
    hits = votes.join(F.broadcast(template_grams(docs.sparkSession)), (F.col("own_hash") == F.col("hash")) & same[0] & same[1] & same[2])
    one = ["doc_id", "text_hash", "template", "label", "exact", "length", "deciding"]
    covered = F.expr(f"shiftleft({(1 << GRAM) - 1}L, at)")
    diagonals = hits.groupBy(*one, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.bit_or(covered).alias("covered"), F.bit_or(F.expr("shiftleft(1L, at)")).alias("grams"), F.min("place").alias("first_word"), (F.max("place") + GRAM - 1).alias("last_word")
    )
    order = Window.partitionBy(*one).orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEAR), F.lit(True))
    decided = F.col("grams").bitwiseAND(F.col("deciding")) == F.col("deciding")
    merged = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("statement", F.sum("apart").over(order))
        .groupBy(*one, "statement")
        .agg(F.bit_or("covered").alias("covered"), F.max(decided).alias("decided"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
        .withColumn("score", F.bit_count("covered") / F.col("length"))
    )
    compact = F.col("last_word") - F.col("first_word") < F.col("length") * 1.5
    found = F.when(F.col("exact"), F.col("score") == 1).otherwise((F.col("score") >= LEAST_COVER) & compact & F.col("decided"))
    return merged.where(found).select("doc_id", "text_hash", "label", "exact", "first_word", "last_word", "score")


def license_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    The ``base`` columns tell of the exact phrases, first and last word being their smallest and
    largest start; ``labels`` adds those of the statements. Score is the best of any span, 0 without.
    """
    exact = F.col("exact")
    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = license_spans(docs).groupBy("doc_id", "text_hash").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
        listed(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        listed(F.collect_set("label")).alias("labels"),
        F.max("score").alias("score"),
    ).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    n_words = F.size(split_words(ascii_lower(F.col("text")), SEPARATORS)).cast("long")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_words.alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licenses it states and where."""
    return license_report(table(spark, tables_dir, "documents"))
