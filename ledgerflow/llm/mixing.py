"""Mixing sources to target weights: each source fills its share of the words by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import count_words, written
from ledgerflow.tables import table

#: A document is taken at most so many times.
MOST_REPEATS = 3
#: Seeds that are tried for each source, so that sources of few documents come near their target too.
SEEDS = 64


def cycling_weights(sources: DataFrame, period: int = 3) -> DataFrame:
    """A weight for each ``source``: 1, 2, ... ``period``, repeating in code point order, null last."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", ((F.row_number().over(by_name) - 1) % period + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """The words each source is to give: (source, source_size, target, rate).

    ``sizes`` has (source, source_size) and ``weights`` (source, weight), one row a source. The
    targets share all words by weight. A source gives at most ``most`` times its own size; what is
    above that is shared among the others, again by weight. So every source gives the lesser of its
    limit and ``level * weight``, with one level for all. With the sources in order of limit per
    weight, the level is the largest quotient of the words left and the weights left.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_first())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    target = F.least("cap", F.col("level") * F.col("weight"))
    return (
        sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum(F.col("source_size").cast("double")).over(everything))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", target.alias("target"))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    )


def drawn(seed: Column, key: Column, rate: Column) -> Column:
    """Whether a document is taken once more than floor(rate) times: true with the probability of the rest of its rate.

    The draw depends on the seed and the document's key alone.
    """
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53)) < rate - F.floor(rate)


def best_seeds(sizes: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """``rates`` with the ``seed`` of each source, of ``SEEDS`` from ``seed`` on, whose draws bring it nearest to its target.

    ``sizes`` has (source, size, key) of each document. All seeds are added up in one pass.
    """
    tried = range(seed, seed + SEEDS)
    sums = [F.sum(F.when(drawn(F.lit(s), F.col("key"), F.col("rate")), F.col("size")).otherwise(0)).alias(f"extra_{s}") for s in tried]
    extras = sizes.join(rates.select(F.col("source").alias("of"), "rate"), F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(*sums)
    misses = [F.struct(F.abs(F.floor("rate") * F.col("source_size") + F.col(f"extra_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in tried]
    nearest = rates.join(extras, F.col("source").eqNullSafe(F.col("of"))).withColumn("seed", F.array_min(F.array(*misses))["seed"])
    return nearest.select(*rates.columns, "seed")


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """Every document with its ``size`` in words and the ``copies`` that the mix takes of it.

    A document of a source with repetition rate r is taken floor(r) times, and once more if its own
    draw falls below the rest of r. Draws hash ``doc_id``, ``text`` and the source's seed, the one of ``SEEDS`` that
    comes nearest to the target, so a rerun takes the same documents; rows equal in both are taken alike. Adds ``size``,
    ``source_size``, ``target``, ``rate`` and ``copies`` to the columns and replaces those of the same names. A null source is a
    source of its own; a null or blank text has size 0. Without ``weights`` they are those of
    ``cycling_weights``.

    Words are summed within tasks first, and the table of rates has one row a source, so a source
    that holds most rows is not gathered anywhere.
    """
    own = ("size", "source_size", "target", "rate", "copies")
    sized = docs.drop(*own).withColumn("size", count_words(F.col("text")))
    key = F.xxhash64("doc_id", "text")
    each = written(sized.select("source", "size", key.alias("key")), "document-sizes")
    sizes = written(each.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rates = written(source_targets(sizes, weights or cycling_weights(sizes)), "source-rates")
    seeds = written(best_seeds(each, rates, seed), "source-seeds")
    planned = sized.join(seeds, sized["source"].eqNullSafe(seeds["source"]))
    copies = F.floor(seeds["rate"]) + drawn(seeds["seed"], F.xxhash64(sized["doc_id"], sized["text"]), seeds["rate"]).cast("long")
    return planned.select(*[sized[c] for c in sized.columns], *[seeds[c] for c in ("source_size", "target", "rate")], copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``plan_mix`` takes it. No column name is reserved."""
    taken = plan_mix(docs.select("doc_id", "text", "source", F.struct("*").alias("document")), weights, seed).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words of it that the mix takes."""
    plan = plan_mix(table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
