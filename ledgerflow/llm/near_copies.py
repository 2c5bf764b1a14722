"""Near copies: an exact Jaccard join of word shingles over groups of documents with the same prefix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, merged, ordered
from ledgerflow.llm.corpus_counts import Keys, batched, mixed, texts, with_totals, word_hashes
from ledgerflow.llm.text import written
from ledgerflow.tables import table

#: Bits of a set's sketch; each shingle flips one.
SKETCH_BITS = 512
SETS = (
    "doc_id long, text_hash long, n_shingles long, set_hash string, prefix_hash long, "
    "tokens array<struct<token: long, position: int>>, sketch array<long>, shingles array<long>"
)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes; a text with fewer words than ``width`` is one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    hashes = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + words[place : place + len(hashes)])
    return np.unique(hashes)


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs`` its shingle set and what finds its partners (``SETS``).

    Shingles are put in order of the number of documents that hold them, the rarest first. Two sets
    that are ``percent`` alike share one of the first (100 - percent) % + 1 of either. ``tokens`` are
    those of them that other documents hold; a set without any has no partner, and its shingles are
    not kept.
    """

    def keys_of(batch: pa.Table) -> tuple[list[np.ndarray], dict]:
        words, lengths = word_hashes(texts(batch))
        sets = [shingle_hashes(own, width) for own in np.split(words, np.cumsum(lengths)[:-1])]
        return sets, {0: (np.concatenate(sets), None)}

    def finish(batch: pa.Table, sets: list[np.ndarray], totals: dict[int, tuple[Keys, np.ndarray]]) -> pa.Table:
        keys, holders = totals[0]
        rank = np.empty(len(holders), np.int64)
        rank[np.lexsort((keys.keys, holders))] = np.arange(len(holders))
        rows, start = [], 0
        for shingles in sets:
            n, own = len(shingles), keys.inverse[start : start + len(shingles)]
            start += n
            if not n:
                rows.append((0, None, None, [], None, None))
                continue
            first = n - -(-percent * n // 100) + 1
            order = np.argsort(rank[own])[:first]
            shared = np.flatnonzero(holders[own[order]] > 1)
            tokens = [{"token": t, "position": p} for t, p in zip(shingles[order[shared]].view(np.int64).tolist(), shared.tolist(), strict=True)]
            row = [n, xxhash.xxh3_128_hexdigest(shingles.tobytes()), None, tokens, None, None]
            if tokens:
                flips = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                row[2] = xxhash.xxh3_64_intdigest(shingles[order].tobytes()) - (1 << 63)
                row[4:] = np.packbits(flips.astype(np.uint8)).view(np.int64), shingles.view(np.int64)
            rows.append(tuple(row))
        names = ["n_shingles", "set_hash", "prefix_hash", "tokens", "sketch", "shingles"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.struct({"token": pa.int64(), "position": pa.int32()})), pa.list_(pa.int64()), pa.list_(pa.int64())]
        made = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.table([batch["doc_id"], batch["text_hash"], *made], ["doc_id", "text_hash", *names])

    hashed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    rows, batches = batched(hashed, "doc_id", "text_hash")
    return with_totals(rows, batches, {0: 5}, keys_of, finish, SETS)


def links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b, ...) of nodes whose whole shingle sets are ``percent`` alike."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    alike = 100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)
    return pairs.where("a <> b").distinct().join(one, "a").join(other, "b").where(alike).select(pairs.columns)


def may_link(percent: int) -> Column:
    """Whether two sets can be alike, by size, by the places of a shared token and by their sketches.

    What stands before the first shared token of either set is not in the other; and each bit that
    differs between two sketches stands for a shingle that one of them lacks.
    """
    sizes = F.col("n") + F.col("other_n")
    shared = F.least(F.col("n") - F.col("position"), F.col("other_n") - F.col("other_position"))
    apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return ((100 + percent) * shared >= percent * sizes) & ((100 + percent) * apart <= (100 - percent) * sizes)


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: (doc_id, text_hash, n_shingles, component_id).

    Words are lower-cased A to Z and cut at ASCII white space. Two documents link when the distinct
    ``width``-word shingles they share are at least ``percent`` % of those either has; a component is
    all that links reach, named by its smallest ``doc_id``. Texts without words link with nothing.
    A row without an id counts in no component's name; alone, its component is null.

    Equal sets become one node. Nodes of one size with the same prefix form a group, and groups that
    share a token are compared with the one that has it earliest; their members are expanded and
    verified. That links most of a large family with few pairs. What is left are pairs from different
    components, all of which are verified, so no link that joins two components is missed.
    """
    rows = written(shingle_sets(docs, width, percent), "shingle-sets")
    sets = rows.where("size(tokens) > 0")
    node = F.xxhash64("set_hash")
    same = [F.first(name).alias(name) for name in ("prefix_hash", "tokens", "sketch", "shingles")]
    one_each = sets.groupBy("set_hash").agg(F.first("n_shingles").alias("n"), *same)
    nodes = written(one_each.select(node.alias("node"), "n", "prefix_hash", "tokens", "sketch", "shingles"), "nodes")

    members = nodes.select("node", "n", "prefix_hash")
    groups = members.groupBy("n", "prefix_hash").agg(F.min("node").alias("head"))
    heads = nodes.join(groups, F.col("node") == F.col("head"), "left_semi").select("node", F.explode("tokens").alias("at"))
    earliest = nodes.select("node", F.explode("tokens").alias("at")).groupBy(F.col("at.token").alias("token")).agg(
        F.min(F.struct("at.position", "node")).alias("star"), F.count("*").alias("holders")
    )
    stars = written(earliest.where("holders > 1").select("token", F.col("star.node").alias("star")), "stars")
    group_pairs = heads.join(stars, F.col("at.token") == F.col("token")).select(F.col("node").alias("head"), "star").distinct()
    grouped = members.join(groups, ["n", "prefix_hash"]).select("node", "head")
    tried = group_pairs.join(grouped, "head").select(F.col("node").alias("a"), F.col("star").alias("b"))
    found = written(links(tried.unionByName(grouped.toDF("a", "b")), nodes, percent), "near-links")
    part = components(found)

    placed = written(
        nodes.join(part, "node", "left")
        .select("node", "n", "sketch", F.coalesce("component", "node").alias("part"), F.explode("tokens").alias("at"))
        .select("node", "n", "sketch", "part", "at.*"),
        "placed",
    )
    star_parts = stars.join(placed.select("token", F.col("node").alias("star"), F.col("part").alias("star_part")), ["token", "star"])
    outside = placed.join(star_parts, "token").where("part <> star_part").drop("star", "star_part")
    inside = placed.toDF("other", "other_n", "other_sketch", "other_part", "token", "other_position")
    rest = outside.join(inside, "token").where((F.col("part") != F.col("other_part")) & may_link(percent))
    more = links(ordered(rest), nodes, percent)
    part = merged(part, more.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))

    named = rows.select("doc_id", "text_hash", "n_shingles", "set_hash", node.alias("node")).join(part.withColumnRenamed("component", "part"), "node", "left")
    own = F.coalesce(F.col("part").cast("string"), "set_hash")
    smallest = named.where("set_hash is not null").groupBy(own.alias("whole")).agg(F.min("doc_id").alias("component_id"))
    return named.withColumn("own", own).join(smallest, F.col("own") == F.col("whole"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component of ``near_copy_groups``: the one that names it. Rows without an id stay."""
    gone = near_copy_groups(docs, width, percent).where("doc_id <> component_id").select("doc_id", "text_hash").distinct()
    return docs.join(gone, (docs["doc_id"] == gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["text_hash"]), "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of four-word shingles and its component of texts that are 85 % alike."""
    return near_copy_groups(table(spark, tables_dir, "documents"), 4, 85).drop("text_hash")
