"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import count_words, written
from ledgerflow.tables import table

#: Permitted sequence lengths, in tokens.
LENGTHS = (512, 1024, 2048, 4096)
#: Pieces packed together, about. More pieces fill bins a little better and take more memory.
SHARD_PIECES = 8_000
PACKED = "doc_id long, piece int, start long, length int, bin string, capacity int, at int"


def price(length: int) -> float:
    """What a sequence costs in training: its tokens, and attention, which grows with their square."""
    return length + length * length / 32768


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, int, int]]:
    """(bin, capacity, place in the bin) of each piece, none longer than the longest permitted length.

    Pieces go in order of size, the longest first, each into the open bin it fills best. If none has
    room, the length is opened that costs least for each token it will hold: the piece, and as much of
    the pieces still to come as can lie in the rest. In the end every bin takes the shortest length
    that its contents allow.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    rising = [sizes[i] for i in reversed(order)]
    volume = [0, *accumulate(rising)]
    room: list[tuple[int, int]] = []
    used: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for turn, i in enumerate(order):
        size = sizes[i]
        found = bisect_left(room, (size, -1))
        if found < len(room):
            space, into = room.pop(found)
        else:
            to_come = len(sizes) - turn - 1
            costs = {}
            for length in lengths[bisect_left(lengths, size) :]:
                filler = volume[min(to_come, bisect_right(rising, length - size))]
                costs[length] = price(length) / max(1, size + min(length - size, filler))
            space, into = min(costs, key=costs.get), len(used)
            used.append(0)
        placed[i] = into, used[into]
        used[into] += size
        insort(room, (space - size, into))
    capacity = [lengths[bisect_left(lengths, n)] for n in used]
    return [(into, capacity[into], at) for into, at in placed]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Packs rows of (doc_id, size) into sequences: one row for each piece of a document (``PACKED``).

    ``start`` counts from the document's first token and ``at`` from the sequence's. A document longer
    than the longest length is cut into pieces of that length and a rest. Null and negative sizes are
    0; an empty document takes no room but has a row. Repeated rows are packed each by itself.

    Pieces are dealt by hash into shards of bounded size, packed each in a task, so the number of tasks
    grows with the corpus and no source or id gathers in one. A shard leaves about one bin half full.
    """
    longest = max(lengths)
    size = F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0))
    cuts = F.sequence(F.lit(0), (F.greatest(F.ceil(F.col("size") / longest), F.lit(1)) - 1).cast("int"))
    pieces = written(
        docs.select(F.col("doc_id").cast("long"), size.alias("size"))
        .select("doc_id", "size", F.explode(cuts).alias("piece"))
        .withColumn("start", F.col("piece").cast("long") * longest)
        .withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(longest)).cast("int"))
        .drop("size"),
        "pieces",
    )
    shards = pieces.count() // SHARD_PIECES + 1
    spread = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(shards))

    def fill(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "piece", "length"], ignore_index=True)
        packed = pd.DataFrame(pack(shard["length"].tolist(), lengths), columns=["bin", "capacity", "at"])
        packed["bin"] = shard["shard"].astype(str) + "-" + packed["bin"].astype(str)
        return shard.drop(columns="shard").join(packed)

    return pieces.withColumn("shard", spread).groupBy("shard").applyInPandas(fill, PACKED)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Packs whole texts, a word being a token and the end of a text one more."""
    return pack_documents(docs.select("doc_id", (count_words(F.col("text")) + 1).alias("size")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_texts(table(spark, tables_dir, "documents"))
