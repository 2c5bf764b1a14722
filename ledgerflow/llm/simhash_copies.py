"""Near copies by SimHash fingerprints, searched with the pigeonring principle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.text import text_slices, written
from ledgerflow.tables import table

BITS = 64
#: Two fingerprints link if they differ in at most so many bits.
MOST_BITS = 4
#: Seed of the XXH64 hash of a shingle.
SEED = 42
#: Hashes whose bits are counted at once.
AT_ONCE = 1 << 16

#: The ring: nine segments of seven bits, one of them with an eighth.
SEGMENTS = 9
EDGES = [0, *range(8, BITS + 1, 7)]
MASKS = [(1 << end) - (1 << start) for start, end in zip(EDGES, EDGES[1:], strict=False)]
#: What must be equal in a chain besides its first two segments: two of the next four, by place in the chain.
FURTHER = [(2, 3), (2, 4), (2, 5), (3, 4), (3, 5)]


def chain(start: int, places: Iterable[int]) -> int:
    """The bits of the segments at some ``places`` of the chain that begins at ``start``."""
    return sum(MASKS[(start + place) % SEGMENTS] for place in places)


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


#: By what equal bits fingerprints are brought together, and the start of the chain for each.
KEYS = [(start, chain(start, (0, 1, *further))) for start in range(SEGMENTS) for further in FURTHER]
#: How many bits may differ in the first 4, 6, 8 and 9 segments of each chain: its share of MOST_BITS.
BUDGETS = [[(np.uint64(chain(start, range(n))), n * MOST_BITS // SEGMENTS) for n in (4, 6, 8, 9)] for start in range(SEGMENTS)]


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 of every run of ``width`` words, A to Z lower-cased, joined by spaces; a shorter text is one run, a blank one has none."""
    words = text.lower().split()  # bytes split at white space of ASCII only
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    return [xxhash.xxh64_intdigest(joined[start : end - 1], SEED) for start, end in zip(starts, ends[min(width, len(words)) - 1 :].tolist(), strict=False)]


def simhashes(texts: list[bytes], width: int) -> np.ndarray:
    """The fingerprint of each text: a bit is 1 if it is in over half of the text's shingle hashes. Blank texts have zero."""
    hashed = [shingle_hashes(text, width) for text in texts]
    sizes = np.array([len(own) for own in hashed], np.int64)
    hashes = np.array([value for own in hashed for value in own], np.uint64)
    row, counts = np.repeat(np.arange(len(texts)), sizes), np.zeros((len(texts), BITS), np.int64)
    for at in range(0, len(hashes), AT_ONCE):
        bits = np.unpackbits(hashes[at : at + AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        rows = row[at : at + AT_ONCE]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        counts[rows[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per row of ``docs``: (doc_id, simhash), the fingerprint as a signed number. A null text counts as empty."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = simhashes([text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()], width)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, simhash long")


def spanning_links(members: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (from, to) that join all of ``members`` that a path of links joins, one fewer than those have members.

    A link must keep within the budget of each part of the chain from ``start``. Members that are already joined are not
    compared again, so a dense family takes few comparisons.
    """
    reached, rest = [members[0]], members[1:]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        one = reached.pop()
        differing, near = one ^ rest, np.ones(len(rest), bool)
        for bits, most in BUDGETS[start]:
            near &= np.bitwise_count(differing & bits) <= most
        if near.any():
            found = rest[near]
            yield np.full(len(found), one), found
            reached.extend(found)
            rest = rest[~near]


def near_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``nodes`` (simhash): enough to join all that links join.

    If two fingerprints differ in at most 4 bits, then in the ring of 9 segments some chain of
    neighbours stays within its share of them at every length: no bit in 2 segments, one in 4, two in 6, and so on.
    So the first two segments are equal, and two of the next four. Fingerprints meet by those 28 bits or more, are
    kept apart by the budgets of longer chains, and only then compared in full. None that links is missed.
    """
    keys = F.array(*[F.col("simhash").bitwiseAND(F.lit(signed(mask))) for _, mask in KEYS])
    met = nodes.select("simhash", F.posexplode(keys).alias("key", "bits")).repartition("key", "bits").sortWithinPartitions("key", "bits")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def links(last: bool) -> Iterator[pa.RecordBatch]:
            key, bits, found = (np.concatenate(column) for column in zip(*held, strict=True))
            edges = np.flatnonzero((np.diff(key, prepend=-1, append=-1) != 0) | (np.diff(bits, prepend=0, append=0) != 0))
            edges = np.union1d(edges, [0, len(key)])
            whole = edges if last else edges[:-1]
            pairs = [
                pair for start, end in zip(whole, whole[1:], strict=False) if end - start > 1
                for pair in spanning_links(found[start:end].view(np.uint64), KEYS[key[start]][0])
            ]
            held[:] = [(key[whole[-1]:], bits[whole[-1]:], found[whole[-1]:])]
            if pairs:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*pairs, strict=True))
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                own = tuple(batch[name].to_numpy() for name in ("key", "bits", "simhash"))
                goes_on = held and own[0][-1] == held[-1][0][-1] and own[1][-1] == held[-1][1][-1]
                held.append(own)
                if not goes_on:  # the last key of this batch is new, so all before it are complete
                    yield from links(last=False)
        if held:
            yield from links(last=True)

    return met.mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per row of ``docs``: (doc_id, fingerprint, component_id).

    Fingerprints of ``width``-word shingles link if they differ in at most 4 bits; a component is all that links reach,
    named by its smallest ``doc_id``. Null and blank texts have the fingerprint zero, which links like any other. Equal
    fingerprints are one node, however many texts have them. A row without an id names no component.
    """
    rows = written(fingerprints(docs, width), "fingerprints")
    part = components(near_fingerprints(rows.select("simhash").distinct()))
    joined = rows.groupBy("simhash").agg(F.min("doc_id").alias("first")).join(part, F.col("simhash") == F.col("node"), "left")
    joined = written(joined.select("simhash", "first", F.coalesce("component", "simhash").alias("component")), "simhash-groups")
    names = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(names, "component").select("simhash", "component_id")
    return rows.join(named, "simhash").select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def simhash_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the fingerprint of its four-word shingles and its group of near copies."""
    return simhash_groups(table(spark, tables_dir, "documents"), 4)
