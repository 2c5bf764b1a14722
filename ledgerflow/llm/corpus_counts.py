"""Corpus-wide counts of more keys than one machine can hold, given to each batch of documents for its own keys.

Word sequences of a corpus are nearly as many as its words. Instead of a table for all tasks, documents
are dealt into batches of bounded size; every batch sends its distinct keys and their counts to the
shards of the key space, and a shard answers with the totals of the keys that other batches hold too.
A key travels once for each batch that has it, so a frequent one makes no large group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a batch, about.
BATCH_BYTES = 12 << 20
#: Words that are hashed at once, so that what is made of them stays in the processor's cache.
WORDS_AT_ONCE = 1 << 15
#: Longer words than this, in bytes, are hashed one by one.
SHORT_WORD = 32
#: What a byte adds to the hash of its word: nothing if it separates words; A to Z add what a to z do.
BYTE_VALUES = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 64, 256, np.uint64)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
BYTE_VALUES[list(b" \t\n\v\f\r")] = 0
#: By what it is multiplied at each place of the word.
PLACE_FACTORS = np.random.Generator(np.random.PCG64(2)).integers(0, 1 << 63, SHORT_WORD, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads what differs in a few bits over all 64."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, A to Z lower-cased, and how many words each text has.

    Words end at ASCII white space. A hash is alike in every process.
    """
    whole_texts = [text or b"" for text in texts]
    data = np.frombuffer(b" ".join([*whole_texts, b""]), np.uint8)
    inside = np.concatenate([[False], (BYTE_VALUES != 0)[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        first = starts[at : at + WORDS_AT_ONCE]
        part = data[first[0] : ends[at : at + WORDS_AT_ONCE][-1]]
        first = first - first[0]
        place = np.arange(len(part)) - np.repeat(first, np.diff(first, append=len(part)))
        values = BYTE_VALUES[part] * PLACE_FACTORS[np.minimum(place, SHORT_WORD - 1)]
        hashes[at : at + WORDS_AT_ONCE] = np.add.reduceat(values, first)
    for long in np.flatnonzero(ends - starts > SHORT_WORD):
        hashes[long] = xxhash.xxh3_64_intdigest(data[starts[long] : ends[long]].tobytes().lower())
    text_ends = np.cumsum([len(text) + 1 for text in whole_texts], dtype=np.int64)
    return mixed(hashes), np.diff(np.searchsorted(starts, text_ends), prepend=0)


def batched(docs: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """The ``columns`` and ``text`` of each row with its ``batch``, and the number of batches, a power of two."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = 1 << max(0, math.ceil(math.log2(max(size, 1) / BATCH_BYTES)))
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int")
    return docs.select(*columns, "text", batch.alias("batch")), batches


def texts(batch: pa.Table) -> Iterable[bytes | None]:
    return (text for chunk in batch["text"].chunks for text in chunk.cast(pa.binary()).to_pylist())


class Keys:
    """Distinct keys of one kind in a batch, folded to the bits of their shard and ``width`` low bytes.

    ``counted`` tells which of the given keys count; None: all. Only with ``places`` does ``inverse`` tell
    where among the distinct keys each given one is. Narrow keys halve what is shuffled; they can rarely fall together, so counts that must be exact take 8.
    """

    def __init__(self, keys: np.ndarray, counted: np.ndarray | None, shards: int, width: int, places: bool = True):
        self.bits, self.width, self.shards = shards.bit_length() - 1, width, shards
        keys = self.fold(keys)
        if places:
            self.keys, self.inverse = np.unique(keys, return_inverse=True)
            self.counts = np.bincount(self.inverse, counted, len(self.keys)).astype(np.int64)
        elif counted is None:
            self.keys, self.counts = np.unique(keys, return_counts=True)
        else:
            self.keys, (own, counts) = np.unique(keys), np.unique(keys[counted], return_counts=True)
            self.counts = np.zeros(len(self.keys), np.int64)
            self.counts[np.searchsorted(self.keys, own)] = counts

    def fold(self, keys: np.ndarray) -> np.ndarray:
        if self.width == 8:
            return keys
        low = keys & np.uint64((1 << 8 * self.width) - 1)
        return low | (keys >> np.uint64(64 - self.bits) << np.uint64(8 * self.width)) if self.bits else low

    def segments(self) -> np.ndarray:
        """Where the keys of each shard start, and their end."""
        shift = np.uint64((64 if self.width == 8 else 8 * self.width + self.bits) - self.bits)
        shard = self.keys >> shift if self.bits else np.zeros(len(self.keys), np.uint64)
        return np.searchsorted(shard, np.arange(self.shards + 1, dtype=np.uint64))

    def asked(self, batch: int, kind: int) -> Iterable[tuple[int, int, int, bytes, bytes]]:
        """For each shard the keys of this batch: (batch, kind, shard, keys, counts)."""
        ends = self.segments()
        for k, (start, end) in enumerate(zip(ends, ends[1:], strict=False)):
            if start < end:
                low = np.ascontiguousarray(self.keys[start:end]).view(np.uint8).reshape(-1, 8)[:, : self.width]
                yield batch, kind, k, low.tobytes(), planes(self.counts[start:end])

    def totals(self, answers: pa.Table, kind: int) -> np.ndarray:
        """The corpus-wide count of each key: the shard's answer, or the batch's own count where no other batch has the key.

        An answer marks the keys, in the order they were asked, whose totals it holds.
        """
        totals, ends = self.counts.copy(), self.segments()
        for row in answers.to_pylist():
            if row["kind"] == kind:
                start, end = ends[row["shard"]], ends[row["shard"] + 1]
                shared = np.unpackbits(np.frombuffer(row["keys"], np.uint8), count=end - start).astype(bool)
                totals[start:end][shared] = whole(row["counts"])
        return totals


def planes(counts: np.ndarray) -> bytes:
    """Counts by byte, all lowest bytes first, so that the zeros of small counts compress to nothing."""
    return np.ascontiguousarray(counts, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def whole(counts: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(counts, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


ASKED = "batch int, kind int, shard int, keys binary, counts binary"


def wide(keys: bytes, width: int) -> np.ndarray:
    full = np.zeros((len(keys) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(keys, np.uint8).reshape(-1, width)
    return full.view(np.uint64).ravel()


def table_of(rows: Iterable[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    kinds = {"batch": pa.int32(), "kind": pa.int32(), "shard": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns, strict=True)})


def with_totals(
    docs: DataFrame,
    batches: int,
    widths: dict[int, int],
    keys_of: Callable[[pa.Table], tuple[Any, dict[int, tuple[np.ndarray, np.ndarray | None]]]],
    finish: Callable[[pa.Table, Any, dict[int, tuple[Keys, np.ndarray]]], pa.Table],
    schema: str,
) -> DataFrame:
    """Counts keys over all documents and finishes each batch with the totals of its own keys.

    ``docs`` comes from ``batched``. ``keys_of`` gives what it has read of a batch, and the batch's keys
    of each kind with a mask of those that count (None: all); ``finish`` gets the batch, what was read and, by
    kind, the ``Keys`` and their totals.
    """

    def ask(batch: pa.Table) -> pa.Table:
        number = batch["batch"][0].as_py()
        _, found = keys_of(batch)
        return table_of(row for kind, keys in found.items() for row in Keys(*keys, batches, widths[kind], places=False).asked(number, kind))

    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        width = widths[rows[0]["kind"]]
        keys = np.concatenate([wide(row["keys"], width) for row in rows])
        counts = np.concatenate([whole(row["counts"]) for row in rows])
        inverse = np.searchsorted(np.unique(keys), keys)  # quick, as each batch sent its keys in order
        totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
        told, start = [], 0
        for row in rows:
            end = start + len(row["counts"]) // 8
            shared = totals[start:end] > counts[start:end]
            if shared.any():
                told.append((row["batch"], row["kind"], row["shard"], np.packbits(shared).tobytes(), planes(totals[start:end][shared])))
            start = end
        return table_of(told)

    def done(batch: pa.Table, answers: pa.Table) -> pa.Table:
        read, found = keys_of(batch)
        keys = {kind: Keys(*own, batches, widths[kind]) for kind, own in found.items()}
        return finish(batch, read, {kind: (own, own.totals(answers, kind)) for kind, own in keys.items()})

    answers = docs.groupBy("batch").applyInArrow(ask, ASKED).groupBy("kind", "shard").applyInArrow(answer, ASKED)
    return docs.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(done, schema)
