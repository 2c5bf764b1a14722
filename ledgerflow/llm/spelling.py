"""Spelling variants: words one edit apart, found by looking generated edits up in Bloom filters."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import text_slices, written
from ledgerflow.tables import table

#: A word is a run of these letters; each is one byte in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
LEAST_LENGTH = 5
LEAST_PLACES = 3
#: One word in so many, chosen by its document and itself, loses a letter, so that the corpus has known misspellings.
MISSPELT_ONE_IN = 97
#: Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000
#: Words of one length that are looked up together.
PROBED_AT_ONCE = 4096

#: A filter is 64-bit blocks, one for two words, each word setting up to four bits of one block. All filters together
#: have no more than this; beyond it, more words that are not there go on to the exact join.
MOST_BLOCKS = 1 << 24
#: What each letter adds to the hash of its word, times a power of ``PLACE`` for where it stands.
LETTER_VALUES = np.random.Generator(np.random.PCG64(3)).integers(0, 1 << 64, 256, np.uint64)
PLACE = 0x9E3779B97F4A7C15
BACK = np.uint64(pow(PLACE, -1, 1 << 64))


def misspelt(word: str, document: int) -> str:
    """The word, or for one in ``MISSPELT_ONE_IN`` the word without one letter; ``document`` is the CRC-32 of ``<doc_id>:``."""
    code = zlib.crc32(word.encode(), document)
    if code % MISSPELT_ONE_IN:
        return word
    at = code % len(word)
    return word[:at] + word[at + 1 :]


def vocabulary(docs: DataFrame) -> DataFrame:
    """The words of all texts with at least five letters and three places: (word, n). Only A to Z are lower-cased.

    A null text has no words. Tasks count their own words first, so a frequent one makes no large group.
    """
    runs = re.compile(f"[{LETTERS}]+")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in text_slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                document = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in Counter(runs.findall((text or b"").lower().decode("utf-8", "replace"))).items():
                    word = misspelt(run, document)
                    if len(word) >= LEAST_LENGTH:
                        counts[word] = counts.get(word, 0) + n
            if len(counts) > COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
        yield counted()

    words = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_PLACES)


def by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length: the places of its words in ``words``, and their letters as a table with one row for each."""
    encoded = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.array([len(word) for word in encoded], np.int64)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for at in range(0, len(own), PROBED_AT_ONCE):
            some = own[at : at + PROBED_AT_ONCE]
            yield int(length), some, np.frombuffer(b"".join(encoded[i] for i in some), np.uint8).reshape(len(some), length)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.array([1, *[PLACE] * (length - 1)], np.uint64))


def slots(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash among so many, and its bits there."""
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = hashes ^ (hashes >> np.uint64(32))
    block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    bits = np.zeros(hashes.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return block.astype(np.int64), bits


def holds(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each word: never false for one that it holds."""
    block, bits = slots(hashes, len(blocks))
    return (blocks[block] & bits) == bits


def filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length of the ``words``, put together from the blocks that tasks fill."""
    counts = {row.length: row.n for row in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).toLocalIterator()}
    words_each = max(2, sum(counts.values()) / MOST_BLOCKS)
    sizes = {length: int(n / words_each) + 1 for length, n in counts.items()}

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in by_length(batch["word"]):
                block, bits = slots((LETTER_VALUES[letters] * powers(length)).sum(axis=1, dtype=np.uint64), sizes[length])
                yield pa.record_batch([pa.array(np.full(len(block), length)), pa.array(block), pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    filled = words.select("word").mapInArrow(fill, "length long, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))
    made = {length: np.zeros(blocks, np.uint64) for length, blocks in sizes.items()}
    for length, rows in filled.toPandas().groupby("length"):
        made[length][rows["block"]] = rows["bits"].to_numpy().view(np.uint64)
    return made


def edits(letters: np.ndarray, shorter: np.ndarray | None, same: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, edited letters) of the words with one letter left out or replaced that a filter may hold.

    A letter is replaced by later ones only, and of a run of equal letters the first is left out, so two
    words one edit apart come up once.
    """
    length, places = letters.shape[1], powers(letters.shape[1])
    values = LETTER_VALUES[letters] * places
    whole = values.sum(axis=1, dtype=np.uint64)
    before = np.zeros(len(letters), np.uint64)
    for at in range(length):
        own, without = letters[:, at], whole - values[:, at]
        if shorter is not None:
            first = own != letters[:, at - 1] if at else np.ones(len(letters), bool)
            found = np.flatnonzero(first & holds(shorter, before + (without - before) * BACK))
            yield found, np.delete(letters[found], at, axis=1)
        replaced = without[:, None] + LETTER_VALUES[ALPHABET] * places[at]
        found, letter = np.nonzero((ALPHABET > own[:, None]) & holds(same, replaced))
        edited = letters[found]
        edited[:, at] = ALPHABET[letter]
        yield found, edited
        before = before + values[:, at]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (word, n) that one inserted, deleted or replaced letter parts, from both sides: (word, n, near, near_n).

    Each task looks the edits of its words up in the filters of their lengths. What a filter may hold goes on to an
    exact join with the vocabulary, so the filters lose no pair and add none. A worker loads only the filters of lengths it meets.
    """
    context = words.sparkSession.sparkContext
    known = {length: context.broadcast(blocks) for length, blocks in filters(words).items()}

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some, letters in by_length(batch["word"]):
                shorter = known[length - 1].value if length - 1 in known else None
                for found, edited in edits(letters, shorter, known[length].value):
                    if len(found):
                        own = batch.take(pa.array(some[found]))
                        others = [row.tobytes().decode("latin-1") for row in edited]
                        yield pa.record_batch([own["word"], own["n"], pa.array(others, pa.string())], ["word", "n", "near"])

    probed = words.mapInArrow(probe, "word string, n long, near string")
    pairs = probed.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the ``forms`` (word, form) of each word lead in the end.

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so a few rounds do.
    """
    led = forms.toDF("word", "root")
    while True:
        ahead = led.toDF("root", "further")
        led = written(led.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if led.where("moved").isEmpty():
            return led.drop("moved")
        led = led.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Per word of ``vocabulary``: (word, form, root, n, n_near, form_n).

    ``form`` is the most frequent near word, the first in code-point order of several, if it is at least
    twice as frequent as the word; ``root`` is where following the forms ends, the word itself if it has none.
    """
    words = written(vocabulary(docs), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("likely", -F.col("best.less") >= 2 * F.col("n"))
    known = written(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("likely"), F.col("best.near")).alias("form"), F.when(F.col("likely"), -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    led = roots(known.where("form is not null").select("word", "form"))
    return known.join(led, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def grouped_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents with the more frequent spelling that each is a variant of."""
    return spelling_variants(table(spark, tables_dir, "documents"))
