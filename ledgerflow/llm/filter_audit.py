"""What each filter of a chain removes, alone, together and in every order, from a sparse document-term matrix."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import text_slices, written
from ledgerflow.tables import table

#: A: few words; B: few different words; C: many capitals; D: a symbol of markup or code; E: a copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"

ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Every set of filters that a document can fail, as bits, A the lowest.
FAILED = np.arange(1 << len(FILTERS))
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)


def word_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number in the dictionary, from 0 to 2^63 - 1, and a second number that tells words with the same one apart."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)
    return (digests[:, 0] >> np.uint64(1)).view(np.int64), digests[:, 1].view(np.int64)


def term_matrix(texts: pa.Array, own_codes: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """The document-term matrix of some texts in compressed sparse rows, and the words that it has.

    Returns where each row starts and the last ends, the column of each cell, its count, and the two ``word_codes`` of
    each word. A column is the word's number in the dictionary of the whole corpus; ``own_codes`` replaces those that words share.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten().dictionary_encode()
    known = words.dictionary.cast(pa.binary()).to_pylist()
    places, row = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    codes, checks = word_codes(known)
    real = np.array([word != b"" for word in known], bool)
    if own_codes:
        codes = np.array([own_codes.get(both, both[0]) for both in zip(codes.tolist(), checks.tolist(), strict=True)], np.int64)
    columns, column = np.unique(codes, return_inverse=True)
    inside = real[places]
    cells, counts = np.unique(row[inside] * max(len(columns), 1) + column[places[inside]], return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(texts) + 1) * max(len(columns), 1))
    return starts, columns[cells % max(len(columns), 1)], counts, (codes[real], checks[real])


def clashing_codes(judged: DataFrame) -> dict[tuple[int, int], int]:
    """Words that share their number with another, by both ``word_codes``, each with a negative number of its own.

    ``judged`` holds the words of each batch in ``codes`` and ``checks``. Of 10 billion different words about five
    pairs share a number, so the list is tiny at any size.
    """
    words = judged.where("codes is not null").select(F.inline(F.arrays_zip("codes", "checks")))
    shared = words.groupBy("codes").agg(F.min("checks").alias("least"), F.max("checks").alias("most")).where("least <> most")
    numbers = [row.codes for row in shared.toLocalIterator()]
    both = words.where(F.col("codes").isin(numbers)).distinct().toLocalIterator() if numbers else []
    return {tuple(row): -at for at, row in enumerate(sorted(both), 1)}


def characters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points, the capitals A to Z and the symbols of each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])

    def within(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind)])[ends])

    return within((data & 0xC0) != 0x80), within((data >= ord("A")) & (data <= ord("Z"))), within(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))


def judged_texts(docs: DataFrame, own_codes: dict[tuple[int, int], int]) -> DataFrame:
    """Per row of ``docs`` (doc_id, part, text): the filters that its own text fails, and the text's digest.

    The first row of each batch also carries the numbers of the batch's words.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            if not batch.num_rows:
                continue
            starts, _, counts, known = term_matrix(batch["text"], own_codes)
            distinct, words = np.diff(starts), np.diff(np.concatenate([[0], np.cumsum(counts)])[starts])
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            points, capitals, symbols = characters(texts)
            fails = [words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words, 100 * capitals > MOST_CAPITALS_PERCENT * points, symbols > 0]
            failed = sum(fail.astype(np.int32) << at for at, fail in enumerate(fails))
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            terms = [pa.array([numbers, *[None] * (len(texts) - 1)], pa.list_(pa.int64())) for numbers in known]
            columns = [batch["doc_id"], batch["part"], digests, pa.array(failed, pa.int32()), *terms]
            yield pa.record_batch(columns, ["doc_id", "part", "text_sha256", "failed", "codes", "checks"])

    return docs.mapInArrow(judge, "doc_id long, part string, text_sha256 binary, failed int, codes array<long>, checks array<long>")


def failures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: (doc_id, part, failed), ``failed`` with one bit for each filter that it fails.

    A row sum of the matrix is the number of words of a text, the filled cells of the row are its different words.
    Should words of the corpus share a number, the texts are judged again with these told apart.
    ``part`` is the source. A null text or source counts as empty. A row without an id is never the
    copy of another, nor is one whose id is the smallest among equal texts.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    judged = written(judged_texts(rows, {}), "judged")
    if own_codes := clashing_codes(judged):
        judged = written(judged_texts(rows, own_codes), "judged")
    judged = judged.drop("codes", "checks")
    copied = judged.groupBy("text_sha256").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copy = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(copied, "text_sha256", "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def steps() -> Iterator[tuple[str, int, int, np.ndarray, np.ndarray]]:
    """Per order and step: (order, step, filter, fails it, failed an earlier one), the last two by ``FAILED``."""
    for order in ORDERS:
        earlier = np.zeros(len(FAILED), bool)
        for step, name in enumerate(order, 1):
            own = FILTERS.index(name)
            fails = (FAILED >> own & 1).astype(bool)
            yield order, step, own, fails, earlier
            earlier = earlier | fails


def audited(counts: np.ndarray) -> pd.DataFrame:
    """``AUDIT`` without its part, from the (documents, good ones, toxic ones) by ``FAILED``."""
    whole = list(steps())
    removed = np.array([fails & ~earlier for _, _, _, fails, earlier in whole], np.int64)
    lost = removed @ counts
    own = np.array([own for _, _, own, _, _ in whole])
    return pd.DataFrame({
        "filter_order": [order for order, *_ in whole], "step": [step for _, step, *_ in whole],
        "kept": np.array([~(fails | earlier) for *_, fails, earlier in whole], np.int64) @ counts[:, 0],
        "removed": lost[:, 0],
        "redundant": np.array([fails & earlier for *_, fails, earlier in whole], np.int64) @ counts[:, 0],
        "unique_fails": counts[1 << own, 0],
        "good_lost": lost[:, 1], "toxic_lost": lost[:, 2],
        "shapley": np.bincount(own, lost[:, 0], len(FILTERS)).astype(np.int64)[own],
    })


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the five filters removes in each of their 120 orders, per source (``AUDIT``).

    ``kept`` is what is left after the step, ``redundant`` what fails its filter but was removed before,
    ``unique_fails`` what fails no other filter. ``good_lost`` and ``toxic_lost`` count the removed documents with
    such a label (``doc_id``, ``quality``, ``toxic``); of several labels any counts. ``shapley`` is the sum of
    ``removed`` over all orders: a filter's fair share of the work. An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counted = failures(docs).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )

    def expand(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, cells in zip(frame["part"], frame["cells"], strict=True):
                counts = np.zeros((len(FAILED), 3), np.int64)
                for cell in cells:
                    counts[cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
                yield audited(counts).assign(part=part)[["part", "filter_order", "step", *COUNTS]]

    cells = F.collect_list(F.struct("failed", "n", "good", "toxic"))  # at most one for each of the 32 sets of failed filters
    return counted.groupBy("part").agg(cells.alias("cells")).mapInPandas(expand, AUDIT)


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the five filters over all documents."""
    return audit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
