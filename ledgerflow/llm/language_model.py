"""Scores texts with a bigram model held in Elias-Fano tries."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus_counts import Keys, batched, mixed, texts, with_totals, word_hashes
from ledgerflow.llm.text import ascii_lower, split_words
from ledgerflow.tables import table

#: The token that ends a text; it is also what the first word follows. No word contains a space.
END = np.uint64(xxhash.xxh3_64_intdigest(b" "))
#: Occurrences of a word that weigh as much as the unigram estimate when the next word is predicted.
PRIOR = 1000.0
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_sum double, score double"


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a file of its own that is mapped to memory and goes with the array."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes())
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A rising sequence: 16 low bits of each value as they are, the rest as gaps in unary code."""

    def __init__(self, values: np.ndarray, universe: int):
        high = (values >> 16).astype(np.int64)
        bits = np.zeros(len(values) + (universe >> 16) + 1, np.uint8)
        bits[high + np.arange(len(values))] = 1
        self.low, self.high, self.length = mapped(values.astype(np.uint16)), mapped(np.packbits(bits)), len(bits)
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.length) == 0)
        self.starts = np.concatenate([[0], zeros - np.arange(len(zeros))])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.starts, places, "right") - 1
        return (high << 16) + self.low[places]

    def find(self, values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each value between ``first`` and ``end``, or -1: halving among those with the same high bits."""
        high, low = values >> 16, (values & 0xFFFF).astype(np.uint16)
        left, right = np.maximum(self.starts[high], first), np.minimum(self.starts[high + 1], end)
        stop = right.copy()
        open_ = np.flatnonzero(left < right)
        while len(open_):
            middle = (left[open_] + right[open_]) >> 1
            before = self.low[middle] < low[open_]
            left[open_[before]] = middle[before] + 1
            right[open_[~before]] = middle[~before]
            open_ = open_[left[open_] < right[open_]]
        found = left < stop
        found[found] = self.low[left[found]] == low[found]
        return np.where(found, left, -1)


class Quantised:
    """Numbers in 16 bits each, evenly spaced between the least and the greatest."""

    def __init__(self, values: np.ndarray):
        self.least = values.min(initial=0.0)
        self.step = max((values.max(initial=0.0) - self.least) / 65535, 1e-12)
        self.codes = mapped(np.rint((values - self.least) / self.step).astype(np.uint16))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self.codes[places] * self.step + self.least


class Trie:
    """Words and the words that follow them, with log10 probabilities.

    A word's successors lie between its pointer and the next. Each is stored relative to its context,
    as context * words + successor, so that the whole level rises.
    """

    def __init__(self, words: int, pairs: np.ndarray, pair_scores: np.ndarray, word_scores: np.ndarray, backoff: np.ndarray):
        self.words = words
        self.pointers = EliasFano(np.searchsorted(pairs, np.arange(words + 1, dtype=np.int64) * words), len(pairs) + 1)
        self.successors = EliasFano(pairs, words * words + 1)
        self.pair_scores, self.word_scores, self.backoff = Quantised(pair_scores), Quantised(word_scores), Quantised(backoff)

    def score(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 P(word | context): the stored pair, or else the word's own probability times the context's backoff."""
        every = self.pointers[np.arange(self.words + 1)]
        place = self.successors.find(contexts * self.words + words, every[contexts], every[contexts + 1])
        scores = self.backoff[contexts] + self.word_scores[words]
        scores[place >= 0] = self.pair_scores[place[place >= 0]]
        return scores


def held_out(doc_id: Column) -> Column:
    """About a seventh of all documents, by a checksum of their id; a row without an id is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def tokens_of(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in order, each text's end included, and how many each text has."""
    words, lengths = word_hashes(texts)
    return np.insert(words, np.cumsum(lengths), END), lengths + 1


def training_size(docs: DataFrame) -> tuple[int, int]:
    """The tokens of the documents to learn from, ends included, and how many of them are different."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = np.unique(tokens_of(batch["text"].cast(pa.binary()).to_pylist())[0], return_counts=True)
            yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "count"])

    learned = docs.where(~held_out(F.col("doc_id"))).select("text")
    counts = learned.mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    return tuple(counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first())


def score_texts(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Per row of ``docs``: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Learns from all texts but the held-out ones. Words are lower-cased A to Z and end at ASCII white
    space; each text has one more token, its end, and a null text only that. ``base_score`` is the sum
    of log10 (count + 1) / (tokens + words + 1). ``score`` adds what came before: P(w | v) is
    (count(v w) + prior * P(w)) / (count(v) + prior), with P(w) from the base.

    Pairs are counted over the whole corpus. Each batch of documents gets the counts of its own words
    and pairs and builds a trie of just these, so memory follows the batch and not the corpus.
    """
    tokens, words = training_size(docs)

    def read(batch: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens, what each follows, and the length of each text."""
        own, lengths = tokens_of(texts(batch))
        return own, np.append(END, own[:-1]), lengths  # the first word of a text follows the end of the one before

    def keys_of(batch: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], dict]:
        own, before, lengths = read(batch)
        learned = np.repeat(~batch["held_out"].to_numpy(), lengths)
        return (own, lengths), {0: (own, learned), 1: (mixed(before * np.uint64(0x9E3779B97F4A7C15) + own), learned)}

    def finish(batch: pa.Table, read: tuple[np.ndarray, np.ndarray], totals: dict[int, tuple[Keys, np.ndarray]]) -> pa.Table:
        own, lengths = read
        (known, counts), (pairs, pair_counts) = totals[0], totals[1]
        end = np.searchsorted(known.keys, END)
        word, starts = known.inverse, np.cumsum(lengths) - lengths
        context = np.append(end, word[:-1])
        context[starts] = end
        alone = (counts + 1.0) / (tokens + words + 1.0)
        place = np.empty(len(pairs.keys), np.int64)
        place[pairs.inverse] = np.arange(len(own))
        place, seen = place[pair_counts > 0], pair_counts[pair_counts > 0]
        value = context[place] * len(counts) + word[place]
        order = np.argsort(value)
        place, seen, value = place[order], seen[order], value[order]
        chance = (seen + prior * alone[word[place]]) / (counts[context[place]] + prior)
        trie = Trie(len(counts), value, np.log10(chance), np.log10(alone), np.log10(prior / (counts + prior)))
        columns = [
            lengths,
            np.add.reduceat((counts[word] > 0).astype(np.int64), starts),
            np.add.reduceat(np.log10(counts[word] + 1.0), starts),
            np.add.reduceat(trie.score(context, word), starts),
        ]
        return pa.table([batch["doc_id"], batch["held_out"], *map(pa.array, columns)], ["doc_id", "held_out", "n_tokens", "n_known", "base_sum", "score"])

    rows, batches = batched(docs.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id")).alias("held_out")), "doc_id", "held_out")
    scored = with_totals(rows, batches, {0: 8, 1: 5}, keys_of, finish, SCORES)
    base = F.col("base_sum") - F.col("n_tokens") * F.log10(F.lit(tokens + words + 1.0))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability under the word counts and under the bigram model."""
    return score_texts(table(spark, tables_dir, "documents"))
