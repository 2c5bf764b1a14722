"""Quality rules as a cascade: the rule that rejects most for its cost comes first."""

from __future__ import annotations

import operator
import re
import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.tables import table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Characters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff]+")
#: Words of the windows that are looked up again in the same text.
WINDOW = 8
#: Odd multipliers, one for each place of a window.
PLACES = np.random.default_rng(5).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


class Text:
    """What the rules ask of one text; each answer is worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "replace").split()  # bytes split at the six characters of WHITE_SPACE only

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def littered(self) -> bool:
        """Whether symbols are over half of the characters, or stand alone as over two fifths of the words.

        Code and markup stay below both. The columns of a table do not count: symbols that a line has as
        often as the line before or after it.
        """
        if 5 * self.n_symbols <= 2 * self.n_words:
            return False
        symbols = alone = 0
        rows = [[line.count("|"), line.count("&")] for line in self.lines]
        for at, line in enumerate(self.lines):
            beside = rows[max(at - 1, 0) : at] + rows[at + 1 : at + 2]
            for place, column in enumerate("|&"):
                if any(rows[at][place] == row[place] for row in beside):
                    line = line.replace(column, " ")
            symbols += sum(map(line.count, SYMBOLS))
            alone += sum(not word.strip(SYMBOLS) for word in line.split())
        return 2 * symbols > self.word_chars or 5 * alone > 2 * self.n_words

    @cached_property
    def odd_word_length(self) -> bool:
        """Whether words have under 2 or over 15 characters on average.

        A text is spared if most of it is in scripts that do not space words, or if its short words are
        mostly numbers and the columns of tables.
        """
        if 2 * self.n_words <= self.word_chars <= 15 * self.n_words:
            return False
        words = UNSPACED.sub(" ", self.text).split()
        if self.word_chars < 2 * self.n_words:
            words = [word for word in words if any(map(str.isalpha, word))]
        held = sum(map(len, words))
        return 2 * held > self.word_chars and not 2 * len(words) <= held <= 15 * len(words)

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight that occur at least twice in the text, the first time included."""
        starts = self.n_words - WINDOW + 1
        if starts < 2:
            return 0
        words = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        windows = np.zeros(starts, np.uint64)
        for place, factor in enumerate(PLACES):
            windows += (words[place : place + starts] ^ (words[place : place + starts] >> np.uint64(29))) * factor
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        if not equal.any():
            return 0
        inside = np.zeros(self.n_words + 1, np.int64)
        again = np.union1d(order[1:][equal], order[:-1][equal])
        inside[again] += 1
        inside[again + WINDOW] -= 1
        return int(np.count_nonzero(np.cumsum(inside)))

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the one before them."""
        return sum(map(operator.eq, self.words, self.words[1:]))


#: A text is rejected if any of these holds. The first two hold for every corpus; the others spare clean code, tables and scripts without spaces.
RULES: dict[str, Callable[[Text], bool]] = {
    "few_words": lambda t: t.n_words < 20,
    "repeated_passages": lambda t: 100 * t.n_repeat_words > 30 * t.n_words,
    "symbols": lambda t: t.littered,
    "stutters": lambda t: 5 * t.n_stutters > t.n_words,
    "repeated_lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
    "word_length": lambda t: t.odd_word_length,
    "exclamations": lambda t: 10 * t.text.count("!") > t.n_words,
}
BASE = ("few_words", "repeated_passages")


def rule_order(docs: DataFrame, rules: tuple[str, ...] = tuple(RULES), sample: int = 400) -> list[str]:
    """The rules by rejections per second on up to ``sample`` rows, best first.

    The sample is timed in one task, and a few figures come back. The order decides how long a verdict
    takes, never what it is.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rule in rules:
                texts = [Text(text) for text in batch["text"]]
                began = time.perf_counter()
                rejected = sum(RULES[rule](text) for text in texts)
                yield pd.DataFrame({"rule": [rule], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    rows = docs.select("text").limit(sample).mapInPandas(measure, "rule string, rejected long, seconds double")
    gain = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in rows.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()}
    return sorted(rules, key=lambda rule: -gain.get(rule, 0.0))


def verdict(order: list[str]) -> Callable[[Column], Column]:
    """A column function: the first rule in ``order`` that rejects a text, null if it stays. Later rules are not tried."""

    @F.pandas_udf("string")
    def first_failed(texts: pd.Series) -> pd.Series:
        return pd.Series([next((rule for rule in order if RULES[rule](text)), None) for text in map(Text, texts)], dtype=object)

    return first_failed


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged. A null text has no words and goes."""
    return docs.where(verdict(rule_order(docs))(F.col("text")).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the counts the rules build on, whether a base rule fails it, and whether it stays.

    The counts are wanted of every text, so the base rules cost nothing more; the cascade then runs
    the other rules on what those two leave.
    """
    order = rule_order(docs, tuple(rule for rule in RULES if rule not in BASE))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.pandas_udf(", ".join(f"{name} long" for name in counts) + ", base_failed boolean, failed_rule string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in map(Text, texts):
            base = next((rule for rule in BASE if RULES[rule](text)), None)
            failed = base or next((rule for rule in order if RULES[rule](text)), None)
            rows.append((*(getattr(text, name) for name in counts), base is not None, failed))
        return pd.DataFrame(rows, columns=[*counts, "base_failed", "failed_rule"])

    return docs.select("doc_id", judge("text").alias("of")).select("doc_id", "of.*").withColumn("kept", F.col("failed_rule").isNull())


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality counts and whether it stays."""
    return quality_report(table(spark, tables_dir, "documents"))
