"""Token counts of texts under a unigram piece model, scored once for each prefix that words share."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.tables import table

#: What a piece model writes for the start of a word.
WORD_START = "▁"
#: Flattens the law for the first ranks, so that no two of up to 40,000 pieces cost less than one.
OFFSET = 200
#: Words whose counts a task remembers.
KNOWN_WORDS = 1_000_000
#: Texts whose new words are scored together.
TEXTS_AT_ONCE = 500


def piece_costs(path: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with their costs, the negative log probabilities.

    A unigram model carries log probabilities. A merge model carries whole ranks instead; frequencies
    then follow the Zipf-Mandelbrot law, and the piece of rank r costs log(r + ``OFFSET``).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    if any(score != int(score) for score in scores.values()):
        return {piece: -score for piece, score in scores.items()}
    best = max(scores.values())
    return {piece: math.log(best - score + OFFSET) for piece, score in scores.items()}


def with_endings(costs: dict[str, float]) -> dict[str, float]:
    """The pieces and, at infinite cost, every other string that some piece ends with."""
    return {piece[start:]: math.inf for piece in costs for start in range(len(piece))} | costs


def count_pieces(words: Iterable[str], endings: dict[str, float]) -> dict[str, int]:
    """The number of pieces in the cheapest division of each word; of equally cheap ones the shortest.

    ``endings`` comes from ``with_endings``.

    In sorted order the words are the branches of a trie, each after the one it shares most with. A
    node holds the least cost and the pieces from the root to it. Those of the shared prefix are kept,
    so each node is scored once, and the count at a word's last node is the answer. A character that
    no piece covers takes one piece for each of its UTF-8 bytes.
    """
    unknown = 2 * max((cost for cost in endings.values() if cost < math.inf), default=1.0)
    counts, before, nodes = {}, "", [(0.0, 0)]
    for word in sorted(set(words)):
        marked = WORD_START + word
        shared = 0
        for own, other in zip(marked, before, strict=False):
            if own != other:
                break
            shared += 1
        del nodes[shared + 1 :]
        for end in range(shared + 1, len(marked) + 1):
            cost, pieces = nodes[end - 1]
            size = len(marked[end - 1].encode("utf-8", "replace"))
            least, fewest = cost + unknown * size, pieces + size
            for start in range(end - 1, -1, -1):
                own = endings.get(marked[start:end])
                if own is None:  # nor does any piece end with a longer part
                    break
                cost, pieces = nodes[start]
                cost += own
                if cost < least or cost == least and pieces + 1 < fewest:
                    least, fewest = cost, pieces + 1
            nodes.append((least, fewest))
        counts[word], before = nodes[-1][1], marked
    return counts


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``docs``: (doc_id, n_words, n_tokens). Words end at ASCII white space; a null text has none.

    The model is read on the driver and travels with the tasks; its size is fixed. Each task scores
    the words that are new to it.
    """
    endings = with_endings(piece_costs(model_path))

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            rows = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [[word.decode("utf-8", "replace") for word in (text or "").encode("utf-8", "replace").split()] for text in batch[start : start + TEXTS_AT_ONCE]]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                known.update(count_pieces(set().union(*texts).difference(known), endings))
                rows += [(len(words), sum(map(known.__getitem__, words))) for words in texts]
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.select("doc_id", counted("text").alias("of")).select("doc_id", "of.*")


def counted_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: its words and tokens, by default under the 32,000-piece model in the folder TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(table(spark, tables_dir, "documents"), path)
