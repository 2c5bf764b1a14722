"""Exact copies, near copies and repeated lines against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.exact_copies import chunk_store, chunks, copy_groups, drop_copies
from ledgerflow.llm.near_copies import drop_near_copies, near_copy_groups

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def corpus() -> list[tuple]:
    """Random texts, copies with a few words changed, and odd rows: null, blank, short, long and repeated."""
    draw = random.Random(3)
    words = [f"w{i}É" for i in range(400)]
    texts: list[str | None] = []
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.randint(15, 120))]
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two three", "é É", "É é", " ".join(words * 30), texts[0].upper()]
    return [(i, text, "en", None, "x") for i, text in enumerate(texts)] + [(5, texts[5], "en", "a", None), (None, texts[0], None, None, None)]


def word_sets(rows: list[tuple], width: int) -> list[frozenset]:
    found = []
    for row in rows:
        words = (row[1] or "").translate(UPPER).split()
        found.append(frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset())
    return found


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_near_copy_groups_match_all_pairs(spark, width, percent):
    rows = corpus()
    sets = word_sets(rows, width)
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((row[0], len(own), ids[g]) for row, own, g in zip(rows, sets, group, strict=True))
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected


def test_one_near_copy_stays(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    names = {r.component_id for r in near_copy_groups(docs).collect()}
    assert {r.doc_id for r in left.where("doc_id is not null").collect()} == names - {None}


def test_copy_groups_match_equal_texts(spark):
    rows = corpus()
    norm = [(row[1] or "").translate(UPPER) for row in rows]
    keep = {text: max(row[0] for row, other in zip(rows, norm, strict=True) if other == text and row[0] is not None) for text in norm}
    expected = Counter((row[0], keep[text], norm.count(text), row[0] == keep[text], hashlib.sha256(text.encode()).hexdigest()) for row, text in zip(rows, norm, strict=True))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert Counter(tuple(r) for r in copy_groups(docs).collect()) == expected
    assert Counter(r.doc_id for r in drop_copies(docs).collect()) == Counter({row[0] for row, text in zip(rows, norm, strict=True) if row[0] == keep[text]})


@pytest.mark.parametrize("job", [drop_copies, drop_near_copies])
def test_no_column_name_is_reserved_when_copies_go(spark, job):
    columns = ["gone_id", "gone_text", "text_sha256", "text_hash", "component_id", "keep_id", "kept", "count", "row"]
    words = "one text of a few words that two documents share"
    docs = spark.createDataFrame([(i, words, *"abcdefghi") for i in (1, 2)], f"doc_id long, text string, {', '.join(f'{c} string' for c in columns)}")
    left = job(docs).collect()
    assert len(left) == 1
    assert tuple(left[0])[1:] == (words, *"abcdefghi")


def test_rows_equal_in_id_and_text_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", "y"), (1, "A", "x"), (1, "a", "x"), (2, None, "z"), (2, None, "z"), (None, "b", "w"), (None, "b", "v")], "doc_id long, text string, row string")
    left = {tuple(r) for r in drop_copies(docs).collect()}
    assert left == {(1, "A", "x"), (2, None, "z"), (None, "b", "v")}


def test_chunks_join_to_the_text_and_are_stored_once(spark):
    draw = random.Random(1)
    long = "".join(draw.choice("abcn .,\n") for _ in range(30_000))
    docs = spark.createDataFrame([(1, long), (2, "x" + long), (3, "z" * 20_000)], "doc_id long, text string")
    cut = docs.select("text", chunks(F.col("text")).alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text for r in cut)
    assert len(set(cut[0].chunks) & set(cut[1].chunks)) > len(cut[0].chunks) / 2
    store = chunk_store(docs)
    assert store.count() == store.select("chunk_id").distinct().count() == len({chunk for r in cut for chunk in r.chunks})


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("job", [near_copy_groups, copy_groups, drop_copies, drop_near_copies])
def test_an_empty_table_gives_an_empty_result(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
