"""The filter audit, the SimHash groups and the spelling variants against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerflow.llm import filter_audit, spelling
from ledgerflow.llm.filter_audit import audit, clashing_codes, judged_texts, term_matrix, word_codes
from ledgerflow.llm.simhash_copies import near_fingerprints, simhash_groups
from ledgerflow.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, source string, word string, n string, key string, part string, code string"
WHITE_SPACE = re.compile("[^ \t-\r]+")


def rows_of(texts: list[str | None], sources: tuple = ("a", "b", None, "")) -> list[tuple]:
    """The texts with ids, and columns that have the names of columns the operators make."""
    return [(i, text, sources[i % len(sources)], "w", "n", "k", "p", "c") for i, text in enumerate(texts)]


def test_audit_matches_every_order_by_hand(spark):
    draw = random.Random(5)
    texts: list[str | None] = [None, "", " \n", "é" * 3000 + " A", "Aa aA   x", "one # two"]
    for _ in range(150):
        stems, most = draw.choice((("word", "é"), ("word", "é", "#"), ("word", "WORDS"))), draw.choice((5, 400))
        texts.append(" ".join(draw.choice(stems) + str(draw.randrange(most)) for _ in range(draw.choice((10, 49, 50, 80)))))
    texts += texts[:60]
    docs = rows_of(texts)
    draw.shuffle(docs)
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 3)] + [(0, 0, 1), (None, 1, 1), (10**6, 1, 1)]

    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    first: dict[str, int] = {}
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = {}
    for i, text, *_ in docs:
        text = text or ""
        words = WHITE_SPACE.findall(text)
        checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)), first[text] < i)
        failed[i] = {name for name, check in zip("ABCDE", checks, strict=True) if check}
    assert {len(f) for f in failed.values()} >= {0, 1, 2, 3}
    expected, total = {}, Counter()
    for part in ("a", "b", ""):
        own = [i for i, _, source, *_ in docs if (source or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                kept = [i for i in left if name not in failed[i]]
                total[part, name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(kept), len(gone), sum(name in failed[i] for i in own) - len(gone), sum(failed[i] == {name} for i in own), len(good & set(gone)), len(toxic & set(gone)),
                ]
                left = kept
    got = audit(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(expected) == 3 * 120 * 5
    for row in got:
        assert list(row[3:9]) == expected[row.part, row.filter_order, row.step]
        assert row.shapley == total[row.part, row.filter_order[row.step - 1]]


def test_words_that_share_a_code_are_told_apart(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a", "red green blue green"), (2, "a", "red  blue\tblack"), (3, "b", None)], "doc_id long, part string, text string")
    judged = judged_texts(docs.coalesce(1), {}).cache()
    codes, checks = (numbers.tolist() for numbers in word_codes([b"red", b"green", b"blue", b"black"]))
    first = judged.where("codes is not null").first()
    assert (sorted(first.codes), sorted(first.checks)) == (sorted(codes), sorted(checks))
    assert clashing_codes(judged) == {}
    shared = spark.createDataFrame([([7, 7, 8], [1, 2, 3]), ([7, 9], [1, 4]), (None, None)], "codes array<long>, checks array<long>")
    assert clashing_codes(shared) == {(7, 1): -1, (7, 2): -2}

    monkeypatch.setattr(filter_audit, "word_codes", lambda words: (np.full(len(words), 7), np.array([len(word) for word in words])))
    texts = pa.array(["blue black blue", None, "black"])
    assert np.diff(term_matrix(texts, {})[0]).tolist() == [1, 0, 1]
    starts, columns, counts, _ = term_matrix(texts, {(7, 4): -2, (7, 5): -1})
    assert starts.tolist() == [0, 2, 2, 3]
    assert (columns.tolist(), counts.tolist()) == ([-2, -1, -1], [2, 1, 1])


def fingerprint(text: str | None, width: int) -> int:
    words = [word.encode() for word in WHITE_SPACE.findall((text or "").translate(str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})))]
    runs = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(nodes: list[int]) -> dict[int, int]:
    """The smallest node that links of at most four differing bits reach from each node."""
    group = {node: node for node in nodes}
    for a in nodes:
        for b in nodes:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                least, most = sorted((group[a], group[b]))
                group = {node: least if own == most else own for node, own in group.items()}
    return group


def test_simhash_groups_match_all_pairs(spark):
    draw = random.Random(2)
    words = [f"W{i}É" for i in range(300)]
    texts: list[str | None] = [None, "", "one", "ONE", "one two\x0bthree", "é", "É"]
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.randint(20, 300))]
        for edits in (0, 1, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    docs = [*rows_of(texts), (3, "ONE", None, None, None, None, None, None), (None, "one", None, None, None, None, None, None)]
    prints = [fingerprint(row[1], 4) for row in docs]
    group = grouped(sorted(set(prints)))
    assert 20 < len(set(group.values())) < len(set(prints))
    names = {own: min(row[0] for row, other in zip(docs, prints, strict=True) if group[other] == own and row[0] is not None) for own in group.values()}
    got = simhash_groups(spark.createDataFrame(docs, SCHEMA), 4).collect()
    assert Counter(map(tuple, got)) == Counter((row[0], f"{own:016x}", names[group[own]]) for row, own in zip(docs, prints, strict=True))


def test_no_link_between_fingerprints_is_missed(spark):
    """Pairs with one to five differing bits anywhere, and a dense family around one fingerprint."""
    draw = random.Random(9)
    pairs, nodes = [], set()
    for bits in (1, 2, 3, 4, 4, 4, 4, 5) * 60:
        a = draw.getrandbits(64)
        b = a ^ sum(1 << bit for bit in draw.sample(range(64), bits))
        pairs.append((a, b, bits))
        nodes |= {a, b}
    centre = draw.getrandbits(64)
    family = {centre ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 3))) for _ in range(3000)} | {centre}
    signed = [int(np.uint64(node).astype(np.int64)) for node in nodes | family]
    found = near_fingerprints(spark.createDataFrame([(node,) for node in signed], "simhash long")).collect()
    links = {frozenset((row.a % 2**64, row.b % 2**64)) for row in found}
    assert all((frozenset((a, b)) in links) == (bits <= 4) for a, b, bits in pairs)
    assert all(int.bit_count(max(link) ^ min(link)) <= 4 for link in links)
    within = [link for link in links if link <= family]
    reached, ahead = {centre}, [centre]
    beside: dict[int, list[int]] = {}
    for a, b in map(tuple, within):
        beside.setdefault(a, []).append(b)
        beside.setdefault(b, []).append(a)
    while ahead:
        fresh = set(beside[ahead.pop()]) - reached
        reached |= fresh
        ahead += fresh
    assert reached == family
    assert len(found) < 45 * len(family)  # far fewer than the pairs of the family


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("blocks", [1 << 24, 2])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, blocks):
    """Also with filters so small that they hold nearly everything."""
    monkeypatch.setattr(spelling, "MOST_BLOCKS", blocks)
    draw = random.Random(4)
    stems = ["".join(draw.choice("abcé÷Þ") for _ in range(draw.randint(4, 9))) for _ in range(40)] + ["aaaaa", "aaaaaa", "z" * 300]
    words = list(stems)
    for word in stems:
        for _ in range(3):
            at, letter = draw.randrange(len(word)), draw.choice("abé")
            words.append(draw.choice((word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :])))
    weights = [draw.choice((1, 3, 10, 40)) for _ in words]
    texts: list[str | None] = [None, "", "12 34", "ABCÉE ABCÉE abcÉe Abcée"]
    texts += [draw.choice((" ", "_", "ā", "5")).join(draw.choices(words, weights, k=60)).replace("a", draw.choice("aA")) for _ in range(150)]
    docs = rows_of(texts)

    counts: Counter = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            if code % 97 == 0:
                run = run[: code % len(run)] + run[code % len(run) + 1 :]
            counts[run] += 1
    known = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in known if one_edit(word, other)] for word in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-known[other], other), default=None)
        form[word] = best if best and known[best] >= 2 * known[word] else None
    expected = set()
    for word, n in known.items():
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n, len(near[word]), known.get(form[word])))
    assert any(form.get(form[word]) for word in known if form[word])
    got = spelling_variants(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(got) == len(expected)
    assert {tuple(row) for row in got} == expected


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert simhash_groups(docs).count() == 0
    assert spelling_variants(docs).count() == 0


def test_very_long_texts_and_words(spark):
    long = "ab#cde " * 400_000
    docs = spark.createDataFrame([(1, long, "s"), (2, long, "s"), (3, "x" * 200_000, "s")], "doc_id long, text string, source string")
    last = audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'EDCBA'").orderBy("step").collect()
    assert [row.removed for row in last] == [1, 1, 0, 0, 1]
    assert [row.component_id for row in simhash_groups(docs).orderBy("doc_id").collect()] == [1, 1, 3]
    assert spelling_variants(docs).count() == 0
