"""Counting, scoring, judging, extracting, mixing and packing small made-up texts."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.language_model import score_texts
from ledgerflow.llm.licenses import license_report
from ledgerflow.llm.mixing import mix_sources, plan_mix
from ledgerflow.llm.packing import LENGTHS, pack, pack_documents, price
from ledgerflow.llm.page_text import blocks, main_text
from ledgerflow.llm.quality import keep_good, quality_report
from ledgerflow.llm.token_counts import count_pieces, with_endings


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, source string")


def test_scores_match_counts_made_in_memory(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice("the of and to Über in is it x y".split()) for _ in range(draw.randint(1, 60))) for _ in range(80)] + [None, "", "The  the"]
    words, pairs, tokens = Counter(), Counter(), []
    for i, text in enumerate(texts):
        own = [w.lower() if w.isascii() else w for w in (text or "").split()] + [None]
        held = zlib.crc32(str(i).encode()) % 7 == 2
        tokens.append((own, held))
        if not held:
            words.update(own)
            pairs.update(zip([None, *own], own, strict=False))
    size, known = sum(words.values()), len(words)
    base = {w: (words[w] + 1) / (size + known + 1) for own, _ in tokens for w in own}
    for r in score_texts(documents(spark, texts), prior=10.0).collect():
        own, held = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, len(own), sum(words[w] > 0 for w in own), size)
        assert r.base_score == pytest.approx(sum(math.log10(base[w]) for w in own))
        exact = sum(math.log10((pairs[v, w] + 10 * base[w]) / (words[v] + 10)) for v, w in zip([None, *own], own, strict=False))
        assert r.score == pytest.approx(exact, abs=1e-4 * len(own))


def test_licenses_are_found_exactly_and_with_changes(spark):
    texts = [
        "Released under the MIT License. Again: under-the-MIT license!",
        "Apache License, Version 2.0",
        "permission is hereby granted, free of any charge, to any person obtaining a copy of this software",
        "CC BY-NC 4.0 and under the mit licence",
        "",
        None,
        "cc by",
    ]
    rows = {r.doc_id: tuple(r)[1:] for r in license_report(documents(spark, texts)).collect()}
    assert rows[0] == (9 + 1, 2, 1, 6, "mit", "mit", 1.0)
    assert rows[1][1:6] == (1, 0, 0, "apache-2", "apache-2")
    assert rows[2][1:6] == (0, None, None, "", "mit")
    assert rows[3][1:6] == (1, 0, 0, "cc-by-nc", "cc-by-nc")
    assert rows[4] == rows[5] == (0, 0, None, None, "", "", 0.0)
    assert rows[6][1:] == (0, None, None, "", "", 0.0)


def test_relatives_of_a_license_are_told_apart(spark):
    notice = "You can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    texts = {
        "GNU General Public License version 2": "gpl-2",
        "GNU General Public License, version 3": "gpl-3",
        "GNU General Public License version 1": "",
        "GNU Lesser General Public License version 3": "lgpl-3",
        "GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "GNU Affero General Public License version 3": "agpl-3",
        notice.format(""): "gpl",
        notice.format("Lesser "): "lgpl",
        notice.format("Affero "): "agpl",
        notice.format("").replace("can", "may"): "gpl",
    }
    found = {r.doc_id: r.labels for r in license_report(documents(spark, list(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    return len({i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)})


def test_quality_counts_and_verdicts(spark):
    draw = random.Random(4)
    prose = " ".join(f"word{draw.randrange(500)}" for _ in range(100))
    few = "a b c d e f g h i"
    texts = [prose, f"{prose}\n{few}\n{few}\n \n", few, None, "", "spam " * 50, prose.replace(" ", " | "), "é é " + prose]
    rows = {r.doc_id: r for r in quality_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        n, again = len(words), repeated_words(words)
        r = rows[i]
        lines = [line for line in (text or "").split("\n") if line.strip(" ")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (n, sum(map(len, words)), again)
        assert (r.n_symbols, r.n_dup_lines) == ((text or "").count("|"), len(lines) - len(set(lines)))
        assert r.base_failed == (n < 20 or 100 * again > 30 * n)
    assert [i for i in rows if rows[i].kept] == [i for i in rows if i in (0, 1, 7)]
    assert sorted(r.doc_id for r in keep_good(documents(spark, texts)).collect()) == [0, 1, 7]


def test_the_article_is_left_of_a_page(spark):
    page = (
        "<html><head><title>T</title></head><body class='has-sidebar'><header><h1>Site</h1></header><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article class=post><h2>Fish &amp;amp; chips</h2><p>One<br>two &nbsp; <b>th</b>ree"
        "<p>Four<script>if (a<b) '</p>'</script> five<div class='share'>Send</div><section id='comments'><p>Nice!</p></section></article>"
        "<form>Name</form><footer>&copy;</footer>"
    )
    plain = "<body><div class=top>Same on every page</div><div class=story><p>Story {0}</p></div>"
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "", ""), (3, "x", "no markup &lt; here")]
    rows += [(10 + i, f"https://b.example/{i}", plain.format(i)) for i in range(8)]
    texts = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[0][0] == "Fish &amp; chips\n\nOne two three\n\nFour five"
    assert texts[1] == texts[2] == ("", 0)
    assert texts[3] == ("no markup < here", 16)
    assert [texts[10 + i][0] for i in range(8)] == [f"Story {i}" for i in range(8)]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='has-sidebar'>{}</div>",
        "<div class='no-sidebar elementor-widget'>{}</div>",
        "<form action=x><nav>Home</nav>{}<div class=sidebar>Links</div></form>",
        "<div class=widget><article>{}</article></div><p class=comments>A comment that is longer than all of the story above it</p>",
        "<div class=menu><main>{}</main></div>",
        "<article><div class='entry-header'>{}</div></article>",
        "<article><div class=header>{}</div></article><div class='site-header'>Site</div><div class='cookie-notice'>We use cookies</div>",
    ],
)
def test_marks_of_wrappers_do_not_reach_the_story(page):
    assert [text for _, _, aside, text in blocks(page.format("<p>The story of the day</p>")) if not aside] == ["The story of the day"]


def test_clean_texts_of_every_kind_stay(spark):
    draw = random.Random(9)
    chinese = "\n".join("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(60)) + "。" for _ in range(40))
    thai = " ".join("".join(chr(draw.randrange(0x0E01, 0x0E2E)) for _ in range(40)) for _ in range(40))
    code = """#include <stdio.h>
/* Prints the words of a file that are longer than the limit. */
int main(int argc, char **argv) {
    char *word = argc > 1 ? argv[1] : NULL;
    if (word && *word && (*word < 'a' || *word > 'z')) return 1;
    for (int i = 0; i < argc && argv[i]; i++) { char *p = &argv[i][0]; printf("%s %d\\n", p, i); }
    return word == NULL || *word == 0;
}"""
    page = "<table>\n" + "\n".join(f"<tr><td>{i}</td> <td>item {i * 7}</td></tr>" for i in range(30)) + "\n</table>"
    table = "| a | b | c |\n|---|---|---|\n" + "\n".join(f"| {i} | {i * i} | {i * 3} |" for i in range(30))
    bare = "a | b | c | d\n--|--|--|--\n" + "\n".join(f"{i} | {i * i} | {i * 3} | {i + 5}" for i in range(30))
    clean = [chinese, thai, code, page, table, bare, chinese + "\nhttps://example.org/" + "path/" * 30]
    # Made up to be rejected.
    junk = [" ".join("".join(draw.choice("#*$%&|<>ab") for _ in range(6)) for _ in range(60)), " ".join("x" * draw.randint(20, 40) for _ in range(60))]
    failed = {r.doc_id: r.failed_rule for r in quality_report(documents(spark, clean + junk)).collect()}
    assert failed == {**dict.fromkeys(range(len(clean))), len(clean): "symbols", len(clean) + 1: "word_length"}


@pytest.mark.parametrize("page, text", [
    ("<3 is a heart, and 1 < 2", "<3 is a heart, and 1 < 2"),
    ("<p>One</p><3 is a heart", "One|<3 is a heart"),
    ("<p>One</p>Two <a href='http://a.example/x y", "One|Two"),
    ("<p>One <b", "One"),
    ("<p>One <b>two</b> <i never closed", "One two never closed"),
    ('<p>One <a href="x>two</a> three</p>', "One two three"),
    ('<p title="1 > 0">One</p>', "One"),
    ("One<select><option>a</option><p>Two</p>", "One|a|Two"),
    ("One<svg><p>Two</p><iframe src=x><p>Three</p><object><p>Four</p>", "One|Two|Three|Four"),
    ("One<svg><text>No</text></svg> two<script>var a = '<p>no</p>'", "One two"),
    ("One<!-- no > no --><p>Two</p><!-- open <p>Three</p>", "One|Two|Three"),
    ("<div>" * 2000 + "Deep</div>" * 2000 + "<p>End</p>", "|".join(["Deep"] * 2000 + ["End"])),
])
def test_broken_markup_loses_no_text(page, text):
    assert "|".join(block for *_, block in blocks(page)) == text


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a ">" ', "<svg>", "<!-- ", "<div>", "<div class=a>x</b>", "<p>", "</p>", "<", "<!", '<a b="'])
def test_time_grows_with_the_page(part):
    started = time.process_time()
    list(blocks(part * (400_000 // len(part)) + "'>"))
    assert time.process_time() - started < 10


def site_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://a.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copied_pages_keep_their_story(spark):
    copies = ["<div><p>The story that was copied</p></div>"] * 80
    assert site_texts(spark, copies) == ["The story that was copied"] * 80
    others = [f"<div><p>Story {i}</p></div>" for i in range(20)]
    assert site_texts(spark, copies + others) == ["The story that was copied"] * 80 + [f"Story {i}" for i in range(20)]
    dated = [f"<h1>Title</h1><div><p>{'A long story that was read again each day. ' * 5}</p></div><i>{i}</i>" for i in range(6)]
    assert all("A long story" in text for text in site_texts(spark, dated))


def test_the_style_tree_judges_articles_too(spark):
    page = "<main><div class=top>Same on every page</div><div class=story>Story {0}</div></main>"
    assert site_texts(spark, [page.format(i) for i in range(3)]) == [f"Story {i}" for i in range(3)]
    page = "<div class=story>Story {0}</div><article class=card>Read this too</article>"
    assert site_texts(spark, [page.format(i) for i in range(3)]) == [f"Story {i}" for i in range(3)]


def test_sources_reach_their_targets(spark):
    sizes = {"a": 6000, "b": 500, "c": 3000, None: 1000}
    rows = [(i, "w " * 10, source) for source, words in sizes.items() for i in range(words // 10)] + [(9999, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(docs)
    targets = {r.source: r.target for r in plan.select("source", "target").distinct().collect()}
    # Weights 1, 2, 3, 1 share 10,500 words; b may give 1,500 at most, and the others share the rest.
    assert targets == pytest.approx({"a": 1800.0, "b": 1500.0, "c": 5400.0, None: 1800.0})
    taken = {r.source: r.taken for r in plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()}
    assert taken == pytest.approx(targets, rel=0.2)
    assert plan.agg(F.max("copies")).first()[0] == 3
    assert sorted(map(repr, plan.collect())) == sorted(map(repr, plan_mix(docs.repartition(5)).collect()))
    assert mix_sources(docs).count() == plan.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_come_near_their_target(spark):
    draw = random.Random(8)
    rows = [(i, "w " * min(3000, int(draw.lognormvariate(4.5, 1))), f"s{i % 7}", 1, "of", 2.0, "seed") for i in range(350)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, of string, rate double, seed string")
    for r in plan_mix(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.1)
    mixed = mix_sources(docs)
    assert mixed.schema == docs.schema
    assert {(r.size, r.of, r.rate, r.seed) for r in mixed.collect()} == {(1, "of", 2.0, "seed")}


def test_bins_hold_every_piece_and_cost_less_than_one_length():
    draw = random.Random(6)
    sizes = [min(4096, int(draw.lognormvariate(5.5, 1.2))) for _ in range(3000)]

    def cost(placed):
        return sum(price(capacity) for capacity in {into: capacity for into, capacity, _ in placed}.values())

    placed = pack(sizes)
    bins: dict[int, list] = {}
    for size, (into, capacity, at) in zip(sizes, placed, strict=True):
        bins.setdefault(into, []).append((at, size, capacity))
    for pieces in bins.values():
        pieces.sort()
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(pieces, pieces[1:], strict=False))
        used, capacity = sum(n for _, n, _ in pieces), pieces[0][2]
        assert capacity == min(n for n in LENGTHS if n >= used)
    assert cost(placed) < min(cost(pack(sizes, [length])) for length in LENGTHS if length >= max(sizes))


def test_long_and_empty_documents_are_packed_whole(spark):
    rows = [(1, 10_000), (2, 0), (3, None), (4, 5), (4, 5), (None, 7)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, size long")).groupBy("doc_id").agg(F.sum("length"), F.count("*")).collect()
    assert {tuple(r) for r in packed} == {(1, 10_000, 3), (2, 0, 1), (3, 0, 1), (4, 10, 2), (None, 7, 1)}


def test_shared_prefixes_do_not_change_counts():
    costs = {"▁": 3.0, "▁a": 2.0, "b": 2.0, "ab": 1.5, "ba": 1.0, "▁ab": 2.5, "c": 4.0, "abc": 2.0, "bab": 2.5}

    def fewest(word: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + 8.0 * size, best[end - 1][1] + size)]
            ways += [(best[s][0] + costs[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in costs]
            best.append(min(ways))
        return best[-1][1]

    draw = random.Random(8)
    words = {"".join(draw.choice("aabbcé") for _ in range(draw.randint(0, 9))) for _ in range(400)}
    assert count_pieces(words, with_endings(costs)) == {word: fewest("▁" + word) for word in words}
