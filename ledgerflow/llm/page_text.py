"""Main text of web pages, with the help of one style tree for each site."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import written
from ledgerflow.tables import table

#: A tag, up to its end outside quotes or, if a quote is never closed, to the next ``>``; or a declaration. None of it is tried twice.
TAG = r"""<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'"<>]++)*+(?=>)|[^>]*+)>|<[!?/][^>]*+>"""
TOKEN, COMMENT_OR_TOKEN = re.compile(TAG), re.compile(f"<!--.*?-->|{TAG}", re.S)
#: A tag that the page ends in: its name, and the attributes that have a value.
CUT_TAG = re.compile(r"""</?[a-zA-Z][^\s<]*+(?:\s++[\w:-]++\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s<]*+))*+|<!--|<[!?/]""")
#: Elements within more than so many others count as their neighbours, as in browsers.
MOST_OPEN = 512
#: Elements whose content is not markup, or is none of the text.
SCRIPTS = {"script", "style"}
RAW = SCRIPTS | {"title", "textarea", "noscript", "template", "iframe", "svg", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements, and words of a class, id or role, that mark what is never the article, however long it is.
ASIDE = {"nav", "footer", "aside", "menu", "button"}
ASIDE_WORDS = (
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion cookie cookies consent gdpr menu nav navbar navigation "
    "breadcrumb breadcrumbs footer contentinfo complementary comment comments discussion disqus replies share sharing social related recommended"
)
#: Those that mark a side matter, or else a wrapper around the whole page.
FRAME = {"form", "dialog"}
FRAME_WORDS = "banner notice notices alert sidebar newsletter subscribe signup login search popup modal overlay widget toolbar"
#: Those that mark the head of a page, but in an article its title.
HEAD_WORDS = "header masthead"
FIRST = "site global main top left right bottom primary secondary mobile"
PLACES = "box bar area block container section list form slot unit top bottom left right site page main global thread"


def marked(words: str) -> re.Pattern[str]:
    """Matches names made of ``words``, with a place before or more words and places behind; any other word makes another name."""
    every = f"{ASIDE_WORDS} {FRAME_WORDS} {HEAD_WORDS} {PLACES}".replace(" ", "|")
    return re.compile(rf"(?:(?:{FIRST.replace(' ', '|')})[-_])?(?:{words.replace(' ', '|')})(?:[-_]?\d+|[-_](?:{every}))*", re.I)


ASIDE_NAMES, FRAME_NAMES, HEAD_NAMES = map(marked, (ASIDE_WORDS, FRAME_WORDS, HEAD_WORDS))
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)
#: A branch matters less than this where a site's pages hardly differ in it.
LEAST_IMPORTANCE = 0.3
#: What a branch gains by standing in an article or main element.
ARTICLE = 0.1
#: Pages that would lose more than this share of their text are copies with small changes, and lose nothing.
MOST_LOST = 0.9
#: Share of the content in a branch's importance; the rest is its presentation.
CONTENT = 0.8


def blocks(page: str | None) -> list[tuple[str, bool, bool, str]]:
    """The blocks of text of a page in order: (path, inside the article, marked as something else, text).

    A form, sidebar or widget that holds most of the page's text is a wrapper, and its mark does not count.
    """
    found = list(framed_blocks(page))
    held: Counter[int] = Counter()
    for _, _, aside, frames, _, text in found:
        if not aside:
            held.update(dict.fromkeys((0, *frames), len(text)))
    side = {frame for frame in held if 2 * held[frame] <= held[0]}
    return [(path, article, bool(aside) or not side.isdisjoint(frames[outer:]), text) for path, article, aside, frames, outer, text in found]


def framed_blocks(page: str | None) -> Iterator[tuple[str, bool, int, tuple[int, ...], int, str]]:
    """The blocks of text of a page in order: (path, inside the article, aside, frames, outer, text).

    The path names the open elements with their classes. Aside is 1 in what is never the article and 2
    in what is hidden. Frames are the places in the page, from 1, of the open elements that are side
    matter or a wrapper; the first ``outer`` of them are around an article and say nothing of it. Tags that were never closed
    end with what holds them, and only a script or style sheet that was never closed takes the rest of the page with it. A block
    starts or ends wherever an element does that is not part of a line. The time grows with the length of the page, whatever is in it.
    """
    page = page or ""
    open_: list[tuple[str, str, bool, int, tuple[int, ...], int]] = [("", "", False, 0, (), 0)]
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, bool, int, tuple[int, ...], int, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            holder = next(element for element in reversed(open_) if element[0] not in INLINE)
            yield holder[1], *open_[-1][2:], text

    last_tag, last_comment = page.rfind(">") + 1, page.rfind("-->")
    unclosed: set[str] = set()
    while match := (COMMENT_OR_TOKEN if at <= last_comment else TOKEN).search(page, at, last_tag):
        parts.append(page[at : match.start()])
        at = match.end()
        closes, name, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
        elif name not in RAW:
            yield from block()
        if name in RAW:
            if not closes and not attributes.endswith("/"):
                end = None if name in unclosed else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif name in SCRIPTS:
                    at = len(page)
                else:
                    unclosed.add(name)
        elif closes:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), None)
            if depth:
                del open_[depth:]
        elif name not in VOID:
            if name == "p":
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] not in INLINE), 0)
                if open_[depth][0] == "p":
                    del open_[depth:]
            if len(open_) > MOST_OPEN:
                open_.pop()
            _, path, article, aside, frames, outer = open_[-1]
            names = [word for found in NAMES.findall(attributes) for word in "".join(found).split()]
            root = name in ("article", "main")
            if root:
                outer = len(frames)
            if name == "main" and aside == 1:
                aside = 0
            if name not in ("html", "body") and not root or article:
                head = not article and (name == "header" or any(map(HEAD_NAMES.fullmatch, names)))
                if HIDDEN.search(attributes):
                    aside = 2
                elif head or name in ASIDE or any(map(ASIDE_NAMES.fullmatch, names)):
                    aside = aside or 1
                elif name in FRAME or any(map(FRAME_NAMES.fullmatch, names)):
                    frames = (*frames, match.end())
            open_.append((name, f"{path}/{name}{''.join('.' + word for word in sorted(names))}", article or root, aside, frames, outer))
    parts.append(CUT_TAG.sub(" ", page[at:]))
    yield from block()


def site(url: Column) -> Column:
    """The host of an address in lower case; pages without one are a site of their own each."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))


def contents(found: list[tuple[str, bool, bool, str]]) -> dict[str, tuple[int, int]]:
    """By path: a hash of all unmarked text there, and the number of blocks it is laid out in."""
    paths: dict[str, tuple[int, int]] = {}
    for path, _, aside, block in found:
        if not aside:
            content, style = paths.get(path, (0, 0))
            paths[path] = crc32(block.encode("utf-8", "replace"), content), style + 1
    return paths


def branches(pages: DataFrame) -> DataFrame:
    """The style tree's rows: (site, page, path, content, style) of each different page, whose text ``page`` hashes.

    Marked branches are not in it: a mark weighs more than any importance.
    """

    @F.pandas_udf("array<struct<page: long, path: string, content: long, style: long>>")
    def found(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            parts = blocks(text)
            whole = "\n".join(block for _, _, aside, block in parts if not aside).encode("utf-8", "replace")
            page = int.from_bytes(blake2b(whole, digest_size=8).digest(), "big", signed=True)
            rows.append([{"page": page, "path": path, "content": content, "style": style} for path, (content, style) in contents(parts).items()])
        return pd.Series(rows)

    return pages.where("site <> ''").select("site", F.explode(found("html")).alias("branch")).select("site", "branch.*").distinct()


def importance(tree: DataFrame) -> DataFrame:
    """(site, path, pages, importance) of each branch, from 0, alike on all pages, to 1, different on each.

    Both parts are entropies to the base of the number of pages: of the texts found at the path and of
    the ways it is laid out. A branch in an article or main element gains ``ARTICLE``.
    """

    def entropy(kind: str) -> DataFrame:
        counts = tree.groupBy("site", "path", kind).agg(F.count("*").alias("n"))
        sums = counts.groupBy("site", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("alike"))
        spread = (F.log("pages") - F.col("alike") / F.col("pages")) / F.log(F.greatest("pages", F.lit(2)))
        return sums.select("site", "path", "pages", spread.alias(f"{kind}_spread"))

    both = entropy("content").join(entropy("style").drop("pages"), ["site", "path"])
    gain = F.when(F.col("path").rlike("/(article|main)([./]|$)"), ARTICLE).otherwise(0.0)
    return both.withColumn("importance", CONTENT * F.col("content_spread") + (1 - CONTENT) * F.col("style_spread") + gain)


def repeated_branches(pages: DataFrame) -> DataFrame:
    """(of_site, repeated): what stands on several different pages of a site, in branches of low importance, as "content path"."""
    tree = written(branches(pages), "branches")
    low = importance(tree).where((F.col("pages") > 1) & (F.col("importance") < LEAST_IMPORTANCE)).select("site", "path")
    again = tree.groupBy("site", "path", "content").agg(F.count("*").alias("n")).where("n > 1").join(low, ["site", "path"])
    return written(again.groupBy(F.col("site").alias("of_site")).agg(F.collect_list(F.concat_ws(" ", "content", "path")).alias("repeated")), "repeated-branches")


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: (page_id, url, text, n_chars), the text being that of the article.

    Blocks are joined in page order by an empty line, with character references decoded and white
    space in a block made one space. A branch that hardly differs between the different pages of its
    site is left out of those pages whose own text there is on others too. What is marked as a menu,
    header, footer, sidebar, notice, advert, form or reader comments is left out as well. A null or
    empty page has an empty text.

    The tree is counted with partial sums, so a site with a third of all pages makes no large group.
    """
    pages = pages.select("page_id", "url", "html", site(F.col("url")).alias("site"))
    again = repeated_branches(pages)

    @F.pandas_udf("string")
    def text(pages: pd.Series, repeated: pd.Series) -> pd.Series:
        rows = []
        for page, listed in zip(pages, repeated, strict=True):
            found = blocks(page)
            known = set(() if listed is None else listed)
            out = {path for path, (content, _) in contents(found).items() if f"{content} {path}" in known} if known else known
            whole = [(path, block) for path, _, aside, block in found if not aside]
            lost = sum(len(block) for path, block in whole if path in out)
            if lost > MOST_LOST * sum(len(block) for _, block in whole):
                out = set()
            rows.append("\n\n".join(block for path, block in whole if path not in out))
        return pd.Series(rows, dtype=object)

    joined = pages.join(again, pages["site"] == again["of_site"], "left")
    return joined.select("page_id", "url", text("html", "repeated").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the article's text."""
    return main_text(table(spark, tables_dir, "pages"))
