"""Main text of web pages, found with a style tree merged from each site's pages.

All pages of a host are merged into one tree of element paths.  A node's
presentation (the tags inside its blocks) and its content (their text) each have
an entropy over the site: what looks and reads the same everywhere is
unimportant.  The importance of a branch is that of the blocks below it.

Tags and names (nav, footer, ad, ...) and a place beside a marked article only hint
that a branch surrounds the article.  The tree decides: such a branch is template
unless it holds most of the important text of the pages that have it.  Elsewhere,
texts that recur at unimportant nodes are template, except inside a marked article.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from collections import Counter
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.staging import stage

#: A node is template if seen at least so often on its site with less than this share of the possible entropy.
MIN_SEEN, MIN_IMPORTANCE = 10, 0.1
#: A site with more than one in so many of all pages is split into slices of about that size.
SLICES = 1000
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
DIGITS = re.compile(r"\d+")
PARAGRAPH, FORM = re.compile(r"/p(?:\.[^/]*)?$"), re.compile(r"/form(?:[./]|$)")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NOT_ARTICLE = set("nav footer aside button select dialog iframe object menu head".split())
ARTICLE = {"article", "main"}
#: Starts the name of a branch whose blocks lie beside their page's marked article.
BESIDE = "beside "
#: Words in class, id and role that name a part around the article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|sidebar|widget|footer|masthead|comments?|disqus|replies|respond|share|sharing|social|related|"
    r"recommended|pagination|pager|login|search|contentinfo|complementary)(?:$|[\s_-])",
    re.I,
)


@dataclass(frozen=True)
class Block:
    """Text between two block-level tags: its element path, the tags inside it, and what hints at its role."""

    path: str
    style: str
    text: str
    #: Inside an element that by its tag holds no article.
    around: bool
    in_article: bool
    #: Branches above it that may surround the article, by tag, by name or by their place.
    hints: tuple[str, ...] = ()


def blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order, white space made single and character references decoded."""
    stack: list[tuple[str, str, bool, bool, tuple[str, ...]]] = [("", "", False, False, ())]
    found: list[Block] = []
    pieces: list[str] = []
    style: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, path, around, in_article, hints = stack[-1]
            found.append(Block(path, " ".join(dict.fromkeys(style)), text, around, in_article, hints))
        pieces.clear()
        style.clear()

    at = 0
    for match in MARKUP.finditer(page):
        pieces.append(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in INLINE:
            if not match["end"]:
                style.append(tag)
                if tag in ("span", "a", "label") and AROUND.search(_names(match["attributes"])):
                    style.append("around")
            continue
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in VOID:
            continue
        close_block()
        if match["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] in ("p", "head") or (tag == stack[-1][0] and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
            stack.pop()
        names = _names(match["attributes"])
        _, path, around, in_article, hints = stack[-1]
        path = f"{path}/{tag}.{DIGITS.sub('0', names)}" if names else f"{path}/{tag}"
        by_tag = tag in NOT_ARTICLE or (tag == "header" and not in_article)
        if by_tag or tag == "form" or (tag not in ("html", "body", *ARTICLE) and AROUND.search(names)):
            hints = (*hints, path)
        stack.append((tag, path, around or by_tag, in_article or tag in ARTICLE, hints))
    pieces.append(page[at:])
    close_block()
    if any(b.in_article and not b.around for b in found):
        found = [b if b.in_article else Block(b.path, b.style, b.text, b.around, False, (*b.hints, BESIDE + b.path)) for b in found]
    return found


def article_share(found: list[Block]) -> tuple[Counter, int]:
    """Characters of what is likely the page's article under each hinted branch, and in all."""
    text = [b for b in found if not b.around]
    text = [b for b in text if b.in_article] or text
    text = [b for b in text if PARAGRAPH.search(b.path)] or [b for b in text if b.in_article or not FORM.search(b.path)]
    held = Counter(dict.fromkeys((h for b in found for h in b.hints), 0))
    for b in text:
        held.update(dict.fromkeys(b.hints, len(b.text)))
    return held, sum(len(b.text) for b in text)


def _names(attributes: str) -> str:
    return " ".join("".join(x) for x in NAMES.findall(attributes)) if attributes else ""


def mark(path: str, text: str = "") -> int:
    """Signed 64-bit hash of a block's path and text, or of a branch's path."""
    value = xxhash.xxh64_intdigest(f"{path}\n{text}".encode("utf-8", "replace"))
    return value - (value >> 63 << 64)


def style_tree(pages: DataFrame) -> DataFrame:
    """What is template on each site: host, templates (array of marks of branches and of blocks).  ``pages`` has host and html.

    Counts are summed before any site's rows meet, so a site with most of the
    pages is no heavier than its number of different blocks.
    """

    def nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen, held, whole = Counter(), Counter(), Counter()
            for host, page in zip(frame["host"], frame["html"]):
                found = blocks(page)
                for b in found:
                    seen[host, b.path, "style", zlib.crc32(b.style.encode())] += 1
                    seen[host, b.path, "content", mark(b.path, b.text)] += 1
                share, length = article_share(found)
                for branch, n in share.items():
                    key = host, branch, "branch", mark(branch)
                    seen[key] += 1
                    held[key] += n
                    whole[key] += length
            yield pd.DataFrame([(*k, n, held[k], whole[k]) for k, n in seen.items()], columns=["host", "path", "kind", "value", "count", "held", "whole"])

    found = pages.mapInPandas(nodes, "host string, path string, kind string, value long, count long, held long, whole long")
    sums = (F.sum(c).alias(c) for c in ("count", "held", "whole"))
    counts = stage(found.groupBy("host", "path", "kind", "value").agg(*sums), "style_tree")
    n = F.sum("count")
    entropy = 1 - F.sum(F.col("count") * F.log("count")) / (n * F.log(n))
    kinds = counts.where("kind != 'branch'").groupBy("host", "path", "kind").agg(n.alias("seen"), F.when(n > 1, entropy).otherwise(1.0).alias("importance"))
    paths = kinds.groupBy("host", "path").agg(F.max("seen").alias("seen"), F.max("importance").alias("importance"))

    # Every branch above a node: /html, /html/body, ...
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(2), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    below = paths.where("path != ''").select("host", F.explode(F.array_append(above, F.concat(F.lit(BESIDE), "path"))).alias("path"), "seen", "importance")
    branches = below.groupBy("host", "path").agg((F.sum(F.col("seen") * F.col("importance")) / F.sum("seen")).alias("importance"))
    hinted = counts.where("kind = 'branch'").join(branches, ["host", "path"], "left")
    around = hinted.where(F.coalesce("importance", F.lit(1.0)) * F.col("held") <= F.col("whole") / 2)

    same = paths.where((F.col("importance") < MIN_IMPORTANCE) & (F.col("seen") >= MIN_SEEN)).select("host", "path")
    recurring = counts.where("kind = 'content' and count > 1").join(same, ["host", "path"])
    templates = around.select("host", "value").unionByName(recurring.select("host", "value"))
    return templates.groupBy("host").agg(F.collect_list("value").alias("templates"))


def main_text(page: str, templates: set[int]) -> str:
    """The article's blocks joined by spaces.  If a site repeats its only article everywhere, that is still its text."""
    found = [b for b in blocks(page) if not any(mark(h) in templates for h in b.hints)]
    return " ".join(b.text for b in [b for b in found if b.in_article or mark(b.path, b.text) not in templates] or found)


def extract(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with the page's main text in a column ``text`` in place of the html.

    NULL html has empty text.  Pages with a NULL url, or none with a host, form
    one site.  Repeated rows each keep theirs.
    """

    @F.pandas_udf("string")
    def article(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, set() if t is None else set(t)) for p, t in zip(pages, templates)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.struct(*(c for c in pages.columns if c != html_column)).alias("row"), host.alias("host"), F.coalesce(html_column, F.lit("")).alias("html"))
    tree = style_tree(rows.select("host", "html"))
    sites = _large_sites(rows)
    n = F.coalesce("slices", F.lit(1))
    dealt = rows.join(sites, "host", "left").withColumn("slice", F.pmod(F.xxhash64("row"), n))
    trees = tree.join(sites, "host", "left").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    # Stored first, so that Spark knows their size and moves no pages if the trees are small.
    found = dealt.drop("slices").join(stage(trees.drop("slices"), "templates"), ["host", "slice"], "left")
    return found.select("row.*", article("html", "templates").alias("text"))


def _large_sites(rows: DataFrame) -> DataFrame:
    """(host, slices) of sites with over a thousandth of all pages; there can be no more than about SLICES of them."""
    most = max(1, rows.count() // SLICES)
    sizes = rows.groupBy("host").count().where(F.col("count") > most)
    return F.broadcast(sizes.select("host", F.ceil(F.col("count") / most).alias("slices")))
