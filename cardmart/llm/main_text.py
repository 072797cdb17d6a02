"""Main text of web pages, without what surrounds it.

Markup settles most of a page: scripts, menus, headers, footers, forms,
adverts and comments are named as such, and an article element holds the
article. What is left, articles included, is compared within its host: a long
passage that many of the host's different texts share is a notice or an advert
and is removed. Copies of one article count as one text, so they stay.

All texts of a host are dealt into groups. Those of a group are joined into one
stream of words, and a suffix array sorts all places in it by the words that
follow, so repeats of a passage lie next to each other. What stands on enough of
a host's texts does so in one of its groups at least; such passages are counted
over all of the host's texts before they are removed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.storage import BROADCAST_ROWS, read_table, small, stored
from cardmart.llm.url_rules import host_and_path

#: Different texts of a host, at most about, whose words are sorted together.
TOGETHER = 64
MIX = np.uint64(0x9E3779B97F4A7C15)

#: A tag ends at the next > outside quotes. A quote that stays open counts as a plain character, so no tag is read twice.
VALUE = r""""[^"<]*+"|'[^'<]*+'|"[^"]{0,4096}+"|'[^']{0,4096}+'|[^<>]"""
MARKUP = re.compile(rf"<!--.*?(?:-->|$)|<([/!?]?)([a-zA-Z][^\s/<>]*+)((?:{VALUE})*+)>", re.S)
LABEL = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
#: Elements without an end.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never hold main text.
SURROUNDING = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Elements that stay inside a line; every other one begins and ends a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Whole class names, ids and roles that name what surrounds an article.
SURROUNDING_LABELS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "consent", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "complementary", "contentinfo",
}
#: Those of what readers wrote and of other articles, which may be articles themselves.
OTHERS_LABELS = {"comment", "comments", "disqus", "related"}
#: Words that make longer names with these, as in site-footer and comment-list.
BEFORE_LABEL = {"site", "page", "global", "cookie", "main", "top", "bottom", "left", "right", "primary", "secondary", "reader", "user"}
AFTER_LABEL = {
    "area", "banner", "bar", "block", "box", "buttons", "container", "form", "item", "items", "links", "list", "menu", "posts",
    "section", "thread", "widget", "wrapper",
}
ARTICLE_LABELS = {"main"}
#: A new element of these kinds ends an open one of the same kind.
ENDED_BY_NEXT = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}


@lru_cache(maxsize=10_000)
def surrounding_label(name: str) -> str | None:
    """The label that a class name, id or role stands for, as ``footer`` for ``site-footer``; none for ``no-sidebar``."""
    if name in SURROUNDING_LABELS:
        return name
    first, _, second = name.replace("_", "-").partition("-")
    if second in SURROUNDING_LABELS and first in BEFORE_LABEL:
        return second
    return first if first in SURROUNDING_LABELS and second in AFTER_LABEL else None


@dataclass(frozen=True, slots=True)
class Element:
    """An open element: whether it lies in the surroundings or in an article, and the innermost labelled element around it."""

    name: str
    outside: bool = False
    article: bool = False
    label: int | None = None


def blocks(html: str) -> list[tuple[str, bool]]:
    """Text blocks that the markup doesn't name as surroundings, in page order, each with whether an article holds it.

    A label never drops the page's first article or what it stands in; as the
    article may come later, text under a label is kept until the page's end.
    Comments and related articles are dropped whatever holds them. The page is
    read in one pass.
    """
    found: list[tuple[list[tuple[str, int | None]], bool]] = []
    line: list[tuple[str, int | None]] = []
    stack, open_names = [Element("")], Counter()
    # Labelled element -> the next one around it; and those around the first article.
    around: dict[int, int | None] = {}
    around_article: set[int | None] = {None}
    seen_article, at = False, 0

    def end_block() -> None:
        if line:
            found.append((line.copy(), stack[-1].article))
        line.clear()

    def close(depth: int) -> None:
        open_names.subtract(element.name for element in stack[depth:])
        del stack[depth:]

    while True:
        tag = MARKUP.search(html, at)
        if not stack[-1].outside:
            line.append((html[at : tag.start() if tag else len(html)], stack[-1].label))
        if not tag:
            end_block()
            kept = (("".join(text for text, label in part if label in around_article), inside) for part, inside in found)
            return [(text, inside) for text, inside in ((" ".join(unescape(text).split()), inside) for text, inside in kept) if text]
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name or closing in ("!", "?"):
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            line.append((" ", None))
        if closing:
            if open_names[name] > 0:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].name == name))
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID or attributes.endswith("/"):
            continue
        if name in ENDED_BY_NEXT and open_names[name] > 0:
            depth = len(stack) - 1
            while stack[depth].name in INLINE:
                depth -= 1
            if stack[depth].name == name:
                close(depth)
        inside = stack[-1]
        names = {w for m in LABEL.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}
        labels = set() if name in ("html", "body") else {surrounding_label(n) for n in names} - {None, "header" if inside.article else None}
        is_article = name in ("article", "main") or bool(names & ARTICLE_LABELS)
        outside = inside.outside or name in SURROUNDING or (name == "header" and not inside.article) or bool(labels & OTHERS_LABELS)
        label = inside.label
        if is_article and not outside:
            if not seen_article:
                while label not in around_article:
                    around_article.add(label)
                    label = around[label]
            seen_article, label = True, inside.label
        elif labels and not outside:
            around[at], label = label, at
        stack.append(Element(name, outside, inside.article or is_article, label))
        open_names[name] += 1


def open_blocks(html: str | None) -> list[str]:
    """A page's blocks: those of its articles if it has any, else all that markup leaves open."""
    found = blocks(html or "")
    return [text for text, article in found if article] or [text for text, _ in found]


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(word) >> 32 for word in words), dtype=np.uint32, count=len(words))


def hashed_passages(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, for all suffixes that are long enough."""
    hashes = hashes.astype(np.uint64)
    last = max(len(hashes) - length + 1, 0)
    run = np.zeros(last, dtype=np.uint64)
    for i in range(length if last else 0):
        run = (run ^ (run >> np.uint64(31))) * MIX + hashes[i : i + last]
    return run.view(np.int64)


def passages(words: list[str], length: int) -> np.ndarray:
    return hashed_passages(word_hashes(words), length)


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``tokens`` in the order of the ``depth`` tokens or more from there on, by sorting on twice as many each time."""
    rank, length = np.unique(tokens, return_inverse=True)[1], 1
    while True:
        following = np.append(rank[length:] + 1, np.zeros(min(length, len(rank)), dtype=rank.dtype))
        pairs = rank * (len(rank) + 1) + following
        order = np.argsort(pairs, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(False, np.diff(pairs[order]) > 0))
        length *= 2
        if length >= min(depth, len(rank)) or rank[order[-1]] == len(rank) - 1:
            return order


def repeated_passages(texts: list[np.ndarray], length: int, least: float) -> np.ndarray:
    """Hashes of all passages of ``length`` words that stand in ``least`` or more of ``texts``, given as word hashes."""
    starts = [hashed_passages(words, length) for words in texts]
    # Each text ends in a word of its own, so no passage runs from one into the next.
    tokens = np.concatenate([np.append(words.astype(np.int64), -1 - i) for i, words in enumerate(texts)])
    hashes = np.concatenate([np.append(s, np.zeros(len(w) + 1 - len(s), dtype=np.int64)) for s, w in zip(starts, texts, strict=True)])
    whole = np.concatenate([np.arange(len(w) + 1) < len(s) for s, w in zip(starts, texts, strict=True)])
    owner = np.repeat(np.arange(len(texts)), [len(w) + 1 for w in texts])
    order = suffix_array(tokens, length)
    order = order[whole[order]]
    # Neighbours that agree on their first words form a run, one for each passage.
    run = np.cumsum(np.append(True, np.diff(hashes[order]) != 0))[: len(order)]
    uses = np.bincount(np.unique(run * len(texts) + owner[order]) // len(texts), minlength=1)
    return np.unique(hashes[order][uses[run] >= least])


def without(text: str, shared: np.ndarray, length: int) -> str:
    """``text`` without the words that lie in ``shared`` passages."""
    lines = [line.split(" ") for line in text.split("\n")]
    words = [word for line in lines for word in line]
    keep = np.ones(len(words), dtype=bool)
    for at in np.flatnonzero(np.isin(passages(words, length), shared)):
        keep[at : at + length] = False
    left = iter(keep)
    kept = (" ".join(word for word in line if next(left)) for line in lines)
    return "\n".join(line for line in kept if line)


def few(table: DataFrame) -> DataFrame:
    """``table`` of passages by host, to be broadcast if all its passages allow it."""
    return F.broadcast(table) if (table.agg(F.sum(F.size("shared"))).first()[0] or 0) <= BROADCAST_ROWS else table


def shared_passages(texts: DataFrame, length: int, share: float, least_texts: int) -> DataFrame:
    """``host`` and the passages ``shared`` by at least ``share`` of its different texts, and by ``least_texts``.

    ``texts`` holds ``host`` and ``text``; equal texts of a host count once. A
    passage on such a share of all texts reaches it in one of the groups that
    they are dealt into, so only passages that do are counted over all texts.
    Texts travel compressed, and copies in one task only once.
    """
    texts = texts.filter("host <> '' AND text <> ''").select("host", "text", F.xxhash64("text").alias("key"))
    hosts = texts.select("host", "key").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    hosts = stored(hosts.filter(F.col("n") >= least_texts), "hosts")
    dealt = texts.join(small(hosts), "host").select("host", "text", "key", F.pmod("key", F.ceil(F.col("n") / TOGETHER)).alias("group"), "n")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            new = [row not in seen and not seen.add(row) for row in zip(batch["host"], batch["key"], strict=True)]
            batch = batch[new]
            yield batch.assign(text=[zlib.compress(text.encode()) for text in batch["text"]])

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        different = group.drop_duplicates("key")
        least = share * len(different)
        if len(different) == different["n"].iloc[0]:
            least = max(least, least_texts)
        words = [word_hashes(zlib.decompress(text).decode().split()) for text in different["text"]]
        often = repeated_passages(words, length, least)
        return pd.DataFrame({"host": group["host"].iloc[:1], "shared": [often]})[: len(often)]

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.intersect1d(passages(text.split(), length), shared) for text, shared in zip(batch["text"], batch["shared"], strict=True)]
            yield batch[["host", "key"]].assign(shared=found)

    groups = dealt.mapInPandas(packed, "host string, text binary, key long, group long, n long").groupBy("host", "group").applyInPandas(
        repeated, "host string, shared array<long>")
    candidates = stored(groups.groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared")), "repeated-passages")
    found = texts.join(few(candidates), "host").mapInPandas(held, "host string, key long, shared array<long>").filter(F.size("shared") > 0)
    uses = found.dropDuplicates(["host", "key"]).select("host", F.explode("shared").alias("passage")).groupBy("host", "passage").agg(
        F.count(F.lit(1)).alias("uses"))
    often = uses.join(small(hosts), "host").filter(F.col("uses") >= F.greatest(F.lit(least_texts), share * F.col("n")))
    return stored(often.groupBy("host").agg(F.collect_list("passage").alias("shared")), "shared-passages")


def main_texts(pages: DataFrame, length: int = 12, share: float = 0.5, least_texts: int = 3) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its code points ``n_chars``, one row for each row of ``pages``.

    Null and empty pages have empty text. Blocks are joined by a line break
    and hold single spaces only. Passages of ``length`` or more words that
    stand on ``share`` of the different texts of a host, and on ``least_texts``
    at least, are removed.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=["\n".join(open_blocks(html)) for html in batch["html"]])

    def mend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [without(text, shared, length) for text, shared in zip(batch["text"], batch["shared"], strict=True)]
            yield batch[["page_id", "url"]].assign(text=texts)

    columns = "page_id long, url string, text string"
    parsed = stored(pages.select("page_id", "url", "html").mapInPandas(parse, columns), "page-texts", compression="zstd")
    host, _ = host_and_path(F.col("url"))
    parsed = parsed.withColumn("host", F.coalesce(host, F.lit("")))
    shared = few(shared_passages(parsed, length, share, least_texts))
    whole = parsed.join(shared, "host", "left_anti").select("page_id", "url", "text")
    mended = parsed.join(shared, "host").select("page_id", "url", "text", "shared").mapInPandas(mend, columns)
    return whole.unionByName(mended).withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, folder, "pages"))
