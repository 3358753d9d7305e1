"""Main text of web pages, found by consensus among the pages of a host.

Pages of a host share templates, so the element that holds the article has the
same place in most of them.  Each page proposes the innermost container that
still holds nearly all of its text that isn't links, so that an article in
several parts stays whole; places are written as paths of tags and classes
without numbers.  The paths are voted on per host, and every page is then
extracted again from the winning path.  Pages without that path use their own
proposal.  Text beside the container belongs to the article, too, unless it is
made of links.  What most pages of a host have in the same place is left out.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Container
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.session import written_once

#: One comment, declaration or tag.  A quote only begins a value after "=", and what the page's end cuts off is markup as well.
#: Nothing that was matched is tried again, so time grows with the length of the page.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)""", re.S)
MARKERS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
          "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that can hold an article.
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
#: Elements that never hold article text.
ASIDE = {"aside", "button", "datalist", "dialog", "footer", "head", "label", "legend", "menu", "nav", "option", "select", "svg"} | RAW
#: Classes, ids and roles that mark something beside the article, as in "site-footer" or "comment-thread".
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination",
               "popup", "promo", "promotion", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: With one of these words, a name describes the article or the layout around it instead, as in "with-sidebar" or "comments-open".
LAYOUT_WORDS = {"article", "body", "closed", "content", "disabled", "enabled", "free", "has", "hentry", "layout", "no", "open", "story", "text", "with", "without"}
#: Elements whose classes describe the page or the article itself, as in "has-sidebar" or "comments".
NEVER_BESIDE = {"article", "body", "html", "main"}
#: Containers whose header is that of an article, not of the page.
ARTICLE_PLACES = re.compile(r"/(?:article|main)|\.(?:[a-z_-]*[_-])?(?:article|content|entry|hentry|post|story)\b")
#: The innermost container with at least this share of the page's text outside links is proposed.
NEARLY_ALL = 0.95
#: Text outside of paragraphs is only taken from beside the container if it has so many words.
SENTENCE_WORDS = 10
#: Elements nested deeper have no path of their own.
DEEPEST = 200


class Block(NamedTuple):
    path: str  # of the containers around it
    text: str
    link_chars: int
    element: str  # h1 or h2 if it is in one, else the innermost element
    in_form: bool


@lru_cache(1 << 16)
def marks_aside(marks: str) -> bool:
    """Whether one of these classes, ids and roles names something beside the article."""
    names = [set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())) for name in marks.split()]
    return any(name & ASIDE_WORDS and not name & LAYOUT_WORDS for name in names)


def blocks_of(html: str) -> list[Block]:
    """Text blocks of a page in order, without those beside the article.

    A form is left out, unless it is wrapped around most of the page's text.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, whether it stands beside the article
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    links, at, end = 0, 0, len(html)

    def close_last() -> None:
        still_open[stack.pop()[0]] -= 1

    def close_block() -> None:
        nonlocal links
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                element = next((tag for tag, _, _ in stack[:-4:-1] if tag in ("h1", "h2")), stack[-1][0])
                blocks.append(Block(stack[-1][1], text, links, element, still_open["form"] > 0))
            parts.clear()
        links = 0

    def take_text(upto: int) -> None:
        nonlocal links
        if upto > at and not stack[-1][2]:
            parts.append(html[at:upto])
            if any(tag == "a" for tag, _, _ in stack[-3:]):
                links += upto - at

    while m := MARKUP.search(html, at):
        take_text(m.start())
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if m[1]:
            if still_open[tag]:
                while stack[-1][0] != tag:
                    close_last()
                close_last()
        elif tag in RAW:
            closing = re.compile(f"</{tag}[^>]*+(?:>|\\Z)", re.I).search(html, at)
            at = closing.end() if closing else end
        elif tag not in VOID and not m[3].endswith("/"):
            if tag in ("p", "li") and stack[-1][0] in ("b", "i", "em", "strong", "span", "a", "p", "li"):
                while stack[-1][0] in ("b", "i", "em", "strong", "span", "a", "p") or stack[-1][0] == tag == "li":
                    close_last()  # left open by the block before
            marks = " ".join(a or b or c for a, b, c in MARKERS.findall(m[3])) if m[3] else ""
            beside = stack[-1][2] or tag in ASIDE or tag not in NEVER_BESIDE and marks_aside(marks) \
                or tag == "header" and not ARTICLE_PLACES.search(stack[-1][1])
            path = stack[-1][1]
            if tag in CONTAINERS and len(stack) < DEEPEST:
                path += f"/{tag}" + "".join(f".{c}" for c in re.sub(r"[0-9/]+", "", marks.lower()).split())
            stack.append((tag, path, beside))
            still_open[tag] += 1
    take_text(end)
    close_block()
    outside = [b for b in blocks if not b.in_form]
    return outside if 2 * sum(map(own_chars, outside)) >= sum(map(own_chars, blocks)) else blocks


def own_chars(block: Block) -> int:
    return max(0, len(block.text) - 2 * block.link_chars)


def best_container(blocks: list[Block]) -> tuple[str | None, int]:
    """The innermost container with nearly all characters outside links, and their number.

    On a page of links only, all characters count.
    """
    size = own_chars if any(map(own_chars, blocks)) else lambda block: len(block.text)
    direct: dict[str, int] = {}
    for block in blocks:
        direct[block.path] = direct.get(block.path, 0) + size(block)
    scores: dict[str, int] = {}
    for path, score in direct.items():
        while True:
            scores[path] = scores.get(path, 0) + score
            if not path:
                break
            path = path[:path.rindex("/")]
    holding = [(path, score) for path, score in scores.items() if score >= NEARLY_ALL * scores[""]]
    return max(holding, key=lambda item: item[0].count("/"), default=(None, 0))


def is_inside(block: Block, container: str | None) -> bool:
    return container is not None and (block.path == container or block.path.startswith(f"{container}/"))


def may_belong(block: Block) -> bool:
    """Whether a block beside the container reads like a part of the article."""
    return 2 * own_chars(block) > len(block.text) and (
        block.element in ("blockquote", "h1", "h2", "p", "pre") or len(block.text.split()) >= SENTENCE_WORDS)


def text_within(blocks: list[Block], path: str | None, repeated: Container[str] = ()) -> str:
    """Blocks inside the container at ``path``, or inside the page's own best one if nothing is there.

    Blocks beside it are kept if they may belong to the article.  Text at the
    ``repeated`` paths is left out, unless it is most of the page.
    """
    own = [b for b in blocks if b.path not in repeated]
    if own and 2 * sum(map(own_chars, own)) >= sum(map(own_chars, blocks)):
        blocks = own
    if not any(is_inside(b, path) for b in blocks):
        path = best_container(blocks)[0]
    return "\n".join(b.text for b in blocks if is_inside(b, path) or may_belong(b))


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of every page.

    Returns one row per input row: ``(page_id, url, text, n_chars)``.  Blocks
    are joined by line breaks, white space inside a block is one space, and
    character references are decoded.  Text is empty where the page is null,
    empty or has no article.  Pages without a readable address vote together.
    """
    @F.arrow_udf("struct<path:string,score:bigint,texts:array<struct<path:string,text:bigint>>>")
    def proposals(pages: pa.Array) -> pa.Array:
        found = []
        for html in pages:
            blocks = blocks_of(html.as_py() or "")
            path, score = best_container(blocks)
            texts: dict[str, int] = {}
            for b in blocks:
                texts[b.path] = zlib.crc32(b.text.encode("utf-8", "replace"), texts.get(b.path, 0))
            found.append({"path": path, "score": score, "texts": [{"path": p, "text": t} for p, t in texts.items()]})
        return pa.array(found, pa.struct([("path", pa.string()), ("score", pa.int64()), (
            "texts", pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64())])))]))

    @F.arrow_udf("string")
    def extracted(pages: pa.Array, paths: pa.Array, repeated: pa.Array) -> pa.Array:
        return pa.array([text_within(blocks_of(html.as_py() or ""), path.as_py(), repeats.as_py() or ())
                         for html, path, repeats in zip(pages, paths, repeated)], pa.string())

    votes = written_once(pages.select(host_of(F.col(url_col)).alias("voting_host"), proposals(F.col(html_col)).alias("v")))
    winners = (votes.groupBy("voting_host", F.col("v.path").alias("path")).agg(F.count("*").alias("pages"), F.sum("v.score").alias("score"))
               .groupBy("voting_host").agg(F.max_by("path", F.struct(F.col("path").isNotNull(), "pages", "score", "path")).alias("winning_path")))
    # Text that most pages of a host have in the same place is part of its template.
    repeated = (votes.select("voting_host", F.inline("v.texts")).groupBy("voting_host", "path", "text").agg(F.count("*").alias("n"))
                .groupBy("voting_host", "path").agg(F.sum("n").alias("pages"), F.max("n").alias("equal")).where("equal > 1 AND 2 * equal > pages")
                .groupBy(F.col("voting_host").alias("repeating_host")).agg(F.collect_list("path").alias("repeated_paths")))
    # Written first: hosts are few, and once their size is known, Spark needn't move the pages.
    hosts = written_once(winners.join(repeated, F.col("voting_host") == F.col("repeating_host"), "left").select("voting_host", "winning_path", "repeated_paths"))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"))
    return (rows.join(hosts, F.col("host") == F.col("voting_host"), "left")
            .select("page_id", "url", extracted("html", "winning_path", "repeated_paths").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
