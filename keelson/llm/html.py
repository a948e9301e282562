"""Main text of web pages, found by what the pages of a host have in common.

Every page scores its containers by the text in them that is not link text.  The
container's path of tags and classes, without the digits in them, is its vote.  Votes are
summed for each host, and all pages of the host are read again at the winning path.  A
page that lacks it is read at its own best container.  Text beside the container found, such
as a heading or further sections, is taken in as long as it is not mostly links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import Workspace

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|iframe|noscript)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>", re.I | re.S)
_NAMES = re.compile(r"(?:^|[\s\"'])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_CONTAINERS = frozenset("html body div section article main table tbody tr td ul ol dl center".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _CONTAINERS | _HEADINGS | frozenset("p li dt dd th thead tfoot blockquote pre figure figcaption "
                                              "address hr details summary".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = frozenset("head title nav header footer aside form button menu dialog label fieldset audio video".split())
# Parts of a sentence that hold no text to read: what follows them belongs to the same block.
_SKIPPED_INLINE = frozenset("svg canvas object select template annotation annotation-xml".split())

# Whole class names, ids and roles of what is no part of an article, alone or as the main word of a
# compound: site-header, comment-list, sidebar_2; but not has-sidebar or related-work.
_SKIPPED_NAMES = re.compile(
    r"(?!(?:has|no|with|without|is|hide|show)[-_])(?:[a-z0-9]+[-_]+)*?"
    r"(?:ads?|adverts?|advertisements?|advertising|adsense|sponsors?|sponsored|promos?|promotion|banner|sidebar|side-bar|menu|nav|"
    r"navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|disqus|replies|respond|notice|alert|cookies?|"
    r"consent|gdpr|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|"
    r"pagination|pager|widget|toolbar|complementary|contentinfo)"
    r"(?:[-_]*(?:area|bar|block|box|buttons?|container|form|inner|left|links|list|right|section|thread|wrap|wrapper|\d+))*", re.I)


def _is_skipped(tag: str, names: list[tuple[str, str]]) -> bool:
    """Whether an element is no part of an article.  Headings and sections often have ids made from their titles."""
    if tag in _SKIPPED or tag in _SKIPPED_INLINE:
        return True
    titled = tag in _HEADINGS or tag in ("html", "body", "section", "article", "main")
    return tag not in ("html", "body") and any(
        _SKIPPED_NAMES.fullmatch(name) for kind, value in names if not (titled and kind == "id") for name in value.split())


def page_blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """(path of the container, text, characters of link text) of each block of running text, in page order.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
    styles are left out.  Unclosed tags end with the element around them.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    parts: list[str] = []
    in_link = linked = at = 0

    def block() -> Iterator[tuple[str, str, int]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield stack[-1][1], text, min(linked, len(text))

    for tag in _MARKUP.finditer(html):
        if not stack[-1][2] and tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += (tag.start() - at) * (in_link > 0)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = 0 if tag[2] else 1
        elif name == "br":
            parts.append(" ")
        names = [] if tag[2] or not tag[4] else [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(tag[4])]
        skipped = _is_skipped(name, names)
        if name in _BLOCKS or skipped and name not in _SKIPPED_INLINE:
            yield from block()
            linked = 0
            if stack[-1][0] in ("p", "li") and name in _BLOCKS and not tag[2] and name in ("p", stack[-1][0]):
                stack.pop()
        if tag[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name in _SKIPPED_INLINE and tag[4].endswith("/"):
            continue
        elif name not in _VOID and (name in _CONTAINERS or skipped):
            classes = sorted(c for kind, value in names if kind == "class" for c in value.split())
            step = name + "".join("." + re.sub(r"\d+", "", c).replace("/", "") for c in classes[:3])
            stack.append((name, f"{stack[-1][1]}/{step}", stack[-1][2] or skipped))
    if not stack[-1][2]:
        parts.append(html[at:])
    yield from block()


def container_scores(blocks: list[tuple[str, str, int]]) -> dict[str, float]:
    """Characters outside links for each container; the ones around it get half as much for each step."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks:
        score = float(len(text) - linked)
        while path and score >= 1:
            scores[path] += score
            path, score = path.rpartition("/")[0], score / 2
    return scores


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def widened(container: str, blocks: list[tuple[str, str, int]]) -> str:
    """The outermost container around ``container`` up to which each step adds text that is mostly not links.

    So an article keeps the heading, the lead and the sections beside its longest part.  An
    article's own element is left only inside the page's main element, which is never left.
    """
    while "/" in container[1:]:
        outer, _, step = container.rpartition("/")
        tag = step.partition(".")[0]
        if tag == "main" or tag == "article" and not re.search(r"/main\b", outer):
            break
        added = [(len(text), linked) for path, text, linked in blocks if _inside(path, outer) and not _inside(path, container)]
        if 2 * sum(linked for _, linked in added) > sum(length for length, _ in added):
            break
        container = outer
    return container


def best_container(blocks: list[tuple[str, str, int]]) -> tuple[str, float]:
    """The container that holds a page's article, and its score; of equal ones the path that sorts last."""
    scores = container_scores(blocks)
    best = max(scores, key=lambda p: (scores[p], p), default="")
    return widened(best, blocks), scores.get(best, 0.0)


def main_text(html: str | None, container: str | None = None) -> str:
    """The text blocks inside ``container``, or inside the page's best one if it lacks that, joined by blank lines."""
    blocks = list(page_blocks(html or ""))
    if not container or not any(_inside(path, container) for path, _, _ in blocks):
        container, _ = best_container(blocks)
    container = widened(container, blocks)
    return "\n\n".join(text for path, text, _ in blocks if _inside(path, container))


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Append ``text``, the main text of each page; a column of that name is replaced.

    Every row is kept.  A null or empty page has the text ''.  Pages without a host vote
    together.  Equal votes go to the path that sorts last.
    """
    plain = pages.drop("text")
    hosted = plain.withColumn("_host", host_of(F.col(url_col)))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[tuple[str, str], float] = defaultdict(float)
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                best, score = best_container(list(page_blocks(html.as_py() or "")))
                if score:
                    total[host, best] += score
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in total], pa.string()), pa.array([p for _, p in total], pa.string()),
                 pa.array(list(total.values()), pa.float64())], ["_host", "path", "score"])

    ballots = hosted.select("_host", html_col).mapInArrow(votes, "_host string, path string, score double")
    winners = Workspace(pages.sparkSession, "host-paths").save(
        ballots.groupBy("_host", "path").agg(F.sum("score").alias("score"))
        .groupBy("_host").agg(F.max_by("path", F.struct("score", "path")).alias("_path")), "winners")

    @F.pandas_udf("string")
    def read(html, path):
        import pandas as pd
        return pd.Series([main_text(h, p) for h, p in zip(html, path)], dtype=object)

    return (hosted.join(winners, "_host", "left")
            .withColumn("text", read(html_col, "_path")).select(*plain.columns, "text"))


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page with its main text and its length in code points."""
    return (extract_text(pages.select("page_id", "url", "html")).drop("html")
            .withColumn("n_chars", F.char_length("text").cast("long")))
