"""Main text of web pages, from their markup and from the difference to the nearest page.

Markup decides first: scripts, styles, menus, footers, sidebars, forms and
elements named as adverts, notices or comments are left out, and where a page
marks its main part or articles, only those are kept.

A page without such marks is compared with the page of the same host whose URL
path is nearest: both are aligned line by line by their longest common
subsequence, and the lines they share, the site's template, are deleted.  Pages
are sorted by host and path over all partitions, so each is compared with its
neighbours in that order, also across the edges of partitions, and a host with
very many pages is spread over many tasks.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from planrollup.llm.ids import carried, restored
from planrollup.llm.storage import kept, measured
from planrollup.llm.url_rules import host_and_path

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
#: Elements whose content is no markup; it ends at their own closing tag only.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp"}
#: Elements that never belong to the text.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "canvas", "object", "head"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = {"br", "td", "th", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that a following one of the same name closes.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
FURNITURE_WORD = (
    r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|alert|popup|modal|sidebar|"
    r"nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|comments?|disqus|respond|share|sharing|social|related|"
    r"newsletter|subscribe|complementary|contentinfo)"
)
FURNITURE_NAME = re.compile(rf"(?:^|[\s_-]){FURNITURE_WORD}(?=$|[\s_-])", re.I)
#: A whole name that says furniture and nothing else, such as ``user-comments`` or ``related-posts``, but not ``related-work``.
WHOLE_NAME = re.compile(
    rf"(?:(?:user|reader|visitor|guest|page|site|post|article|top|bottom|left|right)[_-]+)*{FURNITURE_WORD}(?:[_-]+(?:{FURNITURE_WORD}|area|articles|bar|block|box|buttons?|container|form|icons|items|links|list|"
    r"posts|section|signup|slot|stories|thread|unit|widget|wrapper))*",
    re.I,
)


def is_furniture(name: str, attributes: str, in_text: bool) -> bool:
    """Whether an element's class, role or id names it as furniture.

    Ids of headings, and of sections inside the text, are made from their titles
    and say nothing; inside the text other names count only as a whole.
    """
    for kind, value in NAMED.findall(attributes):
        if kind.lower() == "id" and (name in HEADINGS or (in_text and name == "section")):
            continue
        value = value.strip("\"'")
        if any(map(WHOLE_NAME.fullmatch, value.split())) if in_text else FURNITURE_NAME.search(value):
            return True
    return False


def blocks(html: str) -> list[tuple[bool, str]]:
    """``(marked, text)`` of each block outside the furniture: whether it lies in an article or a main part."""
    found: list[tuple[bool, str]] = []
    pieces: list[str] = []
    inside = {"article": 0, "main": 0}
    skipped, depth, at = "", 0, 0

    def close() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            found.append((bool(inside["article"] or inside["main"]), text))
        pieces.clear()

    while True:
        tag = TAG.search(html, at)
        if not skipped and (tag is None or tag.start() > at):
            pieces.append(unescape(html[at : tag.start() if tag else len(html)]))
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        ending, attributes = bool(tag[1] or tag[4]), tag[3] or tag[6] or ""
        if not ending and name in RAW and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if skipped:
            if name == skipped and name not in VOID:
                depth += -1 if ending else 0 if name in SELF_ENDING else 1
            if depth == 0 or (not ending and (skipped in SELF_ENDING and name == skipped or skipped == "p" and name in BLOCKS)):
                skipped = ""
                if ending:
                    continue
            else:
                continue
        if name in BLOCKS:
            close()
        elif name in SPACES:
            pieces.append(" ")
        if name in inside:
            inside[name] = max(0, inside[name] + (-1 if ending else 1))
        if ending or name in VOID:
            continue
        in_text = bool(inside["article"] or inside["main"])
        if name in FURNITURE or (name == "header" and not in_text):
            skipped, depth = name, 1
        elif attributes and name not in ("html", "body", "main") and is_furniture(name, attributes, in_text or name == "article"):
            if name in inside:
                inside[name] -= 1
            close()
            skipped, depth = name, 1
    close()
    return found


def marked_text(found: list[tuple[bool, str]]) -> tuple[bool, list[str]]:
    """Whether the markup settles the text, and the marked lines, or all where none is marked."""
    lines = [text for marked, text in found if marked]
    return bool(lines) or not found, lines or [text for _, text in found]


def shared_lines(ours: list[int], theirs: list[int]) -> list[int]:
    """Places in ``ours`` that lie on a longest common subsequence with ``theirs``."""
    where: dict[int, list[int]] = {}
    for place, line in enumerate(theirs):
        where.setdefault(line, []).append(place)
    tails: list[int] = []
    nodes: list[tuple] = []
    for place, line in enumerate(ours):
        for other in reversed(where.get(line, ())):
            size = bisect_left(tails, other)
            node = (place, nodes[size - 1] if size else None)
            if size == len(tails):
                tails.append(other)
                nodes.append(node)
            else:
                tails[size], nodes[size] = other, node
    node, out = nodes[-1] if nodes else None, []
    while node:
        out.append(node[0])
        node = node[1]
    return out[::-1]


class Page(NamedTuple):
    """A parsed page: hashed lines, and whether its markup settles which of them are text."""

    mark: int
    host: str
    path: str
    settled: bool
    lines: list[int]


def template_lines(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(mark, shared)``: for pages that markup does not settle, the lines they share with their nearest page."""
    host, path = host_and_path(F.col(url))
    mark = F.xxhash64(url, html).alias("mark")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [marked_text(blocks(h or "")) for h in batch["html"]]
            lines = [[xxh64_intdigest(x) - (1 << 63) for x in text] for _, text in rows]
            yield batch[["mark", "host", "path"]].assign(settled=[s for s, _ in rows], lines=lines)

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first and the last page of a partition, which its neighbours compare theirs with."""
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = batch.iloc[:1] if first is None else first, batch.iloc[-1:]
        if first is not None:
            yield pd.concat([first, last]).assign(part=TaskContext.get().partitionId())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pages come sorted; each waits for its follower, and repeated pages count once."""
        part = TaskContext.get().partitionId()
        before = next((page for number, page in reversed(outer.value) if number < part), None)
        beyond = next((page for number, page in outer.value if number > part), None)
        page = None
        for batch in batches:
            out = []
            for after in batch.itertuples(index=False):
                if page is None:
                    page = after
                elif after.mark != page.mark:
                    out.append(against(page, before, after))
                    before, page = page, after
            yield pd.DataFrame([x for x in out if x], columns=["mark", "shared"])
        if page is not None:
            last = against(page, before, beyond)
            yield pd.DataFrame([last] if last else [], columns=["mark", "shared"])

    def against(page: tuple, *around: tuple | None) -> tuple | None:
        near = [x for x in around if x is not None and x.host == page.host and x.mark != page.mark]
        if page.settled or not near:
            return None
        nearest = max(near, key=lambda x: len(commonprefix([x.path or "", page.path or ""])))
        shared = shared_lines(list(page.lines), list(nearest.lines))
        return (page.mark, shared) if shared else None

    schema = "mark long, host string, path string, settled boolean, lines array<long>"
    parsed = kept(pages.select(mark, host.alias("host"), path.alias("path"), F.col(html).alias("html")).mapInPandas(read, schema))
    ordered = kept(parsed.repartitionByRange("host", "path", "mark").sortWithinPartitions("host", "path", "mark"))
    # two pages of each partition, whatever its size
    rows = ordered.mapInPandas(edges, f"{schema}, part int").toPandas().sort_values("part", kind="stable")
    outer = pages.sparkSession.sparkContext.broadcast([(row.part, Page(*row[:5])) for row in rows.itertuples(index=False)])
    return ordered.mapInPandas(compare, "mark long, shared array<int>")


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(key, url, text)``, one row per page: its blocks in page order, one line each.

    Null, empty and text-free pages give an empty text.  Repeated pages are
    each returned, and never count as each other's neighbour.
    """
    shared = measured(template_lines(pages, url, html), "template-lines")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, template in zip(batch["html"], batch["shared"]):
                _, lines = marked_text(blocks(page or ""))
                dropped = set() if template is None else set(template)
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in dropped))
            yield batch[["doc", "url"]].assign(text=texts)

    marked = pages.select(carried(key), F.col(url).alias("url"), F.col(html).alias("html"), F.xxhash64(url, html).alias("mark"))
    texts = marked.join(shared, "mark", "left").select("doc", "url", "html", "shared").mapInPandas(extract, "doc string, url string, text string")
    return restored(texts, pages, key)
