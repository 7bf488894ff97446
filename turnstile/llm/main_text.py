"""Extracts the main text of web pages by a minimum cut.

A page is a row of text blocks. Each block's tags, attributes and wording give the cost of
calling it content and of calling it boilerplate. Neighbouring blocks, and blocks that
stand close in the page's tree, cost something if their labels differ. The cheapest
labelling is a minimum cut, found as a maximum flow.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Comments, declarations and tags. A quote counts only after an equals sign, and what is
#: never closed goes on to the end, as in browsers. No part is read twice.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
TOKEN = re.compile(r"[a-z]+")

#: Elements whose text is never shown as text, with what they hold read as it stands.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
#: Elements within a line; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())

#: Evidence for content (above 0) and boilerplate (below 0), by element.
TAGS = {"article": 4, "main": 3, "p": 0.5, "blockquote": 0.5, "nav": -8, "footer": -8, "aside": -8, "form": -8, "header": -5, "button": -8, "select": -8, "dialog": -8, "menu": -8, "head": -8}
#: The same by words in class, id and role attributes.
GOOD, BAD = 2.0, -7.0
GOOD_NAMES = set("article content main post entry story body text".split())
BAD_NAMES = set(
    "ad ads advert advertisement banner sponsor sponsored promo promotion menu nav navigation navbar breadcrumb breadcrumbs sidebar side footer header masthead cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login comment comments reply replies discussion disqus respond related recommended share sharing social widget copyright pagination pager toolbar search".split()
)

#: Elements whose class names describe the layout of the whole page.
WHOLE = {"html", "body"}
#: Elements that mark an article. An element around one that holds most of a page's text isn't
#: boilerplate, whatever its tag and names say.
MARKS = {"article", "main", "h1"}

#: Cost of a change of label between neighbours in one element; it falls with their distance in the tree.
SMOOTH = 1.5


class Block:
    """Text between two block borders: its parts, its score from elements around it, the
    letters inside links, and the path of elements that hold it."""

    __slots__ = ("parts", "evidence", "linked", "path")

    def __init__(self, path: tuple[int, ...]):
        self.parts, self.evidence, self.linked, self.path = [], 0.0, 0, path


def element_evidence(tag: str, attributes: str) -> float:
    """What an element's tag and its class, id and role say about the text in it."""
    if tag in WHOLE:
        return 0.0
    names = set(TOKEN.findall(" ".join(NAMES.findall(attributes)).lower())) if attributes else set()
    good, bad = names & GOOD_NAMES, names & BAD_NAMES
    if good and bad and tag in MARKS:  # such as an article that is open for comments
        return TAGS.get(tag, 0.0)
    return TAGS.get(tag, 0.0) + (BAD if bad else GOOD if good else 0.0)


def blocks(page: str) -> list[tuple[str, Block]]:
    """The text blocks of a page in order, with white space as single spaces."""
    found, stack, at, links = [], [], 0, 0
    evidence, marked = [], []
    current = Block(())

    def border() -> None:
        nonlocal current
        if current.parts:
            found.append(current)
        current = Block(tuple(n for _, n in stack))

    def text(upto: int) -> None:
        if upto > at:
            current.parts.append(page[at:upto])
            current.linked += (upto - at) * bool(links)

    position = 0
    while found_tag := MARKUP.search(page, position):
        text(found_tag.start())
        at = position = found_tag.end()
        closing, tag, attributes = found_tag.group(1), (found_tag.group(2) or "").lower(), found_tag.group(3) or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = position = end.end() if end else len(page)
            border()
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in INLINE:
            continue
        elif closing:
            if any(tag == t for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            border()
        else:
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                stack.pop()
            if tag not in VOID:
                stack.append((tag, len(evidence)))
                evidence.append(element_evidence(tag, attributes))
                marked.append(False)
                if tag in MARKS and evidence[-1] >= 0:
                    for _, n in stack:
                        marked[n] = True
            border()
    text(len(page))
    border()
    clean = [(" ".join(html.unescape("".join(b.parts)).split()), b) for b in found]
    clean = [(t, b) for t, b in clean if t]
    letters = [0] * len(evidence)
    for t, b in clean:
        for n in b.path:
            letters[n] += len(t)
    most = sum(len(t) for t, _ in clean) / 2
    evidence = [0.0 if e < 0 and m and n > most else e for e, m, n in zip(evidence, marked, letters, strict=True)]
    for _, b in clean:
        b.evidence = sum(evidence[n] for n in b.path)
    return clean


def costs(text: str, block: Block) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and to call it content."""
    score = block.evidence + min(len(text) / 100, 2.0) - 3.0 * min(block.linked / len(text), 1.0) - 0.5
    score = max(min(score, 30.0), -30.0)
    return math.log1p(math.exp(score)), math.log1p(math.exp(-score))


def minimum_cut(terminals: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether it stays with the source. `terminals` has the capacity from
    the source and to the sink; edges go both ways. Shortest augmenting paths by levels."""
    size = len(terminals)
    source, sink = size, size + 1
    to, room, out = [], [], [[] for _ in range(size + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for node, (a, b) in enumerate(terminals):
        if a > b:  # what flows straight through is settled at once
            join(source, node, a - b, 0.0)
        elif b > a:
            join(node, sink, b - a, 0.0)
    for a, b, capacity in edges:
        join(a, b, capacity, capacity)
    while True:
        level, queue = [-1] * (size + 2), [source]
        level[source] = 0
        for node in queue:
            for e in out[node]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(size)]
        untried, path = [0] * (size + 2), []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                node, path = source, []
            while untried[node] < len(out[node]):
                e = out[node][untried[node]]
                if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    break
                untried[node] += 1
            else:
                if node == source:
                    break
                e = path.pop()
                node = to[e ^ 1]
                untried[node] += 1
                continue
            path.append(e)
            node = to[e]


def main_text(page: str) -> str:
    """The content blocks of a page, joined by single spaces."""
    found = blocks(page)
    edges, last = [], {}
    for k, (_, block) in enumerate(found):
        if k:
            before = found[k - 1][1].path
            shared = sum(1 for a, b in zip(before, block.path, strict=False) if a == b)
            edges.append((k - 1, k, SMOOTH / (1 + max(len(before), len(block.path)) - shared)))
        holder = block.path[:-1]
        if holder in last and last[holder] < k - 1:
            edges.append((last[holder], k, SMOOTH / 2))
        last[holder] = k
    content = minimum_cut([costs(t, b) for t, b in found], edges)
    return " ".join(t for (t, _), keep in zip(found, content, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, and the main `text` of each row's `html` with its length `n_chars`.

    Whole pages are read, in one pass without a shuffle. Null, empty and textless pages
    give an empty text; broken markup is read as far as it goes. Repeated rows each give a
    row; other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
            arrays = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.selectExpr("page_id", "url", "cast(html as string)").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
