"""The main text of web pages by a minimum cut.

A page becomes a row of text blocks. A classifier turns each block's place in
the page, words and links into a cost for calling it content or boilerplate;
the costs are edges from the source and to the sink. Blocks next to each other
are joined by edges that are stronger the more of their ancestors they share.
The minimum cut labels all blocks at the least total cost, so a short line
between two paragraphs goes with them.
"""

from __future__ import annotations

import html as references
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import pages, utf8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that never hold anything.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that hold no main text.
SIDE_ELEMENTS = frozenset("nav footer aside form menu dialog button head title".split())
#: Names (parts of class, id and role) that tell the same.
SIDE_NAMES = frozenset(
    "nav footer aside menu dialog ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus feedback login masthead modal navbar navigation newsletter notice notices pager pagination popup promo promotion "
    "recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Side names that are also subjects. As a part of a longer name they tell only beside words of layout: `related-posts`, not `related-work`.
SUBJECTS = frozenset("copyright dialog disclaimer feedback menu notice notices promotion recommended related search share sharing social".split())
LAYOUT = frozenset(
    "area articles bar block body bottom box button buttons col container content count entry form header icons inner item items left links list main meta "
    "more nav page panel post posts right row section site stories text this thread title top widget wrap wrapper".split()
)
#: A button in one of these belongs to their sentence.
SENTENCES = frozenset("p h1 h2 h3 h4 h5 h6 span em strong b i".split())
#: Elements and names of the main text.
CONTENT = frozenset("article main articlebody content entry post story".split())
#: Costs of the classifier: a place that tells; many words; links; and the most that one edge between blocks costs.
PLACE, WORDS, LINKS, EDGE = 8.0, 2.0, 4.0, 1.5
_NOTHING = 1e-9  # what rounding leaves of a capacity


def _parts(attributes: str) -> set[str]:
    """The words in an element's names, without those that only name a subject."""
    parts = set()
    for m in _NAMES.finditer(attributes) if "=" in attributes else ():
        for name in "".join(filter(None, m.groups())).lower().split():
            own = set(re.split(r"[^a-z0-9]+", name))
            told = all(x in SIDE_NAMES or x in LAYOUT or not x.isalpha() for x in own)
            parts |= own if told else own - SUBJECTS
    return parts


def _place(tag: str, attributes: str, outer: float) -> float:
    """What an element says about the text in it: above 0 for content. Without a sign it is as around it."""
    names = _parts(attributes)
    if tag in ("html", "body"):  # their names speak of the whole page
        return outer
    if tag in SIDE_ELEMENTS or names & SIDE_NAMES:
        return -PLACE
    if tag in CONTENT or names & CONTENT:
        return min(PLACE, outer + PLACE) if outer < 0 else PLACE
    if (tag == "header" or "header" in names) and outer <= 0:
        return -PLACE
    return outer


def blocks(html: str) -> list[tuple[str, float, tuple[int, ...]]]:
    """Text, classifier score (above 0: content) and ancestors of every block that has text."""
    out, stack = [], [("", 0.0, 0)]
    text: list[str] = []
    linked, at, number = 0, 0, 0

    def close() -> None:
        nonlocal linked
        own = " ".join(references.unescape("".join(text)).split())
        if own:
            words = own.count(" ") + 1
            score = stack[-1][1] + WORDS * (min(words, 20) / 10 - 1) - LINKS * min(1.0, linked / len(own))
            out.append((own, score, tuple(x[2] for x in stack)))
        text.clear()
        linked = 0

    def say(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if any(x[0] == "a" for x in stack[-4:]):
            linked += len(piece.strip())

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            say(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag == "button" and any(x[0] in SENTENCES for x in stack[-1:]):
            continue
        if tag in BLOCKS:
            close()
        elif tag == "br":
            text.append(" ")
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if stack[k][0] in ("article", "body", "td") and tag not in ("article", "body", "html", "main", "table", "tr"):
                    break  # a stray end tag closes nothing outside
        elif tag not in EMPTY:
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") or tag in ("ul", "ol", "div", "footer", "section", "article", "nav", "aside", "header", "form", "table"):
                for k in range(len(stack) - 1, 0, -1):  # these end an open paragraph or item like themselves
                    if stack[k][0] == "p" or stack[k][0] == tag and tag not in ("ul", "ol", "div", "section", "article", "table"):
                        del stack[k:]
                        break
                    if stack[k][0] in BLOCKS:
                        break
            number += 1
            stack.append((tag, _place(tag, m[4], stack[-1][1]), number))
    if at < len(html):
        say(html[at:])
    close()
    return out


def _likeness(a: tuple[int, ...], b: tuple[int, ...]) -> float:
    """Share of common ancestors."""
    common = 0
    for x, y in zip(a, b):
        if x != y:
            break
        common += 1
    return common / max(len(a), len(b))


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Whether each node stays on the source's side.

    A score above 0 is the capacity from the source, one below 0 that to the
    sink. One search finds how far each node is from the source; flow is then
    pushed along all shortest paths before the next search.
    """
    room = [{} for _ in scores]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left = list(scores)
    while True:
        far = {k: 0 for k, s in enumerate(left) if s > _NOTHING}
        sources, queue = list(far), deque(far)
        while queue:
            node = queue.popleft()
            for other, capacity in room[node].items():
                if capacity > _NOTHING and other not in far:
                    far[other] = far[node] + 1
                    queue.append(other)
        if all(left[k] >= -_NOTHING for k in far):
            return [k in far for k in range(len(scores))]
        ahead = {k: [x for x in room[k] if far.get(x) == far[k] + 1] for k in far}
        for source in sources:
            _push(source, left, room, ahead)


def _push(source: int, left: list[float], room: list[dict[int, float]], ahead: dict[int, list[int]]) -> None:
    """Send what a source has left to sinks; ``ahead`` loses the steps that lead to none."""
    path = [source]
    while path and left[source] > _NOTHING:
        node = path[-1]
        if left[node] < -_NOTHING:
            steps = list(zip(path, path[1:]))
            flow = min(left[source], -left[node], *(room[a][b] for a, b in steps))
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            left[source] -= flow
            left[node] += flow
            full = next((k for k, (a, b) in enumerate(steps) if room[a][b] <= _NOTHING), len(steps))
            del path[full + 1 :]
        elif ahead[node] and room[node][ahead[node][-1]] > _NOTHING:
            path.append(ahead[node][-1])
        elif ahead[node]:
            ahead[node].pop()
        else:
            path.pop()
            if path:
                ahead[path[-1]].pop()


def main_text(html: str | None) -> str:
    """The content blocks of a page in their order, joined by one space."""
    found = blocks(html or "")
    edges = {(k, k + 1): EDGE * _likeness(a[2], b[2]) for k, (a, b) in enumerate(zip(found, found[1:]))}
    last: dict[int, int] = {}
    for k, (_, _, ancestors) in enumerate(found):  # the next block below the same grandparent, if others lie between
        near = ancestors[-2] if len(ancestors) > 1 else 0
        if near in last and last[near] < k - 1:
            edges[last[near], k] = EDGE * _likeness(found[last[near]][2], ancestors) / 2
        last[near] = k
    kept = minimum_cut([score for _, score, _ in found], edges)
    return " ".join(text for (text, _, _), keep in zip(found, kept) if keep)


def _extract(batches):
    for batch in batches:
        texts = [main_text(html) for html in batch.column(batch.num_columns - 1).to_pylist()]
        columns = batch.columns[:-1]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def extracted(web_pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The columns in ``keep`` with ``text``, which is empty for a null or empty page."""
    source = web_pages.select(*keep, utf8(F.col(html)).alias("_html"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    return source.mapInArrow(_extract, f"{schema}text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(pages(spark, data_dir), ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
