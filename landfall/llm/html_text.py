"""The main text of web pages, by a tree-structured graphical model over their elements.

Each block element is main text or not. Its own evidence (tag, class words, length, links) and the
states of its parent and children decide together: messages pass from the leaves to the root and
back, which gives the exact marginal of every element.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from functools import partial
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame

from landfall.llm.labelled_pages import PAGES
from landfall.llm.texts import map_texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>=/]++|/(?!>)|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+))*+/>"  # empty; a slash in an unquoted value does not close it
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
PART = re.compile(r"[a-z]+")
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag ends these elements if they are open, up to the nearest of the containers.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "menu", "dir", "dl", "table"}
#: Elements that mostly hold others.
HOLDERS = {"article", "body", "div", "main", "section"}
#: These may stand inside a paragraph; any other block ends it.
INLINE_BLOCKS = {"button", "label"}


class Node:
    __slots__ = ("parent", "tag", "names", "main", "text", "linked", "state")

    def __init__(self, parent: int, tag: str, names: list[str], main: bool) -> None:
        self.parent, self.tag, self.names, self.main = parent, tag, names, main
        self.text = self.linked = 0


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its text as (element, text) in page order.

    A run of text that a block boundary ends is marked by an element of -1.
    """
    nodes, runs, stack, link, at = [Node(-1, "html", [], False)], [], [0], False, 0
    open_tags = Counter()  # of the elements on the stack

    def close(i: int) -> None:
        open_tags.subtract(nodes[node].tag for node in stack[i:])
        del stack[i:]

    def add(text: str) -> None:
        node = nodes[stack[-1]]
        size = len(text.strip())
        node.text += size
        node.linked += size * link
        runs.append((stack[-1], text))

    for token in TOKEN.finditer(html):
        if token.start() > at:
            add(unescape(html[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            runs.append((-1, ""))
            link = False
            if token[2]:
                for i in range(len(stack) - 1, 0, -1) if open_tags[tag] else ():
                    if nodes[stack[i]].tag == tag:
                        close(i)
                        break
                continue
            if nodes[stack[-1]].tag == "p" and tag not in INLINE_BLOCKS:
                close(len(stack) - 1)
            ended = [t for t in ENDS.get(tag, ()) if open_tags[t]]
            for i in range(len(stack) - 1, 0, -1) if ended else ():
                if nodes[stack[i]].tag in CONTAINERS:
                    break
                if nodes[stack[i]].tag in ended:
                    close(i)
            if tag == "hr":
                continue
            attributes = token[4].lower()
            names = [p for m in NAMES.finditer(attributes) for p in PART.findall(m[1] or m[2] or m[3] or "")] if attributes.strip() else []
            main = "data-main" in attributes or (nodes[stack[-1]].main and "data-other" not in attributes)
            nodes.append(Node(stack[-1], tag, names, main))
            stack.append(len(nodes) - 1)
            open_tags[tag] += 1
    if at < len(html):
        add(unescape(html[at:]))
    return nodes, runs


def evidence(node: Node) -> list[str]:
    """What an element shows by itself."""
    size = node.text
    length = "none" if not size else "short" if size < 30 else "line" if size < 120 else "long"
    links = [f"links {node.linked * 3 // size}"] if size else []
    where = f"{node.tag} " if node.tag in HOLDERS else ""  # text that stands in them without a paragraph of its own
    return [f"tag {node.tag}", f"{where}length {length}", *links, *(f"name {n}" for n in set(node.names))]


class Model(NamedTuple):
    evidence: dict[str, float]  # log-odds of main text that each sign gives
    root: float
    #: Chance that a child is main text, under other and under main text, by the tag above it; "" for any.
    below: dict[str, tuple[float, float]]


def train(pages: Iterable[str] = PAGES, smoothing: float = 0.1, common: float = 2.0) -> Model:
    """Count signs and parent-child states in pages with marked main text.

    The states under a tag count together with `common` children as they are under any tag.
    """
    signs, kinds, children, under, trees = (Counter(), Counter()), [0, 0], Counter(), Counter(), 0
    for page in pages:
        nodes, _ = parse(page)
        trees += 1
        for node in nodes:
            signs[node.main].update(evidence(node))
            kinds[node.main] += 1
            if node.parent >= 0:
                above = nodes[node.parent]
                for tag in ("", above.tag):
                    children[tag, above.main] += 1
                    under[tag, above.main] += node.main
    odds = {
        sign: math.log((signs[1][sign] + smoothing) / (kinds[1] + 1)) - math.log((signs[0][sign] + smoothing) / (kinds[0] + 1))
        for sign in signs[0] | signs[1]
    }
    any_tag = [(under["", state] + smoothing) / (children["", state] + 2 * smoothing) for state in (False, True)]
    mixed = lambda tag: tuple((under[tag, i] + common * any_tag[i]) / (children[tag, i] + common) for i in (False, True))
    chance = {tag: mixed(tag) for tag, _ in children} | {"": tuple(any_tag)}
    return Model(odds, math.log(smoothing / (trees + smoothing)), chance)  # a page's top is never main text


def marginals(nodes: list[Node], model: Model) -> list[float]:
    """The log-odds that each element is main text, given the whole page."""
    below = [model.below.get(nodes[node.parent].tag, model.below[""]) for node in nodes]
    odds = lambda x: math.exp(min(30.0, max(-30.0, x)))
    own = [sum(model.evidence.get(sign, 0.0) for sign in evidence(node)) for node in nodes]
    own[0] += model.root
    up = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        (low, high), x = below[i], odds(own[i])
        up[i] = math.log((high * x + 1 - high) / (low * x + 1 - low))
        own[nodes[i].parent] += up[i]
    for i in range(1, len(nodes)):
        (low, high), y = below[i], odds(own[nodes[i].parent] - up[i])
        own[i] += math.log((high * y + low) / ((1 - high) * y + 1 - low))
    return own


def main_text(html: str | None, model: Model) -> str:
    """The blocks of a page's main text, with single spaces inside and a blank line between."""
    nodes, runs = parse(html or "")
    belief, blocks, current = marginals(nodes, model), [], []
    for node, text in [*runs, (-1, "")]:
        if node >= 0:
            if belief[node] > 0:
                current.append(text)
        elif current:
            if block := " ".join("".join(current).split()):
                blocks.append(block)
            current = []
    return "\n\n".join(blocks)


def _extract(model: Model) -> object:
    def run(pages: list) -> list[list]:
        texts = [main_text(page, model) for page in pages]
        return [texts, [len(x) for x in texts]]

    return run


def extract_text(pages: DataFrame, model: Model | None = None, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per row of `pages`: its id and url, `text` and `n_chars`, its length in code points.

    NULL and empty pages, and pages without main text, give an empty text. Broken markup is read as
    far as it goes. Repeated rows and NULL ids give a row each; an empty table gives an empty one.
    Without a model, one is trained from the marked pages of this package.
    """
    return map_texts(pages, [id, url], html, "text string, n_chars long", partial(_extract, model or train()))
