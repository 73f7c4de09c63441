"""Pages as small trees of block elements with their texts."""

from __future__ import annotations

import re
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

# Elements that run within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Open elements that a start tag ends, and those that shield them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}


DEEPEST = 200  # elements nested deeper are written as children of the one at this depth


@dataclass
class Node:
    """A block element. ``form`` writes its tree as text, with equal neighbours
    written once: the label (tag and names of class, id and role, as in
    ``div.site-menu.top``), then the children in brackets. ``size`` counts the labels in it."""

    tag: str
    label: str
    children: list[Node] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)
    form: str = ""
    size: int = 1

    def finish(self) -> None:
        parts: list[str] = []
        for child in self.children:
            if not parts or parts[-1] != child.form:
                parts.append(child.form)
                self.size += child.size
        self.form = f"{self.label}({','.join(parts)})" if parts else self.label


def parse(html: str, handed_down: Set[str] = frozenset()) -> tuple[str, list[tuple[int, str]]]:
    """The form of a page's tree of block elements, and its text blocks in page
    order as (number of the element in the form, text). References are decoded
    and white space is turned into one space. Scripts, styles and choices of
    forms are left out. Elements nested very deep take over those tags and names of
    the elements around them that are in ``handed_down``."""
    root = Node("", "page")
    stack = [root]
    words: list[str] = []
    place = at = 0

    def flush() -> None:
        nonlocal place
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            stack[-1].texts.append((place, text))
            place += 1

    def close(depth: int) -> None:
        flush()
        while len(stack) > depth:
            stack.pop().finish()

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            words.append(html[at: found.start()])
        at = found.end()
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        if found["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                close(depth)
            else:
                flush()
            continue
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in _HOLDS.get(tag, ()):
                break
            if stack[k].tag in _ENDS.get(tag, ()):
                close(k)
                break
        if stack[-1].tag == "p":
            close(len(stack) - 1)
        flush()
        if tag not in EMPTY:
            names = ["-".join(_WORDS.findall(name)) for m in _NAMES.findall(found["more"])
                     for name in "".join(m).lower().split()]
            if len(stack) > DEEPEST:
                names += [name for name in stack[-1].label.split(".") if name in handed_down]
            node = Node(tag, ".".join([re.sub(r"[^a-z0-9]", "", tag), *dict.fromkeys(filter(None, names))]))
            stack[min(len(stack), DEEPEST) - 1].children.append(node)
            stack.append(node)
    words.append(html[at:])
    close(1)
    root.finish()
    return root.form, _numbered(root)


def _numbered(root: Node) -> list[tuple[int, str]]:
    blocks: list[tuple[int, int, str]] = []
    todo = [(root, 0)]
    while todo:
        node, number = todo.pop()
        blocks += [(place, number, text) for place, text in node.texts]
        free, start, before = number + 1, number + 1, None
        for child in node.children:
            if child.form != before:
                start, before = free, child.form
                free += child.size
            todo.append((child, start))
    return [(number, text) for _, number, text in sorted(blocks)]


def tree(form: str) -> tuple[list[str], list[list[int]]]:
    """Labels and children of the elements of a form, by number."""
    labels: list[str] = []
    children: list[list[int]] = []
    above: list[int] = []
    for label, mark in re.findall(r"([^(),]*)([(),]|$)", form):
        if label:
            if above:
                children[above[-1]].append(len(labels))
            labels.append(label)
            children.append([])
        if mark == "(":
            above.append(len(labels) - 1)
        elif mark == ")":
            above.pop()
    return labels, children
