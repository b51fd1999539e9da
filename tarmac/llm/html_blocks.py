"""Cutting web pages into text blocks, each with the tags that hold it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements whose whole content is never text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|button|svg|iframe|object|title"
#: Elements that run inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that have no end tag.
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())

#: The rest of a tag up to its end. Quotes only count where a value starts, and a tag that
#: another one interrupts is text, so stray quotes and signs cost no text and no time.
_REST = r"(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){_REST}(?<=/)>"  # an svg element that its own tag closes
    rf"|<({HIDDEN})(?=[\s/>]|\Z){_REST}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<[!?][^>]*>?"
    rf"|<(/?)([a-zA-Z][\w:-]*+)({_REST})>"
    r"|</?[a-zA-Z][^<>]*\Z",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  #: tag names and words of class, id and role, from the outermost tag in
    linked: float  #: share of the text that is in links


def blocks(page: str) -> list[Block]:
    """The texts between block-level tags in page order, with character references decoded.

    White space inside a block becomes one space; blocks without text are left out, and so is a
    tag that the page's end cuts off.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = in_link = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(w for _, names in stack for w in names), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            piece = page[at : match.start()]
            parts.append(piece)
            if in_link:
                linked += len(piece)
        at = match.end()
        hidden, ends, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not ends
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if ends:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and stack[-1][0] == "p":  # a paragraph ends where the next block begins
            stack.pop()
        elif stack and stack[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            stack.pop()
        if tag not in VOID and not attributes.endswith("/"):
            names = _WORD.findall(" ".join("".join(x) for x in _NAMES.findall(attributes)).lower()) if attributes else ()
            stack.append((tag, (tag, *names)))
    parts.append(page[at:])
    close()
    return found
