"""Cuts HTML into its blocks of text, however badly it is formed."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(/?)([A-Za-z][^\s/>]*)([^>]*)>   # a stray quotation mark
    |<[!?/][^>]*>""",
    re.S | re.X,
)
#: Elements whose content isn't text of the page; only their own end tag ends them.
_HIDDEN = {x: re.compile(f"</{x}", re.I) for x in "iframe noembed noframes noscript script style template textarea title xmp".split()}
_BLOCKS = frozenset(
    """address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form frameset h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol optgroup option p pre
    section select summary table tbody td tfoot th thead tr ul""".split()
)
#: What ends an element of the same kind that is still open, unless one of the others lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNSEEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)


@dataclass
class Paths:
    """All different paths of open elements, each as its parent's number and its own tag and names."""

    known: dict[tuple[int, str, str], int] = field(default_factory=dict)
    parent: list[int] = field(default_factory=lambda: [-1])
    words: list[list[str]] = field(default_factory=lambda: [[]])

    def add(self, parent: int, tag: str, attributes: str) -> int:
        key = (parent, tag, attributes)
        if key not in self.known:
            self.known[key] = len(self.parent)
            self.parent.append(parent)
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
            hidden = ["hidden"] if _UNSEEN.search(attributes) else []
            self.words.append([f"<{tag}>", *hidden, *re.findall("[^\\W\\d_]+", names)])
        return self.known[key]


def blocks(html: str, paths: Paths) -> list[tuple[str, int, int]]:
    """The text of each block, the number of its path and how many of its characters are links, in page order.

    Character references are decoded and white space becomes single spaces.
    Blocks without text are left out.
    """
    out: list[tuple[str, int, int]] = []
    stack, ids = ["html"], [0]
    parts: list[str] = []
    linked, links = 0, False
    at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append((text, ids[-1], min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(index: int) -> None:
        del stack[index:], ids[index:]

    while True:
        found = _MARKUP.search(html, at)
        piece = html[at : found.start() if found else len(html)]
        if piece:
            piece = unescape(piece)
            parts.append(piece)
            if links:
                linked += len(piece)
        if not found:
            flush()
            return out
        at = found.end()
        end, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = not end
        elif tag == "br":
            parts.append(" ")
        elif tag in _HIDDEN and not end:
            closing = _HIDDEN[tag].search(html, at)
            at = closing.start() if closing else len(html)
        elif tag in _BLOCKS:
            if end and tag != "p" and tag not in stack[1:]:
                continue  # ends nothing
            flush()
            if end:
                if tag in stack[1:]:
                    close(len(stack) - 1 - stack[::-1].index(tag))
                continue
            if stack[-1] == "p":
                close(len(stack) - 1)
            same, outside = _ENDS.get(tag, ((), ()))
            for i in range(len(stack) - 1, 0, -1) if same else ():
                if stack[i] in same:
                    close(i)
                    break
                if stack[i] in outside:
                    break
            if tag not in ("hr", "html", "body"):
                ids.append(paths.add(ids[-1], tag, attributes.rstrip("/")))
                stack.append(tag)
