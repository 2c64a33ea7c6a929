"""Reading of HTML as a stream of tags and text, whatever its faults.

One pass over the page.  Comments, declarations and unknown sections are left
out, and so is everything inside scripts and style sheets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>""")
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
# Elements whose content is no markup: dropped ones, and those kept as text.
HIDDEN = frozenset({"script", "style", "noscript", "template", "iframe", "object", "svg"})
PLAIN = frozenset({"title", "textarea"})
# Of those, the elements that hide all that follows when they are never closed.
RAW = frozenset({"script", "style", "title", "textarea"})
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def attributes(source: str) -> dict[str, str]:
    """The attributes of a tag, names in lower case; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(source):
        if value[:1] in "\"'":
            value = value[1:-1]
        found.setdefault(name.lower(), unescape(value))
    return found


def read(
    page: str, hidden: frozenset[str] = HIDDEN, comments: bool = False
) -> Iterator[tuple[str, str, str]]:
    """The parts of a page: ("text", text, ""), ("open", name, attributes as
    written) and ("close", name, ""); with ``comments`` also ("comment", "", "").

    What stands inside ``hidden`` elements is left out.  One that closes itself, as
    ``<svg/>`` does, has no content, and one that is never closed hides nothing unless
    it is a script or style sheet.
    """
    at, size = 0, len(page)
    unclosed: set[str] = set()
    while at < size:
        start = page.find("<", at)
        if start < 0:
            start = size
        if start > at:
            yield "text", unescape(page[at:start]), ""
        if start == size:
            return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = size if end < 0 else end + 3
            if comments:
                yield "comment", "", ""
            continue
        if page[start + 1 : start + 2] in ("!", "?"):
            end = page.find("]]>" if page.startswith("<![CDATA[", start) else ">", start)
            if page.startswith("<![CDATA[", start):
                yield "text", page[start + 9 : size if end < 0 else end], ""
                end = end + 2 if end >= 0 else end
            at = size if end < 0 else end + 1
            continue
        tag = TAG.match(page, start)
        if tag is None:
            # A tag with a quote left open ends at the next bracket; any other
            # "<" is text.
            end = page.find(">", start)
            if end < 0 or not re.match(r"</?[a-zA-Z]", page[start : start + 3]):
                yield "text", "<", ""
                at = start + 1
                continue
            closing, name, rest = re.match(r"<(/?)([^\s/>]*)(.*)", page[start:end], re.S).groups()
            at = end + 1
        else:
            closing, name, rest = tag.groups()
            at = tag.end()
        name = name.lower()
        if closing:
            yield "close", name, ""
            continue
        yield "open", name, rest
        if name in hidden or name in PLAIN:
            empty = rest.endswith("/")
            if empty and name not in RAW:
                yield "close", name, ""
                continue
            end = None if name in unclosed else re.compile(rf"</{name}\b", re.I).search(page, at)
            if end is None:
                unclosed.add(name)
                if empty or name not in RAW:
                    yield "close", name, ""
                    continue
            stop = end.start() if end else size
            if name in PLAIN and stop > at:
                yield "text", unescape(page[at:stop]), ""
            at = stop
