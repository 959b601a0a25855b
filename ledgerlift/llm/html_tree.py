"""Parse real-world HTML into an element tree, inferring omitted tags as a browser would."""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements nested beyond this depth become siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 150


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
PREFORMATTED_TAGS = _tag_set("listing plaintext pre textarea xmp")
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_METADATA_TAGS = _tag_set(
    "base link meta noframes noscript script style template title"
)
_NON_RENDERED_TAGS = _METADATA_TAGS | _tag_set(
    "audio canvas datalist defs desc head iframe noembed rp video"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
_SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
_FOREIGN_TAGS = _tag_set("math svg")

# Start tag -> (tags it implicitly closes, scope boundary tags). The outermost match in scope is closed.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS | _SCOPE_TAGS),
    "li": ({"li"}, LIST_TAGS | _SCOPE_TAGS),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table", "template"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table", "template"})
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, {"table", "template"})
    ),
}

_CSS_DECLARATION_PATTERN = re.compile(r"(?:^|;)\s*([a-z-]+)\s*:\s*([a-z0-9.%-]+)")
_ZERO_PATTERN = re.compile(r"(?:0+|0*\.0+)%?")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{20,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def is_displayed(self) -> bool:
        return not (
            self.tag in _NON_RENDERED_TAGS
            or "hidden" in self.attributes
            or self.style.get("display") == "none"
            or self.style.get("content-visibility") == "hidden"
            or (
                "opacity" in self.style
                and _ZERO_PATTERN.fullmatch(self.style["opacity"])
            )
            or (self.tag == "dialog" and "open" not in self.attributes)
        )


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("�", html.removeprefix("﻿")))
    builder.close()
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Element("html")
        self._open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html" or (
            tag in _TABLE_PART_TAGS and not self._is_within({"table"})
        ):
            return
        if tag not in _METADATA_TAGS:
            self._leave_head()
        if tag in BLOCK_TAGS:
            self._end_outermost({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._end_outermost(*_IMPLIED_END_TAGS[tag])
        if tag in CELL_TAGS and self._innermost({"tr"}, {"table"}) is None:
            self._insert(Element("tr"))

        attributes = dict(reversed(attrs))
        style = dict(
            _CSS_DECLARATION_PATTERN.findall((attributes.get("style") or "").lower())
        )
        self._insert(Element(tag, attributes, style))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Treat ``<tag/>`` as self-closing in SVG and MathML, as browsers do.

        Non-rendered tags are also closed so they do not hide the rest of the page.
        """
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS and (
            tag in _NON_RENDERED_TAGS or self._is_within(_FOREIGN_TAGS)
        ):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if tag == self._open[-1].tag:
            self._open.pop()
            return
        scope_tags = (
            {"table"} if tag == "table" or tag in _TABLE_PART_TAGS else _SCOPE_TAGS
        )
        depth = self._innermost(
            HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope_tags
        )
        if depth is None:
            if tag in ("br", "p"):
                self._open[-1].children.append(Element(tag))
        elif tag in BLOCK_TAGS | _SCOPE_TAGS | _TABLE_PART_TAGS | _NON_RENDERED_TAGS:
            del self._open[depth:]
        else:
            # Closing an inline element leaves any blocks nested inside it open.
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCK_TAGS
            ]

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._leave_head()
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def _insert(self, element: Element) -> None:
        if len(self._open) >= MAX_DEPTH and element.tag not in _VOID_TAGS:
            if not self._open[-1].is_displayed:
                return
            self._open.pop()
        self._open[-1].children.append(element)
        if element.tag not in _VOID_TAGS:
            self._open.append(element)

    def _leave_head(self) -> None:
        if self._open[-1].tag == "head":
            self._open.pop()

    def _is_within(self, tags: Container[str]) -> bool:
        return self._innermost(tags, ()) is not None

    def _innermost(
        self, tags: Container[str], scope_tags: Container[str]
    ) -> int | None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return None

    def _end_outermost(self, tags: Container[str], scope_tags: Container[str]) -> None:
        while depth := self._innermost(tags, scope_tags):
            del self._open[depth:]
