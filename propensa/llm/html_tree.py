"""Parse possibly malformed HTML into an element tree, inserting implied tags as browsers do.

Implements the parts of the HTML standard's tree construction that affect text placement:
omitted end tags, implied table rows, foster parenting and unmatched end tags. Formatting elements
are not reopened after an enclosing block closes them, since that does not affect the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    """area base basefont bgsound br col embed frame hr img input keygen link meta param source
    track wbr""".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p pre search section summary
    table ul xmp""".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_FOREIGN_TAGS = frozenset({"math", "svg"})
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"applet", "caption", "marquee", "object"}
_LIST_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - {"address", "div", "p"}

# Start tag -> (tags it closes, scope boundaries). The nearest open match in scope is closed.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE),
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "button": ({"button"}, _SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup", "option"}, _SCOPE | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
}
# Scope boundaries for each end tag. For inline elements, any block is a boundary.
_END_TAG_SCOPES = {
    **dict.fromkeys(
        BLOCK_TAGS | _SCOPE | _FOREIGN_TAGS | {"a", "button", "select"}, _SCOPE
    ),
    **dict.fromkeys(_TABLE_PART_TAGS | {"table"}, _TABLE_SCOPE),
    "li": _SCOPE | {"ol", "ul"},
    "p": _SCOPE | {"button"},
    "template": frozenset(),
}
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
# These tags create no element: their valid content is either already hidden or belongs in the body.
_TRANSPARENT_TAGS = frozenset({"body", "colgroup", "head", "html"})

# Every alternative also terminates at end of input, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)(?:>|\Z)
    |<!--(?:-?>|.*?(?:--!?>|\Z))
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


class Element:
    """An HTML element whose ``children`` are elements and text strings."""

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def parse_html(html: str) -> tuple[Element, list[str]]:
    """Parse any string as HTML in linear time and return the root element and style sheets."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.add_text(decoded(html[pos : match.start()]))
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in RAW_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, pos)
                .start()
            )
            builder.add_text(
                decoded(html[pos:end]) if tag == "textarea" else html[pos:end]
            )
            pos = end
    builder.add_text(decoded(html[pos:]))
    return builder.root, builder.sheets


def decoded(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    if "&#" in text:
        # Truncate to stay under Python's int parsing limit. No valid code point has eight digits.
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse an attribute string, keeping the first value for duplicate names."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("html", {})
        self.sheets: list[str] = []
        self._open = [Element("body", {})]
        self.root.children += self._open
        # Index open element depths by tag so lookups don't have to scan a deep stack.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether it leaves a new element open."""
        if implied_element := {"html": self.root, "body": self._open[0]}.get(tag):
            for name, value in _parse_attributes(raw_attributes).items():
                implied_element.attributes.setdefault(name, value)
        if tag in _TRANSPARENT_TAGS or (
            tag in _TABLE_PART_TAGS and not self._prepare_table_for(tag)
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            if self._depths["p"]:
                self._close({"p"}, _END_TAG_SCOPES["p"])
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._close_from(len(self._open) - 1)
            if tag == "table" and self._open[-1].tag in _TABLE_CONTAINER_TAGS:
                self.end("table")

        element = Element(tag, _parse_attributes(raw_attributes))
        self._insert(element, belongs_in_table=tag in _TABLE_PART_TAGS)
        is_foreign = tag in _FOREIGN_TAGS or self._depths["svg"] or self._depths["math"]
        if tag in VOID_TAGS or (is_foreign and raw_attributes.endswith("/")):
            return False
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        return True

    def end(self, tag: str) -> None:
        tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
        closed = self._close(tags, _END_TAG_SCOPES.get(tag, _INLINE_SCOPE))
        if not closed and tag in ("br", "p"):
            self._insert(Element(tag, {}), belongs_in_table=False)

    def add_text(self, text: str) -> None:
        if self._open[-1].tag == "style" and not self._depths["template"]:
            media = self._open[-1].attributes.get("media", "").strip().lower()
            self.sheets.append(
                text if media in ("", "all", "screen") else f"@media {{{text}}}"
            )
        self._insert(text, belongs_in_table=not text or text.isspace())

    def _insert(self, node: Element | str, belongs_in_table: bool) -> None:
        """Append a node to the current element, moving misplaced table content before the table."""
        if self._open[-1].tag in _TABLE_CONTAINER_TAGS and not belongs_in_table:
            self._open[self._find({"table"}, ()) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _prepare_table_for(self, tag: str) -> bool:
        """Make a table part's parent current, creating it if needed. Return False outside tables."""
        parent_tags = (
            {"tr"} if tag in CELL_TAGS else ROW_GROUP_TAGS if tag == "tr" else {"table"}
        )
        if depth := self._find(parent_tags, _TABLE_SCOPE):
            self._close_from(depth + 1)
            return True
        return parent_tags != {"table"} and self.start(
            "tr" if tag in CELL_TAGS else "tbody"
        )

    def _find(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the nearest open element in scope matching ``tags``, or 0 if none."""
        depth = self._nearest(tags)
        return (
            depth
            if depth in (0, len(self._open) - 1) or depth >= self._nearest(scope)
            else 0
        )

    def _nearest(self, tags: Collection[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        if depth := self._find(tags, scope):
            self._close_from(depth)
        return depth > 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
