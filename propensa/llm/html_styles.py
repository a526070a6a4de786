"""Resolve the CSS cascade of a page's embedded and inline styles to determine its visible text.

A rule applies if its selector is a tag, a class, an id, or a tag with one class or id. Any other
rule is conditional on ancestors, the screen or pointer state. Conditional rules never hide text,
and the style sheet does not hide an element that one might show, so ambiguous text is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

from propensa.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|flex-direction|visibility|white-space)\s*+:"
    r"\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_PLAIN_SELECTOR = re.compile(r"([\w-]*+)([.#][\w-]++)?")
_CONDITION = re.compile(r"\([^)]*+\)?|\[[^\]]*+\]?|:[\w-]*+")
_NAME = re.compile(r"[.#]?[\w-]++|[\s>+~*]")
_HIDDEN_VALUES = defaultdict(set, display={"none"}, visibility={"hidden", "collapse"})
_UNIVERSAL_SELECTOR = "*"
_SPECIFICITY = {"": 0, ".": 10, "#": 100}
_INLINE_SPECIFICITY = 1000


class _Declaration(NamedTuple):
    """A CSS declaration. For the same property, the greater tuple takes precedence."""

    important: bool
    specificity: int
    order: int
    value: str


class StyleSheet:
    """CSS rules indexed by selector, so lookup cost per element is independent of rule count."""

    def __init__(self, sources: Iterable[str]) -> None:
        self._by_selector: dict[str, dict[str, _Declaration]] = defaultdict(dict)
        self._maybe_shown: dict[str, set[str]] = defaultdict(set)
        for order, (selectors, body, is_nested) in enumerate(
            chain(*map(_parse_rules, sources))
        ):
            declarations = _parse_declarations(body, 0, order)
            for selector in (
                map(str.strip, selectors.split(",")) if declarations else ()
            ):
                if not is_nested and (match := _PLAIN_SELECTOR.fullmatch(selector)):
                    tag, name = match[1].lower(), match[2] or ""
                    specificity = bool(tag) + _SPECIFICITY[name[:1]]
                    weighted = {
                        prop: d._replace(specificity=specificity)
                        for prop, d in declarations.items()
                    }
                    _apply_cascade(self._by_selector[tag + name], weighted)
                else:
                    for prop in (
                        prop
                        for prop, d in declarations.items()
                        if d.value not in _HIDDEN_VALUES[prop]
                    ):
                        self._maybe_shown[prop].add(_get_key_selector(selector))

    def values(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property declared for the element."""
        attributes = element.attributes
        cascaded = _parse_declarations(
            attributes.get("style", ""), _INLINE_SPECIFICITY, 0
        )
        if self._by_selector:
            names = [f".{name}" for name in attributes.get("class", "").split()]
            names += [f"#{attributes['id']}"] if "id" in attributes else []
            selectors = {
                _UNIVERSAL_SELECTOR,
                element.tag,
                *names,
                *(element.tag + n for n in names),
            }
            ambiguous_props = {
                prop for prop, shown in self._maybe_shown.items() if shown & selectors
            }
            for selector in selectors:
                for prop, declaration in self._by_selector.get(selector, {}).items():
                    if (
                        prop not in ambiguous_props
                        or declaration.value not in _HIDDEN_VALUES[prop]
                    ):
                        _apply_cascade(cascaded, {prop: declaration})
        return {prop: declaration.value for prop, declaration in cascaded.items()}


def _parse_rules(source: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its body and whether it is nested, e.g. inside ``@media``."""
    parts = re.split(r"([{}])", _COMMENT.sub("", source) + "}")
    selector_stack = []
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            yield selector_stack.pop(), text, bool(selector_stack)


def _parse_declarations(
    body: str, specificity: int, order: int
) -> dict[str, _Declaration]:
    matches = sorted(
        _DECLARATION.findall(body.lower()), key=lambda match: bool(match[2])
    )
    return {
        prop: _Declaration(bool(important), specificity, order, value)
        for prop, value, important in matches
    }


def _apply_cascade(
    cascaded: dict[str, _Declaration], candidates: dict[str, _Declaration]
) -> None:
    for prop, declaration in candidates.items():
        cascaded[prop] = max(cascaded.get(prop, declaration), declaration)


def _get_key_selector(selector: str) -> str:
    """Return a tag, class or id required of every element matching the selector, or ``*``."""
    names = _NAME.findall(_CONDITION.sub("", selector))
    name = names[-1].strip().strip(">+~") if names else ""
    return name if name.startswith((".", "#")) else name.lower() or _UNIVERSAL_SELECTOR
