"""Resolve the CSS cascade of a page's own style sheets for properties that affect visible text.

Supports type, class, id and attribute selectors with descendant and child combinators. Rules that
depend on anything else, such as hover state, siblings or screen width, are ignored.
Matching is top-down, so an element only needs its parent's match state, regardless of depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

# Style sheets inside comments or inert elements do not apply, so match those too and skip them.
_STYLE_OR_INERT_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(style|noscript|script|template|textarea|xmp)(\s[^<>]*)?>(.*?)(?:</\1|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_MEDIA_ATTRIBUTE = re.compile(r"""\smedia\s*=\s*["']?([^"']*)""", re.IGNORECASE)
_SCREEN_MEDIA = frozenset({"", "all", "screen", "only screen"})
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|list-style)(?:-type)?"
    r"\s*:\s*([\w-]+)[\w\s-]*(!\s*important)?"
)
_SELECTOR_PART = re.compile(
    r"""(?P<name>\*|[.#]?[\w-]+)|(?P<combinator>\s*>\s*|\s+)"""
    r"""|\[(?P<attribute>[\w-]+)(?:=["']?(?P<value>[^"'\[\]]*)["']?)?\]|(?P<unsupported>.)"""
)


class SelectorMatchState(NamedTuple):
    """Selector steps matched by an element (`own`), and by it or any ancestor (`inherited`)."""

    own: frozenset[_SelectorStep] = frozenset()
    inherited: frozenset[_SelectorStep] = frozenset()


class _Declaration(NamedTuple):
    """A CSS declaration. Sorts in cascade order, so the last one per property takes precedence."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    position: tuple[int, int]
    name: str
    value: str


@dataclass(eq=False)
class _SelectorStep:
    """A compound selector for an element whose parent or ancestor must match the step `after`."""

    traits: frozenset[str]
    after: _SelectorStep | None
    is_child: bool
    declarations: list[_Declaration] = field(default_factory=list)

    def matches(self, traits: frozenset[str], parent_state: SelectorMatchState) -> bool:
        ancestor_steps = parent_state.own if self.is_child else parent_state.inherited
        return self.traits <= traits and (
            self.after is None or self.after in ancestor_steps
        )


class StyleSheet:
    """The CSS rules of one page. Selectors with a common prefix share their steps."""

    def __init__(self, html: str) -> None:
        self._steps: dict[
            tuple[frozenset[str], _SelectorStep | None, bool], _SelectorStep
        ] = {}
        self._by_trait: dict[str, list[_SelectorStep]] = defaultdict(list)
        self._mentioned: set[str] = set()
        self._known: dict[
            tuple[frozenset[str], SelectorMatchState],
            tuple[list[_Declaration], SelectorMatchState],
        ] = {}
        for rule_index, (selectors, body) in enumerate(_iter_screen_rules(html)):
            if declarations := _parse_declarations(body, rule_index):
                for selector in selectors.split(","):
                    self._add(_parse_compound_selectors(selector), declarations)

    def style(
        self,
        tag: str,
        attributes: Mapping[str, str | None],
        parent_state: SelectorMatchState,
    ) -> tuple[dict[str, str], SelectorMatchState]:
        """Return an element's declared properties and the match state for styling its children."""
        declarations, state = [], parent_state
        if self._steps:
            key = (
                frozenset(
                    self._mentioned.intersection(
                        _iter_simple_selectors(tag, attributes)
                    )
                ),
                parent_state,
            )
            if key not in self._known:
                self._known[key] = self._match(*key)
            declarations, state = self._known[key]
        if inline := attributes.get("style"):
            declarations = sorted(
                declarations + _parse_declarations(inline, 0, is_inline=True)
            )
        return {decl.name: decl.value for decl in declarations}, state

    def _add(
        self,
        compounds: list[tuple[frozenset[str], bool]],
        declarations: list[_Declaration],
    ) -> None:
        step = None
        for traits, is_child in compounds:
            key = (traits, step, is_child)
            if key not in self._steps:
                self._steps[key] = _SelectorStep(*key)
                self._by_trait[max(traits, key=_specificity)].append(self._steps[key])
                self._mentioned |= traits
            step = self._steps[key]
        if step:
            specificity = _specificity(
                *(trait for traits, _ in compounds for trait in traits)
            )
            step.declarations += [
                decl._replace(specificity=specificity) for decl in declarations
            ]

    def _match(
        self, traits: frozenset[str], parent_state: SelectorMatchState
    ) -> tuple[list[_Declaration], SelectorMatchState]:
        candidates = (
            step for trait in traits for step in self._by_trait.get(trait, ())
        )
        matched = frozenset(
            step for step in candidates if step.matches(traits, parent_state)
        )
        sorted_decls = sorted(decl for step in matched for decl in step.declarations)
        cascaded = {decl.name: decl for decl in sorted_decls}
        inherited = (
            parent_state.inherited
            if matched <= parent_state.inherited
            else parent_state.inherited | matched
        )
        return list(cascaded.values()), SelectorMatchState(matched, inherited)


def _iter_screen_rules(html: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each rule that applies to all screens, in source order."""
    for tag, attributes, css in _STYLE_OR_INERT_MARKUP.findall(html):
        if tag.lower() != "style" or not all(
            map(_is_screen_media, _MEDIA_ATTRIBUTE.findall(attributes))
        ):
            continue
        # The prelude of each open block, or None if its enclosing block does not apply.
        preludes: list[str | None] = []
        parts = re.split(r"([{}])", _COMMENT.sub("", css))
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                applies = not preludes or _is_screen_media_rule(preludes[-1] or "")
                preludes.append(text.rpartition(";")[2].strip() if applies else None)
            elif preludes and (selectors := preludes.pop()):
                yield selectors, text


def _is_screen_media_rule(prelude: str) -> bool:
    return prelude.startswith("@media") and _is_screen_media(
        prelude.removeprefix("@media")
    )


def _is_screen_media(media: str) -> bool:
    return any(query.strip() in _SCREEN_MEDIA for query in media.lower().split(","))


def _parse_declarations(
    body: str, rule_index: int, is_inline: bool = False
) -> list[_Declaration]:
    return [
        _Declaration(
            bool(important), is_inline, (), (rule_index, decl_index), name, value
        )
        for decl_index, (name, value, important) in enumerate(
            _DECLARATION.findall(body.lower())
        )
    ]


def _parse_compound_selectors(selector: str) -> list[tuple[frozenset[str], bool]]:
    """Parse a selector into (simple selectors, is_child) steps, or return [] if unsupported."""
    steps: list[tuple[set[str], bool]] = [(set(), False)]
    for part in _SELECTOR_PART.finditer(selector.strip()):
        if part["unsupported"]:
            return []
        if part["combinator"]:
            steps.append((set(), ">" in part["combinator"]))
        elif name := part["name"]:
            steps[-1][0].add(name if name[0] in ".#" else name.lower())
        else:
            value = "" if part["value"] is None else f"={part['value']}"
            steps[-1][0].add(f"[{part['attribute'].lower()}{value}]")
    is_complete = all(traits for traits, _ in steps)
    return [(frozenset(traits), is_child) for traits, is_child in steps if is_complete]


def _iter_simple_selectors(
    tag: str, attributes: Mapping[str, str | None]
) -> Iterator[str]:
    """Yield every simple selector that matches an element."""
    yield from ("*", tag, f"#{attributes.get('id') or ''}")
    yield from (f".{name}" for name in (attributes.get("class") or "").split())
    for name, value in attributes.items():
        yield from (f"[{name}]", f"[{name}={value or ''}]")


def _specificity(*traits: str) -> tuple[int, int, int]:
    """Return the CSS specificity of simple selectors as (ids, classes and attributes, tags)."""
    prefixes = [trait[0] for trait in traits]
    n_ids, n_classes = prefixes.count("#"), prefixes.count(".") + prefixes.count("[")
    return n_ids, n_classes, len(prefixes) - n_ids - n_classes - prefixes.count("*")
