"""Tokenize HTML into a flat sequence of tags and text nodes, each annotated with its context.

The tokenizer runs in linear time and accepts any input, including unclosed or misnested elements.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements grouped by layout behaviour.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre br hr ul ol li dl dt dd".split()
)
BLOCKS = TEXT_BLOCKS | frozenset(
    """html head body main article section div center header footer nav aside menu form fieldset
    legend dialog details summary address figure figcaption hgroup table caption thead tbody tfoot
    tr th td""".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd tr th td".split())

# Elements and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "header footer nav aside menu form button select label dialog svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead header
    footer contentinfo copyright sidebar aside complementary widget related recommended share
    sharing social ad ads advert adverts advertisement banner promo sponsor sponsored notice alert
    cookie cookies consent popup modal newsletter subscribe signup login search comment comments
    reply replies""".split()
)
_STATE_WORDS = frozenset("has with without no is tag category".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Context(NamedTuple):
    """A token's nearest enclosing block, role and semantic markup level.

    `role` is "prose", "link" or "furniture" (boilerplate). `marked` is 1 inside `main`, 2 inside
    `article`, and 0 otherwise.
    """

    block: str = "body"
    role: str = "prose"
    marked: int = 0


_HIDDEN = Context(role="hidden")


class Token(NamedTuple):
    """Either a tag, such as `p` or `/p`, or a decoded text node."""

    tag: str
    text: str
    context: Context


def tokenize(html: str) -> list[Token]:
    """Tokenize HTML, skipping comments, scripts, styles, the title and hidden elements."""
    tokens = []
    elements = _OpenElements()
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            tokens.append(
                Token(
                    "",
                    _decode_entities(html[position : match.start()]),
                    elements.context,
                )
            )
        position = match.end()
        _, slash, name, attributes = match.groups()
        if name:
            name = name.lower()
            context = elements.close(name) if slash else elements.open(name, attributes)
            tokens.append(Token(slash + name, "", context))
    if position < len(html):
        tokens.append(Token("", _decode_entities(html[position:]), elements.context))
    return [token for token in tokens if token.context is not _HIDDEN]


def blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield (start token index, exclusive end index, text) for each non-boilerplate text block."""
    parts, start, end = [], None, None
    for index, (tag, text, context) in enumerate([*tokens, Token("p", "", Context())]):
        if text and context.role != "furniture":
            parts.append(text)
            if not text.isspace():
                start = index if start is None else start
                end = index + 1
        elif tag.lstrip("/") in BLOCKS:
            if start is not None:
                yield start, end, " ".join("".join(parts).split())
            parts, start = [], None


class _OpenElements:
    def __init__(self):
        self.context = Context()
        self._stack, self._open = [], Counter()

    def open(self, name: str, attributes: str) -> Context:
        """Open an element and return its inner context."""
        if name in BLOCKS and name != "br":
            self.close("p")
        if name == "a" or name in _CLOSED_BY_SIBLING and name == self.context.block:
            self.close(name)
        inner_context = _child_context(self.context, name, attributes)
        if name not in _VOID_ELEMENTS and (
            name in BLOCKS or name == "a" or not attributes.endswith("/")
        ):
            self._stack.append((name, self.context))
            self._open[name] += 1
            self.context = inner_context
        return inner_context

    def close(self, name: str) -> Context:
        """Close an element, if it is open, and return its inner context."""
        inner_context, closed_tag = self.context, None
        while self._open[name] and closed_tag != name:
            inner_context = self.context
            closed_tag, self.context = self._stack.pop()
            self._open[closed_tag] -= 1
        return inner_context


@lru_cache(maxsize=1024)
def _child_context(outer: Context, name: str, attributes: str) -> Context:
    parsed_attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", "")
    if outer == _HIDDEN or is_hidden and name not in ("html", "body"):
        return _HIDDEN
    block = name if name in BLOCKS else outer.block
    if name == "main" or parsed_attrs.get("role") == "main":
        return Context(block, "prose", max(outer.marked, 1))
    if outer.role == "furniture" or _is_boilerplate(
        name, parsed_attrs, in_article=outer.marked == 2
    ):
        return Context(block, "furniture", outer.marked)
    role = "link" if name == "a" else outer.role
    return Context(block, role, 2 if name == "article" else outer.marked)


def _is_boilerplate(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    if name in ("html", "body"):
        return False
    indicators = {name} & _BOILERPLATE_ELEMENTS
    for label in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
        if not words & _STATE_WORDS:
            indicators |= words & _BOILERPLATE_WORDS
    # A header inside an article contains the headline, so it is not boilerplate.
    return bool(indicators - {"header"} if in_article else indicators)


def _decode_entities(text: str) -> str:
    # Truncate long numeric references first: Python rejects integers with thousands of digits.
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
