"""Tokenize HTML, including malformed markup, into a flat sequence of tags and text runs."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

WORD = "word in "
LINK_WORD = "linked word"
CLUTTER = "clutter"

# Inline elements don't break a line, void elements have no content, and boilerplate is never part of an article.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp script "
    "small span strike strong style sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Keywords in a class, id or role attribute that identify menus, notices, ads and user comments.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
# Tags, classes, ids and roles that identify an article or the main content area that contains it.
_CONTAINERS = {
    **dict.fromkeys(["article", "entry", "post", "story"], "article"),
    **dict.fromkeys(["content", "main", "main-content"], "main"),
}
# A name such as "has-sidebar" describes the layout or the topic, not the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


class Token(NamedTuple):
    """A tag such as ``p`` or ``/p``, the start of a boilerplate element (``CLUTTER``), or a text run.

    A text run's ``kind`` is ``LINK_WORD``, or ``WORD`` followed by the tag name of its enclosing block. ``container``
    is the (role, offset) of the enclosing article, or else the main content area. Tokens in boilerplate are ``hidden``.
    """

    kind: str
    container: tuple[str, int] | None = None
    hidden: bool = False
    breaks_line: bool = False
    text: str = ""
    words: int = 0


class _Element(NamedTuple):
    name: str
    block: str
    container: tuple[str, int] | None
    hidden: bool


def tokenize(page: str) -> list[Token]:
    """Tokenize a page. If all words are hidden (e.g. by an unclosed menu), retry with ``article`` tags visible."""
    tokens = _tokenize(page, ("main",))
    has_visible_words = any(token.words and not token.hidden for token in tokens)
    return tokens if has_visible_words else _tokenize(page, ("article", "main"))


def _tokenize(page: str, always_visible_tags: tuple[str, ...]) -> list[Token]:
    tokens, stack, open_counts, position = (
        [],
        [_Element("", "body", None, False)],
        defaultdict(int),
        0,
    )

    def add_text(end: int) -> None:
        if end > position:
            text = _decode_entities(page[position:end])
            parent = stack[-1]
            kind = LINK_WORD if open_counts["a"] else WORD + parent.block
            tokens.append(
                Token(
                    kind,
                    parent.container,
                    parent.hidden,
                    False,
                    text,
                    len(text.split()),
                )
            )

    for markup in _MARKUP.finditer(page):
        add_text(markup.start())
        position, tag, parent = markup.end(), (markup["name"] or "").lower(), stack[-1]
        if not tag:
            continue
        is_block = tag not in _INLINE_TAGS
        if markup["closing"]:
            # An end tag implicitly closes any unclosed descendants.
            element = parent
            target_count = open_counts[tag] - 1
            while open_counts[tag] > target_count >= 0:
                element = stack.pop()
                open_counts[element.name] -= 1
            tokens.append(
                Token("/" + tag, stack[-1].container, element.hidden, is_block)
            )
            continue
        in_article = parent.container is not None and parent.container[0] == "article"
        role = _classify_element(tag, markup["attributes"], in_article)
        hidden = tag not in always_visible_tags and (parent.hidden or role == CLUTTER)
        kind = CLUTTER if hidden and not parent.hidden else tag
        tokens.append(Token(kind, parent.container, hidden and parent.hidden, is_block))
        if tag not in _VOID_TAGS and not markup["attributes"].endswith("/"):
            container = (
                (role, position)
                if role and not (hidden or in_article)
                else parent.container
            )
            stack.append(
                _Element(tag, tag if is_block else parent.block, container, hidden)
            )
            open_counts[tag] += 1
    add_text(len(page))
    return tokens


def _classify_element(tag: str, attributes: str, in_article: bool) -> str | None:
    """Classify an element as ``CLUTTER``, ``article``, ``main`` or ``None`` based on its tag and attributes."""
    if tag in _BOILERPLATE_TAGS:
        return None if tag == "header" and in_article else CLUTTER
    if not attributes or tag in ("html", "body", "main"):
        return _CONTAINERS.get(tag)
    attr_values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role")
    ).split()
    keywords = (
        word
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in re.split("[-_]", name)
    )
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or not _BOILERPLATE_NAMES.isdisjoint(keywords):
        return CLUTTER
    candidates = [tag, *names] if tag in ("div", "section", "td") else [tag]
    return next((_CONTAINERS[name] for name in candidates if name in _CONTAINERS), None)


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric references too long for ``int`` are outside the Unicode range and become U+FFFD."""
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
    )
