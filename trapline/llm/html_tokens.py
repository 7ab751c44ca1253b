"""Tokenize an HTML page into a flat sequence of tags and text blocks, each with the features used to score it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

# Matches a comment, a raw text element, a tag or a declaration, without backtracking.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")

# Decimal character references too long to be a valid code point, which Python's decoder would reject.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{20,};?")

# HTML elements by role: text blocks, block containers, void elements and boilerplate.
TEXT_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre td th tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article body center details div fieldset figure main section summary table".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS

# Elements implicitly closed by a sibling with the same tag, and elements whose text is skipped as non-prose.
SIBLING_TAGS = frozenset("dd dt li td th tr".split())
SKIPPED_TAGS = frozenset("audio button canvas object select svg template video".split())

# Keywords in a class, id or role that indicate boilerplate, and those that indicate the main content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice popup
    promo related replies search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Neutral keywords that only describe position or layout, as in "ad-slot" or "related-posts".
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container form inline item label left links list page
    panel posts reader right section site slot stories text top unit user wrap wrapper""".split()
)


class Token(NamedTuple):
    """A run of ``count`` tags or words. Word tokens hold the raw ``text`` of a numbered ``block`` or a hinted part of it.

    Features are scoring signals, not hard rules. ``main`` and ``outside`` mean inside or outside the article as marked
    by the page's semantic markup. Without such markup, words may be ``before headline``, or ``loose`` (directly in a
    container on a page that uses paragraphs). ``links`` means mostly link text. An enclosing element adds a hint such
    as ``tag:nav`` for its tag, ``name:ad`` if a class or id has only known keywords, as in "ad-slot", or
    ``part:search`` if it also has other words, as in "binary-search".
    """

    kind: str
    features: frozenset[str] = frozenset()
    count: int = 1
    text: str = ""
    block: int = -1


@dataclass(eq=False)
class _Element:
    name: str
    parent: _Element | None
    is_unread: bool = False
    hints: frozenset[str] = frozenset()
    is_called_article: bool = False
    is_main: bool = False
    has_headline: bool = False
    has_links: bool = False
    has_blocks: bool = False
    prose_words: int = 0

    def __post_init__(self) -> None:
        """Resolve the nearest ``block``, which owns the text, and the nearest ``scope``, which supplies its features."""
        is_block = self.parent is None or self.name in BLOCK_TAGS
        self.block = self if is_block else self.parent.block
        self.scope = self if is_block or self.hints else self.parent.scope

    @property
    def is_furniture(self) -> bool:
        return any(not hint.startswith("part:") for hint in self.hints)


class _PageParser:
    """Single-pass parser that collects a page's elements and tokens. Tolerates unclosed and unmatched tags."""

    def __init__(self, html: str) -> None:
        self.current = _Element("", None)
        self.elements, self.tokens = [self.current], []
        self._open = Counter()
        self._runs = []
        self._links = 0
        self._linked_words = 0
        position = 0
        for tag in MARKUP_PATTERN.finditer(html):
            self._text(html[position : tag.start()])
            position = tag.end()
            if tag["name"]:
                self._tag(
                    tag["name"].lower(), tag["attributes"], is_end=bool(tag["slash"])
                )
        self._text(html[position:])
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.prose_words += element.prose_words
            element.parent.has_headline |= element.has_headline
            element.parent.has_links |= element.has_links
            element.parent.has_blocks |= element.name in BLOCK_TAGS

    def _text(self, raw_text: str) -> None:
        if raw_text and not self.current.is_unread:
            text = unescape(
                OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._runs.append((self.current.scope, text))
            if self._open["a"]:
                self._links += 1
                self._linked_words += len(raw_text.split())

    def _end_block(self) -> None:
        word_count = len("".join(text for _, text in self._runs).split())
        block_id = len(self.tokens)
        is_link_dense = 2 * self._linked_words > word_count and not self._open["h1"]
        features = frozenset(["links"] * is_link_dense)
        if is_link_dense:
            self.current.has_links = True
            self.tokens.append((self.current, Token("link tag", features, self._links)))
        else:
            self.current.prose_words += word_count
        for scope, runs in groupby(self._runs if word_count else (), itemgetter(0)):
            text = "".join(text for _, text in runs)
            self.tokens.append(
                (scope, Token("word", features, len(text.split()), text, block_id))
            )
        self._runs, self._links, self._linked_words = [], 0, 0

    def _tag(self, name: str, attributes: str, is_end: bool) -> None:
        if name in BLOCK_TAGS:
            self._end_block()
        element = self._close(name) if is_end else self._start(name, attributes)
        if name in BLOCK_TAGS and not element.is_unread:
            self.tokens.append(
                (element, Token("text tag" if name in TEXT_TAGS else "box tag"))
            )

    def _close(self, name: str) -> _Element:
        element = self.current
        while self._open[name]:
            element, self.current = self.current, self.current.parent
            self._open[element.name] -= 1
            if element.name == name:
                break
        return element

    def _start(self, name: str, attributes: str) -> _Element:
        if name in BLOCK_TAGS and name != "br":
            self._close("p")
        if name in SIBLING_TAGS and self.current.name == name:
            self._close(name)
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_skipped = self.current.is_unread or is_hidden or name in SKIPPED_TAGS
        identifiers = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split()
        word_sets = [
            {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", ident)}
            for ident in identifiers
        ]
        has_article_keyword = any(ARTICLE_WORDS & words for words in word_sets)
        hints = self._hints(name, word_sets, has_article_keyword)
        should_track = (
            name in BLOCK_TAGS
            or "href" in attrs
            or is_skipped
            or hints
            or self._open[name]
        )
        if (
            name in VOID_TAGS
            or not should_track
            or (is_skipped and attributes.endswith("/"))
        ):
            return self.current
        self.current = _Element(
            name,
            self.current,
            is_skipped,
            hints,
            has_article_keyword,
            has_headline=name == "h1",
        )
        self.elements.append(self.current)
        self._open[name] += 1
        return self.current

    def _hints(
        self, name: str, word_sets: list[set[str]], has_article_keyword: bool
    ) -> frozenset[str]:
        """Return boilerplate hints. Nested articles count as comments; article headers hold the headline and are exempt."""
        hints = (
            {f"tag:{name}"}
            if name in BOILERPLATE_TAGS or (name == "article" and self._open[name])
            else set()
        )
        for words in () if name in ("html", "body") else word_sets:
            match_type = (
                "part"
                if words - BOILERPLATE_WORDS - LAYOUT_WORDS - ARTICLE_WORDS
                else "name"
            )
            hints.update(f"{match_type}:{word}" for word in words & BOILERPLATE_WORDS)
        if self._open["article"] or self._open["main"] or has_article_keyword:
            hints -= {"tag:header", "name:header", "part:header"}
        return frozenset(hints)


def _is_layout_wrapper(element: _Element, root: _Element) -> bool:
    """Return whether an element wraps the article, even if it is a form or has a class such as "with-sidebar"."""
    if element.name in BOILERPLATE_TAGS - {"form"} or not element.has_headline:
        return False
    return (
        element.name in ("article", "main")
        or 2 * element.prose_words > root.prose_words
    )


def _find_main_elements(root: _Element, candidates: list[_Element]) -> list[_Element]:
    """Find the article's elements by tag, falling back to a keyword match that wraps the headline and most prose."""
    for name in ("article", "main"):
        matches = [element for element in candidates if element.name == name]
        with_headline = [element for element in matches if element.has_headline]
        if (
            with_headline
            or 4 * sum(element.prose_words for element in matches) > root.prose_words
        ):
            return with_headline or matches
    return [
        element
        for element in candidates
        if element.is_called_article and _is_layout_wrapper(element, root)
    ][-1:]


def _propagate_hints(elements: list[_Element]) -> bool:
    """Propagate hints and ``is_main`` to descendants, and return whether the page has a main content element."""
    root, *descendants = elements
    for element in descendants:
        wraps_most_prose = (
            not element.is_furniture and 2 * element.prose_words > root.prose_words
        )
        element.hints = element.parent.hints | (
            set()
            if wraps_most_prose or _is_layout_wrapper(element, root)
            else element.hints
        )
    main_elements = _find_main_elements(
        root, [element for element in descendants if not element.is_furniture]
    )
    for element in main_elements:
        element.is_main = True
    for element in descendants:
        element.is_main |= element.parent.is_main
    return bool(main_elements)


def _add_structural_features(tokens: list[tuple[_Element, Token]]) -> list[Token]:
    """Add the features that need no semantic markup. Containers used as paragraphs are reclassified as text tags."""
    headline_idx = next(
        (i for i, (element, _) in enumerate(tokens) if element.name == "h1"), 0
    )
    prose = [
        (e.block.name, t.count)
        for e, t in tokens[headline_idx:]
        if t.text and not t.features and e.name != "h1"
    ]
    net_paragraph_words = sum(
        count if name in TEXT_TAGS else -count for name, count in prose
    )
    uses_paragraphs = net_paragraph_words >= 0 or prose[0][0] == "p"
    annotated = []
    for i, (element, token) in enumerate(tokens):
        if element.has_links and not element.prose_words:
            token = token._replace(features=frozenset(["links"]))
        elif token.text and i < headline_idx:
            token = token._replace(features=token.features | {"before headline"})
        elif token.text and uses_paragraphs and element.block.name not in TEXT_TAGS:
            token = token._replace(features=token.features | {"loose"})
        elif token.kind == "box tag" and not (uses_paragraphs or element.has_blocks):
            token = token._replace(kind="text tag")
        annotated.append(token)
    return annotated


def tokenize_page(html: str, use_semantic_markup: bool = True) -> list[Token]:
    """Return the page's tokens in order. If ``use_semantic_markup`` is false, only structural features are added.

    Boilerplate contributes only its outermost tags, so that a deeply nested ad cannot split an article.
    """
    page = _PageParser(html)
    if not use_semantic_markup:
        return _add_structural_features(page.tokens)
    if _propagate_hints(page.elements):
        tokens = [
            t._replace(features=t.features | {"main" if e.is_main else "outside"})
            for e, t in page.tokens
        ]
    else:
        tokens = _add_structural_features(page.tokens)
    return [
        token._replace(features=token.features | element.hints)
        for (element, _), token in zip(page.tokens, tokens)
        if token.text
        or not element.is_furniture
        or not (element.parent.is_furniture or token.kind == "link tag")
    ]
