"""Parse possibly malformed HTML into text blocks that reference their enclosing element."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# HTML tag categories: void (no end tag), inline, ignored (content is not rendered as text) and
# boilerplate (surrounds the main content).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Attribute keywords that indicate an advert, any boilerplate, an article, or a layout modifier.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_ADVERT_WORDS = set(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts promo sponsor "
    "sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup related replies reply search share sharing "
    "sidebar social subscribe toolbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_LAYOUT_WORDS = {"category", "has", "no", "open", "tag", "with", "without"}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Start tag -> (open tags that it implicitly closes, containers that limit the search scope).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """A block-level element. Elements with equal tags and classes from the root share a `path`."""

    tag: str
    parent: Element | None
    path: int
    is_furniture: bool

    def lineage(self) -> list[Element]:
        """Return this element and its ancestors, nearest first."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


@dataclass(eq=False, slots=True)
class Block:
    """A run of text between block-level tags. `link_chars` counts its characters inside links."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements (root first) and visible text blocks, in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _has_attribute_keyword(
    attributes: dict[str, str | None], keywords: set[str]
) -> bool:
    # aria-label is free text, so the whole value must match a keyword.
    if (attributes.get("aria-label") or "").lower() in keywords:
        return True
    for name in " ".join(
        attributes.get(key) or "" for key in _NAMING_ATTRIBUTES
    ).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & _ARTICLE_WORDS:
            words.discard("header")
        if words & keywords and not words & _LAYOUT_WORDS:
            return True
    return False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", None, 0, False)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag, enclosing block-level element, whether its text is ignored).
        self._open = [("", self.elements[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._paths: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._link_chars = 0
        self._anchor_is_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1][2]:
                self.end_block()
            return
        is_inline = (
            tag in _INLINE_TAGS or tag in _IGNORED_TAGS or bool(self._depths["svg"])
        )
        if not is_inline:
            self._close(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

        _, element, is_ignored = self._open[-1]
        attributes = dict(attrs)
        # In source code, a class such as "comment" is syntax highlighting, not boilerplate.
        check_keywords = tag not in HEADINGS and not (
            self._depths["pre"] or self._depths["code"]
        )
        has_keyword = (
            bool(attrs)
            and check_keywords
            and _has_attribute_keyword(attributes, self._marks_for(tag))
        )
        if tag == "a":
            self._anchor_is_link = "href" in attributes or not attributes.keys() & {
                "name",
                "id",
            }
        is_ignored |= (
            tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or (is_inline and has_keyword)
        )
        if not is_inline and not is_ignored:
            self.end_block()
            path_key = (
                element.path,
                tag,
                *_NAME_WORD.findall(attributes.get("class") or ""),
            )
            path = self._paths.setdefault(path_key, len(self._paths) + 1)
            is_boilerplate = tag in _BOILERPLATE_TAGS or (
                has_keyword and tag not in ("html", "body")
            )
            effective_tag = "main" if attributes.get("role") == "main" else tag
            element = Element(effective_tag, element, path, is_boilerplate)
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_ignored))

    def handle_endtag(self, tag: str) -> None:
        _, element, _ = self._open[self._innermost((tag,))]
        # A misnested formatting end tag does not close the blocks that were opened inside it.
        if tag not in _INLINE_TAGS or tag == "a" or element is self._open[-1][1]:
            self._close(tuple(HEADINGS) if tag in HEADINGS else (tag,))

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            if self._depths["a"] and self._anchor_is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...]>` like a browser; the base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(self._open[-1][1], text, self._link_chars))
            self._parts, self._link_chars = [], 0

    def _marks_for(self, tag: str) -> set[str]:
        """Return a tag's boilerplate keywords. Mid-sentence links match only advert keywords."""
        is_in_sentence = (
            tag == "a" and self._parts and self._parts[-1].rstrip()[-1:].isalpha()
        )
        return _ADVERT_WORDS if is_in_sentence else _BOILERPLATE_WORDS

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        """Close the innermost of `tags`, along with any tags still open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            if self._open[depth - 1][1] is not self._open[-1][1]:
                self.end_block()
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()
