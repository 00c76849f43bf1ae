"""Flatten a web page into text blocks with features derived from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
# Elements, and keywords in class names, ids and roles, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer foot footer menu modal nav navbar navigation newsletter notice pagination popup related
    replies reply share sidebar signup social subscribe widget""".split()
)
# Elements and keywords for layout containers, which are boilerplate unless they wrap the article or its title.
LAYOUT_TAGS = frozenset({"form", "header"})
LAYOUT_WORDS = frozenset({"header", "masthead"})
CONTENT_WORDS = frozenset("article content entry main post story".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes and the containers that limit its scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Modifiers such as "has-sidebar", "tag-social" or "comments-open" do not identify an element's role.
_MODIFIER_NAME = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Zone(IntEnum):
    """A block's page region, ordered from least to most likely to hold main text. ``FURNITURE`` is boilerplate."""

    FURNITURE = 0
    OUTSIDE = 1
    UNMARKED = 2
    CONTENT = 3
    ARTICLE = 4


class TextBlock(NamedTuple):
    text: str
    n_words: int
    link_density: float
    is_heading: bool
    zone: Zone


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in page order, with character references decoded and whitespace collapsed.

    If the page marks an article or, failing that, a content region, other non-boilerplate text is ``OUTSIDE``.
    Word counts resolve two ambiguous cases:

    - An article with an ``h1`` is accepted even inside a wrapper such as "layout sidebar-right", provided the page
      marks no other content and the article is longer than the unmarked text.
    - Articles are treated as teasers when a longer content region has an ``h1`` and they do not.
    """
    page = _TextBlockParser(trusts_headline=False).read(html)
    if (
        _best_zone(page.blocks) <= Zone.UNMARKED
        and Zone.FURNITURE in page.headline_zones
    ):
        reparsed = _TextBlockParser(trusts_headline=True).read(html)
        if reparsed.n_words(Zone.ARTICLE) > page.n_words(Zone.UNMARKED):
            page = reparsed
    main_zone = _best_zone(page.blocks)
    if max(page.headline_zones, default=None) == Zone.CONTENT < main_zone:
        main_zone = max(Zone.ARTICLE, Zone.CONTENT, key=page.n_words)
    other_zones = (
        {Zone.UNMARKED, Zone.CONTENT, Zone.ARTICLE} - {main_zone}
        if main_zone > Zone.UNMARKED
        else set()
    )
    return [
        block._replace(zone=Zone.OUTSIDE) if block.zone in other_zones else block
        for block in page.blocks
    ]


def _best_zone(blocks: list[TextBlock]) -> Zone:
    return max(
        (block.zone for block in blocks if block.link_density < 0.5),
        default=Zone.UNMARKED,
    )


class _Element(NamedTuple):
    tag: str = ""
    zone: Zone = Zone.UNMARKED
    in_frame: bool = False
    is_silent: bool = False
    is_heading: bool = False


class _TextBlockParser(HTMLParser):
    """HTML parser that tracks open elements on a stack and tolerates missing or unmatched end tags."""

    def __init__(self, trusts_headline: bool):
        super().__init__(convert_charrefs=True)
        self.blocks: list[TextBlock] = []
        self.headline_zones: set[Zone] = set()
        self._trusts_headline = trusts_headline
        self._stack = [_Element()]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_parts: list[str] = []
        self._owner: _Element | None = None

    def read(self, html: str) -> _TextBlockParser:
        """Parse a complete page. As in a browser, an unterminated tag or comment is not treated as text."""
        self.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self.end_block()
        return self

    def n_words(self, zone: Zone) -> float:
        """Estimate the number of words in a zone, excluding link text."""
        return sum(
            block.n_words * (1 - block.link_density)
            for block in self.blocks
            if block.zone == zone
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            if not self._stack[-1].is_silent or self._stack[-1].tag == "p":
                self.end_block()
                self._close("p")
            self._close_sibling(tag)
            if tag == "h1" and self._trusts_headline:
                self._reclaim_article()
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self._parts.append(" ")
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._stack))
            self._stack.append(_build_child_element(self._stack[-1], tag, dict(attrs)))
        if tag == "h1":
            self.headline_zones.add(self._stack[-1].zone)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in BLOCK_TAGS and not self._stack[-1].is_silent:
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_silent:
            return
        self._parts.append(data)
        if self._depths["a"]:
            self._link_parts.append(data)
        if self._owner is None and data.strip():
            self._owner = element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a comment, as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if owner := self._owner:
            words = "".join(self._parts).split()
            text = " ".join(words)
            link_chars = sum(map(len, "".join(self._link_parts).split()))
            is_title = owner.is_heading and owner.zone > Zone.UNMARKED
            zone = Zone.FURNITURE if owner.in_frame and not is_title else owner.zone
            link_density = link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                TextBlock(text, len(words), link_density, owner.is_heading, zone)
            )
        self._parts, self._link_parts, self._owner = [], [], None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants."""
        if depths := self._depths[tag]:
            for _ in range(len(self._stack) - depths[-1]):
                self._depths[self._stack.pop().tag].pop()

    def _reclaim_article(self) -> None:
        """Reclassify the open article as ``ARTICLE`` unless a boilerplate tag is open. Applies once per page."""
        if self._depths["article"] and not self._innermost(BOILERPLATE_TAGS):
            start = self._depths["article"][-1]
            self._stack[start:] = [
                element._replace(zone=Zone.ARTICLE) for element in self._stack[start:]
            ]
            self._trusts_headline = False

    def _close_sibling(self, tag: str) -> None:
        siblings, containers = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if siblings and (depth := self._innermost(siblings)) > self._innermost(
            containers
        ):
            self._close(self._stack[depth].tag)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )


def _build_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    """Derive an element's parser state from its parent, tag and attributes."""
    words, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        words = {
            word.lower() for word in _NAME_WORD.findall(_MODIFIER_NAME.sub("", names))
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )

    zone, in_layout = parent.zone, parent.in_frame
    if tag == "main" or attributes.get("role") == "main":
        # A page has a single main element, so treat it as content regardless of its wrappers.
        zone, in_layout = max(zone, Zone.CONTENT), False
    elif tag in BLOCK_TAGS:
        is_inner_form = tag == "form" and zone == Zone.ARTICLE
        if (
            zone == Zone.FURNITURE
            or tag in BOILERPLATE_TAGS
            or words & BOILERPLATE_WORDS
            or is_inner_form
        ):
            zone = Zone.FURNITURE
        elif tag == "article":
            zone, in_layout = Zone.ARTICLE, False
        elif tag in LAYOUT_TAGS or words & LAYOUT_WORDS:
            in_layout = True
        elif words & CONTENT_WORDS:
            zone = max(zone, Zone.CONTENT)
            in_layout = in_layout and parent.tag != "form"
    is_inline_advert = tag not in BLOCK_TAGS and bool(words & ADVERT_WORDS)
    skip_text = (
        parent.is_silent or is_hidden or is_inline_advert or tag in NON_TEXT_TAGS
    )
    is_heading = tag in HEADING_TAGS or (parent.is_heading and tag not in BLOCK_TAGS)
    return _Element(tag, zone, in_layout, skip_text, is_heading)
