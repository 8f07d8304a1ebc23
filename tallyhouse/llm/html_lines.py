"""Parse HTML into text lines with tag counts, using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag names, grouped by their role in text extraction.
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _names(
    "article aside center div footer form header main nav section td"
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | _CONTAINER_TAGS
    | _names(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr "
        "legend li menu ol p pre summary table tbody tfoot th thead tr ul"
    )
)
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _names(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video"
)
_BOILERPLATE_TAGS = _names("aside dialog footer form menu nav")
_DOCUMENT_TAGS = _names("html head body")
# Maps a start tag to the elements it implicitly closes when they are on top of the stack.
_IMPLIED_END_TAGS = {
    "li": _names("li"),
    "dd": _names("dd dt"),
    "dt": _names("dd dt"),
    "td": _names("td th"),
    "th": _names("td th"),
    "tr": _names("td th tr"),
}

# ARIA roles and class/id tokens that identify boilerplate.
_BOILERPLATE_ROLES = _names(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _names(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer "
    "gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget"
)
# Class names with these tokens (e.g. "has-sidebar") describe a layout or topic and are ignored.
_MODIFIER_WORDS = _names("and category has no tag with without")

# Matches the full text of headings that introduce comments, ads or recommendations.
_BOILERPLATE_HEADING_RE = re.compile(
    r"(\d+ |readers?'? |user )?comments?( \(\d+\))?:?|\d+ (replies|responses)"
    r"|leave a (comment|reply)|advertisement|sponsored( content| links)?"
    r"|related (articles|posts|stories)|you (may|might) also like",
    re.IGNORECASE,
)

_MARKUP_START_RE = re.compile(r"<[a-zA-Z/!?]")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning ``first_line`` (inclusive) to ``end_line`` (exclusive).

    ``container`` is the nearest enclosing layout element and ``article`` is the outermost enclosing
    article element; either can be the element itself.
    """

    tag: str
    parent: "Element | None"
    first_line: int
    end_line: int | None = None
    css_class: str = ""
    container: "Element | None" = None
    article: "Element | None" = None
    is_furniture: bool = False
    is_header: bool = False
    is_muted: bool = False
    holds_main: bool = False


class Line(NamedTuple):
    """One block's text, with its link counts and the number of ``tags`` since the previous line."""

    text: str
    tags: int
    links: int
    link_chars: int
    element: Element

    @property
    def is_headline(self) -> bool:
        """Whether this line is an ``h1`` heading."""
        return self.element.tag == "h1"


def extract_visible_lines(html: str) -> list[Line]:
    """Return a page's visible lines in document order, tolerating malformed markup."""
    parser = _LineParser()
    parser.feed(_repair_unterminated_markup(html))
    parser.close()
    return parser.lines


def _repair_unterminated_markup(html: str) -> str:
    """Repair unterminated markup, where each occurrence would make the parser scan the whole page.

    A truncated trailing tag is dropped, as in a browser. Unclosed comments end at the next ``>``,
    as do marked sections, which some parser versions fail on.
    """
    if truncated_tag := _MARKUP_START_RE.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    head, separator, tail = html.rpartition("-->")
    return (head + separator + tail.replace("<!--", "<! ")).replace("<![", "<! ")


class _LineParser(HTMLParser):
    """Builds lines using a stack of open blocks and of inline elements whose text is ignored."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("body", None, 0)
        root.container = root
        self.lines: list[Line] = []
        self._open = [root]
        self._elements = []
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in HEADING_TAGS:
            # Heading ids are slugs of their text (e.g. "related-work"), not boilerplate markers.
            attributes.pop("id", None)
        if self._open_tags["pre"]:
            # Syntax highlighting uses class names such as "comment" that look like boilerplate.
            attributes.pop("class", None)
        if tag == "body":
            self._close("title")
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        self._tags += 1
        if tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        is_boilerplate = tag in _BOILERPLATE_TAGS or _has_boilerplate_attributes(
            attributes
        )
        is_ignored = (
            tag in _NON_TEXT_TAGS or _is_hidden(attributes) or self._open[-1].is_muted
        )
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes, is_boilerplate, is_ignored)
        elif is_ignored or is_boilerplate:
            self._push(tag).is_muted = True

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag == "a":
            self._in_link = False
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_muted:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._open:
            self._close_innermost()
        self._mark_by_headings()
        self._pass_marks_down()

    def _mark_by_headings(self) -> None:
        """Flag elements that start with a heading such as "3 comments" as boilerplate."""
        for i, line in enumerate(self.lines):
            if line.element.tag in HEADING_TAGS and _BOILERPLATE_HEADING_RE.fullmatch(
                line.text
            ):
                ancestor = line.element.parent
                while (
                    ancestor.parent is not None
                    and ancestor.first_line == i
                    and not line.is_headline
                ):
                    ancestor.is_furniture, ancestor = True, ancestor.parent

    def _pass_marks_down(self) -> None:
        """Propagate boilerplate and header flags to descendants, clearing them on page wrappers.

        A wrapper contains the main content, or all headlines and most of the text. A form that
        encloses an entire page with a heading also counts as one.
        """
        cum_chars = [0, *accumulate(len(line.text) for line in self.lines)]
        cum_headlines = [0, *accumulate(line.is_headline for line in self.lines)]
        has_heading = any(line.element.tag in HEADING_TAGS for line in self.lines)
        for element in self._elements:
            start = element.first_line
            end = element.end_line
            parent = element.parent
            has_all_headlines = (
                cum_headlines[end] - cum_headlines[start] == cum_headlines[-1] > 0
            )
            has_most_text = (
                2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
                and element.tag != "header"
            )
            is_page_form = (
                element.tag == "form" and has_heading and end - start == len(self.lines)
            )
            if (
                element.holds_main
                or (has_all_headlines and has_most_text)
                or is_page_form
            ):
                element.is_furniture = element.is_header = False
            element.is_furniture |= parent.is_furniture
            element.is_header |= parent.is_header

    def _open_block(
        self,
        tag: str,
        attributes: dict[str, str],
        is_boilerplate: bool,
        is_ignored: bool,
    ) -> None:
        element = self._push(tag)
        element.css_class, element.is_muted = attributes.get("class", ""), is_ignored
        element.is_header = tag == "header" or "header" in _tokenize_attributes(
            attributes
        )
        # Treat a nested article as a reader comment.
        element.is_furniture = is_boilerplate or (
            tag == "article" and element.article is not None
        )
        if tag in _CONTAINER_TAGS:
            element.container = element
        if tag == "article" and element.article is None:
            element.article = element
        if tag == "main" or attributes.get("role") == "main":
            _mark_main(element)
        elif tag == "h1":
            _mark_main(element.article)

    def _push(self, tag: str) -> Element:
        parent = self._open[-1]
        element = Element(tag, parent, len(self.lines))
        element.container, element.article = parent.container, parent.article
        self._open.append(element)
        self._elements.append(element)
        self._open_tags[tag] += 1
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def _close_innermost(self) -> str:
        element = self._open.pop()
        element.end_line = len(self.lines)
        self._open_tags[element.tag] -= 1
        # An unclosed link ends with its enclosing boilerplate element or list item.
        self._in_link &= not (element.tag in _BOILERPLATE_TAGS or element.tag == "li")
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._tags, self._links, self._link_chars, self._open[-1])
            )
            self._tags = 0
        self._parts, self._links, self._link_chars = [], 0, 0


def _mark_main(element: Element | None) -> None:
    while element is not None and not element.holds_main:
        element.holds_main, element = True, element.parent


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "itemprop")
    ).split()
    token_sets = (
        {token.lower() for token in _NAME_WORD_RE.findall(name)} for name in names
    )
    return set().union(
        *(tokens for tokens in token_sets if not tokens & _MODIFIER_WORDS)
    )


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    if not attributes:
        return False
    name_matches = not _BOILERPLATE_WORDS.isdisjoint(_tokenize_attributes(attributes))
    label_matches = attributes.get("aria-label", "").lower() in _BOILERPLATE_WORDS
    return name_matches or label_matches or attributes.get("role") in _BOILERPLATE_ROLES


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
