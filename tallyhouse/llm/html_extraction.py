"""Main content extraction from HTML by text-to-tag ratio (after Weninger, Hsu and Han, 2010).

Each line is scored by its text-to-tag ratio, which is high in prose and low in menus. The ratios
are Gaussian-smoothed and thresholded to separate content from boilerplate. The content lines then
determine a region of the page, which is kept whole to preserve headings and short paragraphs
between longer ones.
"""

import re
from bisect import bisect_left
from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.html_lines import HEADING_TAGS, Element, Line, extract_visible_lines
from tallyhouse.llm.tasks import sanitize_text, with_computed_columns

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING_SIGMA = 1.0

# Lines above this link density count as navigation, unless they are paragraphs or headings.
_LINK_DENSITY_THRESHOLD = 0.7

# Separators between the items of a single-line menu.
_MENU_SEPARATOR_RE = re.compile(r"[|·•»›]| [/>] ")

# Score multiplier for content that contains a headline or has one within this many lines above it.
_HEADLINE_WEIGHT = 4
_MAX_HEADLINE_DISTANCE = 3


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` with each page's article, excluding menus, ads, notices, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null pages, empty pages and pages with no article yield an empty string.
    Pages are never truncated, and no shuffle is needed. All rows, including duplicates, keep their
    other columns; an existing ``text`` column is overwritten. Empty input yields empty output.
    """

    def extract_batch(batch: pa.Array) -> dict:
        return {"text": pa.array(map(main_text, batch.to_pylist()), pa.string())}

    return with_computed_columns(
        pages, sanitize_text(html), extract_batch, "text string"
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    lines = extract_visible_lines(html)
    prose_chars = np.array([_count_prose_chars(line) for line in lines], float)
    if not prose_chars.any():
        return ""
    ratios = gaussian_smooth(
        prose_chars / np.maximum([line.tags for line in lines], 1), SMOOTHING_SIGMA
    )
    is_content = (prose_chars > 0) & (
        ratios >= cluster_threshold(ratios[prose_chars > 0])
    )
    region = [
        line for line in _select_main_content(lines, is_content) if _is_prose(line)
    ]
    # Drop header lines that do not count as prose, unless the line is the region's only headline.
    headlines = [line for line in region if line.is_headline]
    return "\n".join(
        line.text for line in region if _count_prose_chars(line) or headlines == [line]
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) decision boundary, with the boilerplate centroid fixed at zero."""
    threshold = values.mean() / 2
    while (new_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = new_threshold
    return threshold


def _is_prose(line: Line) -> bool:
    """Return whether a line is outside both boilerplate elements and link lists."""
    is_menu = line.links > 1 and _MENU_SEPARATOR_RE.search(line.text)
    allows_links = (
        line.element.tag == "p" and not is_menu
    ) or line.element.tag in HEADING_TAGS
    is_link = line.link_chars > _LINK_DENSITY_THRESHOLD * (
        len(line.text) - line.text.count(" ")
    )
    return not line.element.is_furniture and (allows_links or not is_link)


def _count_prose_chars(line: Line) -> int:
    if line.element.is_header and not (
        line.element.article and line.element.tag in HEADING_TAGS
    ):
        return 0
    return max(len(line.text) - line.link_chars, 1) if _is_prose(line) else 0


def _get_container(line: Line) -> Element:
    """Return the container a line counts towards, treating a single-line div as a paragraph."""
    element = line.element
    if element.article is not None:
        return element.article
    is_paragraph = element.tag == "div" and element.end_line - element.first_line == 1
    if is_paragraph and element.parent.container.parent is not None:
        return element.parent.container
    return element.container


def _select_main_content(lines: list[Line], is_content: np.ndarray) -> list[Line]:
    """Return the lines of the top-scoring container, its matching siblings and its headline."""
    headlines = [
        i
        for i, line in enumerate(lines)
        if line.is_headline and _count_prose_chars(line)
    ]

    def find_headline(start: int, end: int) -> int | None:
        """Return the index of the first headline in a range, falling back to one just above it."""
        pos = bisect_left(headlines, start)
        candidates = headlines[pos : pos + 1] + headlines[max(pos - 1, 0) : pos]
        return next(
            (i for i in candidates if start - _MAX_HEADLINE_DISTANCE <= i < end), None
        )

    def score_container(element: Element) -> tuple[bool, int]:
        """Return a sort key that ranks an article with a headline highest, regardless of length."""
        headline = find_headline(element.first_line, element.end_line)
        is_titled_article = (
            headline is not None and lines[headline].element.article is element
        )
        return is_titled_article, content_chars[element] * (
            1 if headline is None else _HEADLINE_WEIGHT
        )

    containers = list(map(_get_container, lines))
    content_chars = Counter()
    for i in np.flatnonzero(is_content):
        content_chars[containers[i]] += len(lines[i].text)
    best = max(
        [*content_chars, *(containers[i] for i in headlines)], key=score_container
    )
    if best.article is not None:
        return lines[best.first_line : best.end_line]

    is_selected = [
        _is_continuation(best, container, container in content_chars)
        for container in containers
    ]
    content_indices = np.flatnonzero(is_selected & is_content)
    chars_by_signature = Counter()
    for i in content_indices:
        chars_by_signature[_element_signature(lines[i])] += len(lines[i].text)
    dominant_signature = max(chars_by_signature, key=chars_by_signature.__getitem__)

    def extends_region(i: int) -> bool:
        """Accept paragraphs, sections and tables, but not lines in an unrelated container."""
        container = lines[i].element.container
        if is_selected[i]:
            return (
                container is containers[i]
                or _element_signature(lines[i]) == dominant_signature
            )
        return container.tag != "div" and best.first_line <= i < best.end_line

    content_indices = [i for i in content_indices if extends_region(i)]
    start = min(takewhile(extends_region, range(content_indices[0], -1, -1)))
    end = max(takewhile(extends_region, range(content_indices[-1], len(lines)))) + 1
    headline = find_headline(start, end)
    lead_lines = (
        _headline_and_lead(lines[headline:start]) if headline is not None else []
    )
    return lead_lines + lines[start:end]


def _headline_and_lead(lines: list[Line]) -> list[Line]:
    """Return the headline (the first line) and the sibling paragraphs that follow it."""
    return lines[:1] + [
        line
        for line in lines[1:]
        if line.element.tag == "p" and line.element.parent is lines[0].element.parent
    ]


def _element_signature(line: Line) -> tuple[str, str]:
    return line.element.tag, line.element.css_class


def _is_continuation(best: Element, other: Element, has_content: bool) -> bool:
    """Return whether ``other`` is part of the same text: ``best`` itself or a matching sibling."""
    is_match = (other.parent, other.tag, other.css_class) == (
        best.parent,
        best.tag,
        best.css_class,
    )
    return is_match and (has_content or bool(other.css_class) or other.tag == "section")
