"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A text-to-tag ratio is computed for each line of a page. Links and elements that the page marks as
boilerplate count as markup. The ratios are smoothed with a Gaussian kernel and split into a dense
and a sparse cluster. The dense lines locate the main content region, whose boundaries are aligned
to HTML elements so that short lines within the article are retained.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.batches import map_texts, sizes_to_offsets
from starforge.llm.corpus import sanitize_text
from starforge.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines

SMOOTHING_LINES = 1.0

# Elements that can contain a whole article, as opposed to its paragraphs, lists and quotations.
_ROOT_TAGS = ("", "html", "body")
_MAIN_CONTENT_TAGS = ("article", "main")
_CONTAINER_TAGS = frozenset(
    [*_ROOT_TAGS, *_MAIN_CONTENT_TAGS, "center", "div", "form", "section", "td"]
)
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_ITEM_TAGS = ("li", "dt", "dd", "td", "th")

# Score multipliers for dense lines inside <article> or <main>, or in the title's container.
_MAIN_CONTENT_WEIGHT = 4
_TITLE_WEIGHT = 4
_MAX_LINK_DENSITY = 0.8


def extract_main_text(
    pages: DataFrame, html_col: str = "html", smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Add a ``text`` column with the main content of each full HTML page, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined with newlines in document order.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a
    best-effort basis, and everything after an unterminated tag or comment is ignored. Ties between
    regions go to the first. Rows are processed independently and are not deduplicated. An existing
    ``text`` column is overwritten.
    """
    if smoothing_lines <= 0:
        raise ValueError("The smoothing must be positive.")
    radius = int(np.ceil(2 * smoothing_lines))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / smoothing_lines) ** 2)
    kernel /= kernel.sum()

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(page, kernel) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(lambda: extract, "string", sanitize_text(html_col))
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    centered_sums = np.cumsum(sorted_values - sorted_values.sum() / len(sorted_values))[
        :-1
    ]
    return sorted_values[
        1
        + np.argmax(
            centered_sums**2 / (lower_sizes * (len(sorted_values) - lower_sizes))
        )
    ]


def _extract_page_text(html: str, kernel: np.ndarray) -> str:
    lines, elements = parse_lines(html)
    page = _PageStructure(lines, elements)
    prose_chars = np.array([page.prose_chars(line) for line in lines])
    if not prose_chars.any():
        return ""
    ratios = np.log1p(prose_chars / np.array([max(1, line.tags) for line in lines]))
    radius = len(kernel) // 2
    smoothed = np.convolve(ratios, kernel)[radius:-radius]
    threshold = min(two_means_threshold(smoothed), smoothed[prose_chars > 0].max())
    dense_chars = prose_chars * (smoothed >= threshold)
    return "\n".join(line.text for line in page.region(prose_chars, dense_chars))


def _is_link(line: Line) -> bool:
    return line.link_chars > _MAX_LINK_DENSITY * len(line.text)


class _PageStructure:
    """Classifies the lines of a page using its element hierarchy."""

    def __init__(self, lines: Sequence[Line], elements: Sequence[Element]):
        self._lines, self._elements = lines, elements
        chars_before = sizes_to_offsets(
            [len(line.text) - line.link_chars for line in lines]
        ).tolist()
        self._links_before = sizes_to_offsets(
            [_is_link(line) for line in lines]
        ).tolist()
        titles_before = sizes_to_offsets(
            [line.element.tag == "h1" for line in lines]
        ).tolist()
        article_wrappers = set()
        for element in reversed(elements):
            has_title = titles_before[element.stop] > titles_before[element.first]
            has_most_text = (
                2 * (chars_before[element.stop] - chars_before[element.first])
                > chars_before[-1]
            )
            is_wrapper = (
                has_title and has_most_text and element.stop - element.first > 2
            )
            if (
                is_wrapper
                or element.tag == "main"
                or (has_title and element.tag == "article")
            ):
                article_wrappers.add(element)
            if element in article_wrappers:
                article_wrappers.add(element.parent)

        # An element that wraps the article is never boilerplate, even if it is marked as such.
        self._furniture: dict[Element | None, Element | None] = {None: None}
        self._declared: dict[Element | None, Element | None] = {None: None}
        self._container = {}
        for element in elements:
            parent = element.parent
            boilerplate = (
                element
                if element.furniture and element not in article_wrappers
                else None
            )
            self._furniture[element] = self._furniture[parent] or boilerplate
            is_main_content = element.tag in _MAIN_CONTENT_TAGS
            self._declared[element] = (
                element if is_main_content else self._declared[parent]
            )
            is_multiline_container = (
                element.tag in _CONTAINER_TAGS and element.stop - element.first > 1
            )
            is_container = is_multiline_container or is_main_content or parent is None
            self._container[element] = (
                element if is_container else self._container[parent]
            )

    def prose_chars(self, line: Line) -> int:
        """Count the characters in a line that are candidate article text."""
        element = line.element
        if boilerplate := self._furniture[element]:
            # The title in an article's own header is part of the article.
            is_title = element.tag == "h1" and self._declared[boilerplate.parent]
            return len(line.text) if is_title else 0
        main_element = self._declared[element]
        if main_element and element.tag in HEADING_TAGS:
            return len(line.text)
        in_article = main_element and main_element.tag == "article"
        if in_article and (
            element.tag in _PARAGRAPH_TAGS or self._is_item_among_prose(element)
        ):
            # Keep these paragraphs and items even if they consist entirely of link text.
            return max(1, len(line.text) - line.link_chars)
        return 0 if _is_link(line) else len(line.text) - line.link_chars

    def _is_item_among_prose(self, element: Element) -> bool:
        """Check whether the element is an item or cell whose list or row is at most half links."""
        if element.tag not in _ITEM_TAGS:
            return False
        first = element.parent.first
        stop = element.parent.stop
        return (
            2 * (self._links_before[stop] - self._links_before[first]) <= stop - first
        )

    def region(self, prose_chars: np.ndarray, dense_chars: np.ndarray) -> list[Line]:
        """Return the prose lines of the container with the most dense text and its continuations."""
        title_idx = next(
            (
                idx
                for idx, line in enumerate(self._lines)
                if line.element.tag == "h1" and prose_chars[idx]
            ),
            None,
        )
        best_container = self._home(prose_chars, dense_chars, title_idx)
        selected = np.zeros(len(prose_chars), bool)
        if best_container.tag in _ROOT_TAGS:
            selected[self._around_dense_lines(dense_chars)] = True
        else:
            selected[best_container.first : best_container.stop] = True
            if best_container.tag not in _MAIN_CONTENT_TAGS:
                selected[list(self._continuations(best_container, dense_chars))] = True
        start = np.argmax(selected)
        if (
            title_idx is not None
            and title_idx < start
            and not prose_chars[title_idx + 1 : start].any()
        ):
            selected[title_idx] = True
        return [
            self._lines[idx] for idx in np.flatnonzero(selected & (prose_chars > 0))
        ]

    def _home(
        self, prose_chars: np.ndarray, dense_chars: np.ndarray, title_idx: int | None
    ) -> Element:
        def get_container(idx: int) -> Element:
            element = self._lines[idx].element
            ancestor = self._declared[element]
            return (
                ancestor
                if ancestor and ancestor.tag == "article"
                else self._container[element]
            )

        scores = Counter()
        for idx in np.flatnonzero(dense_chars).tolist():
            element = get_container(idx)
            scores[element] += dense_chars[idx] * (
                _MAIN_CONTENT_WEIGHT if self._declared[element] else 1
            )
        if title_idx is not None:
            container = get_container(title_idx)
            if container.tag == "article":
                scores[container] = (
                    _MAIN_CONTENT_WEIGHT
                    * prose_chars[container.first : container.stop].sum()
                )
            scores[container] *= _TITLE_WEIGHT
        return max(scores, key=scores.get)

    def _continuations(self, anchor: Element, dense_chars: np.ndarray) -> Iterator[int]:
        """Yield line indices of siblings with the same tag and classes, and of standalone paragraphs."""
        outer = self._container[anchor.parent]
        is_matchable = bool(anchor.classes) or anchor.tag == "section"
        containers = [self._container[line.element] for line in self._lines]
        dense_containers = set(compress(containers, dense_chars))
        outer_cumsum = sizes_to_offsets(
            dense_chars * [container is outer for container in containers]
        )
        last_stop = 0
        for element in self._elements[1:]:
            if (
                element.stop <= last_stop
                or self._container[element.parent] is not outer
            ):
                continue
            matches_anchor = is_matchable and (element.tag, element.classes) == (
                anchor.tag,
                anchor.classes,
            )
            is_standalone_paragraph = (
                element.tag in _PARAGRAPH_TAGS and outer.tag not in _ROOT_TAGS
            )
            is_dense = (
                element in dense_containers
                or outer_cumsum[element.stop] > outer_cumsum[element.first]
            )
            if (
                matches_anchor
                or is_standalone_paragraph
                or (is_dense and outer.tag == "main")
            ):
                yield from range(element.first, element.stop)
                last_stop = element.stop

    def _around_dense_lines(self, dense_chars: np.ndarray) -> slice:
        """Return the span of dense lines and adjacent paragraphs, for articles with no container."""
        first, last = np.flatnonzero(dense_chars)[[0, -1]]
        is_paragraph = [line.element.tag in _PARAGRAPH_TAGS for line in self._lines]
        while first > 0 and is_paragraph[first - 1]:
            first -= 1
        while last + 1 < len(is_paragraph) and is_paragraph[last + 1]:
            last += 1
        return slice(first, last + 1)
