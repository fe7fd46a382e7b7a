"""Extract a web page's main content using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Prose has many characters per tag and boilerplate has few. Per-line ratios are smoothed with a
Gaussian kernel, so that a short line surrounded by prose counts as prose, and split into two
clusters. Lines in the upper cluster are the core lines. Each container with dense core lines is a
content region, including its short lines. Lines inside an `article` or `main` element are boosted
without penalizing other lines. A class or id that suggests a menu, ad or comment lowers the ratios
in its element, which is kept only if one of its lines still reaches the upper cluster. Only
elements that HTML itself defines as boilerplate, such as `nav` and `aside`, get zero weight.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldhouse.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_html_lines,
)
from fieldhouse.llm.texts import apply_text_udf, as_strings

_GAUSSIAN_KERNEL = np.exp(-0.5 * np.arange(-3, 4) ** 2)
# Weight multiplier for text in an `article` or `main` element, or in the title's container.
_DECLARED_WEIGHT = 4
# Mostly-prose pages have a low threshold, so suspected boilerplate must also reach this ratio.
_MIN_RATIO = 10
# Minimum number of consecutive link-heavy lines that are treated as a menu.
_MIN_MENU_LINES = 3
_LINK_DENSITY_THRESHOLD = 0.8


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a `text` column with each page's main content, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    The whole page is parsed, however long, deeply nested or malformed. Null, empty and
    boilerplate-only pages produce an empty string. Duplicate rows produce identical text. An
    existing `text` column is replaced and other columns pass through. No shuffle is needed.
    """

    def extract_block(block: pa.Array) -> dict[str, list[str]]:
        return {"text": [main_text(page) for page in as_strings(block)]}

    return apply_text_udf(pages, html_col, extract_block, "text string")


def main_text(html: str) -> str:
    """Extract the main content of a single page."""
    page = _Page(html)
    ratios = page.ratios()
    if not ratios.any():
        return ""
    # The square root stops one very long paragraph from forming the upper cluster on its own.
    scores = np.sqrt(ratios)
    smoothed = smooth(scores)
    threshold = cluster_threshold(smoothed)
    # Apply boosts after clustering so that they cannot push other lines out of the upper cluster.
    boosts = np.where(page.declared, _DECLARED_WEIGHT**0.5, 1)
    keep_mask = page.settle_frame(
        (scores * boosts >= threshold) & (ratios >= _MIN_RATIO)
    )
    core_lines = np.flatnonzero(
        (np.maximum(smoothed, scores) * boosts >= threshold) & keep_mask
    )
    core_lines = core_lines[ratios[core_lines] > 0]
    dense_lines = np.flatnonzero(np.minimum(smoothed, scores) >= threshold)
    return "\n".join(
        page.prose(page.content(core_lines.tolist(), set(dense_lines.tolist())))
    )


def smooth(values: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with a standard deviation of one line."""
    radius = len(_GAUSSIAN_KERNEL) // 2
    return np.convolve(values, _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum())[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold that splits the values, plus a zero, into two minimum-variance clusters.

    The lower centroid must be closer to zero than to the upper one, or all-prose pages would split.
    """
    sorted_values = np.sort(np.append(values, 0))
    low_counts = np.arange(1, len(sorted_values))
    low_sums = np.cumsum(sorted_values)[:-1]
    low_means = low_sums / low_counts
    high_means = (sorted_values.sum() - low_sums) / low_counts[::-1]
    split = np.argmax(
        low_counts
        * low_counts[::-1]
        * (high_means - low_means) ** 2
        * (2 * low_means < high_means)
    )
    return float(low_means[split] + high_means[split]) / 2


class _Page:
    """A parsed page: its lines and the enclosing elements of each block element."""

    def __init__(self, html: str) -> None:
        self.lines, (root, *blocks) = parse_html_lines(html)
        self._chars = [
            0,
            *accumulate(len(line.text) - line.link_chars for line in self.lines),
        ]
        self._titles = [0, *accumulate(line.block.tag == "h1" for line in self.lines)]
        self._main = next((block for block in blocks if block.tag == "main"), None)
        # Per block: weight, nearest container, and scope (its article or multi-line container).
        self._weight = {root: 1}
        self._box = {root: root}
        self._holder = {root: root}
        self._framed = {root: False}
        self._article: dict[Element, Element | None] = {root: None}
        for block in blocks:
            parent = block.parent
            is_container = block.tag in CONTAINER_TAGS
            self._box[block] = block if is_container else self._box[parent]
            self._article[block] = (
                block if block.tag == "article" else self._article[parent]
            )
            scope = (
                block
                if is_container and block.end - block.first > 1
                else self._holder[parent]
            )
            self._holder[block] = self._article[block] or scope
            self._weight[block] = self._weigh(block)
        main_lines = range(self._main.first, self._main.end) if self._main else ()
        self.declared = [
            index in main_lines or self._article[line.block] is not None
            for index, line in enumerate(self.lines)
        ]

    def ratios(self) -> np.ndarray:
        """Return each line's non-link characters per tag, multiplied by its element's weight."""
        raw_ratios = [
            (len(line.text) - line.link_chars) / max(line.tags, 1)
            for line in self.lines
        ]
        return np.array(raw_ratios) * [self._weight[line.block] for line in self.lines]

    def settle_frame(self, is_prose: np.ndarray) -> np.ndarray:
        """Mark suspect elements with no prose as boilerplate; return a mask of the lines to keep.

        Suspect elements are down-weighted ones and everything but headings in an article's header.
        """
        prose_counts = np.cumulative_sum(is_prose, include_initial=True).tolist()
        for block in list(self._weight)[1:]:
            parent = self._outer(block)
            is_suspect = self._weight[block] < self._weight[parent]
            is_suspect |= parent.tag == "header" and block.tag not in HEADING_TAGS
            has_no_prose = prose_counts[block.end] == prose_counts[block.first]
            self._framed[block] = self._framed[parent] or is_suspect and has_no_prose
        return np.array([not self._framed[line.block] for line in self.lines])

    def content(self, core_lines: list[int], dense_lines: set[int]) -> list[int]:
        """Return line indices for the top-weighted region, regions with a dense line, and a title.

        A dense line is in the upper cluster both before and after smoothing, which excludes
        isolated notices and lines that are merely adjacent to prose.
        """
        groups: defaultdict[tuple, list[int]] = defaultdict(list)
        weights: Counter[Element] = Counter()
        for index in core_lines:
            scope = self._holder[self.lines[index].block]
            weight = (
                _DECLARED_WEIGHT
                if self.declared[index] or self._has_title(scope)
                else 1
            )
            weights[scope] += len(self.lines[index].text) * weight
            groups[_container_group_key(scope)].append(index)
        top_scope = max(weights, key=weights.get, default=None)
        selected = [
            self._holder[self.lines[index].block]
            for index in core_lines
            if index in dense_lines
        ]
        selected = {top_scope, *selected} - {None}
        group_keys = {
            _container_group_key(elem)
            for scope in selected
            for elem in (scope, self._setting(scope))
        }
        is_content = np.zeros(len(self.lines), bool)
        for group_lines in map(groups.get, group_keys & groups.keys()):
            scopes = [self._holder[self.lines[index].block] for index in group_lines]
            best_scope = max(scopes, key=weights.get)
            is_content[
                self._region(
                    best_scope, {*scopes, self._setting(best_scope)}, group_lines
                )
            ] = True

        # The title and teaser may be in a separate container, too short to reach the upper cluster.
        titles = [
            index for index, line in enumerate(self.lines) if line.block.tag == "h1"
        ]
        titles = [
            n
            for n in titles
            if self.declared[n] and not self._framed[self.lines[n].block]
        ]
        if titles and not is_content[titles].any():
            title = self.lines[titles[0]].block
            title_scope = self._article[title] or self._box[title]
            is_content[self._region(title_scope, {title_scope}, titles[:1])] = True
        return np.flatnonzero(is_content).tolist()

    def _setting(self, scope: Element) -> Element:
        """Return the element holding a scope's introduction: itself or, if untitled, its parent."""
        parent_scope = self._holder[scope.parent or scope]
        return (
            scope
            if self._has_title(scope) or _is_page_root(parent_scope)
            else parent_scope
        )

    def _region(
        self, best_scope: Element, scopes: set[Element], core_lines: list[int]
    ) -> slice:
        """Return the span of `core_lines` in `scopes`, extended over adjacent related lines."""
        signatures = {
            _element_signature(self._box[self.lines[index].block])
            for index in core_lines
        } | {_element_signature(best_scope)}

        def extends_region(index: int, leading: bool) -> bool:
            """Return whether an adjacent line matches the region's markup or introduces it."""
            block = self.lines[index].block
            container = self._box[block]
            scope = self._holder[block]
            if self._framed[block]:
                return True
            if scope in scopes and scope.tag == "article":
                return (
                    leading
                    or container.tag != "div"
                    or _element_signature(container) in signatures
                )
            if self._is_link(index):
                return False
            if scope in scopes:
                return (
                    _element_signature(container) in signatures
                    or leading
                    and not _is_page_root(scope)
                    or block.tag == "h1"
                )
            is_title = (
                leading
                and block.tag in HEADING_TAGS
                and not self._has_title(best_scope)
            )
            is_identifiable = container.tag in ("article", "section") or bool(
                container.classes
            )
            return (
                is_title
                or _element_signature(container) in signatures
                and is_identifiable
            )

        first, last = core_lines[0], core_lines[-1]
        while first > 0 and extends_region(first - 1, leading=True):
            first -= 1
        while last + 1 < len(self.lines) and extends_region(last + 1, leading=False):
            last += 1
        return slice(first, last + 1)

    def prose(self, content_lines: list[int]) -> list[str]:
        """Return the text of the given lines, excluding boilerplate and menus."""
        texts = []
        kept_lines = (
            index
            for index in content_lines
            if not self._framed[self.lines[index].block]
        )
        for is_link, indices in groupby(kept_lines, self._is_link):
            run = [self.lines[index].text for index in indices]
            if not is_link or len(run) < _MIN_MENU_LINES:
                texts += run
        return texts

    def _outer(self, block: Element) -> Element:
        """Return the element a block inherits from: its parent or, for a title, its article."""
        is_title = (
            block.tag == "h1"
            or block.tag in HEADING_TAGS
            and block.parent.tag == "header"
        )
        return is_title and self._article[block.parent] or block.parent

    def _weigh(self, block: Element) -> float:
        article = self._article[block.parent]
        # Per the HTML standard, a nested article is a comment on the outer article.
        weight = (
            {"article": 0, "h1": 1}.get(block.tag, block.weight)
            if article
            else block.weight
        )
        inherited = self._weight[self._outer(block)]
        return inherited if weight >= inherited or self._wraps_page(block) else weight

    def _wraps_page(self, block: Element) -> bool:
        """Return whether an element wraps the main content, even if marked as a form or sidebar."""
        if _is_page_root(block) or block.tag == "main":
            return True
        contains_main = (
            self._main and block.first <= self._main.first < self._main.end <= block.end
        )
        has_most_text = (
            2 * (self._chars[block.end] - self._chars[block.first]) > self._chars[-1]
        )
        return bool(contains_main) or has_most_text and self._has_title(block)

    def _has_title(self, block: Element) -> bool:
        return self._titles[block.end] > self._titles[block.first]

    def _is_link(self, index: int) -> bool:
        line = self.lines[index]
        return line.link_chars >= _LINK_DENSITY_THRESHOLD * len(line.text)


def _is_page_root(element: Element) -> bool:
    return element.tag in ("html", "body")


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.classes


def _container_group_key(container: Element) -> tuple:
    """Return a container's region key, ignoring article classes as they often differ by an id."""
    return (
        (container.parent, container.tag)
        if container.tag == "article"
        else _element_signature(container)
    )
