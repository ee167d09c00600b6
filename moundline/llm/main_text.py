"""Main content extraction from web pages using line-block distribution (Chen, 2010).

With markup removed, article lines are long and dense, while boilerplate lines are short and sparse.
Text density is the sum of line lengths over a sliding window. The article starts where the density
rises from zero to a high value and ends where it drops back to zero.

Many pages have no line breaks, so blank lines are inferred from the DOM rather than the source.
Blocks are adjacent within a layout container and far apart in unrelated containers.
"""

import re
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.llm.frames import with_struct_fields
from moundline.llm.markup import Element, Line, extract_text_lines
from moundline.llm.words import map_texts

# Minimum number of consecutive link lines that count as a navigation menu.
MENU_LINES = 3
# Maximum lines in a title region (headline plus byline or lead) that is separate from the body.
TITLE_LINES = 3
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader )?comments|kommentare|commentaires|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class _CandidateRegion:
    """A contiguous run of lines with non-zero text density, and its peak density."""

    lines: list[Line]
    peak: int

    @property
    def container(self) -> Element:
        return max(self.lines, key=lambda line: len(line.text)).element.container


def _is_comments_heading(line: Line) -> bool:
    return (
        line.element.tag in _SUBHEADINGS
        and _COMMENTS_HEADING.fullmatch(line.text) is not None
    )


def _are_matching_siblings(left: Element, right: Element) -> bool:
    return left.parent is right.parent and (left.tag, left.classes) == (
        right.tag,
        right.classes,
    )


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extracts an article using text density over a sliding window of ``window`` lines.

    The article is the region under the headline, falling back to the one with the highest peak.
    Regions in matching sibling containers are included if they reach ``surge_share`` of the
    article's peak. Lines with a link density above ``link_share`` are treated as blank.
    """

    window: int = 5
    surge_share: float = 0.3
    link_share: float = 0.5

    def _is_link(self, line: Line) -> bool:
        return line.linked > self.link_share * len(line.text)

    def _length(self, line: Line) -> int:
        # Link lines inside an article are part of its content, so give them a minimal weight.
        return (
            int(line.element.article is not None)
            if self._is_link(line)
            else len(line.text)
        )

    def _without_menus(self, lines: list[Line]) -> list[Line]:
        """Remove menus, except those outside any container, which act as blank separator lines."""
        runs = ((is_link, list(run)) for is_link, run in groupby(lines, self._is_link))
        return [
            line
            for is_link, run in runs
            for line in run
            if not (is_link and len(run) >= MENU_LINES and line.element.depth)
        ]

    def _gap(self, above: Line, below: Line) -> int:
        """Return the number of blank lines between two blocks; a full window ends the region."""
        upper, lower = above.element, below.element
        if _is_comments_heading(below) or upper.article is not lower.article:
            return self.window
        # Matching siblings with a CSS class or direct text content are paragraphs of the same text.
        has_direct_text = upper is upper.container and lower is lower.container
        upper, lower = upper.container, lower.container
        is_continuation = _are_matching_siblings(upper, lower) and (
            upper.classes or has_direct_text or upper.tag == "section"
        )
        if upper is lower or upper.article or is_continuation:
            return 0
        inner, outer = (upper, lower) if upper.depth > lower.depth else (lower, upper)
        return 1 if inner.parent.container is outer else self.window

    def _stretches(self, lines: list[Line]) -> list[_CandidateRegion]:
        positions = np.cumsum([0, *(1 + self._gap(*pair) for pair in pairwise(lines))])
        lengths = np.zeros(positions[-1] + 1, np.int64)
        lengths[positions] = list(map(self._length, lines))
        density = np.convolve(lengths, np.ones(self.window, np.int64))
        boundaries = np.flatnonzero(np.diff(density > 0, prepend=False, append=False))
        regions = []
        for rising_edge, falling_edge in zip(boundaries[::2], boundaries[1::2]):
            start, stop = np.searchsorted(
                positions, [rising_edge, falling_edge - self.window + 1]
            )
            regions.append(
                _CandidateRegion(
                    lines[start:stop], density[rising_edge:falling_edge].max()
                )
            )
        return regions

    def _title_and_body(
        self, regions: list[_CandidateRegion]
    ) -> tuple[_CandidateRegion, _CandidateRegion]:
        densest = max(regions, key=lambda region: region.peak)
        headline_indices = [
            i
            for i, region in enumerate(regions)
            if any(line.headline and not self._is_link(line) for line in region.lines)
        ]
        if not headline_indices:
            return densest, densest
        title_index = max(headline_indices, key=lambda i: regions[i].peak)
        title, *following = regions[title_index:]
        if (
            len(title.lines) > TITLE_LINES
            or title.peak >= self.surge_share * densest.peak
        ):
            return title, title
        return (title if following and following[0] is densest else densest), densest

    def main_lines(self, lines: list[Line]) -> list[Line]:
        """Return the lines of the regions that make up the article."""
        lines = self._without_menus(_filter_semantic_content(lines))
        regions = self._stretches(lines) if lines else []
        regions = [
            region for region in regions if not _is_comments_heading(region.lines[0])
        ]
        if not regions:
            return []
        title, body = self._title_and_body(regions)
        min_peak = self.surge_share * body.peak
        container = body.container

        def is_article_region(region: _CandidateRegion) -> bool:
            is_continuation = region.peak >= min_peak and _are_matching_siblings(
                region.container, container
            )
            return is_continuation or region is title

        return [
            line
            for region in filter(is_article_region, regions)
            for line in region.lines
        ]

    def extract(self, page: str) -> str:
        """Extract the main text of a page, with one line per block."""
        return "\n".join(
            line.text for line in self.main_lines(extract_text_lines(page))
        )


def _filter_semantic_content(lines: list[Line]) -> list[Line]:
    """Filter lines to the main element, then to articles with a headline and body, if present."""
    lines = [line for line in lines if line.element.in_main] or lines
    titled_articles = {line.element.article for line in lines if line.headline} - {None}
    complete_articles = titled_articles & {
        line.element.article for line in lines if not line.headline
    }
    return [
        line for line in lines if line.element.article in complete_articles
    ] or lines


def extract_main_text(
    pages: DataFrame,
    extractor: LineBlockExtractor = LineBlockExtractor(),
    html: str = "html",
) -> DataFrame:
    """Add each page's article ``text`` and its length in code points, ``n_chars``.

    HTML character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. No shuffle is required.

    Each row is processed independently on its full page, so null ids are allowed and duplicate rows
    are preserved. Null, empty or boilerplate-only pages yield an empty string. If two regions tie
    on density, both are kept. The two output columns replace existing columns with the same names;
    all others pass through. Empty input produces an empty result.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(extractor.extract, batch.to_pylist()), pa.string())

    text = map_texts(html, extract_batch, "string")
    return with_struct_fields(
        pages,
        F.struct(text.alias("text"), F.length(text).cast("long").alias("n_chars")),
    )
