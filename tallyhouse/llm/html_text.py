"""Extract the main text of web pages using the line-block distribution algorithm.

Once markup is stripped, an article is a run of long lines, while boilerplate is short lines separated by
blanks. The sliding-window sum of line lengths rises sharply where the article starts and drops to zero
where it ends. Lines correspond to HTML blocks rather than source lines, so minified pages work too.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.markup import (
    ARTICLE,
    CONTENT,
    MAIN,
    PAGE,
    SUSPECT,
    Line,
    extract_text_lines,
)

# Maximum distance, in lines, from an article's title to the start of its body.
_MAX_TITLE_DISTANCE = 3
# Text that reaches this multiple of the surge threshold is too long to be a notice or an ad.
_LONG_TEXT_SURGES = 4


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    A line block is ``window`` consecutive lines. A block is dense if it has at least ``surge``
    characters; if none does, the page's largest block sets the threshold. A span with less than
    ``minor_share`` of the longest span's text cannot start or end the article, unless it is in the
    declared main region or in a container similar to the article's main container. A line whose link
    density exceeds ``max_linked`` is treated as blank.
    """

    window: int = 2
    surge: int = 80
    minor_share: float = 0.3
    max_linked: float = 0.7


def extract_main_text(
    pages: DataFrame, settings: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Extract the main text from each page's full ``html``, adding or replacing ``text`` and ``n_chars``.

    ``text`` holds the article's blocks in page order, one per line, and ``n_chars`` is its length in code
    points. Null, empty and boilerplate-only pages yield empty text. Preserves all rows and does not shuffle.
    """
    return with_computed_columns(
        pages,
        sanitize_text("html"),
        "text string, n_chars bigint",
        partial(_extract_batch, settings=settings),
    )


def extract_page_text(html: str, settings: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract a single page's main text, from the article's first dense span to its last.

    Class names and forms are only hints of boilerplate. If filtering on them leaves no sign of an article
    but removes a long text, that text is treated as the article in a misleading wrapper.
    """
    lines = _select_article_lines(extract_text_lines(html, CONTENT), settings)
    if _total_text_length(lines) < settings.surge and not any(
        line.region > PAGE or line.heading for line in lines
    ):
        fallback_lines = _select_article_lines(
            extract_text_lines(html, SUSPECT), settings
        )
        if _total_text_length(fallback_lines) >= _LONG_TEXT_SURGES * settings.surge:
            lines = fallback_lines
    return "\n".join(line.text for line in lines)


def _select_article_lines(lines: list[Line], settings: LineBlockConfig) -> list[Line]:
    """Select the lines within the article bounds. Isolated links and linked headings are not navigation, so are kept."""
    is_link = [line.linked > settings.max_linked for line in lines]
    region = _find_content_region(
        [line for line, link in zip(lines, is_link) if not link], settings
    )
    lengths = [
        len(line.text) * (line.region >= region and not link)
        for line, link in zip(lines, is_link)
    ]
    if not (spans := find_dense_spans(lines, lengths, settings)):
        return []
    first_idx, last_idx = _find_article_bounds(lines, lengths, spans, settings)

    def should_keep(idx: int) -> bool:
        line = lines[idx]
        if lengths[idx] or idx == first_idx:
            return True
        is_isolated_link = (
            line.links == 1
            and line.gap == 0
            and not (is_link[idx - 1] or is_link[idx + 1])
        )
        return line.region >= region and (is_isolated_link or bool(line.heading))

    return [lines[idx] for idx in range(first_idx, last_idx + 1) if should_keep(idx)]


def find_dense_spans(
    lines: list[Line], lengths: list[int], settings: LineBlockConfig
) -> list[list[int]]:
    """Return the line indices of each run of non-empty blocks that reaches the density threshold.

    Each layout boundary counts as a blank line, except within a region the page marks as a single article.
    """
    distribution, line_idx_by_row = [], {}
    for idx, (line, length) in enumerate(zip(lines, lengths)):
        if idx == 0 or min(line.region, lines[idx - 1].region) < ARTICLE:
            distribution += [0] * min(line.gap + (length == 0), settings.window)
        if length:
            line_idx_by_row[len(distribution)] = idx
            distribution.append(length)
    prefix_sums = list(accumulate(distribution + [0] * settings.window, initial=0))
    block_lengths = [
        prefix_sums[row + settings.window] - prefix_sums[row]
        for row in range(len(distribution))
    ]
    threshold = max(min(settings.surge, max(block_lengths, default=0)), 1)
    runs = (
        list(rows)
        for _, rows in groupby(
            range(len(block_lengths)), key=lambda row: block_lengths[row] > 0
        )
    )
    return [
        [line_idx_by_row[row] for row in run if row in line_idx_by_row]
        for run in runs
        if any(block_lengths[r] >= threshold for r in run)
    ]


def _find_content_region(prose_lines: list[Line], settings: LineBlockConfig) -> int:
    """Return the innermost region that contains the title or a sufficient share of the text.

    Article markup alone is not enough, since teasers may use it too.
    """
    min_length = settings.minor_share * _total_text_length(prose_lines)
    title_regions = [line.region for line in prose_lines if line.heading == "h1"]
    for region in (ARTICLE, MAIN):
        region_lines = [line for line in prose_lines if line.region >= region]
        if region_lines and (
            max(title_regions, default=region) >= region
            or _total_text_length(region_lines) >= min_length
        ):
            return region
    return PAGE


def _find_article_bounds(
    lines: list[Line],
    lengths: list[int],
    spans: list[list[int]],
    settings: LineBlockConfig,
) -> tuple[int, int]:
    """Return the first and last line indices covering the major spans, their main container and the title above.

    A span of any length counts as major if the layout places it in the same body of text. This does not
    apply to spans marked up as a separate article.
    """
    span_lengths = [sum(lengths[idx] for idx in span) for span in spans]
    min_length = settings.minor_share * max(span_lengths)
    content_indices = [
        idx
        for span, span_length in zip(spans, span_lengths)
        if span_length >= min_length
        for idx in span
    ]
    longest_line = lines[max(content_indices, key=lengths.__getitem__)]
    similar_containers = (longest_line.section or longest_line.slot).extent() | {
        longest_line.slot
    }
    for span in spans:
        line = lines[max(span, key=lengths.__getitem__)]
        if line.region == MAIN or (
            line.region == PAGE
            and (line.slot in similar_containers or line.section in similar_containers)
        ):
            content_indices += span
    content_indices += [
        idx
        for idx, line in enumerate(lines)
        if line.home == longest_line.home and lengths[idx]
    ]
    first_idx = min(content_indices)
    title_candidates = range(
        first_idx - 1, max(first_idx - _MAX_TITLE_DISTANCE, 0) - 1, -1
    )
    if not any(lines[idx].heading == "h1" for idx in content_indices):
        first_idx = next(
            (idx for idx in title_candidates if lines[idx].heading == "h1"), first_idx
        )
    return first_idx, max(content_indices)


def _total_text_length(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _extract_batch(pages: pa.Array, settings: LineBlockConfig) -> dict:
    texts = [extract_page_text(html, settings) for html in pages.to_pylist()]
    return {"text": texts, "n_chars": list(map(len, texts))}
