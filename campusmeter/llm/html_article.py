"""Select a page's article blocks using per-block repetition statistics for its host.

The *body* is the group of blocks with the most page-specific text. Tags and class names affect the
score, but an element that encloses the body is treated as a wrapper even if it is marked as boilerplate.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, takewhile
from typing import NamedTuple

from campusmeter.llm.html_blocks import (
    ARTICLE,
    LINKS,
    MAIN,
    PROSE,
    TITLE,
    UNMARKED,
    Block,
    Span,
)

# Word bonus and score multiplier for a candidate that is inside <main> or <article>, or has a title.
_DECLARED_WORDS, _DECLARED_FACTOR = 3, 2
# Score multiplier used instead within the <article> that contains the page's headline.
_HEADLINE_FACTOR = 16
# Word count cap and score divisor for a candidate inside an element marked as boilerplate.
_SUSPECT_WORDS, _SUSPECT_FACTOR = 80, 8
# Text with fewer words than this is too short to override the markup.
_LINE_WORDS = 20


class BlockRepetition(NamedTuple):
    """A block's word count, that count weighted by inverse page frequency, and the block's page frequency."""

    words: int
    own_words: float
    pages: int


class _Candidate(NamedTuple):
    """A body candidate's block indices and scoring features."""

    numbers: list[int]
    own_words: float
    factor: int
    suspicions: int

    def weight(self, min_boilerplate_depth: int) -> float:
        relative_depth = self.suspicions - min_boilerplate_depth
        words = (
            min(self.own_words, _SUSPECT_WORDS) if relative_depth else self.own_words
        )
        return (
            self.factor
            * (words + _DECLARED_WORDS * (self.factor > 1))
            * _SUSPECT_FACTOR**-relative_depth
        )


def select_article_blocks(
    blocks: Sequence[Block],
    block_stats: Sequence[BlockRepetition],
    min_pages: int,
    body_min_pages: int,
) -> tuple[list[int], int]:
    """Return the article's block indices and the number of repeated boilerplate blocks on the page.

    A block counts as repeated if it appears on at least ``min_pages`` pages (``body_min_pages`` within
    the article) and on more pages than the body does.
    """
    candidates = list(_candidates(blocks, block_stats))
    if not candidates:
        return [], sum(stats.pages >= min_pages for stats in block_stats)
    min_boilerplate_depth = min(candidate.suspicions for candidate in candidates)
    body = max(
        candidates, key=lambda candidate: candidate.weight(min_boilerplate_depth)
    ).numbers

    def is_outside_body(span: Span | None) -> bool:
        return bool(span) and bisect_left(body, span[0]) == bisect_left(body, span[1])

    def is_navigation(i: int) -> bool:
        """Treat a link block as navigation unless the body is in an <article> or it is an isolated link in the body."""
        is_isolated_link = body[0] < i < body[-1] and LINKS not in (
            blocks[i - 1].kind,
            blocks[i + 1].kind,
        )
        return zone != ARTICLE and not is_isolated_link

    zone = blocks[body[0]].zone
    body_pages = _median_pages([block_stats[i] for i in body])
    extents = {tuple(blocks[i].extent or (i, i + 1)) for i in body}
    body_range = range(min(extents)[0], max(end for _, end in extents))
    article_indices = (
        {i for extent in extents for i in range(*extent)}
        if zone == ARTICLE
        else body_range
    )
    eligible, trusted, n_repeated = set(), set(), 0
    for i, (block, stats) in enumerate(zip(blocks, block_stats)):
        is_suspect = block.kind == LINKS or is_outside_body(block.hint)
        if stats.pages >= max(
            body_min_pages if i in article_indices and not is_suspect else min_pages,
            body_pages + 1,
        ):
            n_repeated += 1
        elif (
            block.zone >= zone
            and not is_outside_body(block.furniture)
            and not (block.kind == LINKS and is_navigation(i))
        ):
            eligible.add(i)
            if block.zone == zone and not is_suspect:
                trusted.add(i)

    selected = eligible.intersection(article_indices)
    if zone != ARTICLE:
        first_prose = next((i for i in body if blocks[i].kind == PROSE), body[0])
        title = max(
            (i for i in eligible if i <= first_prose and blocks[i].kind == TITLE),
            default=None,
        )
        after_body = range(body_range.stop, len(blocks))
        if title in selected:
            # If one container has both title and body, include later blocks in the same slot, except boilerplate lines.
            trusted -= {
                i
                for i in after_body
                if _is_boilerplate_line(block_stats[i], body_pages)
            }
            selected |= {
                i
                for i in trusted.intersection(after_body)
                if blocks[i].slot == blocks[first_prose].slot
            }
        # Include trusted blocks inside <main> and between the title and the body. Elsewhere,
        # include only those contiguous with the body.
        expand = filter if zone == MAIN else takewhile
        selected.update(expand(trusted.__contains__, after_body))
        if title is None:
            selected.update(
                expand(trusted.__contains__, reversed(range(body_range.start)))
            )
        else:
            selected.update(
                [title], trusted.intersection(range(title, body_range.start))
            )
    return sorted(selected), n_repeated


def _candidates(
    blocks: Sequence[Block], block_stats: Sequence[BlockRepetition]
) -> Iterator[_Candidate]:
    """Yield body candidates in page order, grouped by slot. A container with a title is a separate candidate."""
    titles = [i for i, block in enumerate(blocks) if block.kind == TITLE]
    headline = min(
        titles, key=lambda i: (block_stats[i].pages, blocks[i].suspicions), default=None
    )
    title_extents = {tuple(blocks[i].extent or ()) for i in titles}
    groups = defaultdict(list)
    for i, block in enumerate(blocks):
        if block.kind != LINKS or block.zone == ARTICLE:
            extent = tuple(block.extent or ())
            groups[block.slot, extent if extent in title_extents else None].append(i)

    wrapped = _find_wrapped_content(blocks[headline], block_stats) if titles else ()
    for indices in groups.values():
        first_block, kinds = blocks[indices[0]], {blocks[i].kind for i in indices}
        factor = (
            _DECLARED_FACTOR
            if first_block.zone != UNMARKED or {TITLE, PROSE} <= kinds
            else 1
        )
        if (
            titles
            and first_block.zone == ARTICLE
            and first_block.extent == blocks[headline].extent
            and PROSE in kinds
        ):
            factor = _HEADLINE_FACTOR
        # A heading-only group becomes the body only if the page has no other content.
        own_words = sum(
            block_stats[i].own_words
            for i in indices
            if blocks[i].kind != LINKS and PROSE in kinds
        )
        boilerplate_depth = max(
            first_block.suspicions
            - (blocks[headline].suspicions if indices[0] in wrapped else 0),
            0,
        )
        if factor > 1 or not boilerplate_depth or own_words >= _LINE_WORDS:
            yield _Candidate(indices, round(own_words, 6), factor, boilerplate_depth)


def _find_wrapped_content(
    headline: Block, block_stats: Sequence[BlockRepetition]
) -> range:
    """Return the block range of the headline's boilerplate ancestor if it has most of the page-specific text."""
    indices = range(*headline.furniture or (0,))
    wrapped_words = sum(block_stats[i].own_words for i in indices)
    total_words = sum(stats.own_words for stats in block_stats)
    return (
        indices
        if wrapped_words > total_words / 2 and wrapped_words >= _LINE_WORDS
        else range(0)
    )


def _is_boilerplate_line(stats: BlockRepetition, body_pages: int) -> bool:
    """Return whether a block is short and has words that appear on more pages than the body does."""
    return (
        stats.words < _LINE_WORDS and round(stats.own_words * body_pages) < stats.words
    )


def _median_pages(block_stats: list[BlockRepetition]) -> int:
    """Return the blocks' median page frequency, weighted by word count."""
    sorted_stats = sorted(block_stats, key=lambda stats: stats.pages)
    cumulative_words = list(accumulate(stats.words for stats in sorted_stats))
    return sorted_stats[bisect_left(cumulative_words, cumulative_words[-1] / 2)].pages
