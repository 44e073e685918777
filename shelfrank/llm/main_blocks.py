"""Extract a page's main content using the page frequency of each block within its host.

A block's weighted word count is its word count divided by the number of pages containing it. Markup
is only a hint of where the article is; weighted word counts take precedence when the two disagree.
"""

from collections import Counter
from typing import NamedTuple

from shelfrank.llm.html_blocks import (
    ARTICLE,
    ASIDE,
    FORM,
    HINT,
    LINKS,
    MAIN,
    NAMED,
    TITLE,
    Block,
)

# A block belongs to the page body if their page frequencies differ by at most this factor.
_SPREAD_RATIO = 1.5
# Inside an article, boilerplate must also appear in at least this many other articles, and on more
# than this fraction of the pages that contain its slot.
_OTHER_ARTICLES, _NOTICE_SHARE = 2, 0.75
# Undeclared text replaces a declared but untitled article if it is over this many times as long.
_UNDECLARED_RATIO = 3

# Factor by which a wrapper's weighted word count must exceed the rest's to count as article text.
# A wrapper named as an aside must also be longer than both the remaining text and an advert.
_WRAPPER_PENALTIES = {HINT: 1, FORM: 3, NAMED: 8}
_ADVERT_WORDS = 25


class BlockStats(NamedTuple):
    """A block with its word count, page frequency (`spread`), slot page count and position."""

    block: Block
    words: int
    spread: int
    slot_pages: int
    place: int


def main_text(measures: list[tuple]) -> tuple[str, int, int]:
    """Return a page's main text, block count and boilerplate count from its block statistics."""
    page = [BlockStats(*row, position) for position, row in enumerate(measures)]
    region = sorted(_find_article_region(page), key=lambda row: row.place)
    slot = _find_body_slot(region)
    body = [row for row in region if row.block.slot == slot]
    body_freq = _words(body) / _weighted_word_count(body) if body else 1
    # A declared article's title is never boilerplate, however many other pages contain it.
    titles = {row.block.text for row in _filter_by_marks(region, ARTICLE | TITLE, 0)}
    boilerplate_flags = [
        row.block.text not in titles and _is_boilerplate(row, slot, body_freq)
        for row in page
    ]
    content = (row.block.text for row in region if not boilerplate_flags[row.place])
    return "\n".join(content), len(page), sum(boilerplate_flags)


def _is_boilerplate(row: BlockStats, body_slot: int | None, body_freq: float) -> bool:
    """Check whether a block is boilerplate by comparing its page frequency with the body's.

    Articles can share lines and quotations, so a block inside an article must also appear on most
    of the pages that contain its slot.
    """
    is_frequent = row.spread > _SPREAD_RATIO * body_freq
    marks = row.block.marks
    if row.block.slot == body_slot or marks & (ARTICLE | TITLE):
        in_other_articles = row.spread >= round(body_freq) + _OTHER_ARTICLES
        return (
            is_frequent
            and in_other_articles
            and row.spread > _NOTICE_SHARE * row.slot_pages
        )
    return is_frequent or 1 < row.spread < body_freq / _SPREAD_RATIO


def _find_article_region(page: list[BlockStats]) -> list[BlockStats]:
    """Return the declared article's blocks, or a larger region if it is just an untitled teaser."""
    visible = _filter_by_marks(page, 0, ASIDE)
    undeclared = _filter_by_marks(visible, 0, NAMED | ARTICLE | MAIN | LINKS)
    undeclared += _filter_by_marks(visible, NAMED, LINKS)
    region = _filter_wrapped_blocks(_filter_by_marks(visible, ARTICLE, NAMED), FORM)
    for other, ratio in (
        (
            _filter_wrapped_blocks(
                _filter_by_marks(visible, MAIN, NAMED | ARTICLE), FORM
            ),
            1,
        ),
        (_filter_wrapped_blocks(undeclared, HINT | FORM | NAMED), _UNDECLARED_RATIO),
    ):
        is_larger = _weighted_word_count(other) > _weighted_word_count(
            region
        ) and _words(other) > ratio * _words(region)
        if is_larger and not _filter_by_marks(region, TITLE, 0):
            region = other
    return region


def _filter_wrapped_blocks(
    rows: list[BlockStats], wrapper_mask: int
) -> list[BlockStats]:
    """Keep blocks outside the given wrappers, plus those in a wrapper holding the main content."""
    region = _filter_by_marks(rows, 0, wrapper_mask)
    for mark, penalty in _WRAPPER_PENALTIES.items():
        wrapped = (
            _filter_by_marks(rows, mark, wrapper_mask ^ mark)
            if wrapper_mask & mark
            else []
        )
        wrapper_mask &= ~mark
        slot = _find_body_slot(wrapped)
        depth = next(
            (row.block.wrappers for row in wrapped if row.block.slot == slot), 0
        )
        wrapped = [row for row in wrapped if row.block.wrappers <= depth]
        long_enough = mark != NAMED or _words(wrapped) > max(
            _words(region), _ADVERT_WORDS
        )
        if long_enough and _weighted_word_count(
            wrapped
        ) > penalty * _weighted_word_count(region):
            region += wrapped
    return region


def _find_body_slot(rows: list[BlockStats]) -> int | None:
    """Return the slot with the highest weighted word count, breaking ties by page order."""
    slot_weights = Counter()
    for row in rows:
        slot_weights[row.block.slot] += row.words / row.spread
    return max(slot_weights, key=slot_weights.get, default=None)


def _filter_by_marks(
    rows: list[BlockStats], required: int, excluded: int
) -> list[BlockStats]:
    return [row for row in rows if row.block.marks & (required | excluded) == required]


def _words(rows: list[BlockStats]) -> int:
    return sum(row.words for row in rows)


def _weighted_word_count(rows: list[BlockStats]) -> float:
    return sum(row.words / row.spread for row in rows)
