"""Analyze a page's layout to locate the article and detect content wrappers misclassified as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from wattledger.llm.page_blocks import Block, ContentMarker, Region

# Headings of comment and related-article sections, in English, German, French and Spanish.
_TRAILER_HEADING = re.compile(
    r"""[\W\d]*(?:
    (?:reader\ |readers'\ )?comments?|replies|leave\ a\ (?:comment|reply)|related\ (?:articles|posts|stories)
    |(?:leser)?kommentare?|commentaires?|comentarios?
    )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
# A name-matched region is preferred to the largest one if it contains the title and at least this fraction of its text.
_CORE_SHARE = 0.75


def locate_article(blocks: Sequence[Block], regions: Sequence[Region]) -> list[Block]:
    """Return the blocks with ``in_article`` set, clearing the boilerplate label of any wrapper around the article."""
    blocks = _unwrap_content(blocks, regions)
    deltas = [0] * (len(blocks) + 1)
    for region in _select_article_regions(blocks, regions):
        deltas[region.first] += 1
        deltas[region.last] -= 1
    return [
        block._replace(in_article=True) if depth else block
        for block, depth in zip(blocks, accumulate(deltas))
    ]


def find_trailer_start(blocks: Sequence[Block]) -> int:
    """Return the index of the heading that starts trailing comments or related articles, or ``len(blocks)`` if none."""
    start, min_level_after = len(blocks), float("inf")
    for index in reversed(range(len(blocks))):
        block = blocks[index]
        if block.heading and not block.furniture:
            if 1 < block.heading < min_level_after and _TRAILER_HEADING.fullmatch(
                block.text
            ):
                start = index
            else:
                min_level_after = min(min_level_after, block.heading)
    return start


def _unwrap_content(
    blocks: Sequence[Block], regions: Sequence[Region]
) -> Sequence[Block]:
    """Reclassify uncertain boilerplate as content if it has a title and more text than the non-boilerplate blocks.

    Applies only when no marked region contains a non-boilerplate block.
    """
    candidates = [
        b.furniture
        for b in blocks
        if b.heading == 1 and b.furniture and not b.furniture.is_certain
    ]
    if not candidates or any(
        map(_make_region_sum(not block.furniture for block in blocks), regions)
    ):
        return blocks
    char_counts = Counter()
    for block in blocks:
        char_counts[block.furniture] += _count_body_chars(block)
    wrapper = max(candidates, key=char_counts.get)
    if char_counts[wrapper] <= char_counts[None]:
        return blocks
    return [
        block._replace(furniture=None) if block.furniture == wrapper else block
        for block in blocks
    ]


def _select_article_regions(
    blocks: Sequence[Block], regions: Sequence[Region]
) -> list[Region]:
    """Select regions by priority: articles with a title and body, then any semantic markup, then name matches."""
    count_chars = _make_region_sum(
        0 if block.furniture else _count_body_chars(block) for block in blocks
    )
    count_titles = _make_region_sum(
        block.heading == 1 and not block.furniture for block in blocks
    )
    non_empty = [
        region for region in regions if count_chars(region) or count_titles(region)
    ]
    complete = [
        region for region in non_empty if count_chars(region) and count_titles(region)
    ]
    if semantic_regions := [
        region for region in non_empty if region.mark is not ContentMarker.NAME
    ]:
        return [
            region for region in complete if region.mark is ContentMarker.ARTICLE
        ] or semantic_regions

    # Use name matches only if one of them covers more than half of the page's non-boilerplate text.
    max_chars = max(map(count_chars, non_empty), default=0)
    if 2 * max_chars <= count_chars(Region(ContentMarker.NAME, 0, len(blocks))):
        return []
    candidates = [
        region for region in complete if count_chars(region) >= _CORE_SHARE * max_chars
    ]
    return (
        [min(candidates, key=count_chars)]
        if candidates
        else [_extend_to_title(r, blocks) for r in non_empty]
    )


def _extend_to_title(region: Region, blocks: Sequence[Block]) -> Region:
    follows_title = region.first > 0 and blocks[region.first - 1].heading == 1
    return region._replace(first=region.first - 1) if follows_title else region


def _count_body_chars(block: Block) -> int:
    """Count the characters in a block, excluding title and link text."""
    return (
        0
        if block.heading == 1
        else max(0, round(len(block.text) * (1 - block.link_density)))
    )


def _make_region_sum(block_values: Iterable[int]) -> Callable[[Region], int]:
    prefix_sums = list(accumulate(block_values, initial=0))
    return lambda region: prefix_sums[region.last] - prefix_sums[region.first]
