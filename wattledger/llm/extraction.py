"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

Each page is split into blocks. The first pass classifies unambiguous blocks by link density, length
and stop-word density. The second labels each ambiguous block from the nearest resolved blocks before
and after it. Both passes also use the markup: a block inside a menu or a comment thread is
boilerplate, and an article boundary counts as content.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from enum import Enum, auto
from itertools import groupby
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.corpus import to_utf8_bytes
from wattledger.llm.page_blocks import Block, split_blocks
from wattledger.llm.page_layout import locate_article, find_trailer_start

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was we
    were which will with you
    aber als auch auf aus bei das dem den der des die ein eine es für im in ist mit nach nicht sich sie sind und von zu
    au avec ce dans de des du elle en est et il la le les mais ne par pas pour que qui sont sur un une
    al como con de del el en es la las lo los más no para pero por que se su un una y
    """.split())

# Sentence-ending punctuation in Latin, Chinese, Japanese, Arabic and Indic scripts.
SENTENCE_ENDS = ".!?。！？؟।"

MAX_LINK_DENSITY = 0.2
MAX_LINK_DENSITY_IN_ARTICLE = 0.5
SHORT_CHARS, LONG_CHARS = 70, 200
LOW_STOP_DENSITY, HIGH_STOP_DENSITY = 0.1, 0.15


class Label(Enum):
    CONTENT = auto()
    BOILERPLATE = auto()
    # Ambiguous: becomes content if either resolved neighbour is content.
    LIKELY = auto()
    # Ambiguous: becomes content if both resolved neighbours are content.
    SHORT = auto()


def extract_main_text(
    pages: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Replace ``html`` with ``text`` (the content blocks joined by newlines) and its length, ``n_chars``.

    Each row is parsed independently and in full, without a shuffle, so duplicate rows are preserved.
    Null or empty html, or a page with no content, yields empty text. Malformed markup is parsed on a
    best-effort basis. Existing text and n_chars columns are overwritten; all other columns pass
    through unchanged, including nulls.
    """
    stop_set = frozenset(stop_words)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    main_text(html.as_py().decode(errors="replace"), stop_set)
                    for html in batch
                ],
                pa.string(),
            )

    extracted = pages.withColumn("text", extract(to_utf8_bytes("html"))).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    blocks = locate_article(*split_blocks(html))
    labelled = [(block, classify(block, stop_words)) for block in blocks]
    if not any(label is Label.CONTENT for _, label in labelled):
        labelled = [
            (block, Label.CONTENT if _is_long_prose(block) else label)
            for block, label in labelled
        ]
    article_only = _article_is_main(labelled)
    content_texts = []
    for in_article, group in groupby(labelled, key=lambda pair: pair[0].in_article):
        if in_article or not article_only:
            section, labels = zip(*group, strict=True)
            trailer_start = find_trailer_start(section)
            labels = [
                *labels[:trailer_start],
                *[Label.BOILERPLATE] * (len(labels) - trailer_start),
            ]
            flags = propagate_labels(
                section,
                labels,
                edge=(
                    Label.CONTENT if in_article and article_only else Label.BOILERPLATE
                ),
            )
            content_texts += [
                block.text
                for block, is_content in zip(section, flags, strict=True)
                if is_content
            ]
    return "\n".join(content_texts)


def classify(block: Block, stop_words: frozenset[str]) -> Label:
    """Label one block (first pass). Inside an article, a short block or one with few stop words is only ambiguous."""
    link_limit = MAX_LINK_DENSITY_IN_ARTICLE if block.in_article else MAX_LINK_DENSITY
    if block.furniture or (
        block.link_density > link_limit
        and not (block.in_article and block.heading == 1)
    ):
        return Label.BOILERPLATE
    if len(block.text) < SHORT_CHARS:
        return Label.LIKELY if block.in_article else Label.SHORT
    words = block.text.lower().split(" ")
    stop_density = sum(word.strip(punctuation) in stop_words for word in words) / len(
        words
    )
    if stop_density >= HIGH_STOP_DENSITY and len(block.text) >= LONG_CHARS:
        return Label.CONTENT
    if block.in_article or stop_density >= LOW_STOP_DENSITY:
        return Label.LIKELY
    # A single sentence can lack stop words by chance.
    return Label.SHORT if len(block.text) < LONG_CHARS else Label.BOILERPLATE


def propagate_labels(
    blocks: Sequence[Block], labels: Sequence[Label], edge: Label
) -> list[bool]:
    """Return whether each block is content (second pass). LIKELY blocks are resolved first and inform SHORT blocks.

    An ambiguous heading is content if content follows it. ``edge`` is the fallback label when there is
    no resolved neighbour.
    """
    for ambiguous, combine in ((Label.LIKELY, any), (Label.SHORT, all)):
        before = _forward_fill_content_flags(labels, edge)
        after = _forward_fill_content_flags(labels[::-1], edge)[::-1]
        labels = list(labels)
        for i, block in enumerate(blocks):
            if labels[i] is ambiguous:
                is_content = combine((before[i], after[i])) or (
                    block.heading and after[i]
                )
                labels[i] = Label.CONTENT if is_content else Label.BOILERPLATE
    return [label is Label.CONTENT for label in labels]


def _is_long_prose(block: Block) -> bool:
    """Check for long prose, the fallback when stop words identify no content, e.g. in an unsupported language."""
    is_plain = not block.furniture and block.link_density <= MAX_LINK_DENSITY
    return (
        is_plain and len(block.text) >= LONG_CHARS and block.text[-1] in SENTENCE_ENDS
    )


def _forward_fill_content_flags(labels: Sequence[Label], edge: Label) -> list[bool]:
    """Return, for each block, whether the last resolved label at or before it is content."""
    last_resolved, flags = edge, []
    for label in labels:
        if label in (Label.CONTENT, Label.BOILERPLATE):
            last_resolved = label
        flags.append(last_resolved is Label.CONTENT)
    return flags


def _article_is_main(labelled: Sequence[tuple[Block, Label]]) -> bool:
    """Return whether the article has the title or more text than the content outside it; otherwise it is a teaser."""
    inside = [
        block
        for block, label in labelled
        if block.in_article and label is not Label.BOILERPLATE
    ]
    outside_chars = sum(
        len(block.text)
        for block, label in labelled
        if not block.in_article and label is Label.CONTENT
    )
    return (
        any(block.heading == 1 for block in inside)
        or sum(len(block.text) for block in inside) > outside_chars
    )
