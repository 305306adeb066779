"""Main text extraction using two-pass block classification (based on Pomikálek, 2011)."""

import string
from dataclasses import dataclass
from enum import Enum
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from lotwise.llm.filtering.html_blocks import (
    ANYWHERE,
    HEADINGS,
    IN_ARTICLE,
    IN_MAIN,
    Block,
    parse_page_blocks,
)
from lotwise.llm.filtering.stop_words import STOP_WORDS
from lotwise.llm.support.kernels import Columns, add_columns
from lotwise.llm.support.tables import text_column

Label = Enum("Label", "GOOD BAD NEAR_GOOD SHORT")

_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}


@dataclass(frozen=True)
class BlockRules:
    """Rules for classifying text blocks as content or boilerplate.

    Lengths are in characters. The density thresholds assume a short stop-word list.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        blocks = self._without_teasers(parse_page_blocks(html))
        region = self._content_region(blocks)
        if region > ANYWHERE:
            blocks = [
                block
                for block in blocks
                if block.region >= region and not block.furniture
            ]
        labels = [self._label(block, region) for block in blocks]
        if Label.GOOD not in labels:
            labels = [
                Label.GOOD if label is Label.NEAR_GOOD else label for label in labels
            ]
        keep_mask = _classify_by_context(
            blocks, labels, inside_content=region > ANYWHERE
        )
        return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)

    def _without_teasers(self, blocks: list[Block]) -> list[Block]:
        """If an article has the headline, drop other articles that start with a link as teasers."""
        main_articles = {
            block.article for block in blocks if block.article and block.tag == "h1"
        }
        first_blocks = {
            block.article: block
            for block in reversed(blocks)
            if block.article and main_articles
        }
        teasers = {
            n for n, b in first_blocks.items() if b.link_density > self.max_link_density
        } - main_articles
        return [block for block in blocks if block.article not in teasers]

    def _content_region(self, blocks: list[Block]) -> int:
        """Return the narrowest region with the headline or over a third of the candidate text."""
        candidates = [
            b
            for b in blocks
            if not b.furniture and b.link_density <= self.max_link_density
        ]
        total = sum(len(block.text) for block in candidates)
        for region in IN_ARTICLE, IN_MAIN:
            in_region = [block for block in candidates if block.region >= region]
            if (
                any(b.tag == "h1" for b in in_region)
                or 3 * sum(len(b.text) for b in in_region) > total
            ):
                return region
        return ANYWHERE

    def _label(self, block: Block, region: int) -> Label:
        """Classify a block independently of its neighbours (first pass)."""
        if block.furniture:
            return Label.BAD
        if block.link_density > self.max_link_density:
            # In an article, a link-only heading or paragraph can be content, unlike a list or box.
            return (
                Label.SHORT
                if region == IN_ARTICLE and block.tag in _PROSE_TAGS
                else Label.BAD
            )
        if (
            region == ANYWHERE
            and "©" in block.text
            and len(block.text) < self.long_length
        ):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = [word.strip(string.punctuation) for word in block.text.lower().split()]
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        if stop_density >= self.low_stop_density:
            return Label.NEAR_GOOD
        # Code and prose in other languages have no stop words, so defer to the second pass.
        return (
            Label.SHORT if region > ANYWHERE or block.tag in _PROSE_TAGS else Label.BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add or overwrite ``text`` with the main content of the full page in ``html``.

    Each block is labelled good, bad or undecided by link density, length and stop-word density.
    Blocks marked up as a menu, footer, advert, form or comment are bad. Undecided blocks are then
    resolved from their nearest good or bad neighbours. Good blocks are joined with blank lines.

    A null or empty page, or one without an article, yields an empty string. Rows are processed
    independently, so duplicates are preserved and no shuffle is needed. Task memory is proportional
    to the longest page. Empty input returns an empty DataFrame.
    """
    kernel = partial(_extract_text_batch, rules=rules)
    return add_columns(pages, kernel, "text string", html=text_column("html"))


def _extract_text_batch(table: pa.Table, rules: BlockRules) -> Columns:
    return {"text": [rules.main_text(html or "") for html in table["html"].to_pylist()]}


def _classify_by_context(
    blocks: list[Block], labels: list[Label], inside_content: bool
) -> list[bool]:
    """Return a keep mask, resolving undecided blocks from their neighbours (second pass).

    Content region boundaries count as good, and page boundaries count as bad.
    """
    boundary_label = Label.GOOD if inside_content else Label.BAD
    labels, blocks = [boundary_label, *labels, boundary_label], [None, *blocks, None]
    nearest_decided = _find_marked_neighbours(
        [label in (Label.GOOD, Label.BAD) for label in labels]
    )
    nearest_non_short = _find_marked_neighbours(
        [label is not Label.SHORT for label in labels]
    )

    def is_good(idx: int) -> bool:
        block, label = blocks[idx], labels[idx]
        if label in (Label.GOOD, Label.BAD):
            return label is Label.GOOD
        side_is_good = [
            labels[neighbour_idx] is Label.GOOD
            for neighbour_idx in nearest_decided[idx]
        ]
        if label is Label.NEAR_GOOD or side_is_good[0] == side_is_good[1]:
            return any(side_is_good)
        # Keep a short block between a good and a bad one if near-good prose comes next on the bad
        # side, if it is the heading of the good side, or if the markup groups it with that side.
        if labels[nearest_non_short[idx][side_is_good.index(False)]] is Label.NEAR_GOOD:
            return True
        if block.tag in HEADINGS:
            return side_is_good[1] or inside_content and block.tag == "h1"
        neighbour = blocks[nearest_decided[idx][side_is_good.index(True)]]
        return inside_content or (block.tag, block.parent) == (
            neighbour.tag,
            neighbour.parent,
        )

    return [is_good(idx) for idx in range(1, len(labels) - 1)]


def _find_marked_neighbours(mask: list[bool]) -> list[tuple[int, int]]:
    """For each index, return the nearest true index at or before it and the nearest after it."""
    indices = [idx for idx, is_marked in enumerate(mask) if is_marked]
    return [(a, b) for a, b in zip(indices, indices[1:]) for _ in range(a, b)]
