"""Align two word sequences using the patience diff algorithm.

Words that occur exactly once in each sequence are anchors. The longest subsequence of anchors with
the same order in both is matched, and the gaps between them are aligned in the same way, since a
word that repeats in the full sequence is often unique within a gap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (`text`, `template`) positions of matched words, increasing in both."""
    matches: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_span),
                _index_word_positions(template, template_span),
            )
        )
        if anchors:
            matches += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            )
            gaps += filter(all, new_gaps)
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _index_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    text_index: dict[Hashable, list[int]], template_index: dict[Hashable, list[int]]
) -> list[Pair]:
    """Pair the positions of words unique on each side, or else of the rarest shared words in order."""
    counts = {
        word: max(len(text_index[word]), len(template_index[word]))
        for word in text_index.keys() & template_index.keys()
    }
    min_count = min(counts.values(), default=0)
    rarest = (word for word, count in counts.items() if count == min_count)
    return sorted(
        pair
        for word in rarest
        for pair in zip(text_index[word], template_index[word], strict=False)
    )
