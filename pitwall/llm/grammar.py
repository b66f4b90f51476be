"""Re-Pair (Larsson and Moffat, 2000): build a grammar that derives exactly one sequence of word IDs.

The most frequent pair of adjacent symbols is repeatedly replaced with a new symbol until no pair occurs twice.
Each symbol is stored at the position of its first word, so the positions where a pair is replaced are all the
positions where its nonterminal is derived.
"""

from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

from pitwall.llm.tasks import find_group_boundaries

# Sentinel for positions where no symbol starts: inside a nonterminal, or past either end of the sequence.
NO_SYMBOL = -1


class GrammarRule(NamedTuple):
    """A nonterminal spanning ``size`` words, ``split`` of them in its left child, derived at positions ``places``."""

    size: int
    split: int
    places: list[int]


class Grammar(NamedTuple):
    """A Re-Pair grammar, with ``rules`` in creation order and the boundaries of the remaining symbols in ``edges``.

    ``recurs`` indicates whether each pair of adjacent words also occurs elsewhere in the sequence.
    """

    rules: list[GrammarRule]
    edges: list[int]
    recurs: np.ndarray


def build_re_pair_grammar(word_ids: np.ndarray) -> Grammar:
    """Build the grammar for a sequence of at least two word IDs in the range 0 to 2**31.

    Frequency ties are broken in favour of the oldest pair, which keeps the parse tree of a repeated passage shallow.
    """
    pairs = word_ids[:-1] << 32 | word_ids[1:]
    order = np.argsort(pairs, kind="stable")
    group_bounds = find_group_boundaries(pairs[order])
    pair_counts = np.diff(group_bounds)
    is_repeated = np.empty(len(pairs), bool)
    is_repeated[order] = np.repeat(pair_counts > 1, pair_counts)

    # Nonterminals are negative numbers below NO_SYMBOL. Index -1 wraps to the sentinel after the last word.
    symbols = [*word_ids.tolist(), NO_SYMBOL]
    prev_positions = list(range(-1, len(word_ids)))
    rules: list[GrammarRule] = []
    insertion_counter = count()

    def make_heap_entry(
        positions: list[int], frequency: int
    ) -> tuple[int, int, int, int, list[int]]:
        left = symbols[positions[0]]
        return (
            -frequency,
            next(insertion_counter),
            left,
            symbols[positions[0] + get_symbol_size(left)],
            positions,
        )

    def get_symbol_size(symbol: int) -> int:
        return rules[-2 - symbol].size if symbol < 0 else 1

    repeated_groups = zip(
        group_bounds[:-1][pair_counts > 1].tolist(),
        pair_counts[pair_counts > 1].tolist(),
    )
    heap = [
        make_heap_entry(order[start : start + frequency].tolist(), frequency)
        for start, frequency in repeated_groups
    ]
    heapify(heap)
    while heap:
        neg_frequency, _, left, right, positions = heappop(heap)
        left_size = get_symbol_size(left)
        size = left_size + get_symbol_size(right)
        positions = [
            pos
            for pos in positions
            if symbols[pos] == left and symbols[pos + left_size] == right
        ]
        disjoint_positions = (
            _drop_overlapping_positions(positions, size) if left == right else positions
        )
        if len(disjoint_positions) < 2:
            continue
        # A pair's frequency can only decrease, so stale heap entries are updated lazily when popped.
        if len(disjoint_positions) < -neg_frequency:
            heappush(heap, make_heap_entry(positions, len(disjoint_positions)))
            continue
        nonterminal = -2 - len(rules)
        rules.append(GrammarRule(size, left_size, disjoint_positions))
        for pos in disjoint_positions:
            symbols[pos], symbols[pos + left_size], prev_positions[pos + size] = (
                nonterminal,
                NO_SYMBOL,
                pos,
            )
        new_pair_positions = defaultdict(list)
        for pos in disjoint_positions:
            new_pair_positions[symbols[prev_positions[pos]], nonterminal].append(
                prev_positions[pos]
            )
            if symbols[pos + size] != nonterminal:
                new_pair_positions[nonterminal, symbols[pos + size]].append(pos)
        for positions in new_pair_positions.values():
            if len(positions) > 1:
                heappush(heap, make_heap_entry(positions, len(positions)))
    return Grammar(
        rules,
        [
            *(pos for pos, symbol in enumerate(symbols) if symbol != NO_SYMBOL),
            len(word_ids),
        ],
        is_repeated,
    )


def _drop_overlapping_positions(positions: list[int], size: int) -> list[int]:
    disjoint_positions = positions[:1]
    for pos in positions:
        if pos >= disjoint_positions[-1] + size:
            disjoint_positions.append(pos)
    return disjoint_positions
