"""Subword segmentation lattices and the forward-backward algorithm over them.

A lattice has a node at every byte boundary and an edge for every matching vocabulary piece. Each path is one
segmentation. The forward algorithm sums over all paths without enumerating them, vectorised across thousands of words.

A very long word, such as a megabyte of the same letter, would have to be processed sequentially, byte by byte. It is
instead split into blocks, which are also vectorised and then chained. The sum is exact: no segmentation is omitted.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.tasks import find_group_boundaries

# A lattice component is split into blocks of BLOCK_BYTES if at least MIN_BLOCKS fit. Neither value affects the result.
BLOCK_BYTES = 256
MIN_BLOCKS = 16


class Vocabulary:
    """A trie of UTF-8 subword pieces. Word-initial pieces start with a space.

    Every single byte is also a piece (byte fallback), so any word in any script can be segmented.
    """

    def __init__(self, pieces: Iterable[str]):
        encoded_pieces = {piece.encode() for piece in pieces if " " not in piece[1:]}
        self.pieces = sorted(encoded_pieces | {bytes([byte]) for byte in range(256)})
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        node_by_prefix = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.branches = pd.Index(
            [node_by_prefix[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[node_by_prefix[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self.adjacent = np.zeros(1 << 16, bool)
        self.adjacent[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    def __len__(self) -> int:
        return len(self.pieces)

    def matches(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, lengths and IDs of the pieces found in ``data``, shortest first."""
        # A space can only be the first byte of a piece, so a trailing sentinel space ends every trie traversal.
        padded = np.append(data, ord(" "))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self.branches.get_indexer(nodes << 8 | padded[starts + length]) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            match_indices = np.flatnonzero(self.piece_at[nodes] >= 0)
            yield starts[match_indices], np.full(
                len(match_indices), length
            ), self.piece_at[nodes[match_indices]]

    def lattices(self, words: pa.Array, at_once: int) -> Iterator["Lattice"]:
        """Yield lattices of about ``at_once`` bytes that cover the words, splitting only where no piece can cross."""
        prefixed_words = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
        word_ends = np.cumsum(pc.binary_length(prefixed_words).to_numpy())
        if not len(word_ends):
            return
        data = np.frombuffer(prefixed_words.buffers()[2], np.uint8, word_ends[-1])
        safe_splits = np.r_[
            0,
            np.flatnonzero(~self.adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]])
            + 1,
        ]
        for start, end in pairwise(
            [
                *safe_splits[find_group_boundaries(safe_splits // at_once)[:-1]],
                len(data),
            ]
        ):
            yield Lattice(self, data[start:end], start, word_ends)


class Lattice:
    """The segmentation lattice of ``data``, which starts ``offset`` bytes into a buffer of concatenated words.

    It decomposes into independent components at every byte boundary that no piece crosses. ``pieces`` and
    ``stretches`` hold each edge's piece and component, and ``words`` holds each component's word. Weights are in log
    space, with one row per edge and one column per model. Edges that cross a split point between two blocks are
    grouped in ``bridges`` and sorted first.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        offset: int,
        word_ends: np.ndarray,
    ):
        starts, lengths, piece_ids = map(np.concatenate, zip(*vocabulary.matches(data)))
        max_ends = np.zeros(len(data), np.int64)
        np.maximum.at(max_ends, starts, starts + lengths - 1)
        bounds = np.r_[
            0,
            np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(len(data))) + 1,
        ]
        component_ids = np.arange(len(bounds) - 1)
        edge_components = np.repeat(component_ids, np.diff(bounds))[starts]
        max_piece_length = int(lengths[-1])
        block_size = max(BLOCK_BYTES, max_piece_length)
        split_points = _find_split_points(bounds, block_size)
        depths = starts - bounds[edge_components]
        deep_edges = np.flatnonzero(depths >= block_size - max_piece_length)
        next_split = split_points.searchsorted(starts[deep_edges], "right")
        depths[deep_edges] = np.minimum(
            depths[deep_edges], starts[deep_edges] - np.r_[0, split_points][next_split]
        )
        crosses_split = (
            starts[deep_edges] + lengths[deep_edges]
            >= np.r_[split_points, len(data) + 1][next_split]
        )
        # Edges with the same length and offset within their blocks share no nodes, so one vectorised step handles them.
        step_keys = depths * (max_piece_length + 1) + lengths + len(split_points)
        step_keys[deep_edges[crosses_split]] = next_split[crosses_split]
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max())), kind="stable"
        )
        group_bounds = find_group_boundaries(step_keys[order])
        groups = [slice(*endpoints) for endpoints in pairwise(group_bounds.tolist())]
        self.bridges = groups[: len(split_points)]
        self.steps = groups[len(split_points) :]
        self.block_steps = self.steps[
            : depths[order[group_bounds[len(split_points) : -1]]].searchsorted(
                2 * block_size
            )
        ]
        self.pieces = piece_ids[order]
        self.stretches = edge_components[order]
        self.words = word_ends.searchsorted(offset + bounds[:-1], "right")
        # Offset node IDs by the component ID so that each component has its own start and end node.
        self.sources = starts[order] + self.stretches
        self.targets = self.sources + lengths[order]
        self.firsts = bounds[:-1] + component_ids
        self.lasts = bounds[1:] + component_ids
        self.entrances, self.exits = _find_boundary_nodes(
            bounds,
            split_points,
            block_size,
            lengths[deep_edges[crosses_split]].max(initial=0),
        )

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each component, marginalised over all its segmentations."""
        return self._sweep(weights, backward=False)[self.lasts]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge, using the forward-backward algorithm."""
        log_alpha = self._sweep(weights, backward=False)
        log_beta = self._sweep(weights, backward=True)
        return np.exp(
            log_alpha[self.sources]
            + weights
            + log_beta[self.targets]
            - log_alpha[self.lasts][self.stretches]
        )

    def _sweep(self, weights: np.ndarray, *, backward: bool) -> np.ndarray:
        sources, targets = (
            (self.targets, self.sources) if backward else (self.sources, self.targets)
        )
        start_nodes, entry_nodes, direction = (
            (self.lasts, self.exits, -1)
            if backward
            else (self.firsts, self.entrances, 1)
        )

        def init_scores(nodes: np.ndarray) -> np.ndarray:
            scores = np.full((self.lasts[-1] + 1, weights.shape[1]), -np.inf)
            scores[nodes] = 0
            return scores

        def propagate(scores: np.ndarray, steps: list[slice]) -> np.ndarray:
            for step in steps[::direction]:
                incoming = scores.take(sources[step], axis=0) + weights[step]
                scores[targets[step]] = np.logaddexp(
                    scores.take(targets[step], axis=0), incoming
                )
            return scores

        entry_scores = init_scores(start_nodes)
        if self.bridges:
            # Compute scores from each entry node to its block's bridge edges for all blocks at once, then chain them.
            bridge_sources = sources[: self.bridges[-1].stop]
            transfer_scores = np.stack(
                [
                    propagate(init_scores(nodes), self.block_steps)[bridge_sources]
                    for nodes in entry_nodes.T
                ]
            )
            for block_entries, bridge in zip(
                entry_nodes[::direction], self.bridges[::direction]
            ):
                source_scores = np.logaddexp.reduce(
                    entry_scores[block_entries, None] + transfer_scores[:, bridge]
                )
                np.logaddexp.at(
                    entry_scores, targets[bridge], source_scores + weights[bridge]
                )
        return propagate(entry_scores, self.steps)


def _find_split_points(bounds: np.ndarray, block_size: int) -> np.ndarray:
    """Return the byte offsets at which long components are split. The last block of each includes the remainder."""
    long_components = np.flatnonzero(np.diff(bounds) >= MIN_BLOCKS * block_size)
    return np.array(
        [
            pos
            for i in long_components
            for pos in range(
                bounds[i] + block_size, bounds[i + 1] - block_size + 1, block_size
            )
        ],
        np.int64,
    )


def _find_boundary_nodes(
    bounds: np.ndarray, split_points: np.ndarray, block_size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each split point, the ``width`` entry nodes of the preceding block and exit nodes of the next one."""
    component_ids = bounds.searchsorted(split_points) - 1
    block_ends = np.where(
        bounds[component_ids + 1] - split_points < 2 * block_size,
        bounds[component_ids + 1],
        split_points + block_size - 1,
    )
    return (split_points - block_size + component_ids)[:, None] + np.arange(width), (
        block_ends + component_ids
    )[:, None] - np.arange(width)
