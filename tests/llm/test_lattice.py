"""Test that splitting a long word into blocks preserves every segmentation."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import lattice
from pitwall.llm.lattice import Vocabulary

VOCABULARY = Vocabulary([" a", " ab", "aa", "ab", "ba", "bb", "aba", "aaaa", "babab"])
LOG_PROBS = np.log(np.random.default_rng(0).uniform(0.01, 1, (len(VOCABULARY), 2)))


def plain_sums(word):
    """Return a word's log-likelihood and expected piece counts, using an edge-by-edge forward-backward pass."""
    text = f" {word}".encode()
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}
    spans = [
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, min(start + 5, len(text)) + 1)
    ]
    edges = [
        (start, end, piece_ids[text[start:end]])
        for start, end in spans
        if text[start:end] in piece_ids
    ]
    forward, backward = np.full((2, len(text) + 1, 2), -np.inf)
    forward[0] = backward[-1] = 0
    for start, end, piece_id in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + LOG_PROBS[piece_id])
    expected_counts = np.zeros_like(LOG_PROBS)
    for start, end, piece_id in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], backward[end] + LOG_PROBS[piece_id]
        )
        expected_counts[piece_id] += np.exp(
            forward[start] + LOG_PROBS[piece_id] + backward[end] - forward[-1]
        )
    return forward[-1], expected_counts


def assert_sums_match_reference(words):
    [word_lattice] = VOCABULARY.lattices(pa.array(words), 1 << 20)
    weights = LOG_PROBS[word_lattice.pieces]
    log_likelihoods = np.zeros((len(words), 2))
    expected_counts = np.zeros((len(words), *LOG_PROBS.shape))
    np.add.at(
        log_likelihoods, word_lattice.words, word_lattice.log_likelihoods(weights)
    )
    np.add.at(
        expected_counts,
        (word_lattice.words[word_lattice.stretches], word_lattice.pieces),
        word_lattice.posteriors(weights),
    )
    for actual, reference in zip(
        [log_likelihoods, expected_counts], zip(*map(plain_sums, words))
    ):
        np.testing.assert_allclose(actual, reference, rtol=1e-7, atol=1e-9)
    return word_lattice


@given(
    st.lists(st.tuples(st.text("aabbc", min_size=1), st.integers(1, 20)), min_size=1),
    st.integers(1, 9),
    st.data(),
)
@settings(database=None, deadline=None)
def test_sums_match_reference_for_any_block_size(word_specs, block_bytes, data):
    with patch.multiple(
        lattice, BLOCK_BYTES=block_bytes, MIN_BLOCKS=data.draw(st.integers(1, 6))
    ):
        assert_sums_match_reference(
            [letters * n_repeats for letters, n_repeats in word_specs]
        )


def test_step_count_for_very_long_words_is_bounded_by_two_blocks():
    word_lattice = assert_sums_match_reference(["ab", "a" * 20_001, "c", "ba" * 5000])
    assert (
        len(word_lattice.bridges) > 100
        and len(word_lattice.steps) < 2 * lattice.BLOCK_BYTES * 5
    )
