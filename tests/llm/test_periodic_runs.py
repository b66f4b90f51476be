import hashlib
import random
from collections import Counter
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.grammar import build_re_pair_grammar
from pitwall.llm.periodic_runs import PeriodicRunConfig, collapse_runs
from pitwall.llm.queries import build_periodic_run_report
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import values

# Generates sequences of nested repeats, some of them truncated.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 3), min_size=1, max_size=5),
    lambda children: st.builds(
        lambda pieces, n_repeats, offset: (sum(pieces, []) * n_repeats)[offset:400],
        st.lists(children, min_size=1, max_size=3),
        st.integers(1, 9),
        st.integers(0, 2),
    ),
)


def reference_runs(words, min_words=24, min_periods=3):
    """Find periodic runs by brute force, checking every period at every position."""
    period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_periods * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(words):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        digest(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        digest(
            " ".join(
                word for pos, word in enumerate(words) if pos not in dropped_positions
            )
        ),
    )


@given(NESTED_REPEATS_STRATEGY.filter(lambda ids: len(ids) > 1))
@settings(database=None, deadline=None)
def test_re_pair_always_replaces_all_occurrences_of_a_most_frequent_pair(ids):
    def count_pairs():
        counts, last_end = Counter(), {}
        for (start, left), (split, right) in pairwise(symbols.items()):
            if last_end.get((left, right)) != start:
                counts[left, right] += 1
                last_end[left, right] = split
        return counts

    grammar = build_re_pair_grammar(np.array(ids))
    symbols = dict(enumerate(ids))
    for rule_id, (size, split, positions) in enumerate(grammar.rules):
        (pair,) = {(symbols[pos], symbols[pos + split]) for pos in positions}
        assert len(positions) == count_pairs()[pair] == max(count_pairs().values()) > 1
        assert len({tuple(ids[pos : pos + size]) for pos in positions}) == 1
        for pos in positions:
            symbols[pos] = f"rule {rule_id}"
            del symbols[pos + split]
    assert grammar.edges == [*symbols, len(ids)] and max(count_pairs().values()) == 1


@given(NESTED_REPEATS_STRATEGY, st.sampled_from([(24, 3), (3, 3), (8, 4)]))
@settings(database=None, deadline=None, max_examples=400)
def test_runs_match_brute_force(ids, thresholds):
    assert PeriodicRunConfig(*thresholds).runs(
        np.array(ids, np.int64)
    ) == reference_runs(ids, *thresholds)


def fibonacci_word(min_length):
    previous, word = [0], [0, 1]
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


@pytest.mark.parametrize(
    "ids",
    [
        fibonacci_word(1500),
        # The Thue-Morse sequence, whose halves collide under any 64-bit polynomial hash.
        [n.bit_count() % 2 for n in range(4096)],
        [word for size in range(20, 60) for word in [0] * size + [1]],
        random.Random(0).choices([0, 1], [9, 1], k=2000),
    ],
)
def test_runs_match_brute_force_on_adversarial_sequences(ids):
    assert PeriodicRunConfig().runs(np.array(ids)) == reference_runs(ids)


def test_nonterminal_is_searched_once_regardless_of_occurrence_count():
    class PeriodicRunConfigSpy(PeriodicRunConfig):
        def crossing(self, words, split):
            searched_lengths.append(len(words))
            return super().crossing(words, split)

    ids = np.array(([0, 1] * 20 + [2]) * 4096)
    searched_lengths = []
    assert PeriodicRunConfigSpy().runs(ids) == [
        (0, 40, 2),
        (0, len(ids), 41),
        *((41 * n, 40, 2) for n in range(1, 4096)),
    ]
    assert len(searched_lengths) < 30


def test_collapse_keeps_first_period_and_preserves_whitespace(spark):
    long_text = generate_text(1, 100_000)
    expected_by_text = {
        " Oh\n" + "là 😀\t" * 12 + "là\r\nend ": " Oh\nlà 😀\r\nend ",
        "a " * 23: "a " * 23,
        "a " * 24: "a ",
        f"{long_text} {'one two three ' * 50_000}one": f"{long_text} one two three",
        "": "",
        None: None,
    }
    results = collect_by_id(
        collapse_runs(create_documents_df(spark, list(expected_by_text)))
    )
    assert [results[n].text for n in range(6)] == list(expected_by_text.values())
    assert [[run[:3] for run in results[n].runs] for n in range(6)] == [
        [(1, 25, 2)],
        [],
        [(0, 24, 1)],
        [(100_000, 150_001, 3)],
        [],
        [],
    ]
    assert all(row.n_chars == len(row.text) for row in results.values() if row.text)


def test_report_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        f"{'a b ' * 24} x {'c ' * 24} y {'d ' * 24}",
        ("a " * 30 + "b ") * 3,
    ]
    repeated_phrases = [
        f"{generate_text(seed, rng.randint(1, 12))} " * rng.randint(1, 9)
        for seed in range(180)
    ]
    texts += [
        " ".join(repeated_phrases[i : i + 3])
        for i in range(0, len(repeated_phrases), 3)
    ]
    expected = [
        (doc_id, *reference_report(split_words(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        values(build_periodic_run_report(create_documents_df(spark, texts))) == expected
    )
    assert expected[3][1:6] == (3, 0, 48, 2, 24_000)
