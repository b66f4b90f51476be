"""Detect and collapse periodic runs: spans in which a sequence of words repeats consecutively.

Each text's word ids are compressed into a grammar (see ``grammar``). Every run is contained in a smallest node of the
derivation tree, where it crosses the boundary between the two children. Runs crossing a nonterminal's boundary are
therefore computed once per nonterminal, offset to each of its occurrences, and merged into maximal intervals. Texts are
processed within their partition, in a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pitwall.llm.corpus import text_or_empty, replace_text
from pitwall.llm.expressions import bind_once, merge_spans, remove_byte_spans
from pitwall.llm.grammar import GrammarRule, build_re_pair_grammar
from pitwall.llm.tasks import HASH_MULTIPLIER, encode_words, mix_hashes, chunk_texts

RUNS_SCHEMA = "ARRAY<STRUCT<start: LONG, length: LONG, period: LONG, repeats: STRUCT<start: INT, end: INT>>>"

IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# Any three periods crossing a boundary cover one of these windows, measured in half periods before and after it.
HALVES_BEFORE = np.array([0, 2, 3, 4])
HALVES_AFTER = np.array([4, 3, 2, 0])


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Detection thresholds. A run spans at least ``min_words`` words and ``min_periods`` times its smallest period."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self) -> None:
        if min(self.min_words, self.min_periods) < 3:
            raise ValueError("A run has at least three words and three periods.")

    def runs(self, word_ids: np.ndarray) -> list[tuple[int, int, int]]:
        """Return ``start, length, period`` for every run in a sequence of word ids, sorted by start and period."""
        if len(word_ids) < self.min_words:
            return []
        partial_runs = sorted(
            (period, offset + start, offset + end)
            for size, split, offsets in self._nonterminals(word_ids)
            for start, end, period in self.crossing(
                word_ids[offsets[0] : offsets[0] + size], split
            )
            for offset in offsets
        )
        merged: list[list[int]] = []
        for period, start, end in partial_runs:
            if merged and merged[-1][1] == period and start + period <= merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([start, period, end])
        return [(start, end - start, period) for start, period, end in sorted(merged)]

    def _nonterminals(self, word_ids: np.ndarray) -> Iterator[GrammarRule]:
        """Yield the nonterminals that could contain a run. Top-level ones come from bisecting the remaining symbols."""
        rules, boundaries, is_repeated = build_re_pair_grammar(word_ids)
        # Every bigram in a run recurs one period away. ``window_counts`` is a prefix count of the windows whose
        # bigrams all recur.
        unique_counts = np.cumsum(np.append(False, ~is_repeated))
        min_bigrams = self.min_words - 1
        window_counts = np.cumsum(
            np.append(
                False, unique_counts[min_bigrams:] == unique_counts[:-min_bigrams]
            )
        )

        def may_contain_run(start: int, size: int) -> bool:
            return (
                size > min_bigrams
                and window_counts[start + size - min_bigrams] > window_counts[start]
            )

        def bisect_symbols(first: int, last: int) -> Iterator[GrammarRule]:
            start = boundaries[first]
            middle = (first + last) // 2
            if middle > first and may_contain_run(start, boundaries[last] - start):
                yield GrammarRule(
                    boundaries[last] - start, boundaries[middle] - start, [start]
                )
                yield from bisect_symbols(first, middle)
                yield from bisect_symbols(middle, last)

        yield from (
            rule
            for rule in rules
            if rule.size > min_bigrams and may_contain_run(rule.places[0], rule.size)
        )
        yield from bisect_symbols(0, len(boundaries) - 1)

    def crossing(
        self, word_ids: np.ndarray, split: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``start, end, period`` for each run in ``word_ids`` that crosses ``split``."""
        periods, starts, ends = _find_periodic_windows(
            word_ids, split, len(word_ids) // self.min_periods
        )
        while len(periods):
            period = int(periods[0])
            mismatches = np.r_[
                -1,
                np.flatnonzero(word_ids[:-period] != word_ids[period:]),
                len(word_ids) - period,
            ]
            next_index = mismatches.searchsorted(starts[0])
            start = int(mismatches[next_index - 1]) + 1
            end = int(mismatches[next_index]) + period
            if (
                end >= ends[0]
                and start < split < end
                and end - start >= max(self.min_words, self.min_periods * period)
            ):
                yield start, end, period
            # Skip windows inside this span: they could only find it again with a multiple of its period.
            remaining = np.flatnonzero((starts[1:] < start) | (ends[1:] > end)) + 1
            periods = periods[remaining]
            starts = starts[remaining]
            ends = ends[remaining]


def _find_periodic_windows(
    word_ids: np.ndarray, split: int, max_period: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find candidate periodic windows around ``split`` by rolling hash. Return periods (ascending), starts and ends."""
    periods = np.arange(1, max_period + 1)[:, None]
    starts = split - periods * HALVES_BEFORE // 2
    ends = split + periods * HALVES_AFTER // 2
    in_bounds = (starts >= 0) & (ends <= len(word_ids))
    periods = np.nonzero(in_bounds)[0] + 1
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    powers = np.cumprod(np.full(len(word_ids), HASH_MULTIPLIER))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix_hashes(word_ids.astype(np.uint64)) * powers)
    )
    hashes_match = (prefix_sums[ends - periods] - prefix_sums[starts]) * powers[
        periods - 1
    ] == prefix_sums[ends] - prefix_sums[starts + periods]
    return periods[hashes_match], starts[hashes_match], ends[hashes_match]


def _add_byte_offsets(text: pa.Scalar, runs: list[tuple[int, int, int]]) -> list[tuple]:
    """Add to each run the byte range of its repeats, from the end of its first period to the end of its last word."""
    if not runs:
        return []
    in_word = np.append(IS_WORD_BYTE[np.frombuffer(text.as_buffer(), np.uint8)], False)
    ends = (np.flatnonzero(in_word[:-1] > in_word[1:]) + 1).tolist()
    return [
        (start, size, period, (ends[start + period - 1], ends[start + size - 1]))
        for start, size, period in runs
    ]


def find_periodic_runs(
    text: Column, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> Column:
    """Return the periodic runs in ``text``, which must not be null."""
    arrow_type = to_arrow_type(DataType.fromDDL(RUNS_SCHEMA))

    def find_chunk_runs(texts: pa.Array) -> Iterator[list[tuple]]:
        words = encode_words(texts)
        for doc_text, (first, last) in zip(
            texts, pairwise(words.owners.searchsorted(np.arange(len(texts) + 1)))
        ):
            yield _add_byte_offsets(doc_text, rule.runs(words.ids[first:last]))

    @F.arrow_udf(RUNS_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                runs
                for chunk in chunk_texts(texts)
                for runs in find_chunk_runs(texts[chunk])
            ],
            arrow_type,
        )

    # Marked nondeterministic only to stop Spark from inlining the UDF into a filter and evaluating it twice.
    return find_runs_udf.asNondeterministic()(text)


def collapse_runs(
    docs: DataFrame, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Add a ``runs`` column and collapse each run in the text to its first period.

    Each run has a ``start``, a ``length`` and its smallest ``period``, measured in words of the original text, plus the
    byte range of its ``repeats``. Runs are maximal, may overlap or nest, and are sorted by start, then period. A word
    is removed, along with its leading whitespace, if it falls within the repeats of any run.

    Null, empty and short texts have no runs and are unchanged; long texts are searched in full. Rows are processed
    independently, so duplicates, null ids and empty input need no special handling. ``n_chars`` is updated, an existing
    ``runs`` column is overwritten, and other columns pass through.
    """
    runs = F.col("runs")
    collapsed = bind_once(
        merge_spans(runs["repeats"]),
        lambda spans: remove_byte_spans(text_or_empty(), spans),
    ).cast("string")
    return replace_text(
        docs.withColumn("runs", find_periodic_runs(text_or_empty(), rule)),
        F.size(runs) > 0,
        collapsed,
    )
