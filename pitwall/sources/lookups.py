"""Prune large lookup tables to the key ranges that a batch can reference.

The race, entrant and compound tables grow with the full history, while a batch touches only a few adjacent races and
some late arrivals. The batch's keys are summarized as a few ranges and pushed down to the Parquet scan, which skips row
groups and pages outside them. This is effective for tables roughly sorted by race, as append-only tables are; use
:func:`write_sorted_by_race` to sort any other. Sort order affects only performance, never results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.sources.buckets import RACE_BITS, drive_bucket, race_bucket
from pitwall.sources.pages import paginate
from pitwall.sources.tables import DRIVE_KEY

LOOKUP_TABLES = ["races", "race_entrants", "race_compounds"]

# Upper bounds on the ranges and values in a filter, regardless of batch size.
MAX_RANGES = 32
MAX_VALUES = 5000

# Parquet skips pages by individual value for IN lists up to this size, and only by min and max for longer ones.
MAX_IN_LIST_SIZE = 10

# A scan can skip to any page, so a lookup on a sorted table reads about this many rows per range.
ROWS_PER_PARQUET_PAGE = 1000


class Span(NamedTuple):
    """Inclusive bounds on ``race_id`` and, optionally, ``driver_index``."""

    first_race: int
    last_race: int
    first_driver: int | None = None
    last_driver: int | None = None

    def condition(self, with_drivers: bool) -> str:
        """Return the range as a SQL predicate."""
        race_predicate = f"race_id BETWEEN {self.first_race} AND {self.last_race}"
        if not with_drivers or self.first_driver is None:
            return race_predicate
        return f"{race_predicate} AND driver_index BETWEEN {self.first_driver} AND {self.last_driver}"


@dataclass(frozen=True)
class PageExtent:
    """One page of a batch: its ``rows``, the ``buckets`` they touch, and up to ``MAX_RANGES`` key ranges (``spans``)."""

    rows: DataFrame
    buckets: list[str]
    spans: list[Span]

    def narrow(self, lookup_df: DataFrame) -> DataFrame:
        """Filter a lookup table keyed by race or by drive to this page's key ranges."""
        return _filter_by_key_ranges(lookup_df, self.spans)


def iter_page_extents(df: DataFrame) -> Iterator[PageExtent]:
    """Yield the extent of each page of drive rows with a ``bucket`` column. A live batch is one page and one scan."""
    for page_df, partitions in paginate(
        df, ["bucket"], *(agg_fn(key) for key in DRIVE_KEY for agg_fn in [F.min, F.max])
    ):
        bucket_stats = sorted(partitions)
        yield PageExtent(
            page_df,
            [name for name, *_ in bucket_stats],
            merge_key_ranges(
                [Span(*bounds) for _, *bounds in bucket_stats], MAX_RANGES
            ),
        )


def prune_lookup_by_races(lookup_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Prune ``lookup_df`` to the race ranges in ``batch_df``. Backfills of over ``MAX_VALUES`` buckets skip pruning."""
    bucket_stats = (
        batch_df.groupBy(race_bucket())
        .agg(F.min("race_id"), F.max("race_id"))
        .limit(MAX_VALUES + 1)
        .collect()
    )
    if len(bucket_stats) > MAX_VALUES:
        return lookup_df
    return _filter_by_key_ranges(
        lookup_df,
        merge_key_ranges(
            [Span(first, last) for _, first, last in bucket_stats], MAX_RANGES
        ),
    )


def prune_lookup_by_drives(lookup_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Like :func:`prune_lookup_by_races`, but also prune by ``driver_index`` to limit reads of open-ended sessions."""
    min_max_aggs = [agg_fn(key) for key in DRIVE_KEY for agg_fn in [F.min, F.max]]
    bucket_stats = (
        batch_df.groupBy(drive_bucket())
        .agg(*min_max_aggs)
        .limit(MAX_VALUES + 1)
        .collect()
    )
    if len(bucket_stats) > MAX_VALUES:
        return lookup_df
    return _filter_by_key_ranges(
        lookup_df,
        merge_key_ranges(
            [Span(*bounds) for _, *bounds in bucket_stats if None not in bounds],
            MAX_RANGES,
        ),
    )


def _filter_by_key_ranges(
    lookup_df: DataFrame, key_ranges: Sequence[Span]
) -> DataFrame:
    conditions = dict.fromkeys(
        key_range.condition("driver_index" in lookup_df.columns)
        for key_range in key_ranges
    )
    return lookup_df.filter(" OR ".join(conditions) or "false")


def merge_key_ranges(key_ranges: Sequence[Span], limit: int) -> list[Span]:
    """Merge ``key_ranges`` into at most ``limit`` covering ranges, splitting at the widest race, then driver, gaps."""
    if len(key_ranges) <= limit:
        return list(key_ranges)
    sorted_ranges = sorted(
        key_ranges,
        key=lambda key_range: (
            key_range.first_race >> RACE_BITS,
            key_range.first_driver or 0,
        ),
    )

    def gap_before(index: int) -> tuple[int, int]:
        previous = sorted_ranges[index - 1]
        current = sorted_ranges[index]
        return max(current.first_race - previous.last_race - 1, 0), (
            current.first_driver or 0
        ) - (previous.last_driver or 0)

    def merge_group(group: list[Span]) -> Span:
        return Span(
            *(
                None if None in values else agg_fn(values)
                for agg_fn, values in zip([min, max] * 2, zip(*group))
            )
        )

    split_points = sorted(range(1, len(sorted_ranges)), key=gap_before, reverse=True)[
        : limit - 1
    ]
    return [
        merge_group(sorted_ranges[start:end])
        for start, end in pairwise([0, *sorted(split_points), len(sorted_ranges)])
    ]


def build_membership_filter(keys_df: DataFrame) -> Column:
    """Build an IN predicate that matches at least the values in a single integer column. Suited to unordered keys.

    Parquet dictionaries and Bloom filters skip row groups that contain none of the values. More than ``MAX_VALUES``
    values would hit every row group anyway, so the predicate is then always true.
    """
    values = [
        str(value)
        for (value,) in keys_df.dropna().distinct().limit(MAX_VALUES + 1).collect()
    ]
    if len(values) > MAX_VALUES:
        return F.lit(True)
    chunk_size = (
        MAX_IN_LIST_SIZE if len(values) <= MAX_IN_LIST_SIZE * MAX_RANGES else MAX_VALUES
    )
    in_lists = (
        ", ".join(values[start : start + chunk_size])
        for start in range(0, len(values), chunk_size)
    )
    return F.expr(
        " OR ".join(f"{keys_df.columns[0]} IN ({in_list})" for in_list in in_lists)
        or "false"
    )


def build_range_filter(keys_df: DataFrame) -> Column:
    """Build a range predicate that matches at least the values in a materialized table with one integer column.

    Suited to keys that increase over time. Any number of keys is reduced to about ``MAX_VALUES`` bins, which are then
    merged into at most ``MAX_RANGES`` ranges.
    """
    [key_col] = keys_df.columns
    min_max_aggs = [F.min(key_col), F.max(key_col)]
    min_key, max_key = keys_df.agg(*min_max_aggs).first()
    if min_key is None:
        return F.lit(False)
    bins = (
        keys_df.dropna()
        .groupBy(
            F.shiftright(key_col, ((max_key - min_key) // MAX_VALUES).bit_length())
        )
        .agg(*min_max_aggs)
    )
    key_ranges = merge_key_ranges(
        [Span(first, last) for _, first, last in sorted(bins.collect())], MAX_RANGES
    )
    return F.expr(
        " OR ".join(
            f"{key_col} BETWEEN {first} AND {last}" for first, last, *_ in key_ranges
        )
    )


def write_sorted_by_race(lookup_df: DataFrame, path: str) -> None:
    """Write a table to a new directory, sorted by race and driver, with small Parquet pages."""
    sort_keys = [key for key in DRIVE_KEY if key in lookup_df.columns]
    sorted_df = lookup_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.write.option(
        "parquet.page.row.count.limit", ROWS_PER_PARQUET_PAGE
    ).parquet(path)
