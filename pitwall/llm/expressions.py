"""Column expressions for words and spans. All are subquadratic in both text length and number of spans.

A span is a struct with zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array, using a scan that doubles its stride at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(items: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(items), F.lit(1))))
        return F.aggregate(
            F.sequence(F.lit(0), last_step), items.cast("array<int>"), scan_step
        )

    return bind_once(values, scan)


def matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a regex as spans with code point offsets.

    Each span also includes the ``match`` text and up to ``context_chars`` characters ``before`` and ``after`` it,
    truncated at the adjacent match. The pattern must not match the empty string.
    """

    def build_spans(matched_texts: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            F.transform(
                matched_texts, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(matched_texts[i])).alias("start"),
                end.alias("end"),
                matched_texts[i].alias("match"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def build_spans_if_matched(matched_texts: Column) -> Column:
        return array_or_empty(
            F.size(matched_texts) > 0,
            bind_once(
                F.split(text, pattern), lambda gaps: build_spans(matched_texts, gaps)
            ),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_if_matched
    )


def array_or_empty(condition: Column, items: Column) -> Column:
    """Evaluate ``items`` only where ``condition`` is true, and return an empty array otherwise."""
    return F.when(condition, items).otherwise(F.array())


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans. The input may be in any order."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        return F.zip_with(
            F.filter(
                starts,
                lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True)),
            ),
            F.filter(
                ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
            ),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def _split_around_spans(data: Column, spans: Column, bytes_per_unit: int) -> Column:
    """Return the segments of binary ``data`` before, between and after the sorted spans."""

    def get_segment(buffer: Column, i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"] * bytes_per_unit, F.lit(0))
        end = F.coalesce(F.get(spans, i)["start"] * bytes_per_unit, F.length(buffer))
        return F.substring(buffer, start + 1, end - start)

    return bind_once(
        data,
        lambda buffer: F.transform(
            F.sequence(F.lit(0), F.size(spans)), lambda i: get_segment(buffer, i)
        ),
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with the given byte spans removed. Spans must be sorted and disjoint."""
    return F.array_join(
        _split_around_spans(text.cast("binary"), spans, 1).cast("array<string>"), ""
    ).cast("binary")


def mask_text(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range of code points covered by ``spans`` with ``mask``."""
    # UTF-32 allows random access by code point. Prepending a BOM stops a leading U+FEFF from being consumed as one.
    segments = bind_once(
        merge_spans(spans),
        lambda merged: _split_around_spans(F.encode(text, "UTF-32"), merged, 4),
    )
    decoded = F.transform(
        segments,
        lambda segment: F.decode(
            F.concat(F.lit(UTF32_BYTE_ORDER_MARK), segment), "UTF-32"
        ),
    )
    return F.array_join(decoded, mask)
