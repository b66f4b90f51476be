"""Compute ordinals for a few marked rows in a large dataset without sorting or shuffling all of it.

Each group's integers are aggregated map-side into bitmaps, which also deduplicates them. A value's ordinal is the
number of set bits up to its own, plus the bit counts of all preceding bitmaps. Only the bitmaps and the marks are
shuffled, and a group of any size is summarized by one count per 32,768 values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A Spark bitmap holds 2 ** BITMAP_BITS bits.
BITMAP_BITS = 15


def compute_last_ordinals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    owner_col: str,
    is_marked: Column,
    group_attrs: DataFrame | None = None,
) -> DataFrame:
    """Return the ``ordinal`` of the last marked row for each ``owner_col`` value in a group, or null if it has none.

    Ordinals are 1-based dense ranks of ``value_col`` over the whole group. ``group_attrs`` must have at most one row
    per group. Its columns are joined in at the step where the counts are already partitioned by group.
    """
    bit_position = F.col(value_col).bitwiseAND((1 << BITMAP_BITS) - 1)
    # A nullable join key would get a null filter on only one side of the join, preventing shuffle reuse.
    block = F.coalesce(F.shiftright(value_col, BITMAP_BITS), F.lit(0)).alias("block")
    blocks = df.groupBy(*group_cols, block).agg(
        F.bitmap_construct_agg(bit_position).alias("bitmap"),
        F.collect_set(
            F.struct(owner_col, F.when(is_marked, bit_position).alias("bit"))
        ).alias("marks"),
    )
    ranked_marks = F.transform(
        "marks",
        lambda mark: mark.withField(
            "rank", _count_set_bits_up_to(F.col("bitmap"), mark["bit"])
        ),
    )
    # Emit the count and the ranks from a single generator so that both come from the same shuffle.
    summary = F.struct(
        F.bitmap_count("bitmap").alias("count"), ranked_marks.alias("marks")
    )
    block_summaries = blocks.select(*group_cols, "block", F.inline(F.array(summary)))

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_summaries.select(
        *group_cols,
        "block",
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias("offset")
    )
    offsets = (
        offsets
        if group_attrs is None
        else offsets.join(group_attrs, list(group_cols), "left")
    )
    attr_aggs = (
        F.first(name).alias(name)
        for name in offsets.drop(*group_cols, "block", "offset").columns
    )
    marks = block_summaries.join(offsets, [*group_cols, "block"], "left").select(
        *offsets.columns, F.inline_outer("marks")
    )
    return marks.groupBy(*group_cols, owner_col).agg(
        F.max(F.col("offset") + F.col("rank")).alias("ordinal"), *attr_aggs
    )


def _count_set_bits_up_to(bitmap: Column, bit_position: Column) -> Column:
    """Count the set bits up to and including ``bit_position``. Within a byte, the least significant bit comes first."""
    whole_bytes = F.shiftright(bit_position, 3).cast("int")
    bit_in_byte = (bit_position % 8).cast("int")
    last_byte = F.conv(F.hex(F.substring(bitmap, whole_bytes + 1, 1)), 16, 10).cast(
        "int"
    )
    mask = F.call_function("shiftleft", F.lit(2), bit_in_byte) - 1
    return F.bitmap_count(F.substring(bitmap, 1, whole_bytes)) + F.bit_count(
        last_byte.bitwiseAND(mask)
    )
