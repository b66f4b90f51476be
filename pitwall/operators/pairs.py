"""Self-joins within a group, for the few outputs that are inherently pairwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import join_summary

TILE_SIDE = 64


def generate_pairs(
    members: DataFrame, group_col: str, member_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return one row per unordered pair of group members, as structs ``a`` and ``b`` with the lower id in ``a``.

    Use this only when the pairs themselves are needed, and aggregate them immediately so that they are
    never shuffled. A group larger than ``tile_side`` is hashed into blocks, and each pair of blocks is
    joined as a separate tile, so no join key has more than about ``tile_side`` rows on either side.
    """
    block_counts = (
        members.groupBy(group_col)
        .agg(F.ceil(F.count("*") / tile_side).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64(member_col), num_blocks)
    with_blocks = join_summary(members, block_counts, [group_col], "left")
    row = F.struct(*(name for name in members.columns if name != group_col))
    left = with_blocks.select(
        group_col,
        row.alias("x"),
        block_id.alias("i"),
        F.explode(F.sequence(block_id, num_blocks - 1)).alias("j"),
    )
    right = with_blocks.select(
        group_col,
        row.alias("y"),
        F.explode(F.sequence(F.lit(0), block_id)).alias("i"),
        block_id.alias("j"),
    )

    x, y = F.col("x"), F.col("y")
    is_ordered = x[member_col] < y[member_col]
    return (
        left.join(right, [group_col, "i", "j"])
        .filter(is_ordered | (F.col("i") != F.col("j")))
        .select(
            group_col,
            F.when(is_ordered, x).otherwise(y).alias("a"),
            F.when(is_ordered, y).otherwise(x).alias("b"),
        )
    )


def find_inversions(
    df: DataFrame,
    group_cols: Sequence[str],
    before: Sequence[Column],
    after: Sequence[Column],
) -> DataFrame:
    """Return pairs of rows in a group that swap order between two total orders, as structs ``riser`` and ``faller``.

    Each row spans the interval between its old and new positions, and two rows can have swapped only if their
    intervals overlap. At most two intervals start at any position, and their total length is at most twice the
    number of inversions (Diaconis and Graham, 1977). The cost therefore scales with the number of inversions
    rather than quadratically with the group size.
    """
    old_pos, new_pos = F.col("_old"), F.col("_new")
    old_order_window = Window.partitionBy(*group_cols).orderBy(*before)
    ranked = df.withColumn(
        "_new", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*after))
    ).withColumns(
        {
            "_old": F.row_number().over(old_order_window),
            "_reach": F.max(new_pos).over(old_order_window),
        }
    )
    interval = F.struct(
        F.least(old_pos, new_pos).alias("low"),
        old_pos.alias("old"),
        new_pos.alias("new"),
        F.greatest(old_pos, new_pos).alias("high"),
    )
    candidates = ranked.filter(
        (old_pos != new_pos) | (F.col("_reach") != new_pos)
    ).select(
        *group_cols,
        interval.alias("sweep"),
        F.struct(*(name for name in df.columns if name not in group_cols)).alias("row"),
    )
    position = F.explode(F.sequence("sweep.low", "sweep.high")).alias("place")
    left = candidates.select(*group_cols, F.struct("sweep", "row").alias("x"), position)
    right = candidates.select(
        *group_cols,
        F.struct("sweep", "row").alias("y"),
        F.col("sweep.low").alias("place"),
    )

    x, y = F.col("x.sweep"), F.col("y.sweep")
    x_was_behind = x["old"] > y["old"]
    return (
        left.join(right, [*group_cols, "place"])
        .filter((x < y) & (x_was_behind == (x["new"] < y["new"])))
        .select(
            *group_cols,
            F.when(x_was_behind, F.col("x.row"))
            .otherwise(F.col("y.row"))
            .alias("riser"),
            F.when(x_was_behind, F.col("y.row"))
            .otherwise(F.col("x.row"))
            .alias("faller"),
        )
    )
