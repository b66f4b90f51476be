"""Running totals, ranks and medians over groups that are too large for one task.

A window function processes a whole group in one task, which fails on skewed keys such as a never-ending hotlapping
session, the most popular track or the busiest account. These operators range-partition each group into slices,
apply the window within each slice, and combine the slices using one summary row each. Results are
exact. Group keys and order values must not be null.

When values are distinct, a fixed-width slice has a bounded size. Session clock times can be arbitrarily
dense, so they are sliced at bounds derived from row counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.functions.clock import to_column
from pitwall.operators.joins import join_summary
from pitwall.session import cached, materialize, materialize_with_metrics

# A slice spans about a million integer values: 105 seconds of ticks, or 300,000 slices a year.
SLICE_BITS = 20

SLICE_COLUMN = "_slice"

# The median is first narrowed down to a bin of 1,024 values: a tenth of a second in ticks.
MEDIAN_BIN_BITS = 10

# Spark config key and default for the target number of rows per slice when bounds are derived from row counts.
SLICE_ROWS_CONF = "spark.pitwall.sliceRows"
DEFAULT_SLICE_ROWS = 1 << 16
SAMPLES_PER_SLICE = 32

# Broadcast the bounds table if it holds at most this many bounds (32 MB).
MAX_BROADCAST_BOUNDS = 1 << 22


def value_slice(value: Column | str) -> Column:
    """Return the fixed-width slice id for an integer order value."""
    return F.shiftright(value, SLICE_BITS)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, the current row in its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_back: bool


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(to_column(value), F.sum, _add, looks_back=True)


def sum_after(value: Column | str) -> RunningAggregate:
    """Define a sum over following rows, which is 0 for the last row."""
    return RunningAggregate(to_column(value), F.sum, _add, looks_back=False)


def min_before(value: Column | str) -> RunningAggregate:
    """Define a minimum over preceding rows, which is null for the first row."""
    return RunningAggregate(to_column(value), F.min, F.least, looks_back=True)


def min_after(value: Column | str) -> RunningAggregate:
    """Define a minimum over following rows. Acts like ``lead`` for a struct that starts with the order columns."""
    return RunningAggregate(to_column(value), F.min, F.least, looks_back=False)


def max_before(value: Column | str) -> RunningAggregate:
    """Define a maximum over preceding rows. Acts like ``lag`` for a struct that starts with the order columns."""
    return RunningAggregate(to_column(value), F.max, F.greatest, looks_back=True)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure.

    ``order`` must uniquely identify a row within its group, and ``slice_by`` must be non-decreasing in that order.
    """
    sliced = _with_slice(df, slice_by)
    keys = [*group_cols, SLICE_COLUMN]
    slice_totals = sliced.groupBy(*keys).agg(
        *(m.aggregate(m.value).alias(name) for name, m in measures.items())
    )
    slice_offsets = slice_totals.select(
        *keys,
        F.struct(
            *(
                m.aggregate(F.col(name))
                .over(_build_running_window(group_cols, [SLICE_COLUMN], m))
                .alias(name)
                for name, m in measures.items()
            )
        ).alias("_carried"),
    )
    local_aggs = sliced.withColumns(
        {
            name: m.aggregate(m.value).over(_build_running_window(keys, order, m))
            for name, m in measures.items()
        }
    )
    merged_cols = {
        name: m.merge(F.col(name), F.col("_carried")[name])
        for name, m in measures.items()
    }
    return (
        local_aggs.join(slice_offsets, keys)
        .withColumns(merged_cols)
        .select(*df.columns, *measures)
    )


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group. ``order`` must be unique there, but may be any type or null.

    The slices are Spark's range partitions. Their bounds are sampled, so they are materialized to stay consistent
    across steps.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    return with_running_aggregates(
        partitioned, group_cols, order, F.col("_range"), position=sum_before(F.lit(1))
    ).drop("_range")


def _with_slice(df: DataFrame, slice_by: Column) -> DataFrame:
    # A nullable join key would get a null filter on only one side of the join, preventing shuffle reuse.
    return df.withColumn(SLICE_COLUMN, F.coalesce(slice_by, F.lit(0)))


def _build_running_window(
    keys: Sequence[str], order: Sequence[str], measure: RunningAggregate
) -> WindowSpec:
    direction = F.asc if measure.looks_back else F.desc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rank rows by an integer ``value_col`` that has few duplicates within a group.

    Adds ``rank`` (ties give 1, 1, 3), ``dense_rank`` (1, 1, 2), the group's ``lowest`` value and the
    ``next_lower`` value, which is null for rank 1.
    """
    local_ranks = _rank_within(
        _with_slice(df, value_slice(value_col)), [*group_cols, SLICE_COLUMN], value_col
    )
    return _to_global_ranks(local_ranks, group_cols, value_col, df.columns)


def with_balanced_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows and rank them like :func:`with_ranks`, using evenly sized slices for any value distribution.

    Slice bounds are computed in a separate pass. If ``df`` is expensive to compute, pass ``spread_like`` as a proxy for
    that pass. Any table with similar groups and values works, since the ranks are exact regardless of the bounds.
    """
    bounds = compute_slice_bounds(
        df if spread_like is None else spread_like, group_cols, value_col
    )
    if bounds is None:
        return _rank_within(
            _deduplicate_and_partition(df, group_cols), group_cols, value_col
        )
    keys = [*group_cols, SLICE_COLUMN]
    return _to_global_ranks(
        _rank_within(
            _deduplicate_and_partition(bounds.assign(df), keys), keys, value_col
        ),
        group_cols,
        value_col,
        df.columns,
    )


@dataclass(frozen=True)
class SliceBounds:
    """Slice boundaries. ``table`` has one row per oversized group, holding fewer than ``most_slices`` lower bounds."""

    table: DataFrame
    group: Sequence[str]
    value: str
    most_slices: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice id by binary search. Groups without bounds form a single slice."""
        sliced = df.join(self.table, list(self.group), "left").withColumn(
            SLICE_COLUMN, F.lit(0)
        )
        for power in reversed(range((self.most_slices - 1).bit_length())):
            candidate_slice = F.col(SLICE_COLUMN) + (1 << power)
            meets_lower_bound = F.get("_bounds", candidate_slice - 1) <= F.col(
                self.value
            )
            sliced = sliced.withColumn(
                SLICE_COLUMN,
                F.when(meets_lower_bound, candidate_slice).otherwise(
                    F.col(SLICE_COLUMN)
                ),
            )
        return sliced.drop("_bounds")


def compute_slice_bounds(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> SliceBounds | None:
    """Compute quantiles that split oversized groups into slices of about the size set by ``SLICE_ROWS_CONF``.

    Size is measured in distinct rows. Returns None if no group needs splitting. The quantiles are approximated from a
    hash-based sample and materialized, so that retried tasks use the same bounds.
    """
    slice_rows = int(df.sparkSession.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))
    is_sampled = F.xxhash64(*df.columns) % max(slice_rows // SAMPLES_PER_SLICE, 1) == 0
    with cached(
        df.filter(is_sampled).distinct().select(*group_cols, value_col)
    ) as sample:
        slice_counts = sample.groupBy(*group_cols).agg(
            F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("_slices")
        )
        oversized_groups = slice_counts.filter("_slices > 1")
        if (
            largest_group := oversized_groups.orderBy(F.desc("_slices")).first()
        ) is None:
            return None
        max_slices = largest_group["_slices"]
        probabilities = F.expr(
            f"array({', '.join(f'{n / max_slices}D' for n in range(max_slices))})"
        )
        quantiles = F.percentile_approx(
            value_col, probabilities, SAMPLES_PER_SLICE * max_slices
        ).alias("_quantiles")
        group_quantiles = (
            join_summary(sample, oversized_groups, group_cols)
            .groupBy(*group_cols, "_slices")
            .agg(quantiles)
        )
        group_bounds = F.expr(
            f"transform(sequence(1, _slices - 1), n -> _quantiles[int(n * {max_slices} div _slices)])"
        )
        bounds = group_quantiles.select(*group_cols, group_bounds.alias("_bounds"))
        table, metrics = materialize_with_metrics(
            bounds, "slice-bounds", bounds=F.sum(F.size("_bounds"))
        )
    return SliceBounds(
        F.broadcast(table) if metrics["bounds"] <= MAX_BROADCAST_BOUNDS else table,
        group_cols,
        value_col,
        max_slices,
    )


def _deduplicate_and_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, starting map-side, and partition them by ``keys``. Each key's rows are held in memory."""
    distinct_rows = F.collect_set(F.struct(*df.drop(*keys).columns)).alias("_members")
    return (
        df.groupBy(*keys).agg(distinct_rows).select(*keys, F.inline_outer("_members"))
    )


def _rank_within(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value_col)
    return df.withColumns(
        {
            "rank": F.rank().over(window).cast("long"),
            "dense_rank": F.dense_rank().over(window).cast("long"),
            "lowest": F.min(value_col).over(window),
            "next_lower": F.max(value_col).over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )


def _to_global_ranks(
    local_ranks: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Convert per-slice ranks to per-group ranks."""
    keys = [*group_cols, SLICE_COLUMN]
    slice_stats = local_ranks.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.max("dense_rank").alias("_values"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = slice_stats.select(
        *keys,
        F.sum("_rows").over(preceding_window).alias("_rows"),
        F.sum("_values").over(preceding_window).alias("_values"),
        F.min("_low").over(preceding_window).alias("_low"),
        F.max("_high").over(preceding_window).alias("_high"),
    ).filter(F.col("_rows").isNotNull())
    return local_ranks.join(slice_offsets, keys, "left").select(
        *columns,
        _add(F.col("rank"), F.col("_rows")).alias("rank"),
        _add(F.col("dense_rank"), F.col("_values")).alias("dense_rank"),
        F.least("lowest", "_low").alias("lowest"),
        F.coalesce("next_lower", "_high").alias("next_lower"),
    )


def with_dense_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Rank rows by an integer ``value_col`` that is concentrated in a narrow range, such as a lap time.

    Only distinct values are ranked, so ties add no ranking cost. Adds ``dense_rank`` and ``lowest``.
    """
    keys = [*group_cols, value_col]
    ranked = with_ranks(df.select(*keys).distinct(), group_cols, value_col)
    return df.join(ranked.select(*keys, "dense_rank", "lowest"), keys)


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group with its ``size`` and the ``median`` and ``mean`` of an integer ``value_col``.

    The built-in median holds a group's distinct values in one task's memory. This builds a binned histogram map-side
    and finds the middle bins from sliced running counts. A second pass counts individual values in those bins only.
    """
    keys = [*group_cols, "_bin"]
    frequency = F.col("at")
    binned = df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in group_cols) or "true"
    )
    binned = binned.withColumn(
        "_bin", F.coalesce(F.shiftright(value_col, MEDIAN_BIN_BITS), F.lit(0))
    )
    bins = binned.groupBy(*keys).agg(
        F.count("*").alias("at"), F.sum(F.col(value_col).cast("double")).alias("sum")
    )
    cumulative_bins = with_running_aggregates(
        bins,
        group_cols,
        ["_bin"],
        F.shiftright("_bin", MEDIAN_BIN_BITS),
        below=sum_before("at"),
        above=sum_after("at"),
    )

    # Only for the one or two middle values (or bins) do the counts below and above differ by at most their own count.
    def is_middle(below: Column, above: Column) -> Column:
        return F.abs(below - above) <= frequency

    group_stats = cumulative_bins.groupBy(*group_cols).agg(
        F.collect_list(
            F.when(is_middle(F.col("below"), F.col("above")), F.struct("_bin", "below"))
        ).alias("middle"),
        (F.sum("sum") / F.sum("at")).alias("mean"),
        F.sum("at").alias("size"),
    )
    middle_bins = group_stats.select(*group_cols, "mean", "size", F.inline("middle"))
    by_value = join_summary(binned, middle_bins, keys).groupBy(
        *keys, "below", "mean", "size", value_col
    )
    cumulative_count = F.col("below") + F.sum("at").over(
        Window.partitionBy(*keys).orderBy(value_col)
    )
    value_counts = by_value.agg(F.count("*").alias("at")).withColumn(
        "up_to", cumulative_count
    )
    middle_values = value_counts.filter(
        is_middle(F.col("up_to") - frequency, F.col("size") - F.col("up_to"))
    )
    return middle_values.groupBy(*group_cols).agg(
        F.avg(value_col).alias("median"),
        F.max("mean").alias("mean"),
        F.max("size").alias("size"),
    )
