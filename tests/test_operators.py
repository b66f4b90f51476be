"""Test the skew-resistant operators against brute-force reference implementations."""

import random
from itertools import combinations, pairwise, permutations
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from pitwall.operators import ordered
from pitwall.operators.bitmaps import compute_last_ordinals
from pitwall.operators.components import connected_components
from pitwall.operators.pairs import find_inversions, generate_pairs
from tests.support import values

SLICE_SIZE = 1 << ordered.SLICE_BITS


@pytest.fixture(scope="module")
def rows():
    """Return (group, value, id) rows with many ties, values around slice boundaries, and groups of size one and two."""
    rng = random.Random(3)
    groups = [0] * 301 + [1] * 40 + [2, 2, 3]
    return [
        (group, SLICE_SIZE * rng.randint(-3, 3) + rng.randint(-2, 2), n)
        for n, group in enumerate(groups)
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "g INT, v BIGINT, id INT")


def get_sorted_group_rows(rows, group):
    return sorted((value, n) for g, value, n in rows if g == group)


def test_running_aggregates(rows, table):
    result = ordered.with_running_aggregates(
        table,
        ["g"],
        ["v", "id"],
        ordered.value_slice("v"),
        a=ordered.sum_before("id"),
        b=ordered.sum_after("id"),
        c=ordered.min_before("id"),
        d=ordered.max_before("id"),
        e=ordered.min_after("id"),
    )
    expected = []
    for group, value, n in rows:
        ids = [row_id for _, row_id in get_sorted_group_rows(rows, group)]
        before = ids[: ids.index(n)]
        after = ids[ids.index(n) + 1 :]
        extremes = (
            min(before, default=None),
            max(before, default=None),
            min(after, default=None),
        )
        expected.append((group, value, n, sum(before), sum(after), *extremes))
    assert values(result) == sorted(expected)


def test_ranks(rows, table):
    expected = []
    for group, value, n in rows:
        lower = [v for v, _ in get_sorted_group_rows(rows, group) if v < value]
        expected.append(
            (
                n,
                len(set(lower)) + 1,
                min([*lower, value]),
                len(lower) + 1,
                max(lower, default=None),
            )
        )
    columns = ["id", "dense_rank", "lowest"]
    assert (
        values(ordered.with_ranks(table, ["g"], "v"), *columns, "rank", "next_lower")
        == expected
    )
    assert values(ordered.with_dense_rank(table, ["g"], "v"), *columns) == [
        row[:3] for row in expected
    ]


@pytest.mark.parametrize("slice_rows", [32, 1 << 16])
def test_balanced_ranks_deduplicate_and_are_exact_for_any_proxy(
    spark, rows, table, slice_rows
):
    session = spark.newSession()
    columns = ["id", "rank", "dense_rank", "lowest", "next_lower"]
    session.conf.set(ordered.SLICE_ROWS_CONF, slice_rows)
    duplicated_df = session.createDataFrame(rows * 2, table.schema)
    expected = values(ordered.with_ranks(table, ["g"], "v"), *columns)
    for proxy_df in [None, duplicated_df.selectExpr("1 - g AS g", "v + id AS v")]:
        assert (
            values(
                ordered.with_balanced_ranks(duplicated_df, ["g"], "v", proxy_df),
                *columns,
            )
            == expected
        )


def test_slice_size_stays_bounded_at_100x_density(spark):
    session = spark.newSession()
    session.conf.set(ordered.SLICE_ROWS_CONF, 1024)
    for num_passes in [4000, 400_000]:
        # Half of the passes fall within one minute; the rest are spread over a year.
        ticks_expr = f"id * if(id % 2 = 0, 600000, 315360000000) div {num_passes} AS v"
        df = session.range(num_passes).selectExpr(
            "if(id % 10 < 9, 0, id) AS g", ticks_expr
        )
        sliced_df = ordered.compute_slice_bounds(df, ["g"], "v").assign(df)
        sizes = values(
            sliced_df.filter("g = 0").groupBy(ordered.SLICE_COLUMN).count(), "count"
        )
        assert max(sizes) < 2 * 1024 and len(sizes) < 2 * num_passes / 1024


def test_ordinals_from_bitmaps(spark):
    rng = random.Random(4)
    numbers = {
        *range(-20, 20),
        *range(32_750, 32_790),
        *rng.sample(range(100_000), 300),
        -(2**62),
        2**62,
    }
    rows = [
        (g, n, rng.randrange(60), rng.random() < 0.3)
        for g in [0, 1]
        for n in numbers
        if rng.random() < 0.8
    ]
    expected = {(g, owner): None for g, _, owner, _ in rows}
    for group in [0, 1]:
        sorted_rows = sorted(row for row in rows if row[0] == group)
        expected |= {
            (group, owner): ordinal
            for ordinal, (_, _, owner, marked) in enumerate(sorted_rows, 1)
            if marked
        }
    df = spark.createDataFrame(
        rows + rows[::3], "g INT, n BIGINT, owner INT, marked BOOLEAN"
    )
    actual = values(compute_last_ordinals(df, ["g"], "n", "owner", F.col("marked")))
    assert (
        actual == [(*key, expected[key]) for key in sorted(expected)]
        and None in expected.values()
    )


def test_exact_median(rows, table):
    groups = {
        group: [value for value, _ in get_sorted_group_rows(rows, group)]
        for group in range(4)
    }
    expected = [
        (group, median(vals), pytest.approx(mean(vals)), len(vals))
        for group, vals in groups.items()
    ]
    assert values(ordered.exact_median(table, ["g"], "v")) == expected


@pytest.mark.parametrize("tile_side", [7, 64, 1000])
def test_generates_each_pair_once_for_any_tile_size(rows, table, tile_side):
    expected = [(a[2], b[2]) for a, b in combinations(rows, 2) if a[0] == b[0]]
    assert (
        values(generate_pairs(table, "g", "id", tile_side), "a.id", "b.id") == expected
    )


def test_inversions_for_all_permutations_of_six(spark):
    orders = list(permutations(range(6)))
    df = spark.createDataFrame(
        [
            (g, old, new)
            for g, order in enumerate(orders)
            for old, new in enumerate(order)
        ],
        "g INT, old INT, new INT",
    )
    pairs = list(combinations(range(6), 2))
    expected = [
        (g, a, b)
        for g, order in enumerate(orders)
        for a, b in pairs
        if order[a] > order[b]
    ]
    assert (
        values(
            find_inversions(df, ["g"], [F.asc("old")], [F.asc("new")]),
            "g",
            "faller.old",
            "riser.old",
        )
        == expected
    )


def test_inversions_are_not_quadratic_when_one_car_drops_to_last(spark):
    df = spark.range(200_000).withColumns(
        {"g": F.spark_partition_id() * 0, "new": F.pmod(F.col("id") - 1, 200_000)}
    )
    assert find_inversions(df, ["g"], [F.asc("id")], [F.asc("new")]).count() == 199_999


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(5).sample(range(-1000, 1000), 400)
    path = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(path),
        *((max(star), node) for node in star),
        *pairwise(cycle * 2),
    ]
    expected = [
        (node, min(component))
        for component in [path, star, cycle]
        for node in component
        if node != min(component)
    ]
    assert values(
        connected_components(spark.createDataFrame(edges, "a INT, b INT"), "a", "b")
    ) == sorted(expected)
