"""Paginate batches that touch too many partitions for a single job.

Every partition that a job reads or overwrites adds work on the Spark driver: query planning, file listing and commit.
A live batch touches a handful of partitions, but a backfill touches them all. It is therefore split once into *pages*
of adjacent partitions, and each page runs as its own job across all executors. Partitions are independent, so page
boundaries never affect results, even if they differ between retries of a batch.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitwall.operators.ordered import with_positions
from pitwall.session import materialize, new_scratch_path

# Session config key for the maximum number of partitions per page, and its default.
PAGE_PARTITIONS_CONF = "spark.pitwall.pagePartitions"
DEFAULT_PAGE_PARTITIONS = 4096


class Page(NamedTuple):
    """All ``rows`` in a group of partitions, plus one row of keys and aggregates for each of those ``partitions``."""

    rows: DataFrame
    partitions: list[Row]


def paginate(
    df: DataFrame, keys: Sequence[str], *aggregations: Column, limit: int | None = None
) -> Iterator[Page]:
    """Split ``df`` into pages of whole partitions, ordered by ``keys``. Always yields at least one page.

    A batch that fits in one page is only scanned for partition stats. A larger one is staged once so that each page
    reads only its own rows. ``limit`` overrides the session's maximum number of partitions per page.
    """
    spark = df.sparkSession
    if limit is None:
        limit = int(spark.conf.get(PAGE_PARTITIONS_CONF, str(DEFAULT_PAGE_PARTITIONS)))
    if limit < 1:
        raise ValueError("A page holds at least one partition.")

    def summarize_partitions(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(*keys).agg(*aggregations)
            if aggregations
            else input_df.select(*keys).distinct()
        )

    if len(partitions := summarize_partitions(df).limit(limit + 1).collect()) <= limit:
        yield Page(df, partitions)
        return
    keyed_df = df.withColumn("_key", F.struct(*keys))
    numbered_keys = with_positions(keyed_df.select("_key").distinct(), [], ["_key"])
    page_index = materialize(
        numbered_keys.selectExpr("_key", f"position div {limit} AS _page"), "page-index"
    )
    staging_dir = new_scratch_path(spark, "pages")
    keyed_df.join(page_index, "_key").drop("_key").hint(
        "rebalance", "_page"
    ).write.parquet(staging_dir, partitionBy="_page")
    for page_number in range(page_index.agg(F.max("_page")).first()[0] + 1):
        page_df = spark.read.schema(df.schema).parquet(
            f"{staging_dir}/_page={page_number}"
        )
        yield Page(page_df, summarize_partitions(page_df).collect())


def union_page_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union the per-page results. Multiple results are staged one at a time so that no query plan spans two pages."""
    first = next(remaining := iter(results))
    if (second := next(remaining, None)) is None:
        return first
    staging_dir = new_scratch_path(first.sparkSession, "page-results")
    for result in chain([first, second], remaining):
        result.write.parquet(staging_dir, mode="append")
    return first.sparkSession.read.schema(first.schema).parquet(staging_dir)
