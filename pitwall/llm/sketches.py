"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in buckets of geometrically increasing width (Masson, Rim and Lee, "DDSketch", 2019). Its size
depends on the range of the values rather than the row count. Sketches merge by summing counts, so they are built
map-side, are independent of row order, and can be persisted and combined across batches.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group as ``keys, bucket, count`` rows. Zeros are counted in the null bucket."""
    bucket = F.rint(F.log(value_col) / BUCKET_WIDTH).cast("int")
    return (
        df.groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count(value_col).alias("count"))
        .filter("count > 0")
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that share the same ``keys``."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's value ``count`` and one column per named quantile, accurate to within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = F.coalesce(F.exp(F.col("bucket") * BUCKET_WIDTH), F.lit(0.0))
    estimates = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    cdf_df = merge(sketches_df, keys).withColumn("reached", cumulative_fraction)
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
