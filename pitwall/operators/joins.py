"""Joins that adaptive query execution (AQE) can split when a join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to a summary table that was aggregated by ``keys``.

    AQE splits a skewed join only if both sides read directly from shuffles introduced by the join. An
    aggregate is already partitioned by its keys, which would pin each hot key to one task, so the summary
    is repartitioned first. This uses a different hash of the keys rather than round-robin partitioning, so
    that a retried task sends each row to the same partition.
    """
    return df.join(summary.repartition(F.xxhash64(*keys)), list(keys), how)
