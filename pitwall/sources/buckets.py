"""Parquet tables partitioned by key bucket, so that an update reads and rewrites only the affected buckets.

Each bucket is double-buffered across two partitions, ``bucket=<name>/slot=0`` and ``slot=1``. A batch reads the slot
most recently written by an earlier batch and overwrites the other with the bucket's full new contents. Buckets
therefore stay compacted, a retried batch starts from the same rows, and a partial failure corrupts nothing. Every slot
contains one ``marker`` row, which records its ``batch`` even if the bucket has become empty.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.clock import utc_date
from pitwall.sources.folders import existing
from pitwall.sources.pages import paginate

# Bucket by range: adjacent races, and adjacent visits to an open-ended session, are active together and then go cold.
RACE_BITS = 8
DRIVER_BITS = 12


def race_bucket() -> Column:
    """Return the bucket column for a range of race IDs."""
    return F.shiftright("race_id", RACE_BITS).cast("string").alias("bucket")


def drive_bucket() -> Column:
    """Return the bucket column for a range of race IDs and driver indexes."""
    return F.concat_ws(
        "_", race_bucket(), F.shiftright("driver_index", DRIVER_BITS)
    ).alias("bucket")


def day_bucket(timestamp: Column | str) -> Column:
    """Return the bucket column for the UTC date of ``timestamp``."""
    return utc_date(timestamp).cast("string").alias("bucket")


def collect_buckets(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct bucket names. Use only when there are few, as in one page or a range of weeks."""
    return sorted(name for (name,) in df.select("bucket").distinct().collect())


def read_partitions(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given partition directories of the table at ``path`` without listing the others."""
    return (
        spark.read.schema(schema)
        .options(**({"basePath": path} if folders else {}))
        .parquet(*folders)
    )


class BucketUpdate:
    """One batch's update to a page of buckets in the table at ``path``. Batch IDs must be increasing."""

    def __init__(self, spark: SparkSession, path: str, batch: int, buckets: list[str]):
        # An empty batch still writes a marker so that the table has a schema.
        self.spark = spark
        self.path = path
        self.batch = batch
        self.buckets = buckets or ["none"]
        self.slots: dict[str, int] = {}
        if folders := existing(
            spark, path, [f"bucket={name}" for name in self.buckets]
        ):
            df = read_partitions(
                spark,
                path,
                folders,
                "batch BIGINT, marker BOOLEAN, bucket STRING, slot INT",
            )
            markers = df.filter(F.col("marker") & (F.col("batch") < batch))
            self.slots = {
                marker["bucket"]: marker["slot"] for marker in sorted(markers.collect())
            }

    def stored(self, schema: StructType) -> DataFrame:
        """Read the buckets as they were before this batch, selecting the columns in ``schema``."""
        return self._read(self.slots, schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the buckets with ``df`` and read back the written rows."""
        target_slots = {name: 1 - self.slots.get(name, 1) for name in self.buckets}
        slot = (
            F.col("bucket")
            .isin([name for name in target_slots if target_slots[name]])
            .cast("int")
        )
        markers = (
            self.spark.range(1)
            .select(F.explode(F.lit(self.buckets)), F.lit(True))
            .toDF("bucket", "marker")
        )
        output_df = (
            df.withColumn("marker", F.lit(False))
            .unionByName(markers, allowMissingColumns=True)
            .hint("rebalance", "bucket")
            .withColumns({"batch": F.lit(self.batch).cast("long"), "slot": slot})
        )
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", ["bucket", "slot"]
        )
        return self._read(target_slots, df.schema)

    def _read(self, slots: dict[str, int], schema: StructType) -> DataFrame:
        folders = [
            f"{self.path}/bucket={name}/slot={slot}" for name, slot in slots.items()
        ]
        df = read_partitions(
            self.spark,
            self.path,
            folders,
            StructType(schema.fields[:]).add("marker", "boolean"),
        )
        return df.filter(~F.col("marker")).select(*schema.names)


def merge_into_buckets(
    updates_df: DataFrame,
    batch: int,
    path: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the buckets in ``updates_df``, page by page, with ``merge_fn`` applied to their stored and new rows."""
    for page_df, partitions in paginate(updates_df, ["bucket"]):
        update = BucketUpdate(
            updates_df.sparkSession, path, batch, sorted(name for (name,) in partitions)
        )
        update.replace(merge_fn(page_df.union(update.stored(page_df.schema))))


def store_distinct_rows(
    df: DataFrame, batch: int, path: str, buckets: list[str] | None = None
) -> DataFrame:
    """Deduplicate and store a page. Return all rows in its buckets, with each row's first batch in ``since``.

    Pass ``buckets`` if they are already known to avoid an extra scan of ``df``.
    """
    new_df = df.withColumn("since", F.lit(batch).cast("long"))
    update = BucketUpdate(
        df.sparkSession,
        path,
        batch,
        collect_buckets(df) if buckets is None else buckets,
    )
    combined_df = new_df.union(update.stored(new_df.schema))
    return update.replace(
        combined_df.groupBy(*df.columns).agg(F.min("since").alias("since"))
    )


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the whole table."""
    df = spark.read.parquet(path)
    latest_batches = (
        df.filter("marker").groupBy("bucket").agg(F.max("batch").alias("batch"))
    )
    current_df = df.filter(~F.col("marker")).join(
        latest_batches, ["bucket", "batch"], "left_semi"
    )
    return current_df.drop("bucket", "slot", "batch", "marker")
