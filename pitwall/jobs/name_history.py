"""Track each account's name, clan and country as a type 2 slowly changing dimension (SCD)."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import epoch_hour, ticks_to_timestamp, utc_week
from pitwall.operators.joins import join_summary
from pitwall.operators.ordered import (
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from pitwall.session import cached, materialize, new_scratch_path
from pitwall.sources.batches import ChangeTable
from pitwall.sources.buckets import BucketUpdate, collect_buckets, store_distinct_rows
from pitwall.sources.folders import list_matching_names
from pitwall.sources.lookups import build_membership_filter, prune_lookup_by_races
from pitwall.sources.tables import DRIVE_KEY, read_tables

IDENTITY_COLUMNS = ["driver_name", "clan", "flag"]
OBSERVATION_ORDER = ["seen_at", *DRIVE_KEY]

VERSION_SCHEMA = """
    steam_id BIGINT, version_no INT, driver_name STRING, clan STRING, flag STRING, valid_from TIMESTAMP,
    valid_to TIMESTAMP, sightings BIGINT"""

INITIAL_LOAD_END = datetime(2025, 5, 1, tzinfo=UTC)


def extract_observations(races: DataFrame, entrants: DataFrame) -> DataFrame:
    """Return the timestamp and identity of each account owner's race entries. Guests on the account are excluded."""
    owners = entrants.filter(
        F.col("steam_id").isNotNull() & (F.col("local_index") == 0)
    )
    seen_at = ticks_to_timestamp("utc_start_time", F.coalesce("start_ticks", F.lit(0)))
    return owners.join(races, "race_id").select(
        "steam_id", seen_at.alias("seen_at"), *DRIVE_KEY, *IDENTITY_COLUMNS
    )


def build_versions(observations: DataFrame) -> DataFrame:
    """Collapse consecutive observations with the same identity into one version, valid until the next one starts.

    ``weight`` is the number of consecutive observations that an input row represents.
    """
    hour = epoch_hour("seen_at")
    identity = F.struct(*IDENTITY_COLUMNS)
    with_previous = with_running_aggregates(
        observations,
        ["steam_id"],
        OBSERVATION_ORDER,
        hour,
        previous=max_before(F.struct(*OBSERVATION_ORDER, identity.alias("identity"))),
        to_come=sum_after("weight"),
    )
    changes = with_previous.filter(
        ~identity.eqNullSafe(F.col("previous.identity"))
    ).drop("previous")
    changes = changes.withColumn("to_come", F.col("to_come") + F.col("weight"))
    versions = with_running_aggregates(
        materialize(changes, "name-changes"),
        ["steam_id"],
        OBSERVATION_ORDER,
        hour,
        earlier=sum_before(F.lit(1)),
        next=min_after(F.struct(*OBSERVATION_ORDER, "to_come")),
    )
    return versions.select(
        "steam_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        *IDENTITY_COLUMNS,
        F.col("seen_at").alias("valid_from"),
        F.col("next.seen_at").alias("valid_to"),
        (F.col("to_come") - F.coalesce("next.to_come", F.lit(0))).alias("sightings"),
    )


@dataclass(frozen=True)
class NameHistory:
    """The name history table stored under ``root``.

    Observations are stored alongside it, partitioned by week, because a late-arriving one can split an existing
    version, and the counts on either side cannot be derived from the version alone. A merge only reads partitions
    from its earliest week onward. It looks up the versions of the affected accounts and appends those that changed.
    """

    spark: SparkSession
    root: str

    def merge(self, races: DataFrame, entrants: DataFrame, batch: int) -> None:
        """Add the observations from ``races`` and rebuild the affected accounts. ``batch`` must increase each run."""
        path = f"{self.root}/sightings"
        observations = extract_observations(
            races, prune_lookup_by_races(entrants, races)
        )
        incoming = materialize(
            observations.withColumn("bucket", _week_partition("seen_at")), "sightings"
        )
        weeks = collect_buckets(incoming)
        first_week = min(weeks, default=str(date.max))
        stored_weeks = [
            name.removeprefix("bucket=")
            for name in list_matching_names(self.spark, f"{path}/bucket=*")
        ]
        bucket_update = BucketUpdate(
            self.spark,
            path,
            batch,
            [week for week in stored_weeks if week >= first_week],
        )
        store_distinct_rows(incoming, batch, path, weeks)

        accounts = incoming.select("steam_id").distinct()
        prefilter = build_membership_filter(accounts)
        versions = (
            self._versions()
            .read(before=batch)
            .filter(prefilter)
            .join(accounts, "steam_id", "left_semi")
        )
        recent = join_summary(
            bucket_update.stored(incoming.schema).filter(prefilter),
            accounts,
            ["steam_id"],
            "left_semi",
        )
        replayed = (
            recent.unionByName(incoming)
            .distinct()
            .drop("bucket")
            .withColumn("weight", F.lit(1))
        )
        with cached(versions):
            rebuilt = build_versions(
                replayed.unionByName(
                    _collapse_prior_versions(versions, recent, first_week)
                )
            )
            self._versions().append(rebuilt.exceptAll(versions), batch)

    def read(self) -> DataFrame:
        """Return the current state of the history table."""
        return self._versions().read()

    def compact(self) -> None:
        """Compact earlier batches into one directory, so that readers have fewer to open."""
        self._versions().compact()

    def _versions(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            f"{self.root}/versions",
            VERSION_SCHEMA,
            "steam_id",
            _get_latest_versions,
        )


def _get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest row per account and version.

    New observations never reduce an account's version count, so versions are upserted but never deleted.
    """
    latest_first = Window.partitionBy("steam_id", "version_no").orderBy(F.desc("batch"))
    return (
        changes.withColumn("age", F.row_number().over(latest_first))
        .filter("age = 1")
        .drop("age", "batch")
    )


def _week_partition(timestamp: str) -> Column:
    return utc_week(timestamp).cast("string")


def _collapse_prior_versions(
    versions: DataFrame, recent: DataFrame, first_week: str
) -> DataFrame:
    """Collapse each version that started before ``first_week`` to one observation, weighted by its count until then."""
    is_prior = _week_partition("valid_from") < first_week
    later_counts = versions.filter(~is_prior).select("steam_id", -F.col("sightings"))
    count_deltas = recent.select("steam_id", F.lit(1).alias("n")).union(later_counts)
    overlap_counts = count_deltas.groupBy("steam_id").agg(F.sum("n").alias("n"))
    replayed_count = F.when(_week_partition("valid_to") < first_week, 0).otherwise(
        F.coalesce("n", F.lit(0))
    )
    return join_summary(
        versions.filter(is_prior), overlap_counts, ["steam_id"], "left"
    ).select(
        "steam_id",
        F.col("valid_from").alias("seen_at"),
        # Break ties on version_no so that versions with the same start time keep their order.
        *(F.col("version_no").alias(tie_breaker) for tie_breaker in DRIVE_KEY),
        *IDENTITY_COLUMNS,
        (F.col("sightings") - replayed_count).alias("weight"),
    )


def player_name_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime = INITIAL_LOAD_END,
) -> DataFrame:
    """Load races before ``first_load_end``, merge later races incrementally, and return the name history."""
    races, entrants = read_tables(spark, data_dir, "races", "race_entrants")
    history = NameHistory(spark, output_dir or new_scratch_path(spark, "name-history"))
    in_initial_load = F.col("utc_start_time") < first_load_end
    history.merge(races.filter(in_initial_load), entrants, batch=0)
    history.merge(races.filter(~in_initial_load), entrants, batch=1)
    return history.read()
