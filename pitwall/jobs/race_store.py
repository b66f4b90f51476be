"""Converted tables with race-level upserts: a later file replaces all rows of its race and leaves other races as is."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.jobs.convert import MANIFEST, REJECTS, RESULTS, Conversion, FileKind
from pitwall.session import run_concurrently, new_scratch_path
from pitwall.sources.batches import read_batches, read_if_there, write_batch
from pitwall.sources.deliveries import (
    DELIVERY_KEY,
    split_first_and_later,
    get_latest_per_race,
)
from pitwall.sources.folders import ListedFile
from pitwall.sources.inventory import (
    INVENTORY_SCHEMA,
    fetch_files,
    inventory_of,
    unknown_deliveries,
)
from pitwall.sources.tables import read_table

INVENTORY_TABLE = "inventory"


@dataclass(frozen=True)
class RaceStore:
    """Parquet tables for one kind of file, stored under ``root``.

    A batch converts only its input files and then commits them to the manifest. Reads return the rows of each race's
    latest file in the manifest, so the commit updates the race atomically across all tables, including those where
    the new file has no rows. A batch that fails before the commit changes nothing, and batches may be applied in
    any order.
    """

    spark: SparkSession
    kind: FileKind
    root: str

    def apply(self, deliveries: DataFrame, batch_id: str) -> None:
        """Upsert ``deliveries``. Reuse ``batch_id`` when retrying a run, and use a new one for new files."""
        with self.kind.convert(deliveries) as conversion:
            self._write(conversion, batch_id)

    def take_in(self, files: Iterable[ListedFile], batch_id: str) -> None:
        """Read and upsert the ``files`` that no other batch has ingested, and add them to the inventory."""
        self._add(
            fetch_files(self.spark, files, self._inventory_without(batch_id)), batch_id
        )

    def catch_up(self, deliveries: DataFrame, batch_id: str) -> None:
        """Ingest incrementally like :meth:`take_in`, but from a growing table of ``deliveries``."""
        self._add(
            unknown_deliveries(deliveries, self._inventory_without(batch_id)), batch_id
        )

    def inventory(self) -> DataFrame:
        """Return the files processed by :meth:`take_in` and :meth:`catch_up`, whether valid or not."""
        return read_if_there(
            self.spark,
            f"{self.root}/{INVENTORY_TABLE}",
            f"{INVENTORY_SCHEMA}, batch STRING",
        )

    def current_files(self) -> DataFrame:
        """Return the latest delivery for each race and the ``batch`` that ingested it."""
        return get_latest_per_race(self._batches(MANIFEST), "batch")

    def read(self, table_name: str) -> DataFrame:
        """Return the current snapshot of a table, with each row's source ``file_id`` and ``batch``."""
        stored_df = self._batches(table_name)
        current_df = stored_df.join(self.current_files(), ["race_id", "batch"])
        return current_df.select(*stored_df.drop("batch").columns, "file_id", "batch")

    def rejects(self) -> DataFrame:
        """Return the rejected files or lines, each with its rejection reason."""
        return self._batches(REJECTS).drop("batch").distinct()

    def compact_to(self, root: str) -> "RaceStore":
        """Write the current rows to a new store as a single batch, omitting superseded rows."""
        target = RaceStore(self.spark, self.kind, root)
        tables = {
            name: self.read(name).drop("file_id", "batch") for name in self.kind.tables
        }
        target._write(
            Conversion(
                self.current_files().select(*DELIVERY_KEY), tables, self.rejects()
            ),
            "compacted",
        )
        write_batch(
            self.inventory().drop("batch"), "compacted", f"{root}/{INVENTORY_TABLE}"
        )
        return target

    def _inventory_without(self, batch_id: str) -> DataFrame:
        return self.inventory().filter(F.col("batch") != batch_id)

    def _add(self, new_deliveries: DataFrame, batch_id: str) -> None:
        if not new_deliveries.isEmpty():
            self.apply(new_deliveries, batch_id)
            write_batch(
                inventory_of(new_deliveries), batch_id, f"{self.root}/{INVENTORY_TABLE}"
            )

    def _batches(self, table_name: str) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/{table_name}")

    def _write(self, conversion: Conversion, batch_id: str) -> None:
        tables = {**conversion.tables, REJECTS: conversion.rejects}.items()
        run_concurrently(
            self.spark,
            [
                partial(write_batch, df, batch_id, f"{self.root}/{name}")
                for name, df in tables
            ],
        )
        write_batch(conversion.files, batch_id, f"{self.root}/{MANIFEST}")


def reconvert_changed_races(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each race's first delivery in one run and apply all redeliveries in a second.

    Returns the stored rankings, each with its source file and run number.
    """
    first_deliveries, redeliveries = split_first_and_later(
        read_table(spark, data_dir, "result_files")
    )
    store = RaceStore(
        spark, RESULTS, output_dir or new_scratch_path(spark, "result-store")
    )
    store.apply(first_deliveries, "run-1")
    store.apply(redeliveries, "run-2")
    run_no = F.substring_index("batch", "-", -1).cast("int")
    return store.read("race_results").withColumn("run_no", run_no).drop("batch")
