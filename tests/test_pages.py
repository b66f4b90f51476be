"""A backfill goes page by page, and ends up where one large batch would have."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pitwall.cli import main
from pitwall.operators.ordered import with_positions
from pitwall.session import run_concurrently, temporary_defaults
from pitwall.sources import buckets
from pitwall.sources.folders import existing
from pitwall.sources.pages import PAGE_PARTITIONS_CONF, union_page_results, paginate
from pitwall.streaming import cars, hosts, landing, timing
from tests.support import (
    NOON,
    assert_same_rows,
    run_reference_sql,
    values,
    write_tables,
)
from tests.test_streams import FileStreamSource
from tests.test_update_costs import FEED_STREAMS, SHORT, generate_race_tables

LIMIT = 2


@pytest.fixture
def small_pages(spark):
    with temporary_defaults(spark, {PAGE_PARTITIONS_CONF: str(LIMIT)}):
        yield


def test_positions_count_through_ranges_in_any_order(spark):
    rows = [(n % 3 == 0, None if n % 50 == 0 else str(n % 7), n) for n in range(400)]
    table = spark.createDataFrame(rows, "side BOOLEAN, name STRING, n INT")
    with temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        found = dict(
            values(with_positions(table, ["side"], ["name", "n"]), "n", "position")
        )
    for side in [False, True]:
        in_order = sorted((name or "", n) for own, name, n in rows if own == side)
        assert [found[n] for _, n in in_order] == list(range(len(in_order)))


def test_pages_hold_whole_partitions_in_order_and_lose_no_row(spark, small_pages):
    rows = [
        (name, n) for size, name in enumerate([None, *"abcd"], 1) for n in range(size)
    ] * 2
    table = spark.createDataFrame(rows, "bucket STRING, position INT")
    found = list(paginate(table, ["bucket"], F.count("*")))
    assert [dict(page.partitions) for page in found] == [
        {None: 2, "a": 4},
        {"b": 6, "c": 8},
        {"d": 10},
    ]
    assert values(union_page_results(page.rows for page in found)) == values(table)
    files = [path for page in found for path in page.rows.inputFiles()]
    assert len(files) == len(set(files))


@pytest.mark.parametrize("size", [0, LIMIT])
def test_a_batch_that_fits_one_page_is_not_copied(spark, small_pages, size):
    rows = spark.range(size)
    [page] = paginate(rows, ["id"])
    assert (
        page.rows is rows
        and len(page.partitions) == size
        and union_page_results([rows]) is rows
    )


def test_every_feed_stream_backfills_without_naming_more_than_a_page(
    spark, small_pages, tmp_path, monkeypatch
):
    def watched(session, folder, names):
        named.append(len(names))
        return existing(session, folder, names)

    def backfill(query):
        feed = FileStreamSource(spark, query, tmp_path / query.__name__, tables)
        rows = tables[feed.table]
        feed.send(rows[:1]).resume()
        return feed.send(rows[1:] if feed.table == "races" else rows).resume().toArrow()

    tables = generate_race_tables([0, 1, SHORT, 2 * SHORT])
    named = []
    tables["checkpoint_times"][-1]["sent_at"] = NOON + timedelta(days=99)
    for module in [buckets, landing]:
        monkeypatch.setattr(module, "existing", watched)
    folder = write_tables(tmp_path / "whole", tables)
    for query, found in zip(
        FEED_STREAMS,
        run_concurrently(spark, [partial(backfill, query) for query in FEED_STREAMS]),
    ):
        assert len(found) > 0
        assert_same_rows(found, run_reference_sql(folder, query.__name__))
    assert max(named) == LIMIT


def test_a_backfill_that_dies_between_pages_may_resume_with_other_pages(
    spark, tmp_path, monkeypatch
):
    def dying_at_the_last_bucket(session, folder, names):
        if "bucket=2_0" in names:
            raise RuntimeError("power cut")
        return existing(session, folder, names)

    def break_off(feed):
        with pytest.raises(StreamingQueryException, match="power cut"):
            feed.send(tables[feed.table]).resume()
        assert list(feed.output.glob("*/bucket=0_0"))

    tables = generate_race_tables([0, SHORT, 2 * SHORT])
    queries = [
        cars.stream_lap_details,
        hosts.stream_host_load,
        timing.stream_personal_bests,
    ]
    feeds = [
        FileStreamSource(spark, query, tmp_path / query.__name__, tables)
        for query in queries
    ]
    with monkeypatch.context() as patch, temporary_defaults(
        spark, {PAGE_PARTITIONS_CONF: str(LIMIT)}
    ):
        patch.setattr(buckets, "existing", dying_at_the_last_bucket)
        run_concurrently(spark, [partial(break_off, feed) for feed in feeds])
    folder = write_tables(tmp_path / "whole", tables)
    for query, found in zip(
        queries, run_concurrently(spark, [feed.resume for feed in feeds])
    ):
        assert_same_rows(found.toArrow(), run_reference_sql(folder, query.__name__))


def test_resuming_from_the_command_line_rewrites_nothing_that_is_finished(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text("{}")
    command = [
        "convert",
        "results",
        str(tmp_path / "a.json"),
        str(tmp_path / "out"),
        "--resume",
    ]
    written = []
    with pytest.raises(SystemExit):
        main(command)
    for _ in ["first run", "second run"]:
        main([*command, "--per-race"])
        written.append(set(tmp_path.glob("out/*/race=a/*.csv")))
    assert written[0] and written[1] == written[0]
