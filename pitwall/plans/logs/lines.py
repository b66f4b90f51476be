"""Parse logs into numbered, classified and typed lines.

A log has a preamble (players, tire compounds, tank size) and a body of events that starts at the first ``Events``
line. The text is split there before it is split into lines, so a query only parses the part it reads. All lines
keep the ``race_id`` partitioning from ``get_current_logs``, and a window partitioned by race covers one file.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.tokens import (
    WHITESPACE_PATTERN,
    split_lines,
    split_tokens,
    strip,
    to_integer,
    to_number,
)
from pitwall.sources.deliveries import get_current_logs
from pitwall.sources.tables import read_table

# Header line prefixes.
PLAYERS_HEADER = "PlayerCount"
TIRES_HEADER = "TireCompoundCount"
FUEL_HEADER = "MaxFuel"
EVENTS_HEADER = "Events"

# Matches the events header at the start of a line, including any indentation.
EVENTS_HEADER_PATTERN = rf"(?<![^\r\n])[{WHITESPACE_PATTERN}&&[^\r\n]]*+{EVENTS_HEADER}"

LINE_COLUMNS = ["race_id", "line_no", "line", "section", "kind"]


@dataclass(frozen=True)
class ParsedLogs:
    """The current log of each race (``files``), with a DataFrame for each line type.

    Invalid typed lines have a rejection ``reason``: ``short``, ``bad_number`` or ``tag_only``.
    """

    files: DataFrame

    @cached_property
    def preamble(self) -> DataFrame:
        """The lines before the events, with ``section`` forward-filled from the last section header."""
        line = F.col("line")
        new_section = F.when(line.startswith(PLAYERS_HEADER), "players").when(
            line.startswith(TIRES_HEADER), "tires"
        )
        window = (
            Window.partitionBy("race_id")
            .orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        kind = F.when(new_section.isNotNull(), "header").when(
            line.startswith(FUEL_HEADER), "max_fuel"
        )
        return _explode_lines(self.files, "preamble", F.lit(0)).withColumns(
            {
                "section": F.coalesce(
                    F.last(new_section, ignorenulls=True).over(window), F.lit("none")
                ),
                "kind": kind.otherwise(_classify_line(line)),
            }
        )

    @cached_property
    def body(self) -> DataFrame:
        """The lines from the first ``Events`` header onward. Other headers are not recognized here."""
        line = F.col("line")
        kind = F.when(line.startswith(EVENTS_HEADER), "header").otherwise(
            _classify_line(line)
        )
        lines = _explode_lines(
            self.files, "body", F.array_size(split_lines(F.col("preamble")))
        )
        return lines.withColumns({"section": F.lit("events"), "kind": kind})

    @cached_property
    def players(self) -> DataFrame:
        """Player lines: index, account, team number, then a name that may start with a clan tag."""
        fields = {
            "driver_id": to_integer(_get_token(1)),
            "steam_id": _get_token(2),
            "team_id": _get_token(3),
            "first_word": _get_token(4),
        }
        players = _parse_fields(
            _filter_data_lines(self.preamble, "players"), fields, limit=5
        ).withColumns(
            {
                "tagged": F.col("first_word").startswith("["),
                "other_words": _get_token(5),
            }
        )
        tag_only_reason = F.when(
            F.col("tagged") & F.col("other_words").isNull(), "tag_only"
        )
        return players.withColumn("reason", F.coalesce("reason", tag_only_reason))

    @cached_property
    def tires(self) -> DataFrame:
        """Tire compound lines: index, name, wear limit and grip."""
        fields = {
            "compound_index": to_integer(_get_token(1)),
            "name": _get_token(2),
            "max_wear": to_number(_get_token(3)),
            "max_performance": to_number(_get_token(4)),
        }
        return _parse_fields(_filter_data_lines(self.preamble, "tires"), fields)

    @cached_property
    def tanks(self) -> DataFrame:
        """Tank size lines: header and fuel capacity."""
        fields = {"header": _get_token(1), "max_fuel": to_number(_get_token(2))}
        return _parse_fields(self.preamble.filter(F.col("kind") == "max_fuel"), fields)

    @cached_property
    def events(self) -> DataFrame:
        """Event lines: time in ticks, event type, driver and car state."""
        fields = {
            "time": to_integer(_get_token(1), "bigint"),
            "type": _get_token(2),
            "driver_id": to_integer(_get_token(3)),
            "laps": to_integer(_get_token(4)),
            "fuel": to_number(_get_token(5)),
            "tire_wear": to_number(_get_token(6)),
            "tire_compound": to_integer(_get_token(7)),
            "hit_points": to_integer(_get_token(8)),
        }
        return _parse_fields(_filter_data_lines(self.body, "events"), fields).drop(
            "tokens"
        )


def parse_logs(log_files: DataFrame) -> ParsedLogs:
    """Select each race's current log from the deliveries and parse it lazily."""
    return ParsedLogs(get_current_logs(log_files))


def read_logs(spark: SparkSession, data_dir: str) -> ParsedLogs:
    """Read the current log of every race in a data directory."""
    return parse_logs(read_table(spark, data_dir, "log_files"))


def filter_valid_lines(typed_lines: DataFrame) -> DataFrame:
    """Return the typed lines that have no rejection reason."""
    return typed_lines.filter(F.col("reason").isNull())


def split_section_lines(logs: ParsedLogs) -> DataFrame:
    """Return every line, stripped and numbered from 1, with its section and kind."""
    return logs.preamble.unionByName(logs.body)


def get_rejected_lines(logs: ParsedLogs) -> DataFrame:
    """Return every line rejected as malformed, so that no data is dropped silently."""
    columns = ["race_id", "line_no", "section", "reason", F.col("line").alias("raw")]
    typed_dfs = (
        lines.select(*columns)
        for lines in [logs.players, logs.tires, logs.tanks, logs.events]
    )
    return reduce(DataFrame.union, typed_dfs).filter(F.col("reason").isNotNull())


def _split_preamble_and_body(files: DataFrame) -> DataFrame:
    """Split each log's text into ``preamble`` and ``body``. The body is null if there is no events header."""

    def to_struct(parts: Column) -> Column:
        return F.struct(
            parts[0].alias("preamble"),
            F.concat(F.lit(EVENTS_HEADER), F.get(parts, 1)).alias("body"),
        )

    # Use a generator so the split is evaluated once, no matter how many expressions reference its output.
    return files.select(
        "race_id",
        F.inline(
            F.transform(
                F.array(F.split("file_text", EVENTS_HEADER_PATTERN, 2)), to_struct
            )
        ),
    )


def _explode_lines(files: DataFrame, text_col: str, line_offset: Column) -> DataFrame:
    texts = _split_preamble_and_body(files).select(
        "race_id", text_col, line_offset.alias("skipped")
    )
    lines = texts.select(
        "race_id",
        "skipped",
        F.posexplode(split_lines(F.col(text_col))).alias("offset", "raw"),
    )
    line_no = F.col("skipped") + F.col("offset") + 1
    return lines.select(
        "race_id",
        line_no.alias("line_no"),
        F.explode(F.array(strip(F.col("raw")))).alias("line"),
    )


def _classify_line(line: Column) -> Column:
    return (
        F.when(line == "", "blank")
        .when(line.startswith("#"), "comment")
        .otherwise("data")
    )


def _get_token(position: int) -> Column:
    return F.get("tokens", position - 1)


def _parse_fields(
    lines: DataFrame, fields: dict[str, Column], limit: int = -1
) -> DataFrame:
    """Add ``fields``, one per required token, and a rejection ``reason`` that is null for valid lines."""
    # Each step uses a generator so it is evaluated once; Spark would inline a projection into downstream filters.
    tokenized = lines.select(
        *LINE_COLUMNS,
        F.explode(F.array(split_tokens(F.col("line"), limit))).alias("tokens"),
    )
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    reason = F.when(F.array_size("tokens") < len(fields), "short").when(
        reduce(or_, (F.col(name).isNull() for name in fields)), "bad_number"
    )
    return tokenized.select("*", F.inline(F.array(record))).withColumn("reason", reason)


def _filter_data_lines(lines: DataFrame, section: str) -> DataFrame:
    return lines.filter((F.col("section") == section) & (F.col("kind") == "data"))


def log_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of every current log, with its section and kind."""
    return split_section_lines(read_logs(spark, data_dir))
