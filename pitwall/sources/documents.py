"""Strict parsing of JSON result documents with Spark's built-in parser.

``from_json`` is lenient in two ways that would let corrupt files through: it ignores anything after the
first value, and it coerces any value to text for a string field. Each document is therefore parsed as the
first element of an array that must continue with a sentinel (``seal``), and string fields are read as
variants so their JSON type can be validated. The parser accepts 1,000 levels of nesting and 1,000-digit numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.tokens import is_blank
from pitwall.sources.deliveries import BAD_ENCODING, get_latest_per_race, race_id

DOCUMENT_SCHEMA = """
    utcStartTime STRING, host STRING, eventType STRING, finishedState STRING,
    level STRUCT<name STRING, guid STRING, makerId STRING, levelType STRING>,
    players ARRAY<STRUCT<
        player STRUCT<localIndex INT, name STRING, id STRING, ai BOOLEAN, clan STRING, flag STRING>,
        vehicle STRUCT<name STRING, guid STRING>,
        startPosition INT>>,
    raceStats STRUCT<
        maxLaps INT, maxTimeWithoutStartTime BIGINT, startTime BIGINT, hotlapping BOOLEAN,
        raceRanking STRUCT<entries ARRAY<STRUCT<
            playerIndex INT, time BIGINT, lapsCompleted INT, lastCheckpoint INT>>>,
        lapRanking STRUCT<entries ARRAY<STRUCT<playerIndex INT, lap INT, time BIGINT, cFlags INT>>>,
        checkpoints STRUCT<checkpointToSector ARRAY<INT>, sectorToCheckpoint ARRAY<INT>>,
        playerStats ARRAY<STRUCT<
            startTime BIGINT, lapsToFinish INT,
            checkpointTimes ARRAY<STRUCT<cFlags INT, times ARRAY<BIGINT>>>>>>"""

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_documents(result_files: DataFrame) -> DataFrame:
    """Parse and validate every delivery, keeping the invalid ones.

    ``fault`` is null for a valid file. Otherwise it is ``bad_encoding``, ``empty``, ``malformed`` or ``wrong_type``,
    and ``raw`` holds the original text. The document is flattened into separate columns so that unused ones can be
    pruned before a shuffle.
    """
    text = F.col("file_text")
    # Parse inside a generator so that it runs once; a projection would be inlined into downstream filters.
    parsed_df = result_files.select(
        "*",
        F.inline(
            F.array(
                _parse_with_sentinel(text, DOCUMENT_SCHEMA.replace("STRING", "VARIANT"))
            )
        ),
    )
    variant_doc = F.get("items", 0)
    string_doc = F.col("spelled")
    # Variants lose the original form of numbers beyond 64 bits, so reparse with string fields if any type is unexpected.
    fallback_doc = F.when(
        ~F.forall(_get_text_fields(variant_doc), _is_null_string_or_long),
        F.get(_parse_with_sentinel(text, DOCUMENT_SCHEMA)["items"], 0),
    )
    parsed_df = parsed_df.select("*", F.explode(F.array(fallback_doc)).alias("spelled"))
    has_valid_text_fields = string_doc.isNull() | F.array_min(
        F.zip_with(
            _get_text_fields(variant_doc), _get_text_fields(string_doc), _is_text
        )
    )
    fault = (
        F.when(~F.is_valid_utf8(text), BAD_ENCODING)
        .when(
            _is_single_object(text, F.col("items"), F.col("error"))
            & has_valid_text_fields,
            None,
        )
        .when(is_blank(text), "empty")
        .when(is_well_formed(text), "wrong_type")
        .otherwise("malformed")
    )
    doc = F.coalesce(
        string_doc, variant_doc.cast(f"STRUCT<{DOCUMENT_SCHEMA}, seal STRING>")
    )
    validated_df = parsed_df.withColumns({"fault": fault, "doc": doc})
    stats = F.col("doc.raceStats")
    return validated_df.select(
        race_id(),
        "file_id",
        "file_name",
        "received_at",
        "fault",
        F.when(F.col("fault").isNotNull(), text).alias("raw"),
        F.col("doc.utcStartTime").alias("utc_start_time"),
        "doc.host",
        F.col("doc.eventType").alias("event_type"),
        F.col("doc.finishedState").alias("finished_state"),
        "doc.level",
        "doc.players",
        stats["maxLaps"].alias("max_laps"),
        stats["maxTimeWithoutStartTime"].alias("max_time_without_start_time"),
        stats["startTime"].alias("start_time"),
        stats["hotlapping"].alias("hotlapping"),
        stats["raceRanking"]["entries"].alias("race_ranking"),
        stats["lapRanking"]["entries"].alias("lap_ranking"),
        stats["checkpoints"]["checkpointToSector"].alias("checkpoint_to_sector"),
        stats["checkpoints"]["sectorToCheckpoint"].alias("sector_to_checkpoint"),
        stats["playerStats"].alias("player_stats"),
    )


def filter_readable_documents(parsed_df: DataFrame) -> DataFrame:
    """Keep only the deliveries that parsed successfully."""
    return parsed_df.filter(F.col("fault").isNull()).drop("file_name", "fault", "raw")


def get_current_documents(result_files: DataFrame) -> DataFrame:
    """Return the latest valid document for each race."""
    return get_latest_per_race(filter_readable_documents(parse_documents(result_files)))


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Build the quarantine table: each invalid delivery's reason and ``raw`` text, or binary ``content`` if not UTF-8."""
    is_utf8 = F.col("fault") != BAD_ENCODING
    return parsed_df.filter(F.col("fault").isNotNull()).select(
        race_id(),
        "file_id",
        "file_name",
        F.col("fault").alias("reason"),
        F.when(is_utf8, F.col("raw")).alias("raw"),
        F.when(~is_utf8, F.col("raw").cast("binary")).alias("content"),
    )


def _parse_with_sentinel(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` with a sentinel appended. The sentinel is a hash of the text, so the input cannot spoof it."""
    wrapped_json = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"seal":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]}"),
    )
    return F.from_json(
        wrapped_json,
        f"items ARRAY<STRUCT<{fields_ddl}, seal STRING>>, error STRING",
        STRICT_JSON_OPTIONS,
    )


def _is_single_object(text: Column, items: Column, error: Column) -> Column:
    sentinel_matches = F.get(items, 1)["seal"] == F.xxhash64(text).cast("string")
    return error.isNull() & F.get(items, 0).isNotNull() & sentinel_matches


def is_well_formed(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON object, using a schema that cannot cause a type mismatch."""
    return F.exists(
        F.array(_parse_with_sentinel(text, "host STRING")),
        lambda p: _is_single_object(text, p["items"], p["error"]),
    )


def _get_text_fields(doc: Column) -> Column:
    """Return the values of all string fields in the document schema as one array."""

    def get_fields(parent: Column, *names: str) -> list[Column]:
        return [parent[name] for name in names]

    def get_player_fields(entry: Column) -> Column:
        player = entry["player"]
        vehicle = entry["vehicle"]
        return F.array(
            *get_fields(player, "name", "id", "clan", "flag"),
            *get_fields(vehicle, "name", "guid"),
        )

    header = get_fields(doc, "utcStartTime", "host", "eventType", "finishedState")
    level = get_fields(doc["level"], "name", "guid", "makerId", "levelType")
    return F.concat(
        F.array(*header, *level),
        F.coalesce(
            F.flatten(F.transform(doc["players"], get_player_fields)), F.array()
        ),
    )


def _is_null_string_or_long(value: Column) -> Column:
    """Check that a variant is missing, null, a string or a 64-bit integer."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin(
        "STRING", "BIGINT", "VOID"
    )


def _is_text(value: Column, spelling: Column) -> Column:
    return _is_null_string_or_long(value) | F.coalesce(
        spelling.rlike(r"\A-?[0-9]+\z"), F.lit(False)
    )
