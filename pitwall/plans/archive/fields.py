"""Monitor schema drift in result documents by profiling each field, its JSON types and when they were seen."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize, temporary_defaults
from pitwall.sources.documents import is_well_formed
from pitwall.sources.tables import read_table

ROOT_PATH = "$"
FILE_KEY = ["file_id", "received_at"]

# Covers the known schema in one scan. More deeply nested values are materialized and expanded in another pass.
LEVELS_PER_PASS = 8

ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps variant schema prefixes to JSON types. Any other prefix is a number.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def _build_node(path: Column, value: Column) -> Column:
    """Build a node struct with its path and ``json_type``. ``unopened`` holds the value until it is expanded."""
    schema_prefix = F.regexp_extract(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "[A-Z]+", 0
    )
    type_map = F.map_from_arrays(
        F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values()))
    )
    json_type = F.coalesce(F.try_element_at(type_map, schema_prefix), F.lit("number"))
    return F.struct(
        path.alias("path"), json_type.alias("json_type"), value.alias("unopened")
    )


def _expand_one_level(nodes: DataFrame) -> DataFrame:
    path, json_type, unexpanded = map(F.col, ["path", "json_type", "unopened"])
    members = F.transform(
        F.map_entries(unexpanded.cast("map<string, variant>")),
        lambda member: _build_node(
            F.concat(path, F.lit("."), member["key"]), member["value"]
        ),
    )
    elements = F.transform(
        unexpanded.cast("array<variant>"),
        lambda x: _build_node(F.concat(path, F.lit("[]")), x),
    )
    children = F.when(json_type == "object", members).when(
        json_type == "array", elements
    )
    parent = F.struct(path, json_type, F.lit(None).cast("variant").alias("unopened"))
    return nodes.select(
        *FILE_KEY, F.inline(F.concat(F.array(parent), F.coalesce(children, F.array())))
    )


def count_values(result_files: DataFrame) -> DataFrame:
    """Count the ``values`` in each well-formed file by ``path`` and ``json_type``, including the root."""
    text = F.col("file_text")
    roots = F.transform(
        F.array(F.try_parse_json(text)),
        lambda document: _build_node(F.lit(ROOT_PATH), document),
    )
    is_container = F.col("json_type").isin("object", "array")
    with temporary_defaults(result_files.sparkSession, ALLOW_DUPLICATE_KEYS_SETTINGS):
        nodes, counts = (
            result_files.filter(is_well_formed(text)).select(
                *FILE_KEY, F.inline(roots)
            ),
            [],
        )
        while True:
            for _ in range(LEVELS_PER_PASS):
                nodes = _expand_one_level(nodes)
            pass_counts = nodes.groupBy(*FILE_KEY, "path", "json_type").agg(
                F.count_if(~is_container | F.isnull("unopened")).alias("values"),
                F.collect_list(F.when(is_container, F.col("unopened"))).alias(
                    "unopened"
                ),
            )
            counts.append(materialize(pass_counts, "field-counts"))
            nodes = counts[-1].withColumn("unopened", F.explode("unopened"))
            if nodes.isEmpty():
                return reduce(DataFrame.union, counts).drop("unopened")


def profile_fields(result_files: DataFrame) -> DataFrame:
    """Return value counts, file counts and first/last seen times by path (e.g. ``$.players[].player.id``) and type.

    Superseded files and files with type mismatches are included. ``files_without`` counts the files in which the
    path is absent; an explicit null counts as present.
    """
    counts = count_values(result_files)
    total_files = counts.filter(F.col("path") == ROOT_PATH).count()
    fields = counts.filter(F.col("path") != ROOT_PATH)
    missing_counts = fields.groupBy("path").agg(
        (total_files - F.count_distinct("file_id")).alias("files_without")
    )
    stats = fields.groupBy("path", "json_type").agg(
        F.sum("values").alias("value_count"),
        F.count_distinct("file_id").alias("file_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.min("file_id").alias("example_file_id"),
    )
    return stats.join(missing_counts, "path").select(
        *stats.columns[:4], "files_without", *stats.columns[4:]
    )


def profile_result_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and JSON type in the delivered result documents."""
    return profile_fields(read_table(spark, data_dir, "result_files"))
