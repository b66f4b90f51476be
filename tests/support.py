"""Test helpers for building input tables and comparing results."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pitwall.plain_sql import load_statement
from pitwall.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)

# The tests run thousands of tiny jobs, so share the codegen cache between them and keep plan descriptions short.
TEST_SESSION = {
    "spark.master": "local[*]",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
}

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<INT>": pa.list_(pa.int32()),
}


def build_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input schema. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((column, ARROW_TYPES[sql_type]) for column, sql_type in fields)
    )


def write_tables(data_dir, tables, row_group_size=None):
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            f"{data_dir}/{name}.parquet",
            row_group_size,
        )
    return str(data_dir)


def read_tables(data_dir):
    """Read all input tables from ``data_dir`` in the format that ``write_tables`` accepts."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def build_delivery_rows(*files, first_id=1):
    """Build delivery rows from (name, text) pairs, with ``received_at`` values one minute apart."""
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "received_at": NOON + timedelta(minutes=file_id),
            "file_text": text,
        }
        for file_id, (name, text) in enumerate(files, first_id)
    ]


def create_deliveries_df(spark, *files, first_id=1):
    return spark.createDataFrame(
        build_arrow_table("log_files", build_delivery_rows(*files, first_id=first_id))
    )


def values(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, or as scalars if one is given. Nulls sort last."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_final_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def run_reference_sql(data_dir, name):
    """Run the named reference SQL query in DuckDB against ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(load_statement(name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and floating-point error."""

    def normalize_schema(table):
        return [
            (f.name, "timestamp" if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected), (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col == expected_col, field.name
