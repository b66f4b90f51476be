"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re

import duckdb

from pitwall.plain_sql import load_statement

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vé", "zü", "an", "er"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate sentences of about eight random pseudo-words, with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [28, 3, 1])[0] for word in words
    ).rstrip()


def document_rows(texts, lang="en", source="web", first_id=0):
    return [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in enumerate(texts, first_id)
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from row tuples, or from plain texts with IDs assigned from 0."""
    full_rows = (
        rows if all(isinstance(row, tuple) for row in rows) else document_rows(rows)
    )
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(3)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_reference_sql(data_dir, name):
    """Run the reference query ``name`` in DuckDB against the corpus in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for table in ["documents", "benchmark"]:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(load_statement(name)).to_arrow_table()
