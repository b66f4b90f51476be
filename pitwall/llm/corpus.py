"""Read corpus tables and join per-document findings back to their documents.

A document is keyed by its ``doc_id`` and a hash of its text, so a null or reused ID never conflates two texts. Rows
with the same key are duplicates of one document. A null text is treated as empty.
Operators ignore any columns they do not use, regardless of their names.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.expressions import mask_text
from pitwall.llm.sieve import split_by_bloom_filter
from pitwall.session import materialize, temporary_defaults
from pitwall.sources.folders import get_tree_size

DOCUMENT_KEY = ["doc_id", "text_hash"]

# Typical size of a Parquet row group, which a scan cannot split.
ROW_GROUP_BYTES = 128 << 20

# Items are hashed into this many slots, which are packed into blocks. Each item adds about 1 KB on top of its text.
NUM_HASH_SLOTS = 1 << 16
BYTES_PER_ITEM = 1024

STEP_SPARK_CONF = {
    # A step's shuffle files are never reread once it is on shared storage, so executors can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if the scan would leave at least half of them idle.

    Processing a text costs far more than shuffling it. A corpus with many row groups is not repartitioned.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size = get_tree_size(spark, f"{data_dir}/documents.parquet")
    estimated_row_groups = size.files + size.bytes // ROW_GROUP_BYTES
    return (
        docs.repartition(num_cores, "doc_id")
        if 2 * estimated_row_groups <= num_cores
        else docs
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, release its shuffle files and read it back."""
    with temporary_defaults(df.sparkSession, STEP_SPARK_CONF):
        return materialize(df, label)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash(column: str = "text") -> Column:
    """Compute the ``text_hash`` component of the document key."""
    return F.xxhash64(text_or_empty(column)).alias("text_hash")


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key and ``columns``."""
    return docs.select("doc_id", text_hash(), *columns)


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a name longer than any column name in ``dfs``, so it is also safe to use as a prefix."""
    return "_" * (1 + max(len(name) for df in dfs for name in df.columns))


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join a materialized ``lookup_df`` that matches few rows of ``df``. Its columns replace those of the same name.

    ``keys`` maps each join key of ``lookup_df`` to an expression on ``df``, compared null-safely. Only rows that pass a
    Bloom filter are shuffled; for the rest, a second scan is cheaper. ``lookup_df`` grows with the corpus, so this
    uses a sort-merge join, which can spill, rather than a broadcast or hash join.
    """
    prefix = unused_column_name(df, lookup_df)
    left_keys, right_keys = (
        [f"{prefix}{side}{i}" for i in range(len(keys))] for side in "ab"
    )
    hash_col = f"{prefix}key"
    added_cols = lookup_df.drop(*keys).columns
    left_df = (
        df.withColumns(dict(zip(left_keys, keys.values())))
        .withColumn(hash_col, F.xxhash64(*left_keys))
        .drop(*added_cols)
    )
    right_df = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    candidates_df, unmatched_df = split_by_bloom_filter(
        left_df, hash_col, right_df.select(F.xxhash64(*right_keys).alias(hash_col))
    )
    join_conditions = [
        F.col(left).eqNullSafe(F.col(right))
        for left, right in zip(left_keys, right_keys)
    ]
    joined_df = candidates_df.join(right_df.hint("merge"), join_conditions, how).drop(
        *right_keys
    )
    if how in ("left", "left_anti"):
        joined_df = joined_df.union(
            unmatched_df.select("*", *(F.lit(None) for _ in added_cols))
        )
    return joined_df.drop(hash_col, *left_keys)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join materialized ``findings``, with at most one row per document, to ``docs`` using :func:`join_sparse`."""
    return join_sparse(
        docs, findings, {"doc_id": F.col("doc_id"), "text_hash": text_hash()}, how
    )


def semi_join_documents(docs: DataFrame, included_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose document key is in ``included_docs``."""
    return join_findings(docs, included_docs.select(*DOCUMENT_KEY), "left_semi")


def anti_join_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose document key is not in ``excluded_docs``."""
    return join_findings(docs, excluded_docs.select(*DOCUMENT_KEY), "left_anti")


def replace_text(docs: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Replace the text of rows matching ``condition``, and update their ``n_chars`` if that column exists."""
    updated_df = docs.withColumn(
        "text", F.when(condition, new_text).otherwise(F.col("text"))
    )
    if "n_chars" not in docs.columns:
        return updated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated_df.withColumn(
        "n_chars", F.when(condition, length).otherwise(F.col("n_chars"))
    )


def mask_spans(
    docs: DataFrame, findings: DataFrame, spans_col: str, mask: str
) -> DataFrame:
    """Replace the code point spans in ``spans_col`` of ``findings`` (at most one row per document) with ``mask``."""
    temp_col = unused_column_name(docs)
    docs_with_spans = join_findings(
        docs, findings.select(*DOCUMENT_KEY, F.col(spans_col).alias(temp_col))
    )
    return replace_text(
        docs_with_spans,
        F.isnotnull(temp_col),
        mask_text(text_or_empty(), F.col(temp_col), mask),
    ).drop(temp_col)


def join_null_safe(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    A null-safe join adds its own shuffle on both sides, so adaptive query execution can split a skewed key, or
    broadcast ``groups_df`` once its size is known.
    """
    key_aliases = {key: f"group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        groups_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[object, bytes]]]:
    """Yield the distinct ``item_id, text`` rows in blocks that are sized before being collected to the driver.

    Always yields at least one block. Raises ``ValueError`` if an item is larger than ``block_bytes``.
    """
    distinct_items = items.select(
        "item_id", text_or_empty().cast("binary").alias("text")
    ).distinct()
    hashed_items = stored(
        distinct_items.withColumn(
            "slot", F.pmod(F.xxhash64("item_id", "text"), F.lit(NUM_HASH_SLOTS))
        ),
        "items",
    )
    block_starts, used_bytes = [0], 0
    for slot, slot_bytes in sorted(
        hashed_items.groupBy("slot")
        .agg(F.sum(F.length("text") + BYTES_PER_ITEM))
        .collect()
    ):
        if slot_bytes > block_bytes:
            raise ValueError(f"These items need blocks of at least {slot_bytes} bytes.")
        if used_bytes + slot_bytes > block_bytes:
            block_starts.append(slot)
            used_bytes = 0
        used_bytes += slot_bytes
    for start, end in zip(block_starts, [*block_starts[1:], NUM_HASH_SLOTS]):
        block = hashed_items.filter(F.col("slot").between(start, end - 1)).collect()
        yield [(item["item_id"], bytes(item["text"])) for item in block]
