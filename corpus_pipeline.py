"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in the shared directory,
so losing an executor only reruns tasks of the current stage.

Every stage processes full texts, accepts nulls in any column, passes extra columns through unchanged, and returns an
empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.corpus import read_corpus_table, read_documents, stored
from pitwall.llm.decontamination import drop_contaminated
from pitwall.llm.mixing import mix_documents
from pitwall.llm.quality import drop_low_quality
from pitwall.llm.queries import TRAINING_MIX
from pitwall.llm.secret_scan import redact_secrets
from pitwall.llm.simhash import drop_near_duplicates
from pitwall.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates are all kept or all dropped."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose overlap with a benchmark item in ``sf_dir`` meets or exceeds the threshold.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the source weights. Adds or replaces ``budget`` and ``epoch``.

    No row is sampled more than twice, even if its text is null or empty. Duplicate rows share a sampling key and are
    all kept or all dropped. A document is excluded if it would overshoot a target by as much as the current shortfall.
    """
    return mix_documents(docs, TRAINING_MIX)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``, with one row per document and epoch."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the training mix of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
