"""Test that every operator and stage handles nulls, duplicate rows, conflicting column names and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from pitwall.llm.decontamination import with_contamination
from pitwall.llm.language_id import (
    Training,
    train_language_models,
    with_predicted_language,
)
from pitwall.llm.lattice import Vocabulary
from pitwall.llm.mixing import plan_mix
from pitwall.llm.periodic_runs import collapse_runs
from pitwall.llm.personal_data import with_personal_data
from pitwall.llm.quality import judge_quality
from pitwall.llm.queries import TOKENIZER_MODEL, TRAINING_MIX
from pitwall.llm.secret_scan import find_secrets
from pitwall.llm.sentence_spans import remove_repeated_sentences
from pitwall.llm.simhash import near_duplicate_groups
from pitwall.llm.suffix_dedup import remove_repeated_bytes
from pitwall.llm.tokens import with_token_counts
from tests.llm.support import SYLLABLES, create_documents_df, generate_text
from tests.support import values

BENCHMARK_ITEM = generate_text(50, 30)
# The credential and the email address are fake test data.
SENSITIVE_TEXT = f"{generate_text(4, 80)} password=made-up-value kim@example.com"
ROWS = [
    (1, generate_text(1, 80), "en", "web", 1),
    (1, generate_text(1, 80), "en", "web", 1),
    (1, generate_text(2, 80), None, "web", None),
    (None, generate_text(3, 80), "en", None, 1),
    (None, f"{generate_text(5, 80)} {BENCHMARK_ITEM}", "en", "web", 1),
    (2, None, "en", "web", None),
    (3, "", "en", "web", 0),
    (None, None, None, None, None),
    (4, SENSITIVE_TEXT, "en", "web", 1),
    (5, generate_text(6, 30_000), "en", "web", 1),
]
CONFLICTING_COLUMNS = """text_hash kept n_words norms fingerprint component_id document row delivery own found item_id containment
    removed kept_bytes n_tokens secrets blob path personal kind size ticket threshold epochs count start a.b
    lang_pred score word language runs""".split()

OPERATORS = {
    "quality": judge_quality,
    "tokens": lambda docs: with_token_counts(docs, TOKENIZER_MODEL),
    "simhash": near_duplicate_groups,
    "sentences": remove_repeated_sentences,
    "contamination": lambda docs: with_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "secrets": find_secrets,
    "personal": with_personal_data,
    "suffixes": remove_repeated_bytes,
    "mix": lambda docs: plan_mix(docs, TRAINING_MIX),
    "language": lambda docs: with_predicted_language(
        docs, train_language_models(docs, Vocabulary(SYLLABLES), Training(steps=1))
    ),
    "runs": collapse_runs,
}

REDACTED = SENSITIVE_TEXT.replace("password=made-up-value", "[SECRET]")
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": ROWS[:5] + ROWS[8:],
    "simhash_near_dedup": ROWS[1:6] + ROWS[8:],
    "benchmark_decontamination": ROWS[:4] + ROWS[5:],
    "secret_scan": [*ROWS[:8], (4, REDACTED, "en", "web", len(REDACTED)), ROWS[9]],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd-corpus")
    create_documents_df(spark, ROWS).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    ).write.parquet(f"{path}/odd")
    create_documents_df(spark, []).write.parquet(f"{path}/empty")
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_and_ignores_extra_columns(
    spark, folder, name
):
    docs = spark.read.parquet(f"{folder}/odd")
    baseline_df = OPERATORS[name](docs.drop(*CONFLICTING_COLUMNS))
    assert Counter(values(baseline_df, "doc_id")) == Counter(row[0] for row in ROWS)
    assert values(OPERATORS[name](docs), *baseline_df.columns) == values(baseline_df)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_table(spark, folder, name):
    assert OPERATORS[name](spark.read.parquet(f"{folder}/empty")).collect() == []


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_returns_expected_rows_and_preserves_input_columns(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/odd")
    stage = dict(STAGES)[name]
    result_df = stage(spark, docs, folder)
    rows = [row[: len(docs.columns)] for row in result_df.collect()]
    assert {row[5:] for row in rows} == {("own",) * len(CONFLICTING_COLUMNS)}
    if name in EXPECTED_ROWS_BY_STAGE:
        assert result_df.dtypes == docs.dtypes
        assert Counter(row[:5] for row in rows) == Counter(EXPECTED_ROWS_BY_STAGE[name])
    else:
        assert Counter(row[:5] for row in rows) <= Counter(ROWS * 2)
    assert stage(spark, spark.read.parquet(f"{folder}/empty"), folder).collect() == []
