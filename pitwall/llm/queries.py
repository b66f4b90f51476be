"""Report queries that run each operator on the full corpus in a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, format_conversations
from pitwall.llm.corpus import read_corpus_table, read_documents, text_or_empty
from pitwall.llm.decontamination import with_contamination
from pitwall.llm.expressions import words
from pitwall.llm.language_id import (
    load_vocabulary,
    train_language_models,
    with_predicted_language,
)
from pitwall.llm.lexical_search import build_index
from pitwall.llm.mixing import MixConfig, plan_mix
from pitwall.llm.periodic_runs import collapse_runs
from pitwall.llm.personal_data import BASE_PII_TYPE_NAMES, with_personal_data
from pitwall.llm.quality import judge_quality
from pitwall.llm.secret_scan import BASE_RULES, find_secrets
from pitwall.llm.sentence_spans import remove_repeated_sentences
from pitwall.llm.simhash import near_duplicate_groups
from pitwall.llm.suffix_dedup import remove_repeated_bytes
from pitwall.llm.tokens import with_token_counts

TOKENIZER_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
LANGUAGE_FOLDS = 5
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budgets=(1.5,), max_epochs=2)


def _read_texts_with_byte_length(spark: SparkSession, data_dir: str) -> DataFrame:
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return read_documents(spark, data_dir).select(
        "doc_id", "text", n_bytes.alias("n_bytes")
    )


def _removal_counts() -> list[Column]:
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return [
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]


def _span_report_columns(
    spans: Column, base_spans: Column, base_kinds: list[str]
) -> list[Column]:
    """Return columns for the base span count per kind, the base spans' digest, and all spans as a string."""

    def format_spans(items: Column) -> Column:
        return F.array_join(
            F.transform(
                items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality statistics and whether it passes the rules for its language and source."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    outlier = F.array_join("outlier", ",").alias("outlier")
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id", *stat_columns, "base_failed", "kept", outlier
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds the model's context window."""
    counts_df = with_token_counts(
        _read_texts_with_byte_length(spark, data_dir), TOKENIZER_MODEL
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text without passages seen earlier in the corpus, and the number of bytes removed."""
    deduped_df = remove_repeated_sentences(
        _read_texts_with_byte_length(spark, data_dir)
    )
    return deduped_df.select("doc_id", "n_bytes", *_removal_counts(), "text")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items leaked by each document."""
    flagged_df = with_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
        "containment",
    )


def chat_round_trip(
    conversations_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Report digests of each conversation's turns and loss-span text, parsed back from the formatted text.

    The digests verify that formatting is lossless and masks the right characters. SHA-256 digests of separate parts
    cannot be merged, so this report, unlike the operator, collects the full text of a multi-part conversation.
    """

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substring("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    def hash_if_single_part(name: str) -> Column:
        return (
            F.when(F.col("n_parts") == 1, F.sha2(name, 256))
            .otherwise(F.col(name))
            .alias("value")
        )

    def aggregate_digest(name: str) -> Column:
        joined = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", hash_if_single_part(name))))[
                "value"
            ],
            "",
        )
        return F.when(F.count("*") == 1, joined).otherwise(F.sha2(joined, 256))

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed_columns = {
        "turns": template.read_turns(F.col("formatted")),
        "learned": F.array_join(F.transform("loss_spans", extract_span_text), ""),
    }
    parts_df = format_conversations(conversations_df, template).withColumns(
        parsed_columns
    )
    by_conversation = parts_df.withColumn(
        "transcript", F.array_join(lines, "")
    ).groupBy("conv_id")
    return by_conversation.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest("transcript").alias("turns_sha256"),
        F.sum(F.length("learned")).alias("loss_chars"),
        aggregate_digest("learned").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.bool_and("valid").alias("valid"),
        F.bool_and("complete").alias("complete"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials found in each document as ``kind:start:end``."""
    kinds = [rule.kind for rule in BASE_RULES]
    secrets = F.col("secrets")
    base_spans = F.filter(secrets, lambda span: span["kind"].isin(kinds))
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *_span_report_columns(secrets, base_spans, kinds)
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII found in each document as ``kind:start:end``."""
    pii_spans = F.col("personal")
    base_spans = F.filter(pii_spans, lambda span: span["base"])
    annotated_df = with_personal_data(read_documents(spark, data_dir))
    summary_columns = [
        F.size(pii_spans).cast("long").alias("n_spans"),
        (F.size(pii_spans) > 0).alias("has_pii"),
    ]
    return annotated_df.select(
        "doc_id",
        *_span_report_columns(pii_spans, base_spans, BASE_PII_TYPE_NAMES),
        *summary_columns,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, and a digest of the remainder."""
    deduped_df = remove_repeated_bytes(_read_texts_with_byte_length(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        *_removal_counts(),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan_df = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS).eqNullSafe(0)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    models = train_language_models(
        docs.filter("NOT held_out"), load_vocabulary(TOKENIZER_MODEL)
    )
    return with_predicted_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    return build_index(read_documents(spark, data_dir)).search(
        read_corpus_table(spark, data_dir, "benchmark"), top=10
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, its highest-exponent run, and digests of the runs and the collapsed text."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    collapsed_df = collapse_runs(docs.select("doc_id", "text"))
    return collapsed_df.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(F.array_join(words(text_or_empty()), " "), 256).alias(
            "collapsed_sha256"
        ),
    )
