"""Incremental credential scanning across all versions of all texts, deduplicated by content.

Texts are content-addressed by SHA-256. A scan cache (the ledger) records the rule versions applied to each blob and
their findings. A run scans only the (blob, rule version) pairs missing from the cache, so a re-ingested corpus needs
no scan and adding a rule runs only that rule. Findings are then joined back to every path that contains the blob.
The cache stores offsets only, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    STEP_SPARK_CONF,
    select_with_document_key,
    join_sparse,
    mask_spans,
    stored,
    text_or_empty,
)
from pitwall.llm.expressions import matches, array_or_empty
from pitwall.operators.joins import join_summary
from pitwall.session import new_scratch_path, temporary_defaults

SCAN_CACHE_COLUMNS = {
    "blob": "BINARY",
    "versions": "ARRAY<STRING>",
    "findings": "ARRAY<STRUCT<version: STRING, start: INT, end: INT>>",
}


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern`` that also pass ``check``.

    ``hints`` is a substring prefilter: every match must contain at least one, so texts with none skip the regex.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    check: str = ""

    @property
    def version(self) -> str:
        """A version ID hashed from the rule definition, so editing a rule invalidates its cached results."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        valid_matches = F.filter(
            matches(text, self.pattern), lambda span: span["match"].rlike(self.check)
        )
        spans = F.transform(
            valid_matches,
            lambda span: F.struct(F.lit(self.version), span["start"], span["end"]),
        )
        return array_or_empty(
            F.exists(F.lit(list(self.hints)), lambda hint: text.contains(hint)), spans
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hints=(":", "="),
        check=r"""^[^:=]+[:=][\x20"']*+.{8}""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", hints=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!-))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
        hints=("PRIVATE KEY",),
    ),
    SecretRule(
        "github_token", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}", hints=("_",)
    ),
    SecretRule("slack_token", "xox[abeprs]-[A-Za-z0-9-]{10,}", hints=("xox",)),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]{16,}", hints=("k_live_",)),
    SecretRule("google_key", r"AIza[\w-]{35}", hints=("AIza",)),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        hints=(".eyJ",),
    ),
    SecretRule("bearer_token", r"(?<=Bearer )[\w.~+/-]{20,}=*", hints=("Bearer ",)),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", hints=("://",)),
)

RULES = BASE_RULES + FORMAT_RULES


class BlobScanCache:
    """An append-only Parquet cache on shared storage. Without ``cache_dir``, it starts empty in scratch space.

    Each row is self-contained, so a run that fails partway loses only its own work, and it is safe for two runs to
    scan the same blob.
    """

    def __init__(self, spark: SparkSession, cache_dir: str | None = None):
        self.spark = spark
        self.folder = cache_dir or new_scratch_path(spark, "secret-ledger")
        self._append(
            spark.range(0).select(
                *(F.lit(None).alias(name) for name in SCAN_CACHE_COLUMNS)
            )
        )

    def entries(self) -> DataFrame:
        """Return one row per blob scan, with the rule ``versions`` applied and their ``findings``."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SCAN_CACHE_COLUMNS.items()
        )
        return self.spark.read.schema(schema).parquet(self.folder)

    def _append(self, entries_df: DataFrame) -> None:
        typed_df = entries_df.select(
            *(
                F.col(name).cast(data_type)
                for name, data_type in SCAN_CACHE_COLUMNS.items()
            )
        )
        with temporary_defaults(self.spark, STEP_SPARK_CONF):
            typed_df.write.mode("append").parquet(self.folder)

    def scan(
        self,
        history_df: DataFrame,
        path_columns: Sequence[str],
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Return one row per row of ``history_df``, with its ``path_columns`` and the ``secrets`` in its ``text``.

        ``path_columns`` identify a text version, for example by repository, file and commit. ``secrets`` lists ``start,
        end, kind`` with code point offsets, sorted by start and then by rule order. Spans cover the full match, and
        different kinds may overlap. Findings from other rule versions stay in the cache but are not reported.
        """
        texts_df = history_df.select(
            F.struct(*path_columns).alias("path"), text_or_empty().alias("text")
        )
        texts_df = texts_df.withColumns(
            {"blob": F.unhex(F.sha2("text", 256)), "place": F.xxhash64("path")}
        )
        blob_paths_df = stored(texts_df.drop("text"), "blob-addresses")
        pending_df = stored(self._pending(blob_paths_df, rules), "pending-rules")
        if not pending_df.filter(F.size("versions") > 0).isEmpty():
            text = F.col("text")
            rule_findings = [
                array_or_empty(
                    F.array_contains("versions", rule.version), rule.findings(text)
                )
                for rule in rules
            ]
            scanned_df = _select_unscanned_texts(texts_df, pending_df).withColumn(
                "findings", F.concat(*rule_findings)
            )
            self._append(scanned_df.select(*SCAN_CACHE_COLUMNS).distinct())
        joined_df = blob_paths_df.join(
            stored(self._secrets(rules), "blob-secrets"), "blob", "left"
        )
        return joined_df.select(
            "path.*", F.coalesce("secrets", F.array()).alias("secrets")
        )

    def _pending(
        self, blob_paths_df: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return the rule ``versions`` to run per blob and path hash: uncached ones at the lowest hash, else none."""
        cached_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("versions")).alias("seen"))
        )
        blobs_df = (
            blob_paths_df.groupBy("blob")
            .agg(F.min("place").alias("first"))
            .join(cached_df, "blob", "left")
        )
        uncached_versions = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        locations_df = join_summary(
            blob_paths_df.select("blob", "place").distinct(), blobs_df, ["blob"]
        )
        return locations_df.select(
            "blob",
            "place",
            array_or_empty(F.col("place") == F.col("first"), uncached_versions).alias(
                "versions"
            ),
        )

    def _secrets(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the sorted findings of the given rule versions for each blob that has any."""
        rule_rank = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("version")
        ).cast("int")
        kind = F.element_at(F.lit([rule.kind for rule in rules]), rule_rank)
        findings_df = (
            self.entries().select("blob", F.inline("findings")).filter(rule_rank > 0)
        )
        sorted_spans = F.sort_array(
            F.collect_set(
                F.struct("start", rule_rank.alias("rank"), "end", kind.alias("kind"))
            )
        )
        return findings_df.groupBy("blob").agg(
            F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
                "secrets"
            )
        )


def _select_unscanned_texts(texts_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Return the rows that have pending rule ``versions``.

    Most rows need the same versions: all rules on the first run, none on a rerun, or just a newly added rule. That
    default is applied as a literal to avoid shuffling those rows, and only the exceptions are joined.
    """
    default_versions = (
        pending_df.groupBy("versions")
        .count()
        .orderBy(F.desc("count"), "versions")
        .first()["versions"]
    )
    default_literal = F.lit(default_versions).cast("array<string>")
    exceptions_df = pending_df.filter(F.col("versions") != default_literal)
    join_keys = {name: F.col(name) for name in ["blob", "place"]}
    joined_df = join_sparse(
        texts_df, exceptions_df, join_keys, "left" if default_versions else "inner"
    )
    return joined_df.withColumn(
        "versions", F.coalesce("versions", default_literal)
    ).filter(F.size("versions") > 0)


def find_secrets(
    docs: DataFrame,
    ledger_folder: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return one row per input row with its document key and the ``secrets`` from :meth:`BlobScanCache.scan`.

    Null and empty texts have no secrets, and long texts are not truncated. Identical texts share one blob and get the
    same result regardless of their IDs. Other columns are ignored, and empty input produces empty output.
    """
    return BlobScanCache(docs.sparkSession, ledger_folder).scan(
        select_with_document_key(docs, "text"), DOCUMENT_KEY, rules
    )


def redact_secrets(
    docs: DataFrame,
    ledger_folder: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets in each row with ``mask``. Only ``text`` and ``n_chars`` change, and nulls are preserved."""
    secrets_df = (
        find_secrets(docs, ledger_folder, rules)
        .filter(F.size("secrets") > 0)
        .distinct()
    )
    return mask_spans(docs, stored(secrets_df, "secrets"), "secrets", mask)
