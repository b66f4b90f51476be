"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

from pitwall.llm.queries import secret_scan
from pitwall.llm.secret_scan import (
    BASE_RULES,
    BlobScanCache,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import collect_by_id, create_documents_df, generate_text
from tests.support import values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX_SECRET = "0123456789abcdef" * 2


def reference_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        " ",
        "=",
        ":",
        '"',
        "'",
    ]
    fragments += ["abc", "1234", "AKIA", "XY12"]
    fragments += [
        "token=",
        "secret: '",
        HEX_SECRET[:15],
        HEX_SECRET[:16],
        "😀",
        "\n",
        "AKIA01234567890",
    ]
    texts = [
        None,
        "",
        f"é {HEX_SECRET} " * 20_000,
        "f" * 300_000,
        "token=1234567",
        "token=12345678",
        "token=token:12345678",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(secret_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ["assign", "access", "hex"]
        ]
        assert rows_by_id[doc_id][1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_detects_known_credential_formats(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADE-UP\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "stripe_key": "sk_live_" + "X" * 16,
        "google_key": "AIza" + "X" * 35,
        "web_token": ".".join(["eyJ" + "X" * 9] * 3),
    }
    texts = [f"see {secret} here" for secret in samples.values()] + [
        "Bearer " + "X" * 20,
        "db://me:madeup@host/a",
    ]
    expected = [
        *samples.items(),
        ("bearer_token", "X" * 20),
        ("url_password", "me:madeup"),
    ]
    rows_by_id = collect_by_id(
        find_secrets(
            create_documents_df(
                spark, [*texts, generate_text(0, 500), "https://example.com:8080/a@b"]
            )
        )
    )
    assert [
        (s.kind, texts[n][s.start : s.end])
        for n in sorted(rows_by_id)
        for s in rows_by_id[n].secrets
    ] == expected


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    history = [
        ("a.txt", 1, HEX_SECRET),
        ("a.txt", 2, "clean"),
        ("b.txt", 1, HEX_SECRET),
    ]
    pin_rule = SecretRule("pin", "pin [0-9]{4}")

    def scan(rules):
        cache = BlobScanCache(spark, f"{tmp_path}/ledger")
        count_before = sum(map(len, values(cache.entries(), "versions")))
        versions_df = spark.createDataFrame(
            history, "file STRING, commit INT, text STRING"
        )
        findings_df = cache.scan(versions_df, ["file", "commit"], rules)
        findings = sorted(
            (row.file, row.commit, span.kind)
            for row in findings_df.collect()
            for span in row.secrets
        )
        return (
            sum(map(len, values(cache.entries(), "versions"))) - count_before,
            findings,
        )

    hex_findings = [("a.txt", 1, "hex"), ("b.txt", 1, "hex")]
    assert scan(BASE_RULES) == (6, hex_findings)
    assert scan(BASE_RULES) == (0, hex_findings)
    history += [("c.txt", 1, HEX_SECRET), ("c.txt", 2, "pin 1234")]
    hex_findings += [("c.txt", 1, "hex")]
    assert scan([*BASE_RULES, pin_rule]) == (
        4 + 2,
        [*hex_findings, ("c.txt", 2, "pin")],
    )
    assert scan([*BASE_RULES, replace(pin_rule, pattern="pin [0-9]{6}")]) == (
        3,
        hex_findings,
    )


def test_corpus_without_duplicates_is_scanned_only_with_uncached_rules(spark, tmp_path):
    docs_df = create_documents_df(spark, [HEX_SECRET, "token=made-up-value"])
    cache_dir = f"{tmp_path}/ledger"
    find_secrets(docs_df, cache_dir, BASE_RULES[:1])
    assert values(
        find_secrets(docs_df, cache_dir, BASE_RULES), "doc_id", "secrets.kind"
    ) == [(0, ["hex"]), (1, ["assign"])]
    assert sorted(
        map(len, values(BlobScanCache(spark, cache_dir).entries(), "versions"))
    ) == [1, 1, 2, 2]


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [
        f'😀 token = "{HEX_SECRET}" and {HEX_SECRET}\ufeffé',
        f"{HEX_SECRET} " * 20_000,
        "clean",
        None,
    ]
    expected = ['😀 [SECRET]" and [SECRET]\ufeffé', "[SECRET] " * 20_000, "clean", None]
    redacted = values(
        redact_secrets(create_documents_df(spark, texts)), "doc_id", "text", "n_chars"
    )
    assert redacted == [
        (n, text, text and len(text)) for n, text in enumerate(expected)
    ]
