import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import sketches
from pitwall.llm.quality import QualityRules, judge_quality
from pitwall.llm.queries import quality_rules
from tests.llm.support import (
    collect_by_id,
    document_rows,
    create_documents_df,
    generate_text,
    split_words,
    run_reference_sql,
)
from tests.support import assert_same_rows


def reference_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "😀",
        "#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\u00a0",
        "\u2028",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a a a a a",
        "a a a a a a",
        generate_text(0, 150_000) + " " + generate_text(0, 700),
    ]
    texts += [
        f"a b c d e {generate_text(1, 40)} a b c d e",
        f"a b c d e {generate_text(1, 39)} a b c d e",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(80)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 25))) for _ in range(80)]
    texts += [
        " ".join(rng.choices(["1", "11", "1\x01"], k=200)),
        " ".join(["w" * 300_000] * 7),
    ]
    results = collect_by_id(judge_quality(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: results[doc_id][name] for name in expected} == expected
        assert not (results[doc_id].base_failed and results[doc_id].kept)
    assert [results[6].base_failed, results[7].base_failed] == [False, True]


def test_outlier_thresholds_are_source_specific(spark):
    def generate_table_text(seed):
        return generate_text(seed, 120).replace(" ", " | ")

    rows = document_rows(
        [generate_text(n, 200) for n in range(400)] + [generate_table_text(1)],
        source="news",
    )
    rows += document_rows(
        [generate_table_text(n) for n in range(120)], source="tables", first_id=1000
    )
    # These sources are too small for their own thresholds, so they fall back to language- and corpus-level ones.
    rows += document_rows(
        [generate_table_text(2), generate_table_text(3)], source="tiny", first_id=2000
    )
    rows += document_rows(
        [generate_table_text(4), generate_text(5, 200)],
        lang=None,
        source=None,
        first_id=3000,
    )
    results = collect_by_id(judge_quality(create_documents_df(spark, rows)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        400,
        2000,
        2001,
        3000,
    }
    assert "symbols" in results[400].outlier


def reference_outliers(rows):
    """Yield each row's signals that lie outside the IQR fences, using exact quartiles rounded to sketch precision."""
    measurements = []
    samples_by_group = defaultdict(list)
    for _, text, lang, source, _ in rows:
        metrics = reference_counts(text) | {
            "n_capitals": sum(map(str.isupper, text or ""))
        }
        metrics["n_lines"] = sum(
            bool(split_words(line)) for line in (text or "").split("\n")
        )
        signals = QualityRules().signals if metrics["n_words"] else []
        metrics |= {
            signal.name: metrics[signal.count] / metrics[signal.per]
            for signal in signals
        }
        measurements.append((metrics, signals, groups := [(lang, source), (lang,), ()]))
        for group in groups if signals else []:
            samples_by_group[group].append(metrics)

    def compute_quartiles(sample, name):
        exact_quartiles = np.quantile(
            [metrics[name] for metrics in sample],
            [0.25, 0.5, 0.75],
            method="inverted_cdf",
        )
        return [
            value and 1.005 ** (2 * round(math.log(value, 1.005) / 2))
            for value in exact_quartiles
        ]

    def is_outlier(metrics, signal, sample):
        (q1, _, q3), (_, median_size, _) = compute_quartiles(
            sample, signal.name
        ), compute_quartiles(sample, signal.per)
        margin = (
            3
            * max(q3 - q1, signal.unit / median_size)
            * max(1, median_size / metrics[signal.per]) ** 0.5
        )
        return (
            metrics[signal.name] > q3 + margin
            or signal.two_sided
            and metrics[signal.name] < q1 - margin
        )

    for metrics, signals, groups in measurements:
        sample = next(
            (
                samples_by_group[group]
                for group in groups
                if len(samples_by_group[group]) >= 100
            ),
            samples_by_group[()],
        )
        yield [signal.name for signal in signals if is_outlier(metrics, signal, sample)]


def test_outliers_match_brute_force_and_every_signal_can_reject(spark):
    clean_text = generate_text(-1, 600)
    outlier_texts = {
        "word_length": clean_text.replace("a ", "a"),
        "symbols": f"{clean_text} {'#' * 9}",
        "capitals": clean_text.title(),
        "duplicate_lines": clean_text.replace("\n", "\nkalomi\n"),
        "repeated_words": f"{clean_text} {' '.join(clean_text.split()[:50])}",
    }
    rows = document_rows(
        [
            *outlier_texts.values(),
            None,
            *(generate_text(n, 500 + n) for n in range(200)),
        ],
        source="essays",
    )
    rows += document_rows(
        [*outlier_texts.values(), *(generate_text(n, 20 + n) for n in range(120))],
        source="notes",
        first_id=1000,
    )
    rows += document_rows([*outlier_texts.values(), ""], source=None, first_id=2000)
    rows += document_rows(outlier_texts.values(), lang="xx", first_id=3000)
    results = collect_by_id(judge_quality(create_documents_df(spark, rows)))
    assert [results[row[0]].outlier for row in rows] == list(reference_outliers(rows))
    assert all(
        row.kept == (not row.base_failed and not row.outlier)
        for row in results.values()
    )
    assert [(results[n].base_failed, results[n].outlier) for n in range(5)] == [
        (False, [name]) for name in outlier_texts
    ]
    # Neither source normally has symbols, but short notes get wider fences, so the same few symbols are not an outlier.
    assert results[1001].kept


def test_merged_partial_sketches_give_accurate_quantiles(spark):
    numbers = np.r_[np.zeros(500), np.random.default_rng(0).lognormal(0, 3, 4500)]
    df = spark.createDataFrame(
        [("all", i % 7, float(x)) for i, x in enumerate(numbers)], ["k", "part", "x"]
    )
    partial_sketches_df = sketches.build_sketches(df, ["k", "part"], "x")
    assert set(sketches.merge(partial_sketches_df, ["k"]).collect()) == set(
        sketches.build_sketches(df, ["k"], "x").collect()
    )
    quantiles = {"p5": 0.05, "p50": 0.5, "p99": 0.99}
    estimates = sketches.estimate_quantiles(
        partial_sketches_df, ["k"], quantiles
    ).first()
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            np.quantile(numbers, quantile, method="inverted_cdf"), rel=0.0051
        )


def test_counts_match_reference_sql_and_filtering_matches_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    quality_df = quality_rules(spark, data_dir)
    expected = run_reference_sql(data_dir, "quality_counts")
    assert_same_rows(quality_df.select(*expected.column_names).toArrow(), expected)
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.1
