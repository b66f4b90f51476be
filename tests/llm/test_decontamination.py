import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.decontamination import (
    BenchmarkIndex,
    ContaminationConfig,
    find_benchmark_leaks,
    drop_contaminated,
    split_normalized_words,
    with_contamination,
)
from pitwall.llm.queries import benchmark_decontamination
from tests.llm.support import create_documents_df, generate_text, run_reference_sql
from tests.support import assert_same_rows, values

ITEM_SCHEMA = "item_id BIGINT, text STRING"

UNSPACED_SCRIPT_RANGES = r"฀-႟ក-៿々-ヿ㐀-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff"
SHORT_ITEMS = [
    "Guernica",
    "Who painted",
    "Why, why, why?",
    "Who painted Guernica exactly?",
    "谁画的",
    "谁画了格尔尼卡这幅画？",
]


def tokenize_words(text):
    return re.findall(rf"[^\W{UNSPACED_SCRIPT_RANGES}]+|\w", (text or "").casefold())


def shingle_set(text, length):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [
        generate_text(100 + n, size)
        for n, size in enumerate([2, 5, 6, 7, 9, 14, 21, 24, 37, 69, 300, 1500] * 2)
    ]
    texts = [
        None,
        "",
        items[0],
        f"{generate_text(1, 60_000)} {items[5].upper().replace(' ', ', ')} {generate_text(2, 9000)}",
    ]
    for n, item in enumerate(items * 3):
        words = item.split()
        split_index = rng.randint(0, len(words))
        end = len(words) - rng.randint(0, len(words) // 4)
        texts.append(
            " ".join(
                [
                    *words[max(split_index - 4, 0) : end],
                    generate_text(1000 + n, rng.choice([3, 900])),
                    *words[:split_index],
                ]
            )
        )
    texts += [
        f"{generate_text(n, 300)} {item} {generate_text(-n, 300)}"
        for n, item in enumerate(SHORT_ITEMS, 1)
    ]
    texts += [
        "who",
        "exactly Guernica painted who",
        "他问" * 500 + "谁画了格尔尼卡这幅画" + "没人知道" * 500,
        "谁的画",
    ]
    texts += [" ".join(items[7].split()[:size]) for size in (19, 20)]
    benchmark = [
        *enumerate(items + SHORT_ITEMS),
        (3, items[3]),
        (90, None),
        (91, "?!"),
        (None, items[6]),
    ]
    doc_shingles_by_length = {
        length: [shingle_set(text, length) for text in texts] for length in range(1, 6)
    }
    expected = {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, item in benchmark
        if (length := min(5, len(tokenize_words(item))))
        for item_shingles in [shingle_set(item, length)]
        for doc_id, doc_shingles in enumerate(doc_shingles_by_length[length])
        if len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    }
    assert {item_id for _, item_id, _ in expected} >= set(
        range(len(items), len(items + SHORT_ITEMS))
    )
    assert (len(texts) - 1, 7, 0.8) in expected
    config = ContaminationConfig(block_bytes=block_bytes)
    leaks = find_benchmark_leaks(
        create_documents_df(spark, texts),
        spark.createDataFrame(benchmark, ITEM_SCHEMA),
        config,
    )
    actual = values(leaks, "doc_id", "item_id", "containment")
    assert len(actual) == len(expected) and set(actual) == expected


def test_common_phrase_produces_few_candidates():
    common_phrase = "which of the following is"
    index = BenchmarkIndex(
        [(n, f"{common_phrase} {generate_text(n, 50)}".encode()) for n in range(300)],
        ContaminationConfig(),
    )
    assert (
        len(
            index.candidates(
                split_normalized_words(
                    f"{generate_text(-1000, 500)} {common_phrase} {generate_text(2000, 500)}".encode()
                )
            )
        )
        < 15
    )


def test_empty_benchmark_flags_no_documents(spark):
    annotated_df = with_contamination(
        create_documents_df(spark, [generate_text(0, 30), None]),
        spark.createDataFrame([], ITEM_SCHEMA),
    )
    assert (
        values(annotated_df, "contaminated", "item_ids", "containment")
        == [(False, [], 0.0)] * 2
    )


def test_single_block_benchmark_uses_one_udf_pass_and_no_shuffle(spark):
    clean_df = drop_contaminated(
        create_documents_df(spark, ["one", "two"]),
        spark.createDataFrame([(0, "One!")], ITEM_SCHEMA),
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert values(clean_df, "text") == ["two"]


@given(st.text())
@settings(database=None, deadline=None)
def test_tokenization_casefolds_and_strips_punctuation_in_all_scripts(text):
    assert split_normalized_words(text.encode()) == [
        word.encode() for word in tokenize_words(text)
    ]


def test_rejects_item_larger_than_block_size(spark):
    benchmark = spark.createDataFrame([(0, generate_text(0, 1000))], ITEM_SCHEMA)
    with pytest.raises(ValueError, match="blocks of at least"):
        find_benchmark_leaks(
            create_documents_df(spark, ["text"]),
            benchmark,
            ContaminationConfig(block_bytes=2000),
        )


def test_report_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_reference_sql(data_dir, "benchmark_containment")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_decontamination(spark, data_dir).toArrow(), expected)
