import random

import pytest

from pitwall.llm.queries import sentence_span_dedup
from pitwall.llm.sentence_spans import (
    SpanDedupConfig,
    remove_repeated_sentences,
    find_repeated_spans,
)
from tests.llm.support import collect_by_id, create_documents_df, generate_text
from tests.support import values


def reference_dedup(corpus, config):
    """Remove every sentence in a previously seen span that meets the configured size thresholds."""
    seen, deduped_texts = set(), []
    for sentences in corpus:
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(
                    " ".join(sentence.split()) for sentence in sentences[start:end]
                )
                n_bytes = sum(len(sentence.encode()) + 1 for sentence in span)
                meets_threshold = (
                    n_bytes >= config.enough_bytes
                    or len(span) >= config.sentences
                    and n_bytes >= config.min_bytes
                )
                if meets_threshold and span in seen:
                    removed_indices.update(range(start, end))
                seen.add(span)
        deduped_texts.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )
    return deduped_texts


def generate_corpus():
    """Generate documents as lists of sentences. The longest sentences differ only in their last words."""
    rng = random.Random(0)
    pool = [
        " ".join([f"wörd{n}"] * length)
        for n, length in enumerate([1, 1, 3, 6, 9, 14, 30])
    ]
    pool += [
        " ".join(generate_unpunctuated_text(0, 5000).split()[:length])
        for length in [49, 50, 5000]
    ]
    pool += ["好", "今天的比赛很精彩", "我们的车手跑得比昨天更快" * 5]
    pool = [sentence + rng.choice([".", "?", '!"', "。"]) for sentence in pool]
    separators = [" ", "\n", " \r\n"]
    return [
        [rng.choice(pool) + rng.choice(separators) for _ in range(rng.randint(0, 14))]
        for _ in range(150)
    ]


@pytest.mark.parametrize("rule", [SpanDedupConfig(), SpanDedupConfig(2, 1, 10**6)])
def test_removal_matches_brute_force(spark, rule):
    corpus = generate_corpus()
    rows_by_id = collect_by_id(
        remove_repeated_sentences(
            create_documents_df(spark, list(map("".join, corpus))), rule
        )
    )
    assert [rows_by_id[n].text for n in range(len(corpus))] == reference_dedup(
        corpus, rule
    )
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())


def test_report_counts_removed_bytes_for_text_without_spaces(spark, tmp_path):
    sentences = [f"第{n}圈我们的车手更快了。" for n in range(14)]
    first = "".join(sentences)
    second = "".join([*sentences[:5], "不。", *sentences[5:7], "不！", *sentences[7:]])
    create_documents_df(spark, [first, second, first]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    deduped_text = f"不。{sentences[5]}{sentences[6]}不！"
    n_bytes = len(first.encode())
    assert values(sentence_span_dedup(spark, str(tmp_path))) == [
        (0, n_bytes, 0, 0, first),
        (1, n_bytes + 12, n_bytes + 12 - len(deduped_text.encode()), 2, deduped_text),
        (2, n_bytes, n_bytes, 1, ""),
    ]


def test_keeps_first_occurrence_and_short_spans(spark):
    passage = generate_text(1, 60) + ".\n"
    long_text = generate_text(2, 100_000) + ".\n"
    texts = [
        f"Yes. No. Maybe.\n{passage}",
        f"{long_text}{passage}The end.",
        "Yes. No. Maybe.",
        passage,
        None,
        "  ",
    ]
    docs_df = create_documents_df(spark, texts)
    rows_by_id = collect_by_id(remove_repeated_sentences(docs_df))
    assert [rows_by_id[n].text for n in range(6)] == [
        texts[0],
        f"{long_text}The end.",
        texts[2],
        "",
        None,
        "  ",
    ]
    assert values(
        find_repeated_spans(docs_df).select("doc_id", "first_doc_id").distinct()
    ) == [(1, 0), (3, 0)]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(3, 80)
    docs_df = create_documents_df(
        spark, [(doc_id, text, None, None, None) for doc_id in [None, 4, 4, 6, 6]]
    )
    assert values(remove_repeated_sentences(docs_df), "doc_id", "text") == [
        (4, text)
    ] * 2 + [(6, "")] * 2 + [(None, "")]


def generate_unpunctuated_text(seed, n_words):
    return " ".join(generate_text(seed, n_words).replace(".", "").split())


def test_pause_every_deduplicates_unpunctuated_text(spark):
    passage = generate_unpunctuated_text(1, 400)
    prefix = generate_unpunctuated_text(2, 70)
    suffix = generate_unpunctuated_text(3, 5000)
    texts = [
        f"{generate_unpunctuated_text(4, 33)} {passage}",
        f"{prefix} {passage.replace(' ', '  ')} {suffix}",
        generate_unpunctuated_text(5, 900),
    ]
    rows_by_id = collect_by_id(
        remove_repeated_sentences(
            create_documents_df(spark, texts), SpanDedupConfig(pause_every=8)
        )
    )
    assert [rows_by_id[0].text, rows_by_id[2].text] == [texts[0], texts[2]]
    assert (
        rows_by_id[1].text.startswith(prefix)
        and rows_by_id[1].text.endswith(suffix)
        and len(rows_by_id[1].removed) == 1
    )
    assert len(rows_by_id[1].text.split()) < 5070 + 50
