import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pitwall.llm import tokens
from pitwall.llm.queries import TOKENIZER_MODEL, token_counts
from tests.llm.support import collect_by_id, create_documents_df, generate_text

TEXT_FRAGMENTS = [*" ▁\n\r\t\0aé0.😀𝔘梦", "  ", "the", "in", "</s>", "<0x41>", ");"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL)
    )


@pytest.fixture(scope="module")
def count():
    return tokens.TokenCountCache(tokens.load_merge_ranks(TOKENIZER_MODEL)).of_text


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert tokens.count_merges("abcd", {"bc": 0, "ab": 1, "cd": 1}) == 1
    assert tokens.count_merges("abcd", {"bc": 1, "ab": 1, "cd": 1}) == 2
    assert tokens.count_merges("abcd", {"bc": 0, "bcd": 1, "abcd": 2}) == 3
    assert tokens.count_merges("", {}) == 0


@settings(max_examples=600, deadline=None, database=None)
@given(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join))
def test_counts_match_sentencepiece(library, count, text):
    assert count(text) == len(library.encode(text))


def test_cache_eviction_does_not_change_counts(library, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 5)
    cache = tokens.TokenCountCache(tokens.load_merge_ranks(TOKENIZER_MODEL))
    text = generate_text(0, 500)
    assert cache.of_text(text) == len(library.encode(text))
    assert len(cache) <= 5


def test_null_empty_and_very_long_texts(spark, library):
    texts = [None, "", " ", "a" * 200_000, " " * 50_000, generate_text(0, 100_000)]
    rows_by_id = collect_by_id(
        tokens.with_token_counts(create_documents_df(spark, texts), TOKENIZER_MODEL)
    )
    assert [rows_by_id[n].n_tokens for n in range(len(texts))] == [
        len(library.encode(text or "")) for text in texts
    ]


def test_report_matches_sentencepiece_on_corpus(spark, data_root, library):
    data_dir = data_root / "sf0.01"
    rows_by_id = collect_by_id(token_counts(spark, str(data_dir)))
    for row in pq.read_table(data_dir / "documents.parquet").to_pylist():
        expected = len(library.encode(row["text"]))
        assert rows_by_id[row["doc_id"]][1:] == (
            len(row["text"].encode()),
            expected,
            expected > 4096,
        )
