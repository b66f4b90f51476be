import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.llm.lexical_search import (
    LexicalIndex,
    Query,
    SegmentBatch,
    build_index,
    count_terms,
)
from pitwall.llm.queries import lexical_search
from pitwall.session import temporary_defaults
from tests.llm.support import (
    document_rows,
    create_documents_df,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, values

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def bag(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def reference_ranking(rows, items, top=10, b=75, k1=8):
    """Compute the BM25 ranking by brute force, scoring every document for every item."""
    docs = [(row[0], terms) for row in rows if (terms := bag(row[1]))]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)

    def score(query_terms, terms):
        length_norm = 100 - b + b * terms.total() * len(docs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term in query_terms.elements()
        )

    ranking = []
    for item_id, text in set(items):
        hits = sorted(
            (-score(bag(text), terms), doc_id is None, doc_id) for doc_id, terms in docs
        )[:top]
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(hits, 1)
            if neg_score
        ]
    return Counter(ranking)


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic rows and query items with Zipf-distributed terms. A third of the rows share the same text."""
    rng = random.Random(0)
    terms = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "x_y",
        "語",
        "a b",
        *(f"t{n}" for n in range(200)),
    ]

    def sample_text(n_terms):
        sampled_terms = rng.choices(
            terms, [1 / rank for rank in range(1, len(terms) + 1)], k=n_terms
        )
        return "".join(
            term + rng.choice([" ", ", ", "\n", "\0", "-"]) for term in sampled_terms
        )

    texts = [sample_text(int(rng.lognormvariate(3, 1))) for _ in range(400)] + [
        "copy of t7"
    ] * 200
    texts += [None, "", "?!", f"{sample_text(40_000)} needle"]
    rng.shuffle(texts)
    rows = document_rows(texts, first_id=-50)
    rows += [
        (doc_id, "twin of t9", None, None, None) for doc_id in [None, None, 7, 7, 900]
    ]
    items = [*enumerate(sample_text(rng.randint(1, 30)) for _ in range(25))]
    items += [
        (30, "copy"),
        (31, "TWIN twin"),
        (32, "needle"),
        (32, "needle"),
        (32, "t3"),
        (None, "t5"),
    ]
    return rows, [*items, (33, None), (34, "..."), (35, "unheard")]


@pytest.mark.parametrize(
    ("segment_bytes", "block_bytes"), [(4 << 20, 1 << 20), (8000, 20_000)]
)
def test_rankings_match_brute_force(spark, corpus, segment_bytes, block_bytes):
    rows, items = corpus
    conflicting_columns = dict.fromkeys(
        ["m", "n", "shard", "shards", "term", "rank", "score", "slot"], F.lit("own")
    )
    index = build_index(
        create_documents_df(spark, rows).withColumns(conflicting_columns),
        segment_bytes=segment_bytes,
    )
    result_df = index.search(
        spark.createDataFrame(items, ITEM_SCHEMA).withColumns(conflicting_columns),
        block_bytes=block_bytes,
    )
    assert Counter(values(result_df)) == reference_ranking(rows, items)


def test_persisted_index_is_stratified_and_supports_custom_parameters(
    spark, corpus, tmp_path
):
    rows, items = corpus
    build_index(
        create_documents_df(spark, rows),
        f"{tmp_path}/index",
        b_percent=40,
        segment_bytes=20_000,
    )
    index = LexicalIndex(spark, f"{tmp_path}/index")
    result_df = index.search(
        spark.createDataFrame(items, ITEM_SCHEMA), top=3, k1_tenths=12
    )
    assert Counter(values(result_df)) == reference_ranking(
        rows, items, top=3, b=40, k1=12
    )

    postings = index.postings().collect()
    posting_lists = [row for row in postings if row.term]
    segment_doc_ids = [row.doc_ids for row in postings if not row.term]
    assert len(
        {(row.m, row.shard, bytes(row.term), row.tf) for row in posting_lists}
    ) == len(posting_lists)
    assert sum(row.tf * len(row.members) for row in posting_lists) == sum(
        bag(row[1]).total() for row in rows
    )
    assert max(map(len, segment_doc_ids)) < 40


def test_segments_stay_small_when_duplicate_rows_skew_the_corpus(spark):
    rows = [(None, "same old row", None, None, None)] * 900 + document_rows(
        ["old news", "a row of old rows", "row"]
    )
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        index = build_index(create_documents_df(spark, rows), segment_bytes=5000)
    segment_sizes = values(
        index.postings().filter("tf IS NULL").select(F.size("doc_ids").alias("size")),
        "size",
    )
    assert sum(segment_sizes) == len(rows) and max(segment_sizes) <= 10
    items = [(1, "old row"), (2, "same")]
    assert Counter(
        values(index.search(spark.createDataFrame(items, ITEM_SCHEMA)))
    ) == reference_ranking(rows, items)


@given(st.lists(st.text(st.characters(codec="utf-8") | st.characters(codec="ascii"))))
@settings(database=None, deadline=None)
def test_term_counts_match_regex_tokenization(texts):
    assert count_terms(pa.array(texts, pa.binary())).to_pylist() == [
        bag(text).total() for text in texts
    ]


def test_strata_are_visited_in_upper_bound_order_with_early_termination():
    class SegmentBatchSpy(SegmentBatch):
        def hits(self, lists, *args):
            visited.append(self.owners[lists[0]])
            return super().hits(lists, *args)

    def make_segment(length_norm, tf, doc_id):
        return {
            "m": length_norm,
            "doc_ids": [doc_id],
            "lists": [{"number": 1, "tf": tf, "members": [0]}],
        }

    posting_lists_type = pa.list_(
        pa.struct(
            {"number": pa.int64(), "tf": pa.int32(), "members": pa.list_(pa.int32())}
        )
    )
    schema = pa.schema(
        {"m": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lists": posting_lists_type}
    )
    segments = [
        make_segment(900, 1, 1),
        make_segment(100, 2, 9),
        make_segment(30, 5, 3),
        make_segment(50, 1, 4),
    ]
    visited = []
    top_hits = SegmentBatchSpy(pa.RecordBatch.from_pylist(segments, schema), 8).improve(
        [], Query(np.array([1]), np.array([7])), 2
    )
    assert [doc_id for _, _, doc_id in top_hits] == [3, 4]
    assert visited[0] == 2 and sorted(visited) == [1, 2, 3]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a")]), ([None, "..."], [(1, "a")]), ([generate_text(0, 9)], [])],
)
def test_empty_index_or_no_queries_returns_no_rows(spark, texts, items):
    result_df = build_index(create_documents_df(spark, texts)).search(
        spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )


def test_report_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_reference_sql(data_dir, "lexical_ranking")
    assert len(expected) > 0
    assert_same_rows(lexical_search(spark, data_dir).toArrow(), expected)
