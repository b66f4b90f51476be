import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm import mixing
from pitwall.llm.mixing import MixConfig, mix_documents, plan_mix
from pitwall.llm.queries import TRAINING_MIX, source_mix
from tests.llm.support import create_documents_df
from tests.support import values


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(["a", "B", "é", "hot", None], [1, 2, 2, 6, 2], k=2500)
    return create_documents_df(
        spark,
        [
            (n, "w " * rng.randint(0, 60), "en", source, 0)
            for n, source in enumerate(sources)
        ],
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code-point order the weights are 3, 1, 2, 3, 1, 2, and the total budget is 1,500 words.
    sizes = {"B": 10, "a": 400, "z": 200, "～": 0, "😀": 290, None: 100}
    docs = create_documents_df(
        spark,
        [
            (n, "w " * sizes[source] or None, "en", source, 0)
            for n, source in enumerate(sizes)
        ],
    )
    targets = dict(plan_mix(docs, TRAINING_MIX).select("source", "target").collect())
    assert targets == {"B": 20, "a": 440, "z": 400, "～": 0, "😀": 440, None: 200}


@pytest.mark.parametrize("bucket_bits", [12, 4])
def test_threshold_selection_matches_sorting_by_sampling_key(
    corpus, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    config = MixConfig((3, 1, 2), budgets=(0.2, 0.9, 1.5))
    sampling_keys = dict(corpus.select("doc_id", config.ticket()).collect())
    rows_by_source_budget = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in sorted(
        plan_mix(corpus, config).collect(),
        key=lambda row: (row.budget, sampling_keys[row.doc_id]),
    ):
        rows_by_source_budget[row.source, row.budget].append(row)
        copies_by_doc[row.doc_id].append(row.copies)
    for rows in rows_by_source_budget.values():
        epochs, remaining = divmod(int(rows[0].target + 0.5), rows[0].source_size)
        for row in rows:
            assert (
                row.copies * row.size
                == (epochs + (2 * remaining > row.size)) * row.size
            )
            remaining -= row.size
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= 30.5
    assert all(
        copies == sorted(copies) and len(copies) == 3 and copies[-1] <= 2
        for copies in copies_by_doc.values()
    )


def test_mix_matches_plan_regardless_of_partitioning(corpus):
    epoch_counts_df = (
        mix_documents(corpus.repartition(7), TRAINING_MIX)
        .groupBy("doc_id")
        .agg(F.count_distinct("epoch"))
    )
    assert values(epoch_counts_df) == values(
        plan_mix(corpus, TRAINING_MIX).filter("copies > 0"), "doc_id", "copies"
    )


def test_named_weights_with_budget_exceeding_available_data(corpus):
    plan_df = plan_mix(
        corpus, MixConfig({"a": 1, None: 5}, budgets=(10,), max_epochs=3)
    )
    copies = values(plan_df.select("source", "copies").distinct())
    assert copies == [("B", 0), ("a", 3), ("hot", 0), ("é", 0), (None, 3)]


def test_weights_are_assigned_round_robin_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hosts = [
        *sorted(f"{letter}{n}.example" for letter in "aBé～😀" for n in range(400)),
        None,
    ]
    sources_df = session.createDataFrame(
        [(host,) for host in reversed(hosts)], "source STRING"
    )
    weights = dict(TRAINING_MIX.with_weights(sources_df).collect())
    assert weights == {host: (3, 1, 2)[i % 3] for i, host in enumerate(hosts)}


def test_report_caps_copies_at_two_even_for_empty_texts(spark, tmp_path):
    # Source "a" is capped at two full epochs, and "b" fills the rest of the budget of 1.5 times 1,200 words.
    rows = [(n, [None, "", " ", "w " * 10][n % 4], "en", "a", 0) for n in range(80)]
    rows += [(n, "w " * 10, "en", "b", 0) for n in range(100, 200)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = source_mix(spark, str(tmp_path)).groupBy(
        "source", "source_size", "target", "size", "copies", "taken"
    )
    assert values(report.count()) == [
        ("a", 200, 400, 0, 2, 0, 60),
        ("a", 200, 400, 10, 2, 20, 20),
        ("b", 1000, 1400, 10, 1, 10, 60),
        ("b", 1000, 1400, 10, 2, 20, 40),
    ]
