"""Check the operators' shuffle volume using Spark's event log. All credentials are fake."""

from functools import partial

import numpy as np
import pytest

from corpus_pipeline import STAGES
from pitwall.llm.secret_scan import RULES, SecretRule, find_secrets
from pitwall.llm.suffix_dedup import RepeatSearchConfig, find_repeated_ranges
from pitwall.session import run_concurrently
from tests.event_log import materialize, labelled, run_with_event_log
from tests.llm.support import create_documents_df, generate_text

STAGES_WITH_JOINS = ["quality_rules", "simhash_near_dedup", "secret_scan"]
LEDGER_SCENARIOS = ["first scan", "one new blob", "one new rule"]


def generate_mostly_clean_texts():
    """Generate long texts, including two with a secret, two duplicates and two with a high symbol ratio."""
    texts = [generate_text(seed, 4000) for seed in range(200)]
    texts_with_secrets = [
        f"{generate_text(seed, 4000)} token=made-up-value" for seed in [200, 201]
    ]
    return [
        *texts,
        *texts_with_secrets,
        *texts[:2],
        *(generate_text(seed, 4000).replace(" ", " | ") for seed in [202, 203]),
    ]


def scenarios(spark, folder):
    def run_stage(name):
        with labelled(spark, name):
            return (
                dict(STAGES)[name](spark, docs, str(folder))
                .toArrow()["text"]
                .to_pylist()
            )

    def run_incremental_scans():
        extended_docs = docs.union(
            create_documents_df(spark, ["password=made-up-value"])
        )
        runs = zip(
            LEDGER_SCENARIOS,
            [docs, extended_docs, extended_docs],
            [RULES, RULES, [*RULES, SecretRule("made_up", "made-up")]],
        )
        for label, input_docs, rules in runs:
            with labelled(spark, label):
                secret_count = (
                    find_secrets(input_docs, f"{folder}/ledger", rules)
                    .selectExpr("explode(secrets)")
                    .count()
                )
        return secret_count

    create_documents_df(spark, generate_mostly_clean_texts()).write.parquet(
        f"{folder}/documents"
    )
    docs = spark.read.parquet(f"{folder}/documents")
    with labelled(spark, "all texts"):
        materialize(docs.repartition("doc_id"))
    results = run_concurrently(
        spark,
        [
            run_incremental_scans,
            *(partial(run_stage, name) for name in STAGES_WITH_JOINS),
        ],
    )
    return dict(zip(["ledger", *STAGES_WITH_JOINS], results))


@pytest.fixture(scope="module")
def measured(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return run_with_event_log(
        scenarios, tmp_path_factory.mktemp("costs"), settings=settings
    )


@pytest.mark.parametrize("label", [*LEDGER_SCENARIOS, *STAGES_WITH_JOINS])
def test_unaffected_texts_are_not_shuffled(measured, label):
    event_log, _ = measured
    assert (
        0
        < event_log.total(label, "bytes_shuffled")
        < 0.05 * event_log.total("all texts", "bytes_shuffled")
    )


def test_measured_scenarios_produce_expected_results(measured):
    _, results = measured
    assert [len(results[name]) for name in STAGES_WITH_JOINS] == [204, 204, 206]
    assert (
        sum("[SECRET]" in text for text in results["secret_scan"]) == 2
        and results["ledger"] == 6
    )


def test_sorted_cell_size_stays_bounded_when_passage_frequency_grows_tenfold(spark):
    class SizeCheckingConfig(RepeatSearchConfig):
        def sort_cells(self, batch, cells):
            if np.bincount(cells).max() > self.max_cell:
                raise AssertionError("A crowded cell was sorted whole.")
            return super().sort_cells(batch, cells)

    passage = generate_text(2, 45)
    for n_copies in [40, 400]:
        texts = [
            f"{generate_text(n + 10, 30)} {passage} {generate_text(n + 5000, 30)}"
            for n in range(n_copies)
        ]
        assert (
            find_repeated_ranges(
                create_documents_df(spark, texts), SizeCheckingConfig(max_cell=16)
            ).count()
            == n_copies
        )
