"""Test that every operator returns the same rows when shuffle files are lost mid-run, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from pitwall.llm.chat import format_conversations
from pitwall.llm.corpus import read_corpus_table
from pitwall.llm.lexical_search import build_index
from tests.llm.test_odd_rows import OPERATORS

CASES = {name: (operator, "documents") for name, operator in OPERATORS.items()}
CASES["chat"] = (format_conversations, "conversations")
CASES["search"] = (
    lambda docs: build_index(docs).search(docs.withColumnRenamed("doc_id", "item_id")),
    "documents",
)


def run_with_fault_injection(operator, df, inject_fault):
    """Collect the operator's output twice and return the rows and task count, calling ``inject_fault`` in each job and between collects."""

    def collect_twice():
        result_df = operator(df)
        first_rows = result_df.collect()
        inject_fault()
        return sorted(map(repr, first_rows + result_df.collect()))

    sc = df.sparkSession.sparkContext
    faulted_job_ids = set()
    scheduler = sc._jsc.sc().taskScheduler()
    first_task_id = scheduler.newTaskId()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(collect_twice)
        while wait([future], timeout=0.02).not_done:
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - faulted_job_ids
            ):
                faulted_job_ids |= new_job_ids
                inject_fault()
    return future.result(), scheduler.newTaskId() - first_task_id


@pytest.mark.parametrize(("operator", "table"), CASES.values(), ids=list(CASES))
def test_lost_shuffles_are_recomputed_without_changing_results(
    spark, data_root, operator, table
):
    def drop_shuffle_outputs():
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    df = read_corpus_table(spark, str(data_root / "sf0.001"), table).repartition(
        4, "text"
    )
    baseline_rows, n_baseline_tasks = run_with_fault_injection(
        operator, df, lambda: None
    )
    faulted_rows, n_faulted_tasks = run_with_fault_injection(
        operator, df, drop_shuffle_outputs
    )
    assert n_faulted_tasks > n_baseline_tasks
    assert baseline_rows and faulted_rows == baseline_rows
