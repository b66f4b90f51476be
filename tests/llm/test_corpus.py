import pytest
from pyspark.sql import functions as F

from pitwall.llm import sieve
from pitwall.llm.corpus import join_sparse, read_documents
from tests.llm.support import create_documents_df, generate_text
from tests.support import values


def test_single_file_corpus_is_repartitioned_to_default_parallelism(spark, data_root):
    docs = read_documents(spark, str(data_root / "sf0.01"))
    assert (
        docs.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert values(docs) == values(
        spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    )


def test_multi_file_corpus_is_not_shuffled(spark, tmp_path):
    docs = create_documents_df(spark, [generate_text(seed, 5) for seed in range(500)])
    docs.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        "Exchange"
        not in read_documents(spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).withColumn("key", F.xxhash64("id"))
    candidate_ids, unmatched_ids = (
        set(values(split_df, "id"))
        for split_df in sieve.split_by_bloom_filter(df, "key", df.filter("id < 8000"))
    )
    assert candidate_ids >= set(range(8000)) and len(candidate_ids) < 9000
    assert unmatched_ids == set(range(100_000)) - candidate_ids


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_WORDS": 2}, {"MAX_KEYS": 5}],
    ids=["roomy", "crowded", "too_many"],
)
def test_sparse_join_is_exact_regardless_of_bloom_filter_limits(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(sieve, name, value)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS id")
    sparse_df = spark.range(0, 400, 7).selectExpr(
        "nullif(id, 0) AS id", "id + 1 AS found"
    )
    expected = [
        (n or None, None if n % 7 else n + 1)
        for n in [*range(1, 300), 0]
        for _ in range(2)
    ]
    assert values(join_sparse(df, sparse_df, {"id": F.col("id")})) == expected
