import pytest

import corpus_pipeline
from pitwall.llm import queries
from tests.llm.support import collect_by_id, split_words


def test_pipeline_applies_every_stage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    mix_df = corpus_pipeline.run(spark, data_dir)
    mix_rows = mix_df.collect()
    quality_by_id = collect_by_id(queries.quality_rules(spark, data_dir))
    assert all(
        quality_by_id[row.doc_id].kept and row.n_chars == len(row.text)
        for row in mix_rows
    )
    assert any("[SECRET]" in row.text for row in mix_rows)
    assert {row.epoch for row in mix_rows} == {0, 1}
    # Duplicates and benchmark-contaminated documents make up about a tenth of the corpus.
    n_kept_words = sum(row.n_words for row in quality_by_id.values() if row.kept)
    assert sum(
        len(split_words(row.text)) for row in mix_rows
    ) / n_kept_words == pytest.approx(1.5 * 0.9, abs=0.1)

    mix_df.filter("epoch = 0").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert (
        queries.simhash_near_dedup(spark, str(tmp_path))
        .filter("component_id != doc_id")
        .isEmpty()
    )
    assert (
        queries.benchmark_decontamination(spark, str(tmp_path))
        .filter("contaminated")
        .isEmpty()
    )
    assert queries.secret_scan(spark, str(tmp_path)).filter("spans != ''").isEmpty()
