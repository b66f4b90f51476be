import numpy as np
import pytest

from pitwall.llm.language_id import (
    Training,
    load_language_models,
    save_language_models,
    train_language_models,
    with_predicted_language,
)
from pitwall.llm.lattice import Vocabulary
from tests.support import values

LABELLED_ROWS = [
    (1, "the other thing", "en"),
    (2, "schön und grün", "de"),
    (3, "und die Tür", "de"),
]


@pytest.mark.parametrize("labelled", [LABELLED_ROWS, []])
def test_models_round_trip_through_save_and_load(spark, tmp_path, labelled):
    docs_df = spark.createDataFrame(
        [*labelled, (4, "the Tür", None)], "doc_id LONG, text STRING, lang STRING"
    )
    models = train_language_models(
        docs_df, Vocabulary([" the", "th", " und", "ön", "ü", "語"]), Training(steps=1)
    )
    save_language_models(spark, models, str(tmp_path))
    loaded = load_language_models(spark, str(tmp_path))
    assert loaded.vocabulary.pieces == models.vocabulary.pieces
    np.testing.assert_array_equal(loaded.log_probs, models.log_probs)
    assert values(with_predicted_language(docs_df, loaded)) == values(
        with_predicted_language(docs_df, models)
    )
