"""The languages in these tests are synthetic, except for a few simple sentences."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.llm.language_id import (
    LanguageModels,
    Training,
    load_vocabulary,
    train_language_models,
    with_predicted_language,
)
from pitwall.llm.lattice import Vocabulary
from pitwall.llm.queries import TOKENIZER_MODEL, language_id
from tests.llm.support import collect_by_id, document_rows, create_documents_df
from tests.support import values

TINY_VOCABULARY = Vocabulary(
    [" a", " ab", "ab", "ba", "aba", "aa", "é", "bé", "a b", "  "]
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(TOKENIZER_MODEL)


def enumerate_segmentations(data):
    """Return every segmentation of the bytes into vocabulary pieces, as lists of piece IDs."""
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TINY_VOCABULARY.pieces)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ] or [[]]


def encode_with_space_prefix(text):
    return "".join(f" {word}" for word in text.lower().split()).encode()


def generate_random_text(rng, letters, n_words):
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n_words)
    )


@given(st.lists(st.text("aAbé語 \n", max_size=8), min_size=1, max_size=4))
@settings(database=None, deadline=None)
def test_forward_algorithm_sums_over_all_segmentations(texts):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(TINY_VOCABULARY)), 3).T
    actual = LanguageModels(
        TINY_VOCABULARY, list("xyz"), np.zeros(3), np.log(probs)
    ).log_likelihoods(pa.array(texts))
    expected = [
        sum(
            probs[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(encode_with_space_prefix(text))
        )
        for text in texts
    ]
    np.testing.assert_allclose(actual, np.log(expected))


def test_long_word_score_is_independent_of_lattice_size():
    words = pa.array(["ababé語aab" * 500, "a" * 3000])
    log_probs = -np.arange(1.0, len(TINY_VOCABULARY) + 1)[:, None]

    def score_words(lattice_size):
        batches = [
            (lattice.words, lattice.log_likelihoods(log_probs[lattice.pieces]))
            for lattice in TINY_VOCABULARY.lattices(words, lattice_size)
        ]
        return len(batches), sum(
            np.bincount(word_indices, scores[:, 0], 2)
            for word_indices, scores in batches
        )

    (n_unsplit, unsplit_scores), (n_split, split_scores) = score_words(
        1 << 20
    ), score_words(64)
    assert n_unsplit == 1 and n_split > 50 and np.isfinite(unsplit_scores).all()
    np.testing.assert_allclose(split_scores, unsplit_scores)


def test_training_matches_brute_force_expectation_maximisation(spark):
    rng = random.Random(0)
    config = Training(steps=3, smoothing=0.01)
    texts_by_lang = {
        "x": [generate_random_text(rng, "ab", 30) for _ in range(4)] * 2,
        "y": [generate_random_text(rng, "aaAbé", 30) for _ in range(2)],
    }
    rows = [
        row
        for lang, texts in texts_by_lang.items()
        for row in document_rows(texts, lang)
    ]
    models = train_language_models(
        create_documents_df(spark, [*rows, *document_rows(["bbb"], None)]),
        TINY_VOCABULARY,
        config,
    )
    assert models.languages == ["x", "y"]
    np.testing.assert_allclose(np.exp(models.log_priors), [0.8, 0.2])
    for lang_index, texts in enumerate(texts_by_lang.values()):
        probs = np.full(len(TINY_VOCABULARY), 1 / len(TINY_VOCABULARY))
        for _ in range(config.steps):
            expected_counts = np.zeros(len(TINY_VOCABULARY))
            for word, count in Counter(" ".join(texts).split()).items():
                segmentations = enumerate_segmentations(encode_with_space_prefix(word))
                total = sum(math.prod(probs[piece_ids]) for piece_ids in segmentations)
                for piece_ids in segmentations:
                    np.add.at(
                        expected_counts,
                        piece_ids,
                        count * math.prod(probs[piece_ids]) / total,
                    )
            probs = 0.99 * expected_counts / expected_counts.sum() + 0.01 / len(
                TINY_VOCABULARY
            )
        np.testing.assert_allclose(
            np.exp(models.log_probs[:, lang_index]), probs, atol=2e-3
        )


def test_handles_unspaced_scripts_out_of_vocabulary_scripts_and_texts_without_letters(
    spark, vocabulary
):
    training_texts = {
        "am": "ሰላም ለዓለም እንዴት ነህ ዛሬ ጥሩ ቀን ነው",
        "de": "Der Wagen fährt heute schneller als gestern, und die Reifen sind noch nicht warm.",
        "en": "The car is running faster than it was yesterday, and the tires are not warm yet.",
        "zh": "今天的比赛很精彩，我们的车手跑得比昨天更快。",
        "digits": "123 456",
    }
    rows = [
        row
        for lang, text in training_texts.items()
        for row in document_rows([text, None], lang)
    ]
    models = train_language_models(create_documents_df(spark, rows), vocabulary)
    assert models.languages == ["am", "de", "en", "zh"]
    # The whole text is scored, so the longer German suffix outweighs the English prefix.
    long_text = "the car is not warm " * 5000 + "der Wagen ist nicht warm " * 15_000
    lang_by_text = {
        "ዛሬ ሰላም ነው": "am",
        "DIE REIFEN SIND WARM": "de",
        "was it the car?": "en",
        "我们昨天的比赛": "zh",
        long_text: "de",
    }
    lang_by_text |= dict.fromkeys([None, "", " \n", "12 + 3 = 15 🏁"], "und")
    predictions = values(
        with_predicted_language(create_documents_df(spark, list(lang_by_text)), models),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == list(lang_by_text.values())
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1
        for _, lang, score in predictions
    )


def test_ties_break_alphabetically_and_unlabelled_training_predicts_undetermined(spark):
    tied_df = create_documents_df(
        spark, document_rows(["ab ba"], "y") + document_rows(["ab ba"], "x")
    )
    config = Training(steps=1)
    assert (
        values(
            with_predicted_language(
                tied_df, train_language_models(tied_df, TINY_VOCABULARY, config)
            ),
            "lang_pred",
            "score",
        )
        == [("x", 0.5)] * 2
    )
    empty_models = train_language_models(
        tied_df.withColumn("lang", F.lit(None)), TINY_VOCABULARY, config
    )
    assert (
        values(with_predicted_language(tied_df, empty_models), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_models(tied_df, TINY_VOCABULARY, Training(max_languages=1))


def test_held_out_documents_are_classified_accurately_and_excluded_from_training(
    spark, data_root, tmp_path
):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    predictions = collect_by_id(language_id(spark, str(data_root / "sf0.01")))
    labels = dict(values(docs, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [doc_id for doc_id in labels if predictions[doc_id].held_out] == held_out_ids
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )

    relabelled_df = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(F.col("lang")),
    )
    relabelled_df.drop("source").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(language_id(spark, str(tmp_path))) == predictions
