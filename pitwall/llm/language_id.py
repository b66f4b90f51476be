"""Language identification with unigram language models marginalised over all segmentations.

All languages share one public subword vocabulary, and each has its own probability for every piece (the unigram model
of Kudo, 2018). Texts are scored with the forward algorithm, so scores do not depend on any one tokenizer's
segmentation. The probabilities are estimated by expectation-maximisation (EM) from all labelled documents.

Pieces never cross word boundaries, so a text's likelihood is the product of its word likelihoods. Training therefore
reads the corpus once to count words, then iterates on the counts. Prediction is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import unused_column_name, stored, text_or_empty
from pitwall.llm.lattice import Vocabulary
from pitwall.llm.tasks import TEXT_BATCH_BYTES, EncodedWords, encode_words, chunk_texts
from pitwall.llm.tokens import load_merge_ranks

UNDETERMINED_LANGUAGE = "und"

# Per-task batch size limits for lattices and texts, measured in cells (bytes times languages).
MAX_LATTICE_CELLS = 1 << 18
MAX_TEXT_CELLS = 1 << 26

# Expected counts are fixed-point integers with this scale factor, so their sums do not depend on row order.
COUNT_SCALE = 1024


@dataclass(frozen=True)
class Training:
    """Training settings. ``smoothing`` is the fraction of each language's probability spread uniformly over all pieces.

    A model takes eight bytes per piece per language and is sent to every executor. ``max_languages`` limits its size;
    training fails if there are more distinct labels.
    """

    steps: int = 4
    smoothing: float = 0.001
    max_languages: int = 256

    def __post_init__(self) -> None:
        if self.steps < 1 or not 0 < self.smoothing < 1:
            raise ValueError(
                "Training takes at least one step, and smoothing is a share between 0 and 1."
            )


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models, with ``log_priors`` from document counts and ``log_probs[piece, language]``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language, scoring each distinct word once."""
        words = _encode_lowercase_words(texts)
        num_languages = len(self.languages)
        word_scores = np.zeros((num_languages, len(words.vocabulary)))
        for lattice in self.vocabulary.lattices(
            words.vocabulary, MAX_LATTICE_CELLS // num_languages + 1
        ):
            component_scores = lattice.log_likelihoods(
                self.log_probs.take(lattice.pieces, axis=0)
            )
            for lang_word_scores, lang_component_scores in zip(
                word_scores, component_scores.T
            ):
                np.add.at(lang_word_scores, lattice.words, lang_component_scores)
        return np.stack(
            [
                np.bincount(words.owners, lang_word_scores[words.ids], len(texts))
                for lang_word_scores in word_scores
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability. Empty texts are undetermined."""
        predicted_ids = np.full(len(texts), len(self.languages))
        posteriors = np.zeros(len(texts))
        if self.languages:
            chunks = chunk_texts(
                texts, min(TEXT_BATCH_BYTES, MAX_TEXT_CELLS // len(self.languages))
            )
            log_joint = (
                np.concatenate([self.log_likelihoods(texts[chunk]) for chunk in chunks])
                + self.log_priors
            )
            non_empty = pc.binary_length(texts).to_numpy() > 0
            predicted_ids[non_empty] = log_joint.argmax(axis=1)[non_empty]
            posteriors[non_empty] = (
                1
                / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                    non_empty
                ]
            )
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        return pa.StructArray.from_arrays(
            [labels.take(predicted_ids), posteriors], ["lang_pred", "score"]
        )


def _encode_lowercase_words(texts: pa.Array) -> EncodedWords:
    return encode_words(pc.utf8_lower(texts))


def _text_with_letters() -> Column:
    text = text_or_empty()
    return (
        F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text))
        .otherwise("")
        .alias("text")
    )


def _count_words_by_language(labelled_df: DataFrame, languages: list[str]) -> DataFrame:
    """Return ``language, word, count``, where ``language`` indexes ``languages``. Counts are pre-aggregated map-side."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            words = _encode_lowercase_words(rows["text"])
            language_ids = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
            keys, counts = np.unique(
                words.ids * len(languages) + language_ids[words.owners],
                return_counts=True,
            )
            word_ids, language_ids = np.divmod(keys, len(languages))
            yield pa.record_batch(
                [language_ids, words.vocabulary.take(word_ids), counts],
                ["language", "word", "count"],
            )

    partial_counts_df = labelled_df.select("lang", _text_with_letters()).mapInArrow(
        count_words, "language LONG, word STRING, count LONG"
    )
    return partial_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )


def _compute_expected_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language (the E-step), in the same shape as ``log_probs``."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scaled_counts = np.zeros(log_probs.size, np.int64)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            for lattice in vocabulary.lattices(batch["word"], MAX_LATTICE_CELLS):
                word_indices = lattice.words[lattice.stretches]
                flat_indices = (
                    lattice.pieces * log_probs.shape[1] + language_ids[word_indices]
                )
                posteriors = lattice.posteriors(log_probs.take(flat_indices)[:, None])[
                    :, 0
                ]
                np.add.at(
                    scaled_counts,
                    flat_indices,
                    np.rint(posteriors * COUNT_SCALE).astype(np.int64)
                    * counts[word_indices],
                )
        yield pa.record_batch(
            [np.flatnonzero(scaled_counts), scaled_counts[scaled_counts > 0]],
            ["cell", "units"],
        )

    totals = (
        word_counts_df.mapInArrow(compute_partial_counts, "cell LONG, units LONG")
        .groupBy("cell")
        .sum("units")
        .toArrow()
    )
    expected_counts = np.zeros(log_probs.shape)
    expected_counts.put(totals[0].to_numpy(), totals[1].to_numpy() / COUNT_SCALE)
    return expected_counts


def load_vocabulary(model_file: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(load_merge_ranks(model_file, tokenizer_dir))


def train_language_models(
    docs: DataFrame, vocabulary: Vocabulary, config: Training = Training()
) -> LanguageModels:
    """Train on the full, lowercased ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    A language is skipped if none of its texts contains a letter. An empty DataFrame produces models with no languages.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang")
    )
    doc_counts = dict(
        sorted(
            labelled_df.groupBy("lang")
            .count()
            .limit(config.max_languages + 1)
            .collect()
        )
    )
    if len(doc_counts) > config.max_languages:
        raise ValueError(
            f"The documents have more than {config.max_languages} languages."
        )
    word_counts_df = stored(
        _count_words_by_language(labelled_df, list(doc_counts)), "language-words"
    )
    log_probs = np.full((len(vocabulary), len(doc_counts)), -np.log(len(vocabulary)))
    for _ in range(config.steps):
        expected_counts = _compute_expected_counts(
            word_counts_df, vocabulary, log_probs
        )
        trained_mask = expected_counts.any(axis=0)
        piece_probs = expected_counts / np.where(
            trained_mask, expected_counts.sum(axis=0), 1
        )
        log_probs = np.log(
            (1 - config.smoothing) * piece_probs + config.smoothing / len(vocabulary)
        )
    languages = [
        language for language, is_trained in zip(doc_counts, trained_mask) if is_trained
    ]
    trained_doc_counts = np.array([doc_counts[language] for language in languages])
    log_priors = np.log(trained_doc_counts / trained_doc_counts.sum())
    return LanguageModels(
        vocabulary, languages, log_priors, log_probs.compress(trained_mask, axis=1)
    )


def save_language_models(
    spark: SparkSession, models: LanguageModels, model_dir: str
) -> None:
    """Write the models and their vocabulary to a new ``model_dir`` as the Parquet tables ``pieces`` and ``languages``."""
    log_probs = pa.array(list(models.log_probs), pa.list_(pa.float64()))
    pieces = pa.table({"piece": models.vocabulary.pieces, "log_probs": log_probs})
    spark.createDataFrame(pieces).write.parquet(f"{model_dir}/pieces")
    language_rows = [
        (i, lang, float(models.log_priors[i]))
        for i, lang in enumerate(models.languages)
    ]
    spark.createDataFrame(
        language_rows, "number INT, lang STRING, log_prior DOUBLE"
    ).write.parquet(f"{model_dir}/languages")


def load_language_models(spark: SparkSession, model_dir: str) -> LanguageModels:
    """Load models written by :func:`save_language_models` to score another corpus without retraining."""
    pieces = spark.read.parquet(f"{model_dir}/pieces").toArrow().sort_by("piece")
    languages = spark.read.parquet(f"{model_dir}/languages").toArrow().sort_by("number")
    vocabulary = Vocabulary(
        piece.decode() for piece in pieces["piece"].to_pylist() if len(piece) > 1
    )
    log_probs = (
        pc.list_flatten(pieces["log_probs"])
        .to_numpy()
        .reshape(len(pieces), len(languages))
    )
    return LanguageModels(
        vocabulary,
        languages["lang"].to_pylist(),
        languages["log_prior"].to_numpy(),
        log_probs,
    )


def with_predicted_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Predictions depend only on the text, so duplicate rows get the same result. Texts that are null or contain no
    letters get ``und`` with score 0, as do all texts if no language was trained. Ties are broken by language name.
    Existing columns with these two names are overwritten; all others pass through. Empty input gives empty output.
    """

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return models.predict(texts)

    prediction_col = unused_column_name(docs)
    # Marked nondeterministic only to stop Spark from copying the UDF into a filter and evaluating it twice.
    predictions_df = docs.withColumn(
        prediction_col, predict.asNondeterministic()(_text_with_letters())
    )
    return predictions_df.withColumns(
        {name: F.col(prediction_col)[name] for name in ["lang_pred", "score"]}
    ).drop(prediction_col)
