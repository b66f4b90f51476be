"""Train a classifier from noisy labeling functions, without ground truth (Ratner et al., "Data Programming", 2016).

Each candidate has a ``kind``, the labeling functions' ``votes`` (1 positive, -1 negative, 0 abstain) and hashed
``features``. Spark counts the vote patterns across all candidates. The number of patterns is bounded by the kinds and
labeling functions, regardless of corpus size, and their counts are sufficient statistics for expectation-maximization
(Dawid and Skene, 1979). The posteriors are soft labels for a logistic regression, applied as a column expression.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitwall.llm.corpus import stored

NUM_FEATURE_BUCKETS = 8192

# Prior firing rates: a labeling function fires on half of the class it votes for and rarely on the other class. The
# prior's pseudo-count is two candidates plus 0.1% of the total, which prevents label switching.
RIGHT_FIRING, WRONG_FIRING = 0.5, 0.02
PRIOR_CANDIDATES, PRIOR_SHARE = 2.0, 0.001

# Assumed rate at which a veto labeling function fires on a positive candidate.
VETO_ERROR_RATE = 1e-4

EM_STEPS = 200
TRAINING_STEPS = 300

# Strong enough to prevent overfitting to a word that occurs only once.
L2_PENALTY = 1.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class LabelModel:
    """Class prior (``share``) for one kind, and each labeling function's firing rate on positives and negatives."""

    share: float
    on_true: np.ndarray
    on_false: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a candidate with these votes is positive."""
        likelihood_ratios = np.where(
            votes != 0,
            self.on_true / self.on_false,
            (1 - self.on_true) / (1 - self.on_false),
        )
        return _sigmoid(
            np.log(self.share / (1 - self.share))
            + np.log(likelihood_ratios).sum(axis=-1)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, veto_indices: Sequence[int] = ()
) -> LabelModel:
    """Fit a label model to vote pattern counts with expectation-maximization, initialized by majority vote.

    Each labeling function must have a single polarity. Those in ``veto_indices`` are assumed to almost never vote
    against a positive candidate.
    """
    fired = votes != 0
    polarity = np.sign(votes.sum(axis=0))
    has_veto = np.isin(np.arange(len(polarity)), veto_indices) & (polarity < 0)
    pseudo_count = PRIOR_CANDIDATES + PRIOR_SHARE * counts.sum()

    def estimate_firing_rates(weights: np.ndarray, label: int) -> np.ndarray:
        prior_rates = np.where(polarity == label, RIGHT_FIRING, WRONG_FIRING)
        rates = (weights @ fired + pseudo_count * prior_rates) / (
            weights.sum() + pseudo_count
        )
        # A labeling function that always abstains is uninformative, so it gets the same rate for both classes.
        return np.where(polarity == 0, WRONG_FIRING, rates)

    posterior = np.where(
        (votes.sum(axis=1) > 0) & ~fired[:, has_veto].any(axis=1), 0.95, 0.05
    )
    for _ in range(EM_STEPS):
        positive_counts = counts * posterior
        on_true = np.where(
            has_veto, VETO_ERROR_RATE, estimate_firing_rates(positive_counts, 1)
        )
        model = LabelModel(
            (positive_counts.sum() + 1) / (counts.sum() + 2),
            on_true,
            estimate_firing_rates(counts - positive_counts, -1),
        )
        posterior = model.posterior(votes)
    return model


def fit_label_models(
    candidates: DataFrame, veto_indices: Sequence[int] = ()
) -> dict[str, LabelModel]:
    """Fit one label model per kind from the votes on all candidates."""
    patterns = defaultdict(list)
    for kind, votes, count in sorted(
        candidates.groupBy("kind", "votes").count().collect()
    ):
        patterns[kind].append((votes, count))
    return {
        kind: fit_label_model(*map(np.array, zip(*vote_counts)), veto_indices)
        for kind, vote_counts in patterns.items()
    }


def hashed_features(kind: Column, **features: Column) -> Column:
    """Hash named features to weight indices. The hash includes ``kind``, so each kind learns its own weights."""
    return F.array(
        *(_feature_bucket(kind, F.lit(name), value) for name, value in features.items())
    )


def _feature_bucket(*cols: Column) -> Column:
    return F.pmod(F.hash(*cols), F.lit(NUM_FEATURE_BUCKETS))


def _vote_features() -> Column:
    return F.array_compact(
        F.transform(
            "votes",
            lambda vote, i: F.when(vote != 0, _feature_bucket(F.col("kind"), i)),
        )
    )


def collect_training_sample(candidates: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` distinct candidates with their ``count``, sampled deterministically by lowest hash."""
    distinct = stored(
        candidates.groupBy("kind", "votes", "features").count(), "distinct-candidates"
    )
    sample_key = F.xxhash64("kind", "votes", "features") / 2.0**64 + 0.5
    # Without this pre-filter, every task would send its own lowest ``max_rows`` rows.
    prefiltered = distinct.filter(sample_key * distinct.count() < 2 * max_rows)
    return (
        prefiltered.orderBy(sample_key)
        .limit(max_rows)
        .withColumn("fired", _vote_features())
        .collect()
    )


def train_classifier(
    candidates: DataFrame, models: dict[str, LabelModel], max_rows: int
) -> np.ndarray:
    """Fit logistic regression weights to the label models' posteriors on up to ``max_rows`` distinct candidates.

    Candidates with votes are included both with and without their vote features. This forces the other features to
    be predictive on their own, so the classifier generalizes to candidates on which every labeling function abstained.
    """
    sample = collect_training_sample(candidates, max_rows)
    weights = np.zeros(NUM_FEATURE_BUCKETS)
    if not sample:
        return weights
    rows_with_votes = [row for row in sample if row["fired"]]
    examples = [row["features"] for row in sample] + [
        row["features"] + row["fired"] for row in rows_with_votes
    ]
    feature_indices = np.concatenate(examples)
    example_indices = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    labels = np.array(
        [
            models[row["kind"]].posterior(np.array(row["votes"]))
            for row in sample + rows_with_votes
        ]
    )
    # Log-scale the counts, since duplicates of a span are not independent evidence.
    sample_weights = 1 + np.log([row["count"] for row in sample + rows_with_votes])
    squared_gradient_sum = np.full(NUM_FEATURE_BUCKETS, 1e-8)
    for _ in range(TRAINING_STEPS):
        errors = sample_weights * (
            _sigmoid(np.bincount(example_indices, weights[feature_indices])) - labels
        )
        gradient = (
            np.bincount(feature_indices, errors[example_indices], NUM_FEATURE_BUCKETS)
            + L2_PENALTY * weights
        )
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    return weights


def predict_candidate_probability(weights: np.ndarray) -> Column:
    """Return the predicted probability that a candidate is positive."""
    weight_array = F.from_json(
        F.lit(json.dumps(weights.round(4).tolist())), "array<double>"
    )
    logit = F.aggregate(
        F.concat("features", _vote_features()),
        F.lit(0.0),
        lambda acc, index: acc + weight_array[index],
    )
    return 1 / (1 + F.exp(-logit))
