"""Unsupervised label model that estimates the accuracy of each voting rule.

Implements the Dawid and Skene (1979) model: each document has a latent class (good or bad), and each rule
has a separate accuracy per class when it does not abstain. Spark aggregates the full input into counts per
vote pattern, which are sufficient statistics for expectation-maximisation (EM).
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Limits the number of vote patterns collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12

# Priors: good text rarely triggers a rule, and each type of low-quality text triggers only a few.
# PRIOR_WEIGHT is a fraction of the document count, so the prior has the same effect at any corpus size.
# It prevents a clean corpus from being split into two classes.
PRIOR_WEIGHT = 0.03
PRIOR_SHARE_GOOD = 0.7
PRIOR_ACCURACY_ON_GOOD = 0.96
PRIOR_ACCURACY_ON_BAD = 0.25

# Cap rule accuracy so that a single BAD vote cannot outweigh all other votes.
MAX_ACCURACY = 0.995

MAX_ITERATIONS = 500
TOLERANCE = 1e-10


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and each rule's per-class accuracy when it votes."""

    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist(), strict=True)
            )
        )
        return 1 / (1 + exp(-reduce(operator.add, evidence, lit(prior))))

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and each rule's log-likelihood ratios for GOOD and BAD votes."""
        return (
            float(np.log(self.share_good / (1 - self.share_good))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


def fit_label_model(df: DataFrame, votes: Column, num_rules: int) -> LabelModel:
    """Fit the model to each row's ``votes`` array using EM. Return the prior if the input is empty."""
    if not 0 < num_rules <= MAX_RULES:
        raise ValueError(f"A label model takes from 1 to {MAX_RULES} rules")
    pattern_counts = sorted(df.groupBy(votes.alias("votes")).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, num_rules
    )
    counts = np.array([count for _, count in pattern_counts], float)
    frequencies = counts / max(counts.sum(), 1)
    good_votes = patterns == GOOD
    bad_votes = patterns == BAD

    posterior = np.zeros(len(frequencies))
    model = _maximisation_step(posterior, posterior, good_votes, bad_votes)
    for _ in range(MAX_ITERATIONS):
        prior, good_weights, bad_weights = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-prior - good_votes @ good_weights - bad_votes @ bad_weights)
        )
        model = _maximisation_step(
            frequencies * posterior,
            frequencies * (1 - posterior),
            good_votes,
            bad_votes,
        )
        if np.allclose(previous, posterior, rtol=0, atol=TOLERANCE):
            break
    return model


def _maximisation_step(
    good_mass: np.ndarray,
    bad_mass: np.ndarray,
    good_votes: np.ndarray,
    bad_votes: np.ndarray,
) -> LabelModel:
    """Run the M-step, given each pattern's expected good and bad counts as fractions of all documents."""

    def smoothed_rate(successes, trials, prior_rate: float, class_prior: float = 1.0):
        return (successes + PRIOR_WEIGHT * class_prior * prior_rate) / (
            trials + PRIOR_WEIGHT * class_prior
        )

    voted = good_votes | bad_votes
    good_accuracy = smoothed_rate(
        good_mass @ good_votes,
        good_mass @ voted,
        PRIOR_ACCURACY_ON_GOOD,
        PRIOR_SHARE_GOOD,
    )
    bad_accuracy = smoothed_rate(
        bad_mass @ bad_votes,
        bad_mass @ voted,
        PRIOR_ACCURACY_ON_BAD,
        1 - PRIOR_SHARE_GOOD,
    )
    good_accuracy = np.minimum(good_accuracy, MAX_ACCURACY)
    # A rule that does worse than chance is ignored, not inverted.
    bad_accuracy = np.maximum(bad_accuracy, 1 - good_accuracy)
    return LabelModel(
        float(
            smoothed_rate(
                good_mass.sum(), good_mass.sum() + bad_mass.sum(), PRIOR_SHARE_GOOD
            )
        ),
        good_accuracy,
        bad_accuracy,
    )
