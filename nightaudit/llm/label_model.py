"""Combine votes from noisy labellers into probabilistic labels without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

# Fitting collects every distinct vote pattern to the driver, up to 3 ** MAX_LABELLERS of them.
MAX_LABELLERS = 12
# Accuracy prior of 8 correct votes out of 10 per labeller. It also breaks the symmetry between the two classes.
PRIOR_RIGHT, PRIOR_VOTES = 8.0, 10.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and each labeller's accuracy when it does not abstain."""

    positive_share: float
    accuracies: dict[str, float]

    def posterior(self) -> Column:
        """Return the probability that a row is positive, given its vote columns."""
        log_odds = lit(_logit(self.positive_share))
        for name, accuracy in self.accuracies.items():
            log_odds += col(name) * _logit(accuracy)
        return 1 / (1 + exp(-log_odds))


def fit_label_model(votes: DataFrame, labellers: Sequence[str]) -> LabelModel:
    """Fit the model by expectation-maximisation over all rows. A vote is 1, -1, or 0 to abstain.

    Vote pattern counts are sufficient statistics, so a single aggregation summarises any number of rows.
    Labeller errors are assumed to be independent. Empty input returns the prior.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers are supported.")
    pattern_counts = np.array(
        sorted(votes.groupBy(*labellers).count().collect()), float
    ).reshape(-1, len(labellers) + 1)
    patterns = pattern_counts[:, :-1]
    counts = pattern_counts[:, -1]
    positive_share = 0.5
    accuracies = np.full(len(labellers), PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(MAX_ITERATIONS):
        posterior = 1 / (
            1
            + np.exp(
                -_logit(positive_share)
                - patterns @ np.log(accuracies / (1 - accuracies))
            )
        )
        expected_correct = (counts * posterior) @ (patterns > 0) + (
            counts * (1 - posterior)
        ) @ (patterns < 0)
        prev_accuracies = accuracies
        accuracies = (expected_correct + PRIOR_RIGHT) / (
            counts @ (patterns != 0) + PRIOR_VOTES
        )
        positive_share = float(counts @ posterior + 1) / float(counts.sum() + 2)
        if np.allclose(accuracies, prev_accuracies, rtol=0, atol=TOLERANCE):
            break
    return LabelModel(positive_share, dict(zip(labellers, accuracies.tolist())))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
