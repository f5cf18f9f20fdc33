"""Estimate the accuracy of noisy labeling functions without ground truth, following Dawid and Skene (1979).

Each labeling function (labeler) votes GOOD or BAD, or abstains. It has a separate accuracy for each class,
and labelers are assumed to be conditionally independent given the true label. Abstentions carry no evidence.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, lit, zip_with

GOOD, ABSTAIN, BAD = 1, 0, -1

# Pseudocounts of correct and incorrect votes per labeler. They dominate when a class has very few items.
_PRIOR_RIGHT, _PRIOR_WRONG = 1.5, 0.5


@dataclass(frozen=True)
class LabelModel:
    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes_df: DataFrame, n_labelers: int, max_iterations: int = 1000
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on the ``votes`` array column.

        Rows with identical votes contribute equally, so Spark aggregates them into at most ``3 ** n_labelers``
        patterns. An item is initialised as good unless it has a BAD vote.
        """
        patterns = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([row["votes"] for row in patterns], np.int8).reshape(
            -1, n_labelers
        )
        counts = np.array([row["count"] for row in patterns], float)
        posterior = (votes != BAD).all(axis=1).astype(float)
        for _ in range(max_iterations):
            model = cls._most_likely(
                votes, counts * posterior, counts * (1 - posterior)
            )
            log_odds = model._prior_log_odds() + model._evidence()[
                np.arange(n_labelers), votes - BAD
            ].sum(axis=1)
            previous = posterior
            posterior = 1 / (1 + np.exp(-log_odds))
            if np.allclose(posterior, previous, rtol=0, atol=1e-10):
                break
        return model

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability that an item is good, given its array of votes."""
        log_ratios = zip_with(
            votes,
            lit(self._evidence().tolist()),
            lambda vote, weights: weights[vote - BAD],
        )
        return 1 / (
            1
            + exp(
                -aggregate(
                    log_ratios, lit(self._prior_log_odds()), lambda acc, x: acc + x
                )
            )
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, good_weights: np.ndarray, bad_weights: np.ndarray
    ) -> "LabelModel":
        def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            n_votes = weights @ (votes != ABSTAIN)
            return (weights @ (votes == label) + _PRIOR_RIGHT) / (
                n_votes + _PRIOR_RIGHT + _PRIOR_WRONG
            )

        sensitivity = estimate_accuracy(good_weights, GOOD)
        # Clamp to chance level so that a vote is never evidence for the opposite label.
        specificity = np.maximum(estimate_accuracy(bad_weights, BAD), 1 - sensitivity)
        return cls(
            float(
                (good_weights.sum() + 1) / (good_weights.sum() + bad_weights.sum() + 2)
            ),
            sensitivity,
            specificity,
        )

    def _prior_log_odds(self) -> float:
        return float(np.log(self.share_good / (1 - self.share_good)))

    def _evidence(self) -> np.ndarray:
        """Return each labeler's log-likelihood ratios for BAD, ABSTAIN and GOOD."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return np.log(
            [
                (1 - sensitivity) / specificity,
                np.ones(len(sensitivity)),
                sensitivity / (1 - specificity),
            ]
        ).T
