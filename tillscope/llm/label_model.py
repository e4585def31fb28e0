"""Estimate the reliability of noisy labellers from their agreement (Dawid and Skene, 1979)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A vote is true for a good document, false for a bad one, and null where the labeller abstains.
Votes = Mapping[str, Column]

# Votes are aggregated by pattern, and there are at most 3**MAX_LABELLERS patterns.
MAX_LABELLERS = 12

# Pseudo-counts of documents and votes per class. They keep rates above zero and determine which class is
# the good one. A bad vote is rarely wrong, whereas a labeller often votes good on defects it cannot detect.
_PRIOR_TOTAL, _PRIOR_RIGHT = 2.0, 1.0
_PRIOR_WRONG_COMPLAINTS = 0.02
_PRIOR_WRONG_APPROVALS = 1.0
_MAX_STEPS = 500
_TOLERANCE = 1e-9


def vote(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a labeller column that votes where a condition holds and abstains elsewhere."""
    always_false = F.lit(False)
    return F.when(always_false if bad is None else bad, False).when(
        always_false if good is None else good, True
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LabellerStats:
    """Fitted statistics and weights for one labeller.

    Attributes:
        coverage: The fraction of documents that it votes on.
        accuracy: The estimated fraction of its votes that are correct.
        for_good, for_bad, for_silence: The weight that a good vote, a bad vote or an abstention adds to
            the log odds of a good document.
    """

    coverage: float
    accuracy: float
    for_good: float
    for_bad: float
    for_silence: float


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model: the prior log odds of a good document, and labeller statistics by name."""

    prior: float
    labellers: Mapping[str, LabellerStats]

    @classmethod
    def fit(
        cls, df: DataFrame, votes: Votes, known: Column | None = None
    ) -> "LabelModel":
        """Fit by expectation-maximisation over all rows, after aggregating them by vote pattern in Spark.

        No ground-truth labels are required. Non-null values of ``known`` are treated as ground truth.
        """
        if not 0 < len(votes) <= MAX_LABELLERS:
            raise ValueError(
                f"expected 1 to {MAX_LABELLERS} labellers, got {len(votes)}"
            )
        label_cols = [vote() if known is None else known, *votes.values()]
        signs = [F.when(col, 1).when(~col, -1).otherwise(0) for col in label_cols]
        pattern_counts = sorted(
            df.groupBy(F.array(*signs).alias("pattern")).count().collect()
        )
        matrix = np.array(
            [[count, *pattern] for pattern, count in pattern_counts], float
        ).reshape(-1, len(votes) + 2)
        return cls._fit_patterns(
            list(votes), counts=matrix[:, 0], known=matrix[:, 1], patterns=matrix[:, 2:]
        )

    @classmethod
    def _fit_patterns(
        cls,
        names: list[str],
        counts: np.ndarray,
        known: np.ndarray,
        patterns: np.ndarray,
    ) -> "LabelModel":
        voted_good = patterns > 0
        voted_bad = patterns < 0
        abstained = patterns == 0
        # Each labeller detects only some kinds of defect, so start by trusting every bad vote.
        posterior = 0.3 ** voted_bad.sum(axis=1)
        for _ in range(_MAX_STEPS):
            soft_labels = np.where(known == 0, posterior, known > 0)
            good_counts = counts * soft_labels
            bad_counts = counts * (1 - soft_labels)
            prior = np.log(
                (good_counts.sum() + _PRIOR_TOTAL) / (bad_counts.sum() + _PRIOR_RIGHT)
            )
            good_weights = _log_likelihood_ratio(
                voted_good, good_counts, bad_counts, _PRIOR_WRONG_APPROVALS
            )
            bad_weights = -_log_likelihood_ratio(
                voted_bad, bad_counts, good_counts, _PRIOR_WRONG_COMPLAINTS
            )
            # Correlated labellers abstain together, so abstention weights are averaged rather than summed.
            abstain_weights = _log_likelihood_ratio(
                abstained, good_counts, bad_counts, _PRIOR_WRONG_APPROVALS
            ) / len(names)
            evidence = (
                voted_good @ good_weights
                + voted_bad @ bad_weights
                + abstained @ abstain_weights
            )
            previous = posterior
            posterior = sigmoid(prior + evidence)
            if np.allclose(previous, posterior, rtol=0, atol=_TOLERANCE):
                break
        vote_counts = counts @ (voted_good | voted_bad)
        accuracy = (
            good_counts @ voted_good + bad_counts @ voted_bad + _PRIOR_RIGHT
        ) / (vote_counts + _PRIOR_TOTAL)
        stats = np.stack(
            [
                vote_counts / max(counts.sum(), 1),
                accuracy,
                good_weights,
                bad_weights,
                abstain_weights,
            ],
            axis=1,
        )
        return cls(
            float(prior),
            {
                name: LabellerStats(*values)
                for name, values in zip(names, stats.tolist())
            },
        )

    def posterior(self, votes: Votes) -> Column:
        """Return the probability that a row is good, given its votes."""
        evidence = sum(
            F.when(votes[name], stats.for_good)
            .when(~votes[name], stats.for_bad)
            .otherwise(stats.for_silence)
            for name, stats in self.labellers.items()
        )
        return 1 / (1 + F.exp(-self.prior - evidence))


def _log_likelihood_ratio(
    vote_mask: np.ndarray,
    correct_counts: np.ndarray,
    incorrect_counts: np.ndarray,
    prior_incorrect: float,
) -> np.ndarray:
    """Return each labeller's log-likelihood ratio for a vote, floored at zero so it never supports the other class."""
    true_positive_rate = (correct_counts @ vote_mask + _PRIOR_RIGHT) / (
        correct_counts.sum() + _PRIOR_TOTAL
    )
    false_positive_rate = (incorrect_counts @ vote_mask + prior_incorrect) / (
        incorrect_counts.sum() + _PRIOR_TOTAL
    )
    return np.maximum(np.log(true_positive_rate / false_positive_rate), 0)
