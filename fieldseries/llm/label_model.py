"""Estimate labeler reliability without ground truth, using expectation-maximisation (EM).

Labelers fire independently given the latent class, each with its own rate per class (Dawid and Skene, 1979).
Abstentions also count as evidence. The count of each vote pattern is a sufficient statistic, so a corpus of any size
reduces to a small table.
"""

from dataclasses import dataclass

import numpy as np

# Prior: a labeler fires on half of the class it votes for and rarely on the other. The prior is weighted as a few
# pseudo-counts and breaks the symmetry between the two classes.
_BELIEVED_HIT_RATE = 0.5
_BELIEVED_FALSE_RATE = 0.03
_BELIEF_CASES = 10.0


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Class ``c`` has prior probability ``shares[c]``, and labeler ``j`` fires on it with probability ``rates[c, j]``."""

    votes_for: np.ndarray
    shares: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        fired: np.ndarray,
        counts: np.ndarray,
        votes_for: np.ndarray,
        tolerance: float = 1e-8,
    ) -> "LabelModel":
        """Fit to the vote patterns ``fired[pattern, labeler]``, each of which occurs ``counts[pattern]`` times.

        ``votes_for`` gives each labeler's class, 0 or 1. Every iteration increases the log posterior, which is
        bounded, so the gain per example eventually falls below ``tolerance``. A labeler that performs worse than
        chance is ignored rather than inverted.
        """
        prior_rates = np.where(
            np.arange(2)[:, None] == votes_for, _BELIEVED_HIT_RATE, _BELIEVED_FALSE_RATE
        )
        model = cls(votes_for, np.full(2, 0.5), prior_rates)
        log_posterior = -np.inf
        while True:
            log_joint = model._log_joint(fired)
            log_evidence = np.logaddexp(*log_joint)
            log_prior = np.sum(
                prior_rates * np.log(model.rates)
                + (1 - prior_rates) * np.log1p(-model.rates)
            )
            prev_log_posterior = log_posterior
            log_posterior = (
                counts @ log_evidence
                + _BELIEF_CASES * log_prior
                + np.log(model.shares).sum()
            )
            if log_posterior - prev_log_posterior <= tolerance * (counts.sum() + 1):
                return model
            expected_counts = np.exp(log_joint - log_evidence) * counts
            fire_counts = expected_counts @ fired + _BELIEF_CASES * prior_rates
            class_counts = expected_counts.sum(axis=1, keepdims=True) + _BELIEF_CASES
            rates = fire_counts / class_counts
            is_informative = (rates[1] > rates[0]) == votes_for
            class_priors = (expected_counts.sum(axis=1) + 1) / (counts.sum() + 2)
            model = cls(
                votes_for,
                class_priors,
                np.where(
                    is_informative, rates, fire_counts.sum(axis=0) / class_counts.sum()
                ),
            )

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        log_joint = self._log_joint(fired)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @property
    def reliabilities(self) -> np.ndarray:
        """Each labeler's precision: the probability that it is correct when it fires."""
        joint_fire_probs = self.shares[:, None] * self.rates
        return np.where(
            self.votes_for, joint_fire_probs[1], joint_fire_probs[0]
        ) / joint_fire_probs.sum(axis=0)

    def _log_joint(self, fired: np.ndarray) -> np.ndarray:
        return (
            np.log(self.shares)[:, None]
            + np.log(self.rates) @ fired.T
            + np.log1p(-self.rates) @ (1 - fired.T)
        )
