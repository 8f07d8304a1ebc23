"""Estimate labeller reliability from agreement, without ground truth (Dawid and Skene, 1979)."""

from typing import NamedTuple

import numpy as np

BAD, GOOD, ABSTAIN = 0, 1, 2

# Prior pseudo-counts for the votes on bad and good documents and for the class frequencies.
# They keep the two classes distinguishable when the corpus contains only one.
_PRIOR_VOTES = np.array([[5.0, 4.0], [0.2, 20.0]])
_PRIOR_CLASSES = np.array([2.0, 8.0])

_TOLERANCE = 1e-8
_MAX_ITERATIONS = 500


class LabelModel(NamedTuple):
    """The good-class prior and the confusion matrices ``vote_rates[labeller, true class, vote]``.

    Abstentions are ignored because labellers abstain together on short texts of either class.
    """

    good_share: float
    vote_rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a good document for each row of votes."""
        log_likelihood_ratios = np.log(
            self.vote_rates[:, GOOD] / self.vote_rates[:, BAD]
        )
        log_odds = np.einsum("plv,lv->p", _one_hot_votes(votes), log_likelihood_ratios)
        log_odds += np.log(self.good_share / (1 - self.good_share))
        return (1 + np.tanh(log_odds / 2)) / 2

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        sensitivity = self.vote_rates[:, GOOD, GOOD]
        specificity = self.vote_rates[:, BAD, BAD]
        return self.good_share * sensitivity + (1 - self.good_share) * specificity


def fit_label_model(votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation over distinct vote patterns, weighted by ``doc_counts``.

    A document is initialised as bad if at least two labellers vote bad. Each type of bad text
    triggers only a few labellers, so a majority vote would detect none.
    """
    one_hot = _one_hot_votes(votes)
    p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(_MAX_ITERATIONS):
        weights = np.stack([1 - p_good, p_good]) * doc_counts
        vote_counts = np.einsum("cp,plv->lcv", weights, one_hot) + _PRIOR_VOTES
        class_counts = weights.sum(axis=1) + _PRIOR_CLASSES
        model = LabelModel(
            class_counts[GOOD] / class_counts.sum(),
            vote_counts / vote_counts.sum(2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def _one_hot_votes(votes: np.ndarray) -> np.ndarray:
    return votes[:, :, None] == [BAD, GOOD]
