"""Weak supervision from heuristics of unknown accuracy (Dawid and Skene, 1979; Ratner et al., NIPS 2016).

Each text has a latent class: clean, or one of the fault types that the labeling functions detect. With a
single junk class, the functions for the most common fault would outvote those for the other faults.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from millrace.errors import MillraceError

JUNK, ABSTAIN, CLEAN = -1, 0, 1
# Prior accuracy of each labeling function and its pseudo-count in votes. The prior also prevents label switching.
PRIOR_ACCURACY, PRIOR_VOTES = 0.9, 5
# Fitting converges when an iteration moves at most this fraction of the texts between classes.
TOLERANCE = 1e-6
MAX_STEPS = 100_000


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold rule on one metric: votes junk at or beyond ``junk`` and clean at or beyond ``clean``.

    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    fault: str
    measure: str
    clean: float
    junk: float
    min_words: int = 5

    def votes(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        junk_score = (metrics[self.measure] - self.clean) / (self.junk - self.clean)
        vote = np.select([junk_score <= 0, junk_score >= 1], [CLEAN, JUNK], ABSTAIN)
        return np.where(metrics["words"] >= self.min_words, vote, ABSTAIN).astype(
            np.int8
        )


# Each metric is a fraction of a text's words. They overlap because accuracies are estimated from agreement.
LABELING_FUNCTIONS = (
    LabelingFunction("noise", "with_symbols", clean=0.1, junk=0.4),
    LabelingFunction("noise", "with_mark_runs", clean=0.1, junk=0.5),
    LabelingFunction("noise", "in_capitals", clean=0.1, junk=0.5),
    LabelingFunction("listing", "plain", clean=0.85, junk=0.6),
    LabelingFunction("listing", "without_letters", clean=0.1, junk=0.35),
    LabelingFunction("listing", "function_words", clean=0.1, junk=0.03, min_words=40),
    LabelingFunction("repetition", "stuttered", clean=0.1, junk=0.5),
    LabelingFunction("repetition", "dominant", clean=0.1, junk=0.35, min_words=20),
    LabelingFunction("repetition", "echoed", clean=0.2, junk=0.6, min_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors and each labeling function's junk vote rate per class. The clean class comes first.

    A function's accuracy is its junk rate on its target fault, and one minus its junk rate on clean texts.
    """

    classes: Sequence[str]
    shares: Sequence[float]
    junk_rates: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        labeling_functions: Sequence[LabelingFunction],
        votes: np.ndarray,
        counts: np.ndarray,
    ) -> "LabelModel":
        """Fit the model by expectation-maximization over the distinct vote patterns and their text counts."""
        classes = ["clean", *dict.fromkeys(lf.fault for lf in labeling_functions)]
        is_target_class = np.array(
            [[lf.fault == name for lf in labeling_functions] for name in classes]
        )
        prior_rates = np.where(is_target_class, PRIOR_ACCURACY, 1 - PRIOR_ACCURACY)
        expected_counts = counts[:, None] * cls(
            classes, [1.0] * len(classes), prior_rates
        )._memberships(votes)
        for _ in range(MAX_STEPS):
            class_priors = (expected_counts.sum(axis=0) + 1) / (
                counts.sum() + len(classes)
            )
            rates = (
                expected_counts.T @ (votes == JUNK) + PRIOR_VOTES * prior_rates
            ) / (expected_counts.T @ (votes != ABSTAIN) + PRIOR_VOTES)
            model = cls(classes, class_priors.tolist(), rates.tolist())
            previous_counts = expected_counts
            expected_counts = counts[:, None] * model._memberships(votes)
            if (
                np.abs(expected_counts - previous_counts).sum()
                <= TOLERANCE * counts.sum()
            ):
                return model
        raise MillraceError("The labellers' accuracies did not converge")

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the clean class for each row of votes."""
        return self._memberships(votes)[:, 0]

    def _memberships(self, votes: np.ndarray) -> np.ndarray:
        rates = np.array(self.junk_rates).T
        joint = np.array(self.shares) * np.exp(
            (votes == JUNK) @ np.log(rates) + (votes == CLEAN) @ np.log1p(-rates)
        )
        return joint / joint.sum(axis=1, keepdims=True)
