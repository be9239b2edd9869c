"""A binary linear-chain conditional random field over a batch of concatenated sequences.

A labelling's score is the sum of its positive tokens' scores, plus ``coupling`` for each adjacent positive pair.
Sequences start and end in the negative state, so any binary transition matrix reduces to this form.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from signalbox.llm.words import distinct

_TOLERANCE = 1e-12
_MAX_SCORE = 40
_MIN_WEIGHT = 0.02


def _compute_forward_messages(
    odds: np.ndarray, has_next: np.ndarray, pair_potential: float
) -> np.ndarray:
    """Compute the factor that preceding tokens contribute to each token's odds of being positive.

    Messages are updated in parallel, and each token resends whenever its incoming message changes. This
    converges to the forward recursion without a Python iteration per token.
    """
    messages = np.ones(len(odds))
    active = np.flatnonzero(has_next)
    while len(active):
        belief = odds[active] * messages[active]
        updated = (1 + pair_potential * belief) / (1 + belief)
        active += 1
        changed = np.abs(updated - messages[active]) > _TOLERANCE * updated
        messages[active] = updated
        active = active[changed & has_next[active]]
    return messages


def forward_backward(
    scores: np.ndarray, has_next: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token is positive, and that both it and the next token are.

    ``has_next`` is false for the last token of each sequence.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    pair_potential = np.exp(coupling)
    forward = odds * _compute_forward_messages(odds, has_next, pair_potential)
    belief = (
        forward
        * _compute_forward_messages(
            odds[::-1], np.roll(has_next, 1)[::-1], pair_potential
        )[::-1]
    )
    marginals = belief / (1 + belief)
    return marginals, has_next * np.roll(marginals, -1) * pair_potential * forward / (
        1 + pair_potential * forward
    )


@dataclass(frozen=True, eq=False)
class LinearChainCRF:
    """A binary CRF that scores each token as ``bias`` plus its feature ``weights``, indexed by sorted ``keys``."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, has_next: np.ndarray) -> np.ndarray:
        """Return the probability that each token is positive. ``features`` has a column of 64-bit keys per token."""
        scores = np.full(features.shape[1], self.bias)
        if len(self.keys):
            indices = np.minimum(
                np.searchsorted(self.keys, features), len(self.keys) - 1
            )
            scores += (self.weights[indices] * (self.keys[indices] == features)).sum(
                axis=0
            )
        return forward_backward(scores, has_next, self.coupling)[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        has_next: np.ndarray,
        labels: np.ndarray,
        penalty: float = 0.1,
        steps: int = 30,
    ) -> LinearChainCRF:
        """Maximise the conditional likelihood of ``labels`` under a Gaussian prior.

        Uses clipped diagonal Newton steps, damped by the number of active parameters per token.
        Negligible weights are pruned from the fitted model.
        """
        keys = distinct(features.ravel())
        indices = np.searchsorted(keys, features)
        damping = len(features) + 1

        def sum_statistics(tokens: np.ndarray, pairs: np.ndarray) -> np.ndarray:
            by_feature = sum(np.bincount(row, tokens, len(keys)) for row in indices)
            return np.append(by_feature, [tokens.sum(), pairs.sum()])

        observed = sum_statistics(labels, has_next & labels & np.roll(labels, -1))
        prior = np.append(
            np.zeros(len(keys)), [np.log((labels.sum() + 1e-3) / (len(labels) + 1)), 0]
        )
        params = prior.copy()
        for _ in range(steps):
            token_probs, pair_probs = forward_backward(
                sum(params[row] for row in indices) + params[-2], has_next, params[-1]
            )
            gradient = (
                observed
                - sum_statistics(token_probs, pair_probs)
                - penalty * (params - prior)
            )
            curvature = (
                damping
                * sum_statistics(
                    token_probs * (1 - token_probs), pair_probs * (1 - pair_probs)
                )
                + penalty
            )
            params += np.clip(gradient / curvature, -1, 1)
        keep_mask = np.abs(params[:-2]) >= _MIN_WEIGHT
        return cls(keys[keep_mask], params[:-2][keep_mask], params[-2], params[-1])
