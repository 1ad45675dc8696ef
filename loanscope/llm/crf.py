"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, ICML 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loanscope.llm.batches import lengths_to_offsets

N_STEPS = 200


@dataclass(frozen=True)
class LinearChainCrf:
    """A binary CRF. ``features @ weights`` is the emission score for label 1; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> LinearChainCrf:
        """Maximise the conditional log-likelihood with an L2 ``penalty``, using resilient propagation (Rprop).

        Sequences must have equal length. ``labels`` has shape (n_sequences, length); ``features`` adds a feature axis.
        """
        n_features = features.shape[2]
        flat_features = features.reshape(-1, n_features)
        labels = labels.astype(np.int64)
        observed_trans = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate([labels.ravel() @ flat_features, observed_trans])

        params = np.zeros(len(observed))
        step_sizes = np.full(len(observed), 0.1)
        prev_grad = np.zeros(len(observed))
        for _ in range(N_STEPS):
            probs, expected_trans = cls(
                params[:n_features], params[n_features:].reshape(2, 2)
            ).expectations(features)
            grad = (
                observed
                - np.concatenate(
                    [probs.ravel() @ flat_features, expected_trans.ravel()]
                )
                - penalty * params
            )
            sign_changed = grad * prev_grad < 0
            step_sizes = np.minimum(step_sizes * np.where(sign_changed, 0.5, 1.2), 1.0)
            prev_grad = np.where(sign_changed, 0.0, grad)
            params += np.sign(prev_grad) * step_sizes
        return cls(params[:n_features], params[n_features:].reshape(2, 2))

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-position marginals for label 1 and expected transition counts using forward-backward."""
        odds = np.exp(np.clip(features @ self.weights, -50, 50)).T
        emissions = np.stack([np.ones_like(odds), odds], axis=1)
        trans_potentials = np.exp(self.transitions)
        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        scales = np.empty_like(odds)
        for t, emission in enumerate(emissions):
            unscaled = (
                emission * (trans_potentials.T @ forward[t - 1]) if t else emission
            )
            scales[t] = unscaled.sum(axis=0)
            forward[t] = unscaled / scales[t]
        expected_trans = np.zeros((2, 2))
        for t in range(len(emissions) - 1, 0, -1):
            backward_message = emissions[t] * backward[t] / scales[t]
            backward[t - 1] = trans_potentials @ backward_message
            expected_trans += trans_potentials * (forward[t - 1] @ backward_message.T)
        return (forward * backward)[:, 1].T, expected_trans

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on concatenated sequences of the given lengths. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features * self.weights).sum(axis=1).tolist()
        labels = [True] * len(scores)
        for start, stop in pairwise(lengths_to_offsets(lengths[lengths > 0]).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : stop]:
                backpointers.append(
                    (
                        best_1 + trans_10 >= best_0 + trans_00,
                        best_1 + trans_11 >= best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + score,
                )
            labels[stop - 1] = best_1 >= best_0
            for t in range(stop - 1, start, -1):
                labels[t - 1] = backpointers[t - 1 - start][labels[t]]
        return np.array(labels, bool)
