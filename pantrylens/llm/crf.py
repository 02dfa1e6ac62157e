"""A linear-chain conditional random field with two labels: 0 outside a span and 1 inside."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

BLOCK_TOKENS = 128
LARGEST_SCORE = 40.0


class TokenSequences(NamedTuple):
    """A batch of token sequences. `features` holds weight indices, with one row per template and
    one column per token. Sequence `i` spans tokens `bounds[i]:bounds[i + 1]`."""

    features: np.ndarray
    bounds: np.ndarray

    def linked(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pad each sequence with zero separators. Return the padded values and token positions."""
        num_sequences = len(self.bounds) - 1
        sequence_ids = np.repeat(np.arange(num_sequences), np.diff(self.bounds))
        positions = np.arange(len(values)) + sequence_ids + 1
        padded = np.zeros(len(values) + num_sequences + 1)
        padded[positions] = values
        return padded, positions


@dataclass
class LinearChainCRF:
    """Feature weights for label 1, and `transitions[a, b]` scores from label `a` to label `b`.

    Every sequence has label 0 as its start and end state.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, size: int, opening: float) -> Self:
        """Create a model with zero weights and `opening` as the log-odds of starting a span."""
        return cls(
            np.zeros(size, np.float32), np.array([[0.0, opening], [0.0, opening]])
        )

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of label 1, given its whole sequence."""
        return self.posterior(sequences)[0]

    def posterior(self, sequences: TokenSequences) -> tuple[np.ndarray, float]:
        """Run forward-backward and return the marginals and expected count of 1-to-1 transitions.

        With two labels each message is a scalar, the odds of label 1, and needs no rescaling.
        """
        scores = sum(self.weights[template] for template in sequences.features)
        odds, positions = sequences.linked(
            np.exp(np.clip(scores, -LARGEST_SCORE, LARGEST_SCORE))
        )
        potentials = np.exp(self.transitions)
        forward = _forward_messages(odds, potentials) * odds
        backward = _forward_messages(odds[::-1], potentials.T)[::-1]
        joint = forward * backward
        probs = joint / (1 + joint)
        stay_odds = forward[:-1] * potentials[1, 1]
        return (
            probs[positions],
            (probs[1:] * stay_odds / (stay_odds + potentials[0, 1])).sum(),
        )

    def fit(
        self,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        epochs: int,
        lr: float,
    ) -> Self:
        """Maximize the conditional likelihood of labelled sequences with AdaGrad."""
        weight_sq_grads = np.ones_like(self.weights)
        trans_sq_grads = np.ones_like(self.transitions)
        grad = np.zeros_like(self.weights)
        for _ in range(epochs):
            for sequences, labels in batches:
                probs, expected_pairs = self.posterior(sequences)
                errors = labels - probs
                active = sequences.features.ravel()
                grad[active] = 0
                np.add.at(
                    grad,
                    active,
                    np.tile(errors.astype(np.float32), len(sequences.features)),
                )
                weight_sq_grads[active] += grad[active] ** 2
                self.weights[active] += (
                    lr * grad[active] / np.sqrt(weight_sq_grads[active])
                )

                padded_labels, _ = sequences.linked(labels)
                grad_11 = (
                    padded_labels[1:] * padded_labels[:-1]
                ).sum() - expected_pairs
                grad_01 = errors.sum() - grad_11
                trans_grad = np.array(
                    [[-grad_11 - 2 * grad_01, grad_01], [grad_01, grad_11]]
                )
                trans_sq_grads += trans_grad**2
                self.transitions += lr / 4 * trans_grad / np.sqrt(trans_sq_grads)
        return self


def _forward_messages(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Return the odds of label 1 at each token, given only the preceding tokens.

    The recurrence is sequential, so the chain is split into blocks and vectorized across them.
    Blocks are recomputed until each one's initial state matches the previous block's final state,
    which rarely takes more than two passes.
    """
    blocks = (
        np.pad(odds, (0, -len(odds) % BLOCK_TOKENS)).reshape(-1, BLOCK_TOKENS).T.copy()
    )
    messages = np.empty_like(blocks)
    initial_state = np.zeros(blocks.shape[1])
    while True:
        state = initial_state
        for message, token_odds in zip(messages, blocks, strict=True):
            np.divide(
                potentials[0, 1] + potentials[1, 1] * state,
                potentials[0, 0] + potentials[1, 0] * state,
                message,
            )
            state = message * token_odds
        next_initial_state = np.append(0.0, state[:-1])
        if np.allclose(next_initial_state, initial_state, rtol=1e-12, atol=0):
            return messages.T.ravel()[: len(odds)]
        initial_state = next_initial_state
