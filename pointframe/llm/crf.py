"""A linear-chain conditional random field that tags words as inside or outside a span.

With two labels, a word's feature weights sum to the log-odds of *inside*, and the transitions reduce
to a single weight, ``cohesion``, for two adjacent inside words. A word's features are its surface
form and its prefixes, so inflected forms share the weights learned for their stem.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from pointframe.llm.arrays import scan
from pointframe.llm.words import Words

PREFIX_SIZES = (3, 4, 5, 6, 7)

_LARGEST_LOG_ODDS = 30
_ITERATIONS = 80
_FIRST_STEP = 0.1
_LARGEST_STEP = 1.0
_REGULARIZATION, _SMALLEST_WEIGHT = 0.1, 0.02


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF whose pruned feature weights are indexed by feature hash."""

    weights: pd.Series
    bias: float
    cohesion: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is inside a span, given its full text."""
        features = words.vocabulary.prefix_hashes(PREFIX_SIZES)
        weights = np.append(self.weights.to_numpy(), 0.0)[
            self.weights.index.get_indexer(features.ravel())
        ]
        log_odds = self.bias + weights.reshape(features.shape).sum(axis=0)
        return forward_backward(
            log_odds[words.entries], words.continues(), self.cohesion
        )[0]


def forward_backward(
    log_odds: np.ndarray, has_previous: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word is inside, and that both it and the previous word are."""
    odds = np.exp(log_odds.clip(-_LARGEST_LOG_ODDS, _LARGEST_LOG_ODDS))
    transition_factor = np.exp(transition_weight)

    def step(
        neighbour_odds: np.ndarray, word_odds: np.ndarray, has_neighbour: np.ndarray
    ) -> np.ndarray:
        neighbour_odds = neighbour_odds * has_neighbour
        return (
            word_odds * (1 + transition_factor * neighbour_odds) / (1 + neighbour_odds)
        )

    forward = scan(step, np.zeros(()), odds, has_previous)
    backward = scan(step, np.zeros(()), odds[::-1], np.roll(has_previous, -1)[::-1])[
        ::-1
    ]
    prev_forward = np.roll(forward, 1) * has_previous
    pair_score = transition_factor * prev_forward * backward
    normalizer = 1 + prev_forward + backward + pair_score
    return (backward + pair_score) / normalizer, pair_score / normalizer


def fit_tagger(
    words: Words, is_inside: np.ndarray, train_mask: np.ndarray
) -> SpanTagger:
    """Fit a tagger by maximizing the regularized likelihood with resilient propagation (Rprop).

    Only words selected by ``train_mask`` are used, and each contiguous run of them is a separate chain.
    """
    has_previous = (words.continues() & np.roll(train_mask, 1))[train_mask]
    labels = is_inside[train_mask]
    vocab_ids, vocab_indices = np.unique(words.entries[train_mask], return_inverse=True)
    hashes = words.vocabulary.prefix_hashes(PREFIX_SIZES)[:, vocab_ids]
    feature_ids, unique_hashes = pd.factorize(hashes.ravel())
    n_inside_pairs = np.count_nonzero(labels & np.roll(labels, 1) & has_previous)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias = parameters[0]
        transition_weight = parameters[1]
        weights = parameters[2:]
        log_odds = bias + weights[feature_ids].reshape(hashes.shape).sum(axis=0)
        inside_probs, pair_probs = forward_backward(
            log_odds[vocab_indices], has_previous, transition_weight
        )
        residuals = np.bincount(vocab_indices, labels - inside_probs, len(vocab_ids))
        feature_grads = np.bincount(
            feature_ids, np.tile(residuals, len(hashes)), len(unique_hashes)
        )
        return (
            np.concatenate(
                [[residuals.sum(), n_inside_pairs - pair_probs.sum()], feature_grads]
            )
            - _REGULARIZATION * parameters
        )

    parameters, prev_direction = np.zeros(len(unique_hashes) + 2), np.zeros(
        len(unique_hashes) + 2
    )
    parameters[0] = np.log(
        (np.count_nonzero(labels) + 0.01) / (np.count_nonzero(~labels) + 1)
    )
    step_sizes = np.full(len(parameters), _FIRST_STEP)
    for _ in range(_ITERATIONS):
        direction = np.sign(compute_gradient(parameters))
        sign_changed = direction * prev_direction < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_changed, direction * prev_direction > 0], [0.5, 1.2], 1),
            _LARGEST_STEP,
        )
        prev_direction = direction * ~sign_changed
        parameters += prev_direction * step_sizes
    weights = pd.Series(parameters[2:], unique_hashes)
    return SpanTagger(
        weights[weights.abs() >= _SMALLEST_WEIGHT], *map(float, parameters[:2])
    )
