"""A log-bilinear trigram model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding units are multiplied by their position matrices and summed into
a predicted vector. A unit's score is the dot product of its embedding with that vector, plus its
bias and its log frequency. The untrained model therefore approximates the unigram model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from bookgauge.llm.calibration import sigmoid

# Noise samples per observed unit, and the number of examples that share one set of samples.
NUM_NOISE_SAMPLES = 16
NOISE_GROUP_SIZE = 32

LEARNING_RATE = 0.1

# Precision of the Gaussian prior (L2 regularisation), which prevents overfitting a small corpus.
PRIOR_PRECISION = 8.0


@dataclass(frozen=True)
class LogBilinear:
    """`frequencies` is the noise distribution, and `weights` holds all parameters in one array."""

    frequencies: np.ndarray
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, dimensions: int) -> LogBilinear:
        """Initialise a model with small random embeddings, identity matrices and zero biases."""
        n_params = (2 * len(frequencies) + 2 * dimensions) * dimensions + len(
            frequencies
        )
        weights = np.random.default_rng(0).normal(0, 0.05, n_params).astype(np.float32)
        model = cls(frequencies, dimensions, weights)
        _, _, matrices, biases = model._parts(weights)
        matrices[:], biases[:] = np.tile(np.eye(dimensions), (2, 1)), 0
        return model

    def train(
        self,
        trigrams: np.ndarray,
        grad_sq_sums: np.ndarray,
        corpus_tokens: int,
        batch_size: int,
        rng: np.random.Generator,
    ) -> None:
        """Run one shuffled epoch of AdaGrad over rows of (second last, last, next) units.

        Updates the weights and `grad_sq_sums`, their accumulated squared gradients, in place.
        """
        shuffled = trigrams.take(rng.permutation(len(trigrams)), axis=0)
        for start in range(0, len(shuffled), batch_size):
            batch = shuffled[start : start + batch_size]
            draws = rng.random((-(-len(batch) // NOISE_GROUP_SIZE), NUM_NOISE_SAMPLES))
            gradient = self.gradient(batch, self._noise_bounds.searchsorted(draws))
            gradient -= (
                np.float32(PRIOR_PRECISION * len(batch) / corpus_tokens) * self.weights
            )
            grad_sq_sums += np.square(gradient)
            self.weights[:] += LEARNING_RATE * gradient / np.sqrt(grad_sq_sums)

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the NCE log-likelihood gradient for observed units against their group's noise."""
        contexts, targets, matrices, biases = self._parts(self.weights)
        history = trigrams[:, :2]
        observed = trigrams[:, 2]
        batch_size, dim = len(trigrams), self.dimensions
        log_k = np.float32(np.log(NUM_NOISE_SAMPLES))

        inputs = contexts.take(history, axis=0).reshape(batch_size, 2 * dim)
        grouped = np.zeros((len(noise), NOISE_GROUP_SIZE, dim), self.weights.dtype)
        predicted = np.matmul(
            inputs, matrices, out=grouped.reshape(-1, dim)[:batch_size]
        )
        true_vectors = targets.take(observed, axis=0)
        noise_vectors = targets.take(noise, axis=0)
        true_scores = np.einsum("nd,nd->n", predicted, true_vectors) + biases[observed]
        noise_scores = (
            grouped @ noise_vectors.transpose(0, 2, 1) + biases[noise][:, None]
        )

        d_true = sigmoid(log_k - true_scores)
        d_noise = -sigmoid(noise_scores - log_k)
        d_noise.reshape(-1, NUM_NOISE_SAMPLES)[batch_size:] = 0
        d_predicted = (
            d_true[:, None] * true_vectors
            + (d_noise @ noise_vectors).reshape(-1, dim)[:batch_size]
        )

        gradient = np.zeros_like(self.weights)
        d_contexts, d_targets, d_matrices, d_biases = self._parts(gradient)
        self._add_rows(d_contexts, history, d_predicted @ matrices.T)
        self._add_rows(d_targets, observed, d_true[:, None] * predicted)
        self._add_rows(d_targets, noise, d_noise.transpose(0, 2, 1) @ grouped)
        d_matrices[:] = inputs.T @ d_predicted
        d_biases += np.bincount(observed, d_true, len(biases))
        d_biases += np.bincount(
            noise.ravel(), np.einsum("gnk->gk", d_noise).ravel(), len(biases)
        )
        return gradient

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each next unit, normalised over all units."""
        lag2_logits, lag1_logits, log_normalisers = self._tables
        second_last, last, observed = trigrams.T
        return (
            lag2_logits[second_last, observed]
            + lag1_logits[last, observed]
            - log_normalisers[second_last, last]
        )

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Precompute the logits from each context position and every context's log-normaliser.

        The logits are additive, so their exponentials multiply, and one matrix product sums over
        all next units for all contexts. The result is cached, so the weights must not change later.
        """
        contexts, targets, matrices, biases = self._parts(self.weights)
        lag2_logits, lag1_logits = (
            contexts @ matrix @ targets.T for matrix in np.split(matrices, 2)
        )
        lag1_logits += biases + np.log(self.frequencies).astype(np.float32)
        for logits in (lag2_logits, lag1_logits):
            logits -= logits.max(axis=1, keepdims=True)
        normalisers = np.exp(lag2_logits) @ np.exp(lag1_logits).T
        return lag2_logits, lag1_logits, np.log(normalisers, out=normalisers)

    @cached_property
    def _noise_bounds(self) -> np.ndarray:
        return np.cumsum(self.frequencies)[:-1]

    def _parts(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the context and target embeddings, position matrices, and biases."""
        n_units = len(self.frequencies)
        vectors = weights[:-n_units].reshape(-1, self.dimensions)
        return (
            vectors[:n_units],
            vectors[n_units : 2 * n_units],
            vectors[2 * n_units :],
            weights[-n_units:],
        )

    def _add_rows(
        self, table: np.ndarray, indices: np.ndarray, updates: np.ndarray
    ) -> None:
        """Scatter-add `updates` into `table[indices]`. `np.add.at` is slow on unpickled arrays."""
        flat_indices = self._cells.take(indices, axis=0).ravel()
        table += np.bincount(flat_indices, updates.ravel(), table.size).reshape(
            table.shape
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        return np.arange(len(self.frequencies) * self.dimensions).reshape(
            -1, self.dimensions
        )
