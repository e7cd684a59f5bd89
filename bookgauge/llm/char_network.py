"""A small character-level convolutional network for classifying a string in context.

Characters are embedded and convolved. The filter outputs are mean-pooled separately over the left
context, the string itself and the right context, and a hidden layer maps the three pooled vectors
and the string's length to a margin. Strings are never truncated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bookgauge.llm.calibration import sigmoid
from bookgauge.llm.ragged import RaggedArray
from bookgauge.llm.words import to_code_points

# Vocabulary size. All non-ASCII characters map to the last ASCII code.
SYMBOLS = 128
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 24

# Maximum number of positions convolved at once.
TILE = 1 << 15

Tile = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Snippet(NamedTuple):
    """A string with its left and right context."""

    before: str
    value: str
    after: str


class CharNetwork(NamedTuple):
    """The network's weights, in layer order."""

    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    hidden: np.ndarray
    hidden_biases: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharNetwork:
        """Initialise random weights, with character classes in the first embedding dimensions."""
        embeddings = rng.normal(0, 0.3, (SYMBOLS, EMBEDDING))
        for code, character in enumerate(map(chr, range(SYMBOLS))):
            class_flags = character.islower(), character.isupper(), character.isdigit()
            embeddings[code, :4] = *class_flags, character.isspace()
        weights = (
            embeddings,
            rng.normal(0, 0.3, (KERNEL * EMBEDDING, FILTERS)),
            np.zeros(FILTERS),
            rng.normal(0, 0.15, (3 * FILTERS + 1, HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0, 0.2, HIDDEN),
        )
        return cls(*(layer.astype(np.float32) for layer in weights))

    def margins(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the uncalibrated log-odds that each snippet's value is in the positive class."""
        segments = encode_snippets(snippets)
        features = _pool_features(self._sums(segments, self._tiles(segments)), segments)
        return self._activations(features) @ self.output

    def gradients(self, segments: RaggedArray, is_positive: np.ndarray) -> CharNetwork:
        """Compute the gradient of the mean logistic loss over a batch of encoded snippets."""
        # Cache only a single tile. Larger inputs are recomputed in the backward pass to save memory.
        cached_tiles = (
            list(self._tiles(segments)) if len(segments.values) <= TILE else None
        )
        features = _pool_features(
            self._sums(segments, cached_tiles or self._tiles(segments)), segments
        )
        activations = self._activations(features)

        d_margins = (sigmoid(activations @ self.output) - is_positive) / len(
            is_positive
        )
        d_hidden = np.outer(d_margins, self.output) * (activations > 0)
        d_means = (d_hidden @ self.hidden[:-1].T).reshape(-1, FILTERS)
        d_sums = (d_means / segments.lengths[:, None]).astype(self.kernels.dtype)
        d_embeddings = d_kernels = d_biases = 0
        for segment_ids, windows, inputs, conv_outputs in cached_tiles or self._tiles(
            segments
        ):
            d_conv_outputs, symbols = (
                d_sums[segment_ids] * (conv_outputs > 0),
                windows.ravel(),
            )
            d_inputs = (d_conv_outputs @ self.kernels.T).reshape(-1, EMBEDDING)
            d_embeddings += np.column_stack(
                [np.bincount(symbols, d, SYMBOLS) for d in d_inputs.T]
            )
            d_kernels += inputs.T @ d_conv_outputs
            d_biases += d_conv_outputs.sum(axis=0)
        return CharNetwork(
            d_embeddings,
            d_kernels,
            d_biases,
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_margins,
        )

    def _tiles(self, segments: RaggedArray) -> Iterator[Tile]:
        """Yield each tile's segment ids, context windows, and convolution inputs and outputs."""
        segment_ids = segments.owners()
        for offset in range(0, len(segment_ids), TILE):
            positions = np.arange(offset, min(offset + TILE, len(segment_ids)))
            windows = _context_windows(segments, segment_ids, positions)
            yield segment_ids[positions], windows, *self._convolve(windows)

    def _sums(self, segments: RaggedArray, tiles: Iterable[Tile]) -> np.ndarray:
        sums = np.zeros((len(segments), FILTERS), self.kernels.dtype)
        for segment_ids, _, _, conv_outputs in tiles:
            unique_ids, starts = np.unique(segment_ids, return_index=True)
            sums[unique_ids] += np.add.reduceat(conv_outputs, starts)
        return sums

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        return inputs, np.maximum(inputs @ self.kernels + self.kernel_biases, 0)

    def _activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_biases, 0)


def train_network(
    snippets: Sequence[Snippet],
    is_positive: np.ndarray,
    num_steps: int = 700,
    batch_size: int = 64,
) -> CharNetwork:
    """Train a network with Adam on random mini-batches, with learning rate decay and a fixed seed."""
    rng = np.random.default_rng(0)
    network = CharNetwork.untrained(rng)
    batches = [rng.integers(len(snippets), size=batch_size) for _ in range(num_steps)]
    return _run_gradient_descent(
        network, encode_snippets(snippets), is_positive, batches, 0.02
    )


def fine_tune_network(
    start: CharNetwork,
    snippets: Sequence[Snippet],
    is_positive: np.ndarray,
    learning_rate: float,
    min_steps: int = 300,
    batch_size: int = 64,
) -> CharNetwork:
    """Fine-tune a copy of `start` over full shuffled epochs, so that every snippet is used."""
    rng = np.random.default_rng(0)
    steps_per_epoch = ceil(len(snippets) / batch_size)
    epoch_orders = (
        rng.permutation(len(snippets)) for _ in range(ceil(min_steps / steps_per_epoch))
    )
    batches = [
        batch
        for order in epoch_orders
        for batch in np.array_split(order, steps_per_epoch)
    ]
    return _run_gradient_descent(
        start, encode_snippets(snippets), is_positive, batches, learning_rate
    )


def encode_snippets(snippets: Sequence[Snippet]) -> RaggedArray:
    """Encode each snippet as three rows of symbols, delimiting its value with control characters."""
    segments = [
        segment
        for b, v, a in snippets
        for segment in (f"{b}\x02", v or " ", f"\x03{a}")
    ]
    code_points = to_code_points(pa.array(segments, pa.large_string()))
    return RaggedArray(
        np.minimum(code_points.values, SYMBOLS - 1).astype(np.uint8),
        code_points.offsets,
    )


def _run_gradient_descent(
    start: CharNetwork,
    segments: RaggedArray,
    is_positive: np.ndarray,
    batches: list[np.ndarray],
    peak_lr: float,
) -> CharNetwork:
    network = CharNetwork(*(layer.copy() for layer in start))
    num_steps = len(batches)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        batch_segments = segments.take((3 * batch[:, None] + np.arange(3)).ravel())
        gradients = network.gradients(batch_segments, is_positive[batch])
        step_size = (
            peak_lr
            * (1 - step / (num_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _context_windows(
    segments: RaggedArray, segment_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the window of symbols around each position, with edge padding at snippet boundaries."""
    first_segment = segment_ids[positions, None] // 3 * 3
    window_indices = positions[:, None] + np.arange(KERNEL) - KERNEL // 2
    clipped_indices = np.clip(
        window_indices,
        segments.offsets[first_segment],
        segments.offsets[first_segment + 3] - 1,
    )
    return segments.values[clipped_indices].astype(np.intp)


def _pool_features(sums: np.ndarray, segments: RaggedArray) -> np.ndarray:
    means = (sums / segments.lengths[:, None]).reshape(-1, 3 * FILTERS)
    return np.column_stack([means, np.tanh(segments.lengths[1::3] / 16 - 1)]).astype(
        sums.dtype
    )
