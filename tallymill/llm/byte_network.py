"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks so that every window of `KERNEL_BYTES` bytes falls within
one chunk. Bytes are embedded, convolved and max-pooled over the chunk, and a hidden layer maps the
pooled features to the chunk's logit. The text's logit is the length-weighted mean of these.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.support.ragged import Ragged, lengths_to_offsets, concat_ranges

CHUNK_BYTES = 128
KERNEL_BYTES = 5
STRIDE = CHUNK_BYTES - KERNEL_BYTES + 1

# Pads a text's last chunk. This byte never occurs in UTF-8.
PADDING = 0xFF

# Inference batch size, chosen so that the feature maps fit in the CPU cache.
_CHUNKS_PER_STEP = 32


@dataclass(frozen=True)
class Chunks:
    """Chunked texts: one row of bytes per chunk in ``content``, chunks per text in ``counts``."""

    content: np.ndarray
    counts: np.ndarray

    @classmethod
    def cover(cls, texts: Ragged) -> Self:
        """Split texts into chunks covering every byte. An empty text gets one chunk of padding."""
        counts = np.maximum(-(-texts.lengths // STRIDE), 1)
        starts = np.repeat(texts.offsets[:-1], counts) + STRIDE * concat_ranges(
            0, counts
        )
        remaining_bytes = np.repeat(texts.offsets[1:], counts) - starts
        content = sliding_window_view(
            np.pad(texts.values, (0, CHUNK_BYTES)), CHUNK_BYTES
        )[starts]
        content[np.arange(CHUNK_BYTES) >= remaining_bytes[:, None]] = PADDING
        return cls(content, counts)

    def spaced(
        self, text_indices: np.ndarray, max_chunks: int, phase: float = 0.5
    ) -> "Chunks":
        """Sample up to ``max_chunks`` evenly spaced chunks from each selected text."""
        counts = self.counts[text_indices]
        sample_counts = np.minimum(counts, max_chunks)
        positions = (concat_ranges(0, sample_counts) + phase) * np.repeat(
            counts / sample_counts, sample_counts
        )
        offsets = np.repeat(
            lengths_to_offsets(self.counts)[text_indices], sample_counts
        )
        return Chunks(self.content[offsets + positions.astype(np.int64)], sample_counts)

    def weights(self) -> np.ndarray:
        """Return each chunk's length-based weight, normalized to sum to 1 per text."""
        sizes = np.maximum((self.content[:, :STRIDE] != PADDING).sum(axis=1), 1)
        return sizes / np.repeat(self.sum_per_text(sizes), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-chunk values for each text."""
        return Ragged(values, lengths_to_offsets(self.counts)).sums()


class ByteNetwork(NamedTuple):
    """Network parameters, ordered from input to output. Gradients use the same structure."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, seed: int, embedding: int = 8, filters: int = 32, hidden: int = 32
    ) -> Self:
        """Initialize random weights with a zeroed output layer, so that every text scores 0.5."""
        rng = np.random.default_rng(seed)
        fan_in = KERNEL_BYTES * embedding
        params = [
            rng.normal(0, 0.5, (256, embedding)),
            rng.normal(0, fan_in**-0.5, (fan_in, filters)),
            rng.normal(0, filters**-0.5, (filters, hidden)),
            *map(np.zeros, (hidden, hidden, 1)),
        ]
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = np.empty(
            (len(chunks.content), self.filters.shape[1]), self.filters.dtype
        )
        for start in range(0, len(pooled), _CHUNKS_PER_STEP):
            batch = slice(start, start + _CHUNKS_PER_STEP)
            pooled[batch] = self._responses(chunks.content[batch]).max(axis=2).T
        return self._combine(self._activations(pooled), chunks)

    def gradient(self, chunks: Chunks, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss over the texts."""
        feature_maps = self._responses(chunks.content)
        max_positions = feature_maps.argmax(axis=2).T
        pooled = feature_maps.max(axis=2).T
        activations = self._activations(pooled)
        errors = (self._combine(activations, chunks) - labels) / len(labels)

        grad_logits = (np.repeat(errors, chunks.counts) * chunks.weights()).astype(
            pooled.dtype
        )
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max pooling propagates gradients only to the bytes in each filter's argmax window.
        windows = sliding_window_view(chunks.content, KERNEL_BYTES, axis=1)
        argmax_bytes = windows[np.arange(len(max_positions))[:, None], max_positions]
        argmax_inputs = self.embeddings[argmax_bytes].reshape(*max_positions.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            argmax_bytes.size, -1
        )
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(argmax_bytes.ravel(), grad, 256)
                    for grad in grad_inputs.T
                ],
                axis=1,
            ),
            np.einsum("cfi,cf->if", argmax_inputs, grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, content: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, with shape (filters, chunks, positions)."""
        embedded = self.embeddings.take(content, axis=0).reshape(len(content), -1)
        inputs = sliding_window_view(embedded, len(self.filters), axis=1)
        inputs = inputs[:, :: self.embeddings.shape[1]].reshape(-1, len(self.filters))
        return (self.filters.T @ inputs.T).reshape(-1, len(content), STRIDE)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _combine(self, activations: np.ndarray, chunks: Chunks) -> np.ndarray:
        chunk_logits = activations @ self.output + self.output_bias
        return 0.5 + 0.5 * np.tanh(
            chunks.sum_per_text(chunk_logits * chunks.weights()) / 2
        )


def train(
    chunks: Chunks,
    labels: np.ndarray,
    num_steps: int,
    seed: int = 0,
    batch_size: int = 48,
    chunks_per_text: int = 4,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train a network with Adam and linear learning rate decay, resampling chunks at each step."""
    network = ByteNetwork.untrained(seed)
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        text_indices = rng.integers(len(labels), size=batch_size)
        batch = chunks.spaced(
            text_indices, chunks_per_text, phase=rng.uniform(0, 0.999)
        )
        step_size = (
            learning_rate
            * (1 - step / (num_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = network.gradient(batch, labels[text_indices])
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
