"""A small byte-level CNN text classifier, implemented in numpy.

Each text is split into overlapping chunks. A convolution with max pooling runs over each chunk, and
a hidden layer maps the pooled activations to chunk features, so the model can respond to both the
presence and the absence of a pattern. Features are mean-pooled over all chunks to produce a single
probability, which therefore doesn't drift with text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattledger.llm.arrays import lengths_to_offsets, concat_ranges
from wattledger.llm.texts import TextBatch

CHUNK_BYTES = 128

_STRIDE = 120
_FILTER_WIDTH, _N_FILTERS, _N_FEATURES = 4, 32, 32
_PAD_TOKEN_ID = 256
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.03, 0.01


def chunk_texts(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of token ids per chunk, and the number of chunks per text.

    The last chunk is aligned to the end of its text. Only texts shorter than one chunk are padded.
    """
    last_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // _STRIDE) + 1
    chunk_starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * _STRIDE,
        np.repeat(last_starts, counts),
    )
    data = np.append(texts.data, np.zeros(CHUNK_BYTES, np.uint8))
    chunks = sliding_window_view(data, CHUNK_BYTES)[
        np.repeat(texts.offsets[:-1], counts) + chunk_starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(texts.lengths, counts)[:, None]] = (
        _PAD_TOKEN_ID
    )
    return chunks, counts


@dataclass
class ByteCnn:
    """The model weights, about 140 kB."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteCnn:
        """Initialise a model that predicts 0.5 for every text.

        Filters start with large weights and pooled activations near zero. Together they then measure
        the byte diversity of a chunk, which the model would not learn from a small training set.
        """
        return cls(
            2
            * rng.standard_normal(
                (_FILTER_WIDTH, _PAD_TOKEN_ID + 1, _N_FILTERS), np.float32
            )
            - 2.2,
            0.15
            * _N_FILTERS**-0.5
            * rng.standard_normal((_N_FILTERS, _N_FEATURES), np.float32),
            np.zeros(_N_FEATURES, np.float32),
            np.zeros(_N_FEATURES, np.float32),
            np.zeros(1, np.float32),
        )

    @classmethod
    def fitted(
        cls,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> ByteCnn:
        """Train a model by minimising log loss with Adam. Each minibatch samples a few chunks from random texts."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        offsets = lengths_to_offsets(counts)
        moments = {
            name: np.zeros((2, *weights.shape), np.float32)
            for name, weights in vars(model).items()
        }
        for step in range(1, steps + 1 if len(labels) else 0):
            text_indices = rng.integers(len(labels), size=_TEXTS_PER_STEP)
            n_sampled = np.minimum(counts[text_indices], _CHUNKS_PER_TEXT)
            chunk_indices = np.repeat(offsets[text_indices], n_sampled) + rng.integers(
                np.repeat(counts[text_indices], n_sampled)
            )
            gradients = model.gradients(
                chunks[chunk_indices], n_sampled, labels[text_indices]
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            for name, (first_moment, second_moment) in moments.items():
                weights, gradient = getattr(model, name), getattr(gradients, name)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )
                weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
        return model

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        batch_starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
        pooled = np.concatenate(
            [
                self._convolved(chunks[i : i + _CHUNKS_PER_BATCH]).max(axis=0)
                for i in batch_starts
            ]
        )
        return self._judged(_mean_pool(self._features(pooled), counts))

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> ByteCnn:
        """Compute the gradient of the texts' mean log loss with respect to each weight."""
        activations = self._convolved(chunks)
        pooled = activations.max(axis=0)
        features = self._features(pooled)
        text_features = _mean_pool(features, counts)
        grad_logits = (self._judged(text_features) - labels) / len(labels)

        grad_features = np.outer(np.repeat(grad_logits / counts, counts), self.output)
        grad_preact = grad_features * (1 - np.abs(features)) ** 2
        grad_pooled = (grad_preact @ self.hidden.T).ravel()

        max_positions = (activations == pooled).argmax(axis=0)
        grad_filters = np.empty_like(self.filters)
        for tap, grad_tap in enumerate(grad_filters):
            flat_indices = np.take_along_axis(
                chunks, max_positions + tap, axis=1
            ).astype(int) * _N_FILTERS + np.arange(_N_FILTERS)
            grad_tap.flat = np.bincount(
                flat_indices.ravel(), grad_pooled, grad_tap.size
            )
        grad_output = grad_logits @ text_features
        return ByteCnn(
            grad_filters,
            pooled.T @ grad_preact,
            grad_preact.sum(axis=0),
            grad_output,
            grad_logits.sum(keepdims=True),
        )

    def _convolved(self, chunks: np.ndarray) -> np.ndarray:
        """Compute activations by position, chunk and filter. On one-hot bytes, convolution is a sum of row lookups."""
        token_ids = np.ascontiguousarray(chunks.T, np.intp)
        n_positions = CHUNK_BYTES - _FILTER_WIDTH + 1
        activations = self.filters[0].take(token_ids[:n_positions], axis=0)
        for tap in range(1, _FILTER_WIDTH):
            activations += self.filters[tap].take(
                token_ids[tap : tap + n_positions], axis=0
            )
        return activations

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the hidden layer and softsign. Unlike tanh, it keeps a gradient at the extreme inputs of tiny texts."""
        preact = pooled.astype(np.float64) @ self.hidden + self.hidden_bias
        return preact / (1 + np.abs(preact))

    def _judged(self, text_features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((text_features @ self.output + self.output_bias) / 2)) / 2


def _mean_pool(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Average the chunk features of each text."""
    return np.add.reduceat(features, lengths_to_offsets(counts)[:-1]) / counts[:, None]
