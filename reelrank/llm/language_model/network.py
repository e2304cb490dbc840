"""A class-factored log-bilinear language model, trained by noise-contrastive estimation (NCE).

The model (Mnih and Hinton, 2007) predicts a vector from the embeddings of the preceding symbols, with one
matrix per position, and scores a target by the dot product with its output vector. The score is added to the
target's log unigram probability, so training starts from the unigram model. A symbol is predicted in two steps,
its class and then its index within the class, so exact normalisation takes only two small matrix products.
"""

from dataclasses import dataclass

import numpy as np

from reelrank.operators.arrays import groups
from reelrank.operators.sums import sum_by_label

# Each target uses the other targets in a tile of this size as its noise samples.
TILE_SIZE = 16
LEARNING_RATE = 0.15
POSITIONS_PER_CHUNK = 1 << 16
LOGITS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Symbol ``s`` is in class ``s // class_size``; the id ``symbols`` marks the start of a text."""

    classes: int = 64
    class_size: int = 128
    dimensions: int = 16
    context: int = 3

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size


class Network:
    """Embeddings, context matrices, class vectors and symbol vectors, stored as views of one weight matrix."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.shape, self.weights = config, weights
        bounds = np.cumsum(
            [config.symbols + 1, config.context * config.dimensions, config.classes]
        )
        (
            self.embeddings,
            self.context_matrices,
            self.class_vectors,
            self.symbol_vectors,
        ) = np.split(weights, bounds)

    @classmethod
    def untrained(cls, config: NetworkConfig, seed: int) -> "Network":
        """Initialise a unigram model: output vectors are zero, and a context is the mean of its random embeddings."""
        embeddings = 0.1 * np.random.default_rng(seed).standard_normal(
            (config.symbols + 1, config.dimensions)
        )
        context_matrices = (
            np.tile(np.eye(config.dimensions), (config.context, 1)) / config.context
        )
        output_vectors = np.zeros((config.classes + config.symbols, config.dimensions))
        return cls(
            config,
            np.vstack([embeddings, context_matrices, output_vectors]).astype(
                np.float32
            ),
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray, unigram_counts: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, with ``unigram_counts`` as the prior."""
        unigram_counts = unigram_counts.reshape(self.shape.classes, -1)
        class_vectors = _add_log_prior(self.class_vectors, unigram_counts.sum(axis=1))
        symbol_vectors = _add_log_prior(
            self.symbol_vectors.reshape(*unigram_counts.shape, -1), unigram_counts
        )
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), POSITIONS_PER_CHUNK):
            chunk = slice(start, start + POSITIONS_PER_CHUNK)
            predicted = self._predict(contexts[chunk])[1]
            classes, indices = np.divmod(targets[chunk], self.shape.class_size)
            log_probs[chunk] = _log_softmax_at(class_vectors, predicted, classes)
            for class_id, rows in groups(classes.astype(np.uint16)):
                log_probs[start + rows] += _log_softmax_at(
                    symbol_vectors[class_id], predicted[rows], indices[rows]
                )
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed NCE loss for a shuffled batch whose size is a multiple of ``TILE_SIZE``.

        The noise samples for a position are the other targets in its tile (Oualil and Klakow, 2017). They
        follow the unigram distribution, which therefore cancels against the model's own unigram term.
        """
        inputs, predicted = self._predict(contexts)
        classes = (targets // self.shape.class_size).astype(np.uint16)
        d_predicted, d_classes = _contrastive_gradients(
            predicted, self.class_vectors, classes, np.zeros_like(classes)
        )
        order = np.argsort(classes, kind="stable")
        d_sorted, d_symbols = _contrastive_gradients(
            predicted[order], self.symbol_vectors, targets[order], classes[order]
        )
        d_predicted[order] += d_sorted
        d_predicted[:, -1] = 0
        d_inputs = (d_predicted @ self.context_matrices.T).reshape(
            -1, self.shape.dimensions
        )
        d_embeddings = sum_by_label(d_inputs, contexts.ravel(), len(self.embeddings))
        return np.vstack([d_embeddings, inputs.T @ d_predicted, d_classes, d_symbols])

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's concatenated embeddings and predicted vector, whose last entry is 1 for the bias."""
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ self.context_matrices
        predicted[:, -1] = 1
        return inputs, predicted


class AdaGradTrainer:
    """Train a copy of a network with AdaGrad. Batches start small for fast early progress and grow for throughput."""

    SMALLEST_BATCH, LARGEST_BATCH, STEPS_PER_GROWTH = 1024, 8192, 64

    def __init__(self, network: Network, rng: np.random.Generator):
        self.network = Network(network.shape, network.weights.copy())
        self.generator = rng
        self.squares = np.ones_like(network.weights)
        self.positions = 0

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the shuffled positions, repeating a few to pad the last tile."""
        remaining = np.resize(
            self.generator.permutation(len(targets)),
            -(-len(targets) // TILE_SIZE) * TILE_SIZE,
        )
        while len(remaining):
            batch_size = np.clip(
                self.positions // self.STEPS_PER_GROWTH,
                self.SMALLEST_BATCH,
                self.LARGEST_BATCH,
            )
            batch, remaining = np.split(
                remaining, [batch_size // TILE_SIZE * TILE_SIZE]
            )
            gradient = self.network.gradient(contexts[batch], targets[batch])
            self.squares += gradient * gradient
            self.network.weights -= LEARNING_RATE * gradient / np.sqrt(self.squares)
            self.positions += len(batch)


def _contrastive_gradients(
    predicted: np.ndarray, table: np.ndarray, targets: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the NCE gradients for ``predicted`` and ``table``, using targets in the same tile and group as noise."""
    tiles, vectors = (
        rows.reshape(-1, TILE_SIZE, table.shape[1])
        for rows in (predicted, table.take(targets, axis=0))
    )
    group_ids = group_ids.reshape(-1, TILE_SIZE)
    same_group = (group_ids[:, :, None] == group_ids[:, None, :]).astype(np.float32)
    num_noise_samples = same_group @ np.ones((TILE_SIZE, 1), np.float32) - 1
    odds = np.exp(np.clip(tiles @ vectors.transpose(0, 2, 1), -30, 30))
    d_logits = same_group * odds / (odds + num_noise_samples) - np.eye(
        TILE_SIZE, dtype=np.float32
    )
    d_vectors = (d_logits.transpose(0, 2, 1) @ tiles).reshape(predicted.shape)
    return (d_logits @ vectors).reshape(predicted.shape), sum_by_label(
        d_vectors, targets, len(table)
    )


def _add_log_prior(vectors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a copy of the output vectors with the log of the normalised ``counts`` added to their biases."""
    vectors = vectors.copy()
    vectors[..., -1] += np.log(counts / counts.sum(axis=-1, keepdims=True))
    return vectors


def _log_softmax_at(
    vectors: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    log_probs = np.empty(len(targets), np.float32)
    chunk_size = max(1, LOGITS_PER_CHUNK // len(vectors))
    for start in range(0, len(targets), chunk_size):
        chunk = slice(start, start + chunk_size)
        logits = vectors @ predicted[chunk].T
        logits -= logits.max(axis=0)
        log_probs[chunk] = logits[targets[chunk], np.arange(logits.shape[1])]
        log_probs[chunk] -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return log_probs
