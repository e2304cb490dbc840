"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Each word is represented by its embedding concatenated with the sum of its character n-gram embeddings. Two GRUs
(Cho et al., 2014) encode a window in both directions, attention pools their hidden states, and a linear layer
outputs the logit. Sequence arrays have axes (step, direction, unit, window), so both directions share each matmul.
"""

import numpy as np

from reelrank.operators.sums import sum_by_label

EMBEDDING_DIM = 6
HIDDEN_UNITS = 12
# Scale down a word's ten n-gram embeddings so they don't dominate the word embedding.
NGRAM_WEIGHT = np.float32(0.4)

Weights = dict[str, np.ndarray]


def init_weights(feature_scores: np.ndarray, rng: np.random.Generator) -> Weights:
    """Initialise the network weights, setting the first embedding dimension to ``feature_scores``."""
    embeddings = np.zeros((len(feature_scores) + 1, EMBEDDING_DIM))
    embeddings[:-1, 0] = feature_scores
    weights = {
        "embeddings": embeddings,
        "input": rng.normal(0, 0.3, (2, 3 * HIDDEN_UNITS, 2 * EMBEDDING_DIM + 1)),
        "recurrent": rng.normal(0, 0.1, (2, 3 * HIDDEN_UNITS, HIDDEN_UNITS)),
        "attention": np.zeros(2 * HIDDEN_UNITS),
        "output": np.zeros(2 * HIDDEN_UNITS),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def embed(weights: Weights, feature_ids: np.ndarray) -> np.ndarray:
    """Return one input vector per word, plus a final row for padding.

    Each vector holds the word embedding, the weighted sum of its n-gram embeddings and a constant 1 for the gate
    biases. ``feature_ids`` indexes the embedding table, whose last row (-1) stays zero for unknown features.
    """
    vectors = np.zeros(
        (len(feature_ids) + 1, 2 * EMBEDDING_DIM + 1), weights["embeddings"].dtype
    )
    feature_embeddings = (
        weights["embeddings"].take(column, axis=0) for column in feature_ids.T
    )
    vectors[:-1, :EMBEDDING_DIM], vectors[:, -1] = next(feature_embeddings), 1
    vectors[:-1, EMBEDDING_DIM:-1] = NGRAM_WEIGHT * sum(feature_embeddings)
    return vectors


class ForwardPass:
    """Computes ``logits`` for a batch of windows. ``word_indices`` indexes ``vectors``, with -1 for padding."""

    def __init__(
        self,
        weights: Weights,
        vectors: np.ndarray,
        word_indices: np.ndarray,
        training: bool = False,
    ):
        self.weights = weights
        self.words = len(vectors) - 1
        self.grid = word_indices
        bidirectional_indices = np.stack([word_indices, word_indices[::-1]], axis=1)
        self.present = (bidirectional_indices >= 0)[:, :, None].astype(vectors.dtype)
        self.inputs = vectors.take(bidirectional_indices, axis=0)
        self.states = np.zeros(
            (len(word_indices) + 1, 2, HIDDEN_UNITS, word_indices.shape[1]),
            vectors.dtype,
        )
        self.steps = []
        for step, state in enumerate(self.states[:-1]):
            input_proj = weights["input"] @ self.inputs[step].mT
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, HIDDEN_UNITS:] + hidden_proj[:, HIDDEN_UNITS:]
            )
            reset = gates[:, :HIDDEN_UNITS]
            update = gates[:, HIDDEN_UNITS:]
            candidate = np.tanh(
                input_proj[:, :HIDDEN_UNITS] + reset * hidden_proj[:, :HIDDEN_UNITS]
            )
            np.add(
                state,
                self.present[step] * update * (candidate - state),
                out=self.states[step + 1],
            )
            if training:
                self.steps.append((gates, candidate, hidden_proj[:, :HIDDEN_UNITS]))

        self.outputs = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        scores = weights["attention"] @ self.outputs
        attention = np.exp(scores - scores.max(axis=0)) * (word_indices >= 0)
        self.attention = attention / np.maximum(
            attention.sum(axis=0), np.finfo(np.float32).tiny
        )
        # Pooling commutes with the linear output layer, which is cheaper to apply first.
        self.values = weights["output"] @ self.outputs
        self.logits = (self.attention * self.values).sum(axis=0) + weights["bias"]

    def gradients(self, d_logits: np.ndarray, feature_ids: np.ndarray) -> Weights:
        """Backpropagate ``d_logits`` through time and return the weight gradients. Requires ``training=True``."""
        weights = self.weights
        d_values = self.attention * d_logits
        d_scores = d_values * (self.values - self.logits + weights["bias"])
        d_outputs = weights["output"][:, None] * d_values[:, None]
        d_outputs += weights["attention"][:, None] * d_scores[:, None]
        d_states = np.stack(
            [d_outputs[:, :HIDDEN_UNITS], d_outputs[::-1, HIDDEN_UNITS:]], axis=1
        )

        # Partial derivatives of the new state w.r.t. the pre-activations and the previous state, for all steps at once.
        gates, candidates, hidden_proj = map(np.stack, zip(*self.steps))
        reset = gates[:, :, :HIDDEN_UNITS]
        update = gates[:, :, HIDDEN_UNITS:]
        prev_states = self.states[:-1]
        masked_update = self.present * update
        candidate_deriv = masked_update * (1 - candidates**2)
        gate_derivs = [
            candidate_deriv * hidden_proj * reset * (1 - reset),
            masked_update * (candidates - prev_states) * (1 - update),
        ]
        d_hidden_proj = np.stack([candidate_deriv * reset, *gate_derivs], axis=2)
        carry_gate = 1 - masked_update
        proj_shape = (2, 3 * HIDDEN_UNITS, -1)
        for step in reversed(range(len(self.grid))):
            d_hidden_proj[step] *= d_states[step, :, None]
            if step:
                d_state_via_gates = weights["recurrent"].mT @ d_hidden_proj[
                    step
                ].reshape(proj_shape)
                d_states[step - 1] += (
                    d_states[step] * carry_gate[step] + d_state_via_gates
                )
        d_input_proj = (
            np.stack([candidate_deriv, *gate_derivs], axis=2) * d_states[:, :, None]
        ).reshape(len(carry_gate), *proj_shape)

        d_inputs = d_input_proj.mT @ weights["input"]
        return {
            "embeddings": self._to_embeddings(
                d_inputs[:, 0] + d_inputs[::-1, 1], feature_ids
            ),
            "input": (d_input_proj @ self.inputs).sum(axis=0),
            "recurrent": (
                d_hidden_proj.reshape(d_input_proj.shape) @ prev_states.mT
            ).sum(axis=0),
            "attention": np.einsum("tuw,tw->u", self.outputs, d_scores),
            "output": np.einsum("tuw,tw->u", self.outputs, d_values),
            "bias": d_logits.sum(keepdims=True),
        }

    def _to_embeddings(
        self, d_inputs: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        d_vectors = sum_by_label(
            d_inputs[self.grid >= 0], self.grid[self.grid >= 0], self.words
        )
        d_word_and_ngrams = np.stack(
            [
                d_vectors[:, :EMBEDDING_DIM],
                NGRAM_WEIGHT * d_vectors[:, EMBEDDING_DIM:-1],
            ],
            axis=1,
        )
        rows, columns = np.nonzero(feature_ids >= 0)
        d_features = d_word_and_ngrams[rows, np.minimum(columns, 1)]
        return sum_by_label(
            d_features, feature_ids[rows, columns], len(self.weights["embeddings"])
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5
