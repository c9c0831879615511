"""Single-layer causal self-attention in NumPy, with backpropagation. Operates on batches of token index windows."""

import math
from dataclasses import dataclass

import numpy as np

# Clipping logits to this magnitude keeps exp() finite and is cheaper than finding and subtracting each row's maximum.
_LOGIT_CLIP = 30.0
_MIN_EXP_SUM = 1e-37


@dataclass(frozen=True)
class AttentionNetwork:
    """The network architecture. Parameters are passed as one flat vector, so they are easy to update and average."""

    inputs: int
    outputs: int
    context: int
    width: int

    def initial_parameters(self, output_bias: np.ndarray) -> np.ndarray:
        """Initialise the weights to small random values, so that ``output_bias`` dominates the first predictions."""
        size = sum(map(math.prod, self._shapes))
        parameters = (
            np.random.default_rng(0)
            .normal(0, 0.4 / math.sqrt(self.width), size)
            .astype(np.float32)
        )
        parameters[-self.outputs :] = output_bias
        return parameters

    def log_probabilities(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Return the log probability of each target where ``mask`` is true, given its window up to that position."""
        *attention_params, w_output, bias = self._split(parameters)
        *_, hidden = self._attend(attention_params, inputs)
        positions = np.flatnonzero(mask)
        target_ids = targets[mask]
        # Regroup the selected tokens into full windows, since many small matrix products are faster than one tall one.
        regrouped = np.resize(
            positions, (len(positions) // self.context + 1, self.context)
        )
        exp_logits, exp_sums = _softmax_terms(
            hidden.reshape(-1, self.width).take(regrouped, axis=0), w_output, bias
        )
        target_exp = exp_logits.take(
            np.arange(len(positions)) * self.outputs + target_ids
        )
        return np.log(
            np.maximum(target_exp / exp_sums.ravel()[: len(positions)], _MIN_EXP_SUM)
        ) + bias.take(target_ids)

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the cross-entropy loss, the negative mean of ``log_probabilities``."""
        *attention_params, w_output, bias = self._split(parameters)
        _, _, w_query, w_key, w_value = attention_params
        embedded, embedded_t, queries, attention, attended, hidden = self._attend(
            attention_params, inputs
        )

        # The gradient with respect to the logits is ``errors`` scaled per row and per column. Applying those scales
        # to the narrow matrices it is multiplied with instead saves two passes over the widest array.
        (errors, exp_sums), column_scale = _softmax_terms(
            hidden, w_output, bias
        ), np.exp(bias)
        target_indices = np.arange(0, errors.size, self.outputs) + targets.ravel()
        errors.ravel()[target_indices] -= exp_sums.ravel() / column_scale.take(
            targets.ravel()
        )
        row_scale = mask[..., None] / (exp_sums * max(int(mask.sum()), 1))
        grad_output = _sum_outer_products(hidden * row_scale, errors) * column_scale
        grad_bias = row_scale.ravel() @ errors.reshape(-1, self.outputs) * column_scale

        # Each "grad_" array is the gradient of the loss with respect to the corresponding activation or weights.
        grad_hidden = errors @ _transpose(w_output * column_scale)
        grad_hidden *= row_scale
        grad_attended = grad_hidden @ _transpose(w_value)
        grad_scores = grad_attended @ embedded_t
        grad_scores -= _row_sums(grad_scores * attention)
        grad_scores *= attention
        grad_queries = grad_scores @ embedded
        grad_qk = _sum_outer_products(embedded, grad_queries)
        grad_value = _sum_outer_products(attended, grad_hidden)

        grad_embedded = grad_hidden
        grad_embedded += attention.mT @ grad_attended
        grad_embedded += grad_scores.mT @ queries
        grad_embedded += grad_queries @ (w_key @ w_query.T)
        grad_tables = _scatter_add(
            inputs.ravel(), grad_embedded, self.inputs
        ), grad_embedded.sum(axis=0)
        gradients = (
            *grad_tables,
            grad_qk @ w_key,
            grad_qk.T @ w_query,
            grad_value,
            grad_output,
            grad_bias,
        )
        return np.concatenate(
            [gradient.ravel() for gradient in gradients], dtype=parameters.dtype
        )

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the token and position embeddings; query, key and value projections; output weights and biases."""
        embedding_shapes = [(self.inputs, self.width), (self.context, self.width)]
        return [
            *embedding_shapes,
            *[(self.width, self.width)] * 3,
            (self.width, self.outputs),
            (self.outputs,),
        ]

    def _split(self, parameters: np.ndarray) -> list[np.ndarray]:
        parts, start = [], 0
        for shape in self._shapes:
            parts.append(
                parameters[start : (start := start + math.prod(shape))].reshape(shape)
            )
        return parts

    def _attend(
        self, attention_params: list[np.ndarray], inputs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the attention forward pass and return its activations.

        The key projection is fused into ``queries``, so each score is the dot product of a query and an embedding.
        """
        token_table, position_table, w_query, w_key, w_value = attention_params
        embedded = token_table.take(inputs, axis=0)
        embedded += position_table
        embedded_t = _transpose(embedded)
        queries = embedded @ (w_query @ w_key.T)

        scores = _clip_logits(queries @ embedded_t)
        attention = np.exp(scores, out=scores)
        attention *= np.tri(self.context, dtype=attention.dtype)
        attention /= _row_sums(attention)
        attended = attention @ embedded
        hidden = attended @ w_value
        hidden += embedded
        return embedded, embedded_t, queries, attention, attended, hidden


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates its own copy of the parameters."""

    def __init__(self, parameters: np.ndarray, step_size: float):
        self.parameters = parameters.copy()
        self._step_size = step_size
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        # Without this epsilon, the moments of unused embeddings decay into denormal numbers, which are very slow.
        gradient = gradient + 1e-12
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        corrected_step_size = (
            self._step_size * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.parameters -= (
            corrected_step_size * self._mean / (np.sqrt(self._square) + 1e-6)
        )


def _softmax_terms(
    hidden: np.ndarray, w_output: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax numerators (excluding the bias) and denominators (including it).

    Logits are clipped only if a denominator falls outside the numerically safe range.
    """
    exp_logits = hidden @ w_output
    with np.errstate(over="ignore"):
        exp_sums = _row_sums(np.exp(exp_logits, out=exp_logits), np.exp(bias))
    if math.exp(-_LOGIT_CLIP) < exp_sums.min() and exp_sums.max() < math.exp(
        _LOGIT_CLIP
    ):
        return exp_logits, exp_sums
    exp_logits = np.exp(_clip_logits(hidden @ w_output))
    return exp_logits, _row_sums(exp_logits, np.exp(bias))


def _clip_logits(logits: np.ndarray) -> np.ndarray:
    return np.clip(logits, -_LOGIT_CLIP, _LOGIT_CLIP, out=logits)


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)


def _row_sums(values: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Compute optionally weighted row sums as a matrix product, which is much faster than ``sum`` for short rows."""
    weights = np.ones(values.shape[-1], values.dtype) if weights is None else weights
    return (values.reshape(-1, len(weights)) @ weights).reshape(*values.shape[:-1], 1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the per-token outer products, in chunks small enough to fit in the CPU cache."""
    num_chunks = math.gcd(len(left), 16)
    return (
        left.reshape(num_chunks, -1, left.shape[-1]).mT
        @ right.reshape(num_chunks, -1, right.shape[-1])
    ).sum(axis=0)


def _scatter_add(indices: np.ndarray, vectors: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum ``vectors`` into a table of ``num_rows`` rows at the given row ``indices``."""
    table = np.zeros((vectors.shape[-1], num_rows), vectors.dtype)
    for sums, column in zip(
        table, _transpose(vectors.reshape(len(indices), -1)), strict=True
    ):
        np.add.at(sums, indices, column)
    return table.T
