"""A small neural network that predicts a symbol's class from its left and right context.

The context embeddings feed one tanh layer; the target symbol is masked. The output is a two-level
hierarchical softmax, first over groups and then over the members of a group, so a prediction among
4,096 classes costs 128 logits. The number of groups equals the group size, so the number of classes
can be any perfect square. A training step updates only the embeddings of the symbols in its batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from cytotally.llm.corpus import mix_bits

CONTEXT_RADIUS = 2
N_CLASSES = 64 * 64

# Separates documents. It uses the last embedding when it appears as context and is never predicted.
PADDING = -1

_EMBEDDING, _HIDDEN = 16, 32
_CONTEXT_OFFSETS = np.delete(
    np.arange(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1), CONTEXT_RADIUS
)

# Standard deviation of the initial weights.
_INIT_SCALE = 0.2

# Symbols per training batch and per tile. Tiles are sized so that their arrays fit the CPU cache.
_BATCH, _TILE = 4096, 464


def _layer_shapes(n_groups: int) -> list[tuple[int, ...]]:
    hidden_shape = (len(_CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN)
    return [hidden_shape, (n_groups, _HIDDEN), (n_groups, n_groups, _HIDDEN)]


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    shapes = _layer_shapes(
        math.isqrt(len(weights) // _HIDDEN - len(_CONTEXT_OFFSETS) * _EMBEDDING)
    )
    spans = pairwise([0, *accumulate(map(math.prod, shapes))])
    return [
        weights[slice(*span)].reshape(shape)
        for span, shape in zip(spans, shapes, strict=True)
    ]


def initial_weights(frequencies: np.ndarray, seed: int) -> np.ndarray:
    """Return flattened shared weights that ignore the context and predict each class's frequency.

    The last hidden unit is always 1, so its outgoing weights are the biases.
    """
    n_groups = math.isqrt(len(frequencies))
    weights = np.zeros(sum(map(math.prod, _layer_shapes(n_groups))), np.float32)
    w_hidden, w_group, w_member = _unpack_layers(weights)
    w_hidden[:] = np.random.default_rng(seed).normal(0, _INIT_SCALE, w_hidden.shape)
    priors = frequencies.reshape(n_groups, n_groups) / frequencies.sum()
    w_group[:, -1], w_member[:, :, -1] = np.log(priors.sum(axis=1)), np.log(priors)
    return weights


def initial_embeddings(symbols: np.ndarray, seed: int) -> np.ndarray:
    """Return uniform random embeddings that depend only on each 64-bit symbol and the seed."""
    keys = np.random.default_rng(seed).integers(
        2**64, size=_EMBEDDING // 4, dtype=np.uint64
    )
    draws = mix_bits(symbols.view(np.uint64)[:, None] ^ keys).view(np.int16)
    return draws * np.float32(_INIT_SCALE * math.sqrt(3) / 2**15)


def concat_with_padding(documents: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate documents, padding each so that no context window spans two of them."""
    padding = np.full(CONTEXT_RADIUS, PADDING, np.int32)
    return np.concatenate(
        [padding, *(part for symbols in documents for part in (symbols, padding))]
    )


class _ForwardPass:
    """The forward pass for target ``classes``, sorted ascending, given their ``context_ids``."""

    def __init__(
        self, layers: list[np.ndarray], classes: np.ndarray, context_ids: np.ndarray
    ):
        embedding, w_hidden, w_group, _ = self.layers = layers
        n, n_groups = len(classes), len(w_group)
        self.context = embedding.take(context_ids, axis=0).reshape(n, -1)
        self.hidden = np.tanh(self.context @ w_hidden)
        self.hidden[:, -1] = 1

        group = classes // n_groups
        bounds = pairwise(group.searchsorted(range(group[0], group[-1] + 2)).tolist())
        self.groups = [
            (group_id, slice(*rows)) for group_id, rows in enumerate(bounds, group[0])
        ]
        self.targets = np.array(
            [group, classes - group * n_groups + n_groups]
        ) * n + np.arange(n)

        with np.errstate(over="ignore", invalid="ignore"):
            self._exponentiate(self._logits())
        # Subtracting the largest logit costs two more passes, and only extreme weights need it.
        if not 1e-20 < self.totals.min() <= self.totals.max() < 1e20:
            logits = self._logits()
            self._exponentiate(logits - logits.max(axis=1, keepdims=True))

    def _exponentiate(self, logits: np.ndarray) -> None:
        self.chosen = logits.take(self.targets) * math.log(2)
        self.odds = np.exp2(logits, out=logits)
        self.totals = np.ones(logits.shape[1], logits.dtype) @ self.odds

    def _logits(self) -> np.ndarray:
        """Return base-2 logits for the groups and for the members of each symbol's group."""
        w_group, w_member = self.layers[2:]
        scaled_hidden = np.multiply(self.hidden.T, 1 / math.log(2), order="C")
        logits = np.empty((2, len(w_group), len(self.hidden)), scaled_hidden.dtype)
        np.matmul(w_group, scaled_hidden, out=logits[0])
        for group_id, span in self.groups:
            np.matmul(
                w_member[group_id], scaled_hidden[:, span], out=logits[1, :, span]
            )
        return logits

    def log_probabilities(self) -> np.ndarray:
        return (self.chosen - np.log(self.totals)).sum(axis=0)

    def backward(self, gradients: list[np.ndarray]) -> np.ndarray:
        """Accumulate shared layer gradients and return the hidden pre-activation gradient."""
        (w_group, w_member), (grad_w_hidden, grad_w_group, grad_w_member) = (
            self.layers[2:],
            gradients,
        )
        errors = np.multiply(self.odds, 1 / self.totals[:, None], out=self.odds)
        errors.ravel()[self.targets] -= 1
        grad_w_group += errors[0] @ self.hidden
        grad_hidden = np.empty_like(self.hidden)
        for group_id, span in self.groups:
            member_errors = errors[1, :, span]
            grad_w_member[group_id] += member_errors @ self.hidden[span]
            np.matmul(member_errors.T, w_member[group_id], out=grad_hidden[span])
        grad_hidden += errors[0].T @ w_group
        grad_hidden *= 1 - self.hidden * self.hidden
        grad_w_hidden += self.context.T @ grad_hidden
        return grad_hidden


@dataclass(frozen=True)
class Network:
    """The shared ``weights``, plus the embedding and class of each symbol in the input streams."""

    weights: np.ndarray
    embeddings: np.ndarray
    classes: np.ndarray

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the log-probability of each symbol's class given its context, or 0 for padding."""
        log_probs = np.zeros(len(stream))
        for batch_slice in _overlapping_slices(stream, 8 * _BATCH):
            for positions, tile in self._tiles(stream[batch_slice]):
                log_probs[batch_slice][positions] = tile.log_probabilities()
        return log_probs

    def loss_gradients(
        self, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the negative log-likelihood, summed over the batch.

        Returns the weight gradient, the distinct symbols in the batch and the gradients of their
        embeddings.
        """
        # An unpickled array has a copy of its dtype, which makes np.add.at many times slower.
        grad_weights = np.zeros(len(self.weights), self.weights.dtype.type)
        grad_layers = _unpack_layers(grad_weights)
        grad_hidden = np.zeros(
            (len(batch) + 2 * CONTEXT_RADIUS, _HIDDEN), grad_weights.dtype
        )
        for positions, tile in self._tiles(batch):
            grad_hidden[CONTEXT_RADIUS + positions] = tile.backward(grad_layers)
        w_hidden_t = (
            _unpack_layers(self.weights)[0].reshape(-1, _EMBEDDING, _HIDDEN).mT.copy()
        )
        grad_inputs = sum(
            grad_hidden[CONTEXT_RADIUS - offset :][: len(batch)] @ w_offset
            for offset, w_offset in zip(_CONTEXT_OFFSETS, w_hidden_t, strict=True)
        )
        symbols, rows = np.unique(batch, return_inverse=True)
        grad_embeddings = np.zeros((len(symbols), _EMBEDDING), grad_weights.dtype)
        indices = rows[:, None] * _EMBEDDING + np.arange(_EMBEDDING)
        np.add.at(
            grad_embeddings.ravel(),
            indices.ravel(),
            grad_inputs.ravel().view(grad_weights.dtype),
        )
        return grad_weights, symbols, grad_embeddings

    def train(self, stream: np.ndarray, learning_rate: float) -> None:
        """Update the weights and embeddings in place with one epoch of Adam over a stream.

        The first and second moments are stored as decaying sums, 10 and 100 times the usual moving
        averages. An embedding is updated only in steps that contain its symbol, so it receives at
        once the full update that momentum would spread over later steps.
        """
        moment1 = np.zeros_like(self.weights)
        moment2 = np.zeros_like(self.weights)
        embedding_moment2 = np.zeros_like(self.embeddings)
        for step, batch_slice in enumerate(
            _overlapping_slices(stream, _BATCH), start=1
        ):
            buffer, symbols, grad_embeddings = self.loss_gradients(stream[batch_slice])
            step_size = learning_rate * (1 - 0.99**step) ** 0.5
            moment1 *= 0.9
            moment1 += buffer
            moment2 *= 0.99
            moment2 += np.square(buffer, out=buffer)
            np.sqrt(moment2, out=buffer)
            buffer += 0.1
            np.divide(moment1, buffer, out=buffer)
            buffer *= step_size / (1 - 0.9**step)
            np.subtract(self.weights, buffer, out=self.weights)

            embedding_moment2[symbols] = batch_moment2 = 0.99 * embedding_moment2[
                symbols
            ] + np.square(grad_embeddings)
            self.embeddings[symbols] -= (
                10 * step_size * grad_embeddings / (np.sqrt(batch_moment2) + 0.1)
            )

    def _tiles(self, batch: np.ndarray) -> Iterator[tuple[np.ndarray, _ForwardPass]]:
        targets = batch[CONTEXT_RADIUS:-CONTEXT_RADIUS]
        layers = [self.embeddings, *_unpack_layers(self.weights)]
        classes = np.where(targets == PADDING, PADDING, self.classes.take(targets))
        order = np.argsort(classes, kind="stable")[
            np.count_nonzero(targets == PADDING) :
        ]
        positions = CONTEXT_RADIUS + order
        classes = classes.take(order).astype(np.intp)
        context_ids = (
            batch.astype(np.intp).take(_CONTEXT_OFFSETS[:, None] + positions).T.copy()
        )
        for start in range(0, len(positions), _TILE):
            span = slice(start, start + _TILE)
            yield positions[span], _ForwardPass(
                layers, classes[span], context_ids[span]
            )


def _overlapping_slices(stream: np.ndarray, length: int) -> Iterator[slice]:
    """Yield slices whose contexts overlap, so that each symbol is predicted exactly once."""
    for start in range(0, len(stream) - 2 * CONTEXT_RADIUS, length):
        yield slice(start, start + length + 2 * CONTEXT_RADIUS)
