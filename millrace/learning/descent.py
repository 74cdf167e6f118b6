"""Gradient descent utilities shared by the trainers."""

import zlib
from collections.abc import Callable, Sequence

import numpy as np

from millrace.functions.numbers import SIGMOID_LIMIT
from millrace.learning.evaluation import PROBABILITY_FLOOR
from millrace.operators.blocks import Blocks

Parameters = Sequence[np.ndarray]

_EPSILON = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -SIGMOID_LIMIT, SIGMOID_LIMIT)))


def log_losses(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    clipped = np.clip(probabilities, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    return -np.log(np.where(labels == 1, clipped, 1 - clipped))


def make_block_rng(block: np.ndarray, *seeds: int) -> np.random.Generator:
    """Create a random number generator that differs between blocks but is reproducible across task retries."""
    return np.random.default_rng([*seeds, zlib.crc32(block[0].tobytes())])


class Adam:
    """Adam optimizer that computes update directions from bias-corrected moment estimates of the gradients."""

    def __init__(self, mean_decay: float = 0.9, square_decay: float = 0.999):
        self._mean_decay = mean_decay
        self._square_decay = square_decay
        self._mean = self._square = 0.0
        self._steps = 0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean = self._mean_decay * self._mean + (1 - self._mean_decay) * gradient
        self._square = (
            self._square_decay * self._square + (1 - self._square_decay) * gradient**2
        )
        first_moment = self._mean / (1 - self._mean_decay**self._steps)
        second_moment = self._square / (1 - self._square_decay**self._steps)
        return first_moment / (np.sqrt(second_moment) + _EPSILON)


class InPlaceAdam:
    """Adam optimizer that updates its own copy of the parameters in place.

    The `parts` are views of one flat vector, so a step takes only a few passes over preallocated buffers. For small
    mini-batches, the step would otherwise cost more than the gradient. Floating-point rounding matches `Adam` exactly.
    """

    def __init__(
        self,
        parameters: Parameters,
        rate: float,
        mean_decay: float = 0.9,
        square_decay: float = 0.999,
    ):
        self._rate = rate
        self._mean_decay = mean_decay
        self._square_decay = square_decay
        self._values = np.concatenate(parameters, axis=None)
        self._mean, self._square, self._work, self._spare = (
            np.zeros_like(self._values) for _ in range(4)
        )
        self._steps = 0
        views = np.split(
            self._values, np.cumsum([param.size for param in parameters])[:-1]
        )
        self.parts = [
            view.reshape(param.shape)
            for view, param in zip(views, parameters, strict=True)
        ]

    def step(self, grads: Parameters) -> None:
        self._steps += 1
        buffer = np.concatenate([grad.ravel() for grad in grads], out=self._work)
        scratch = self._spare
        self._mean *= self._mean_decay
        self._mean += np.multiply(buffer, 1 - self._mean_decay, out=scratch)
        self._square *= self._square_decay
        self._square += np.multiply(
            np.square(buffer, out=buffer), 1 - self._square_decay, out=buffer
        )
        np.sqrt(
            np.divide(self._square, 1 - self._square_decay**self._steps, out=scratch),
            out=scratch,
        )
        scratch += _EPSILON
        np.divide(self._mean, 1 - self._mean_decay**self._steps, out=buffer)
        buffer /= scratch
        buffer *= self._rate
        self._values -= buffer


def run_local_sgd_epoch(
    blocks: Blocks,
    parameters: Parameters,
    gradient_fn: Callable[..., Parameters],
    seeds: Sequence[int],
    learning_rate: float,
    batch_size: int,
    mean_decay: float = 0.9,
) -> Parameters:
    """Run one epoch of local SGD: train a model per block with Adam, then average them weighted by row count.

    This takes one Spark job per epoch rather than one per mini-batch. `gradient_fn` is called with the
    parameters, a random number generator and a mini-batch of each of the block's arrays.
    """

    def train_block(*arrays: np.ndarray) -> tuple[np.ndarray, ...]:
        num_rows = len(arrays[0])
        rng = make_block_rng(arrays[0], *seeds)
        optimizer = InPlaceAdam(parameters, learning_rate, mean_decay)
        for batch_indices in np.array_split(
            rng.permutation(num_rows), -(-num_rows // batch_size)
        ):
            optimizer.step(
                gradient_fn(
                    optimizer.parts, rng, *(array[batch_indices] for array in arrays)
                )
            )
        return tuple(num_rows * param for param in optimizer.parts)

    return (
        [total / blocks.rows for total in blocks.sum(train_block)]
        if blocks.rows
        else parameters
    )
