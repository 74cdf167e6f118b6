"""A small generative adversarial network (GAN), trained on all images with local SGD and parameter averaging.

The generator and discriminator each have one hidden layer. Their parameters are stored in a single list, with the
generator's four arrays first.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.images.pixels import (
    CHANNELS,
    MAX_PIXEL_VALUE,
    IMAGE_FIELDS,
    is_valid_image,
    resize_images,
)
from millrace.learning.descent import (
    Parameters,
    run_local_sgd_epoch,
    make_block_rng,
    log_losses,
    sigmoid,
)
from millrace.operators.blocks import Sums, hashed_blocks
from millrace.plans.lineage import materialize
from millrace.sources.local import create_local_dataframe

_NOISE_DIM = 16
_HIDDEN_DIM = 64
_LEAKY_RELU_SLOPE = 0.2
_MEAN_DECAY = 0.5
_AVERAGED_EPOCHS = 5


def _init_network(
    random: np.random.Generator, input_dim: int, output_dim: int
) -> list[np.ndarray]:
    hidden_weights = random.normal(0, input_dim**-0.5, (input_dim, _HIDDEN_DIM))
    output_weights = random.normal(0, 0.04, (_HIDDEN_DIM, output_dim))
    return [hidden_weights, np.zeros(_HIDDEN_DIM), output_weights, np.zeros(output_dim)]


def _forward(network: Parameters, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and the output logits."""
    pre_activations = inputs @ network[0] + network[1]
    hidden = np.maximum(pre_activations, _LEAKY_RELU_SLOPE * pre_activations)
    return hidden, hidden @ network[2] + network[3]


def _backprop_hidden(
    network: Parameters, hidden: np.ndarray, output_grads: np.ndarray
) -> np.ndarray:
    """Backpropagate the output gradients to the hidden layer's pre-activations."""
    return np.dot(output_grads, network[2].T) * np.maximum(
        hidden > 0, _LEAKY_RELU_SLOPE
    )


def _backward(
    network: Parameters,
    inputs: np.ndarray,
    hidden: np.ndarray,
    output_grads: np.ndarray,
) -> list[np.ndarray]:
    """Backpropagate the output gradients to the parameters."""
    hidden_grads = _backprop_hidden(network, hidden, output_grads)
    return [
        inputs.T @ hidden_grads,
        hidden_grads.sum(axis=0),
        hidden.T @ output_grads,
        output_grads.sum(axis=0),
    ]


def _flatten_and_normalize(images: np.ndarray) -> np.ndarray:
    return images.reshape(len(images), -1) / MAX_PIXEL_VALUE * 2 - 1


def gradients(
    parameters: Parameters, random: np.random.Generator, images: np.ndarray
) -> Parameters:
    """Return the gradients of both networks' mean losses on real images and an equal number of generated ones."""
    generator = parameters[:4]
    discriminator = parameters[4:]
    batch_size = len(images)
    noise = random.standard_normal((batch_size, _NOISE_DIM))
    gen_hidden, gen_logits = _forward(generator, noise)
    fake_images = np.tanh(gen_logits)

    disc_inputs = np.vstack([fake_images, _flatten_and_normalize(images)])
    disc_hidden, disc_logits = _forward(discriminator, disc_inputs)
    probs = sigmoid(disc_logits)
    is_real = np.arange(2 * batch_size)[:, None] >= batch_size
    disc_grads = _backward(
        discriminator, disc_inputs, disc_hidden, (probs - is_real) / batch_size
    )
    fake_image_grads = (
        _backprop_hidden(
            discriminator,
            disc_hidden[:batch_size],
            (probs[:batch_size] - 1) / batch_size,
        )
        @ discriminator[0].T
    )
    gen_grads = _backward(
        generator, noise, gen_hidden, fake_image_grads * (1 - fake_images**2)
    )
    return gen_grads + disc_grads


def losses(
    parameters: Parameters, random: np.random.Generator, images: np.ndarray
) -> Sums:
    """Return the generator and discriminator losses, each summed over the images."""
    fake_images = np.tanh(
        _forward(parameters[:4], random.standard_normal((len(images), _NOISE_DIM)))[1]
    )
    fake_probs, real_probs = (
        sigmoid(_forward(parameters[4:], inputs)[1])
        for inputs in (fake_images, _flatten_and_normalize(images))
    )
    return (
        log_losses(fake_probs, 1).sum(),
        (log_losses(fake_probs, 0) + log_losses(real_probs, 1)).sum(),
    )


def _compute_block_losses(
    parameters: Parameters, seed: int, images: np.ndarray
) -> Sums:
    return losses(parameters, make_block_rng(images, seed), images)


def train_generator(
    files: DataFrame,
    output: str,
    samples: int = 64,
    side: int = 8,
    epochs: int = 50,
    learning_rate: float = 0.002,
    batch_size: int = 16,
    block_rows: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Train on all valid images, write both losses per epoch to `output`, and return generated images.

    The two networks oscillate around their equilibrium, so images are sampled using generator weights averaged over
    the last few epochs (Yazici et al., 2019). Averaging over many epochs would blur the images.
    """
    spark = files.sparkSession
    rng = np.random.default_rng(seed)
    image_dim = side * side * CHANNELS
    parameters = _init_network(rng, _NOISE_DIM, image_dim) + _init_network(
        rng, image_dim, 1
    )
    history, generator_snapshots = [], []

    def batch_to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray]:
        return (
            resize_images(*batch.select(IMAGE_FIELDS).columns, side).astype(np.float32),
        )

    valid_images = materialize(
        files.filter(is_valid_image()).select("path", *IMAGE_FIELDS)
    )
    with hashed_blocks(valid_images, "path", block_rows, batch_to_arrays) as blocks:
        for epoch in range(1, epochs + 1):
            seeds = seed, epoch
            parameters = run_local_sgd_epoch(
                blocks,
                parameters,
                gradients,
                seeds,
                learning_rate,
                batch_size,
                _MEAN_DECAY,
            )
            total_losses = blocks.sum(partial(_compute_block_losses, parameters, seed))
            history.append((epoch, *(total / blocks.rows for total in total_losses)))
            generator_snapshots.append(parameters[:4])
    create_local_dataframe(
        spark, history, "epoch int, generator_loss double, discriminator_loss double"
    ).write.parquet(output)
    generator = [
        np.mean(snapshots, axis=0)
        for snapshots in zip(*generator_snapshots[-_AVERAGED_EPOCHS:], strict=True)
    ]

    @F.arrow_udf("binary")
    def generate_images(sample_ids: pa.Array) -> pa.Array:
        noise = [
            np.random.default_rng([seed, sample_id]).standard_normal(_NOISE_DIM)
            for sample_id in sample_ids.to_pylist()
        ]
        intensities = (np.tanh(_forward(generator, np.array(noise))[1]) + 1) / 2
        return pa.array(
            map(bytes, np.rint(intensities * MAX_PIXEL_VALUE).astype(np.uint8)),
            pa.binary(),
        )

    images = spark.range(samples).select(
        "id", F.lit(side), F.lit(side), generate_images("id")
    )
    return images.toDF("sample_no", *IMAGE_FIELDS)
