import math
import struct
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.images import classifier, generator, queries
from millrace.images.folder import (
    load_labelled_images,
    read_image_folder,
    read_photo_folder,
)
from millrace.images.layers import convolve, pool
from millrace.images.network import extract_features
from millrace.images.pixels import IMAGE_FIELDS, is_valid_image, resize_images
from millrace.learning.descent import Adam, InPlaceAdam, log_losses
from millrace.sources.files import read_dataset
from tests.support import assert_rows_equal, make_df, collect_rows

IMAGES_SCHEMA = "path string, height int, width int, pixels binary"
MALFORMED_IMAGES = [
    ("cut", 2, 2, b"abc"),
    ("text", None, None, b"abc"),
    ("negative", -1, -1, b"abc"),
    ("empty", 0, 0, b""),
]


def sample_images():
    rng = np.random.default_rng(1)
    return {
        f"{h}x{w}": rng.integers(0, 256, (h, w, 3), np.uint8)
        for h, w in [(1, 1), (2, 5), (3, 3), (6, 5)]
    }


def make_images_df(spark, images):
    return make_df(
        spark,
        [(path, *image.shape[:2], image.tobytes()) for path, image in images.items()]
        + MALFORMED_IMAGES,
        IMAGES_SCHEMA,
    )


def test_convolution_matches_reference(spark):
    images, expected = sample_images(), []
    for path, image in images.items():
        inputs = {index: int(value) / 255 for index, value in np.ndenumerate(image)}
        for k, row, col in np.ndindex(8, *image.shape[:2]):
            z = 0.05 + sum(
                ((k + 1) * (9 * i + 3 * j + c + 1) % 11 - 5)
                / 10
                * inputs.get((row + i - 1, col + j - 1, c), 0)
                for i, j, c in np.ndindex(3, 3, 3)
            )
            expected.append((path, k, row, col, z, max(z, 0.0), 1 / (1 + math.exp(-z))))
    assert_rows_equal(convolve(make_images_df(spark, images)), expected)


def test_strided_convolution_without_padding(spark):
    images = {
        "ramp": np.arange(16, dtype=np.uint8).repeat(3).reshape(4, 4, 3),
        "tiny": np.zeros((1, 9, 3), np.uint8),
    }
    result_df = convolve(
        make_images_df(spark, images),
        np.full((1, 2, 2, 3), 85.0),
        bias=0.0,
        stride=2,
        padding=0,
    )
    assert_rows_equal(
        result_df.select("row_no", "col_no", "z"),
        [(0, 0, 10.0), (0, 1, 18.0), (1, 0, 42.0), (1, 1, 50.0)],
    )


@pytest.mark.parametrize("strides", [(1, 2), (2,)])
def test_pooling_matches_reference(spark, strides):
    images, expected = sample_images(), []
    for (path, image), stride, channel in product(images.items(), strides, range(3)):
        for top, left in product(
            range(0, image.shape[0] - 2, stride), range(0, image.shape[1] - 2, stride)
        ):
            window = image[top : top + 3, left : left + 3, channel] / 255
            expected.append(
                (
                    path,
                    stride,
                    channel,
                    top // stride,
                    left // stride,
                    window.max(),
                    window.mean(),
                )
            )
    assert_rows_equal(pool(make_images_df(spark, images), strides=strides), expected)


def test_layer_queries_cover_all_valid_images(spark, data_dir):
    sizes = collect_rows(
        read_dataset(spark, data_dir, "image_files")
        .where("length(pixels) = 3 * height * width")
        .select("height", "width")
    )
    assert queries.image_convolution(spark, data_dir).count() == sum(
        8 * h * w for h, w in sizes
    )
    window_count = sum(
        len(range(0, h - 2, s)) * len(range(0, w - 2, s))
        for h, w in sizes
        for s in (1, 2)
    )
    assert queries.image_pooling(spark, data_dir).count() == 3 * window_count


def test_labels_images_by_directory_and_counts_skipped_files(spark, tmp_path):
    image = b"P6\n2 1\n255\n" + bytes([10, 0, 255, 41, 0, 255])
    files = {
        "val/dog/föto (1) 50%.ppm": image,
        "train/Zebra/a.ppm": image,
        "train/b.ppm": image,
        "val/cat/cut.ppm": image[:-1],
        "val/cat/n.txt": b"hi",
    }
    for name, content in files.items():
        (tmp_path / "my tree" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my tree" / name).write_bytes(content)
    loaded_df = load_labelled_images(
        read_image_folder(spark, f"{tmp_path}/my tree/"), str(tmp_path / "out")
    )
    labels = [
        ("val/dog/föto (1) 50%.ppm", "val", "dog", 1),
        ("train/Zebra/a.ppm", "train", "Zebra", 0),
    ]
    assert_rows_equal(loaded_df, [(*label, 1, 2, 0.1, 0.0, 1.0) for label in labels])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/skipped")),
        [("not_an_image", 2), ("not_in_class_folder", 1)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/images/data_split=val")).select(
            F.array_max("values")
        ),
        [(1.0,)],
    )


def make_png(colour_type, scanline):
    """Encode a single row of two pixels as PNG bytes."""
    chunks = [
        b"IHDR" + struct.pack(">IIBB3x", 2, 1, 8, colour_type),
        b"IDAT" + zlib.compress(bytes([0, *scanline])),
        b"IEND",
    ]
    encoded_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def test_photos_of_any_colour_type_are_converted_to_rgb(spark, tmp_path):
    files = {
        "a+b é.png": make_png(2, range(6)),
        "alpha.png": make_png(6, range(8)),
        "grey.png": make_png(0, [7, 9]),
        "n.txt": b"hi",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    pixels = {
        "a+b é.png": range(6),
        "alpha.png": [0, 1, 2, 4, 5, 6],
        "grey.png": [7, 7, 7, 9, 9, 9],
    }
    expected = [(name, 1, 2, bytes(values)) for name, values in pixels.items()]
    assert_rows_equal(
        read_photo_folder(spark, str(tmp_path)), [*expected, ("n.txt", -1, -1, b"")]
    )


def assert_gradients_match(loss_fn, parameters, indexed_gradients, rng):
    """Compare analytic gradients with a central difference along a random direction for each parameter."""
    for index, gradient in indexed_gradients:
        delta = 1e-6 * rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            loss_fn(
                [
                    *parameters[:index],
                    parameters[index] + step,
                    *parameters[index + 1 :],
                ]
            )
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifier_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    images = rng.integers(0, 256, (4, 5, 5, 3), np.uint8)
    labels = np.array([0, 1, 1, 0])
    parameters = [rng.standard_normal(shape) for shape in [(27, 2), 2, 2, 1]]
    gradients = enumerate(classifier.compute_gradients(parameters, rng, images, labels))
    assert_gradients_match(
        lambda params: log_losses(classifier.predict(params, images), labels).mean(),
        parameters,
        gradients,
        rng,
    )


@pytest.mark.parametrize("player", [0, 1])
def test_adversarial_gradients_match_finite_differences(player):
    rng = np.random.default_rng(3)
    images = rng.integers(0, 256, (4, 2, 2, 3), np.uint8)
    parameters = [
        0.3 * rng.standard_normal(shape)
        for shape in [(16, 5), 5, (5, 12), 12, (12, 5), 5, (5, 1), 1]
    ]
    gradients = list(
        enumerate(generator.gradients(parameters, np.random.default_rng(0), images))
    )

    def compute_loss(params):
        return generator.losses(params, np.random.default_rng(0), images)[player] / len(
            images
        )

    assert_gradients_match(
        compute_loss, parameters, gradients[4 * player : 4 * player + 4], rng
    )


@pytest.mark.parametrize(
    "query", [queries.image_classifier_training, queries.image_transfer_learning]
)
def test_classifiers_generalise(spark, data_root, query):
    scored_pdf = query(spark, f"{data_root}/sf0.1").toPandas()
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    assert set(scored_pdf.data_split) == {"val", "test"}
    assert (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()
    assert (test_pdf.predicted == test_pdf.label).mean() >= 0.8


def test_generator_learns_mean_colour_of_training_images(spark, tmp_path):
    rng = np.random.default_rng(4)
    colour = np.array([200, 60, 120])
    images = {
        str(i): (colour + rng.integers(-30, 30, (3, 3, 3))).astype(np.uint8)
        for i in range(600)
    }
    samples_df = generator.train_generator(
        make_images_df(spark, images), str(tmp_path / "losses"), side=2, epochs=20
    )
    pixels = np.frombuffer(
        b"".join(row[3] for row in collect_rows(samples_df)), np.uint8
    ).reshape(64, 4, 3)
    assert np.abs(pixels.mean(axis=(0, 1)) - colour).max() < 25
    assert spark.read.parquet(str(tmp_path / "losses")).count() == 20


def pixel_variability(images):
    """Return the mean pixel standard deviation within each image, and across images at each position."""
    return images.std(axis=(1, 2)).mean(), images.std(axis=0).mean()


def test_generated_images_match_real_pixel_statistics(spark, data_root):
    real = read_dataset(spark, f"{data_root}/sf0.1", "image_files").where(
        is_valid_image()
    )
    generated = queries.image_generator_training(spark, f"{data_root}/sf0.1")
    real, generated = (
        resize_images(*df.select(*IMAGE_FIELDS).toArrow().columns, 8)
        for df in (real, generated)
    )
    assert generated.mean(axis=(0, 1, 2)) == pytest.approx(
        real.mean(axis=(0, 1, 2)), abs=20
    )
    assert pixel_variability(generated) == pytest.approx(
        pixel_variability(real), rel=0.4
    )


def reference_area_resize(image, size):
    height, width, _ = image.shape
    return (
        image.repeat(size, axis=0)
        .repeat(size, axis=1)
        .reshape(size, height, size, width, 3)
        .mean(axis=(1, 3))
    )


def test_network_features_match_reference(spark):
    rng = np.random.default_rng(5)
    images = sample_images()
    layers = [rng.normal(0.1, 1, (2, 9 * channels)) for channels in (3, 2)]
    layers[0][0, :2] = layers[1][1, 10:] = 0
    filters = [
        (7, 1, 0.1, [None, math.inf, *layers[0][0, 2:]]),
        (8, 1, 0.1, [*layers[0][1], 5.0]),
        (1, 2, 0.1, [*layers[1][0]]),
        (2, 2, 0.1, [*layers[1][1, :10]]),
    ]

    def reference_features(image):
        activations = reference_area_resize(image, 8) / 255
        for weights in layers:
            inputs, activations = dict(np.ndenumerate(activations)), np.zeros(
                (len(activations) // 2, len(activations) // 2, 2)
            )
            for row, col, out_channel in np.ndindex(
                2 * len(activations), 2 * len(activations), 2
            ):
                kernel_entries = np.ndenumerate(weights[out_channel].reshape(-1, 3, 3))
                z = 0.1 + sum(
                    weight * inputs.get((row + i - 1, col + j - 1, c), 0)
                    for (c, i, j), weight in kernel_entries
                )
                activations[row // 2, col // 2, out_channel] = max(
                    activations[row // 2, col // 2, out_channel], z
                )
        return activations.ravel().tolist()

    network_df = make_df(
        spark,
        filters,
        "filter_id bigint, layer int, bias double, weights array<double>",
    )
    result_df = (
        make_images_df(spark, images)
        .where(is_valid_image())
        .select("path", extract_features(network_df, 8))
    )
    assert_rows_equal(
        result_df, [(path, reference_features(image)) for path, image in images.items()]
    )


def test_in_place_adam_matches_adam_without_mutating_input():
    rng = np.random.default_rng(6)
    initial_params = [rng.standard_normal(shape) for shape in [(3, 4), 4, 1]]
    in_place_adam, optimizers, expected_params = (
        InPlaceAdam(initial_params, 0.1, 0.5),
        [Adam(0.5) for _ in initial_params],
        initial_params,
    )
    for scale in (0, 1e-9, 1, 100, 1):
        gradients = [
            scale * rng.standard_normal(param.shape) for param in initial_params
        ]
        in_place_adam.step(gradients)
        expected_params = [
            param - 0.1 * adam.direction(gradient)
            for param, adam, gradient in zip(expected_params, optimizers, gradients)
        ]
    for actual, initial, expected in zip(
        in_place_adam.parts, initial_params, expected_params, strict=True
    ):
        assert np.array_equal(actual, expected) and not np.array_equal(actual, initial)
