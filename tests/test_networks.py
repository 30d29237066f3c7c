import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, lit
from classmill.models.layers import Layer, forward, gradient
from classmill.models.network import Network, score_with
from classmill.models.storage import load_model, save_model
from tests import brute_force
from tests.builders import create_df, make_random_pixels, collect_sorted_rows

ALL_LAYER_TYPES = (
    Layer("conv_same", "relu", (3, 3, 2, 3)),
    Layer("conv_valid", "none", (3, 3, 3, 3)),
    Layer("max_pool"),
    Layer("conv_same", "relu", (3, 3, 3, 2)),
    Layer("dense", "relu", (12, 5)),
    Layer("dense", "softmax", (5, 3)),
)


@pytest.fixture(scope="module")
def stripes(spark):
    """Return noisy 3 x 3 images, each labelled with the index of its bright row."""
    images = make_random_pixels(900, 3, 3) // 3
    images[np.arange(900), np.arange(900) % 3] += 160
    rows = [
        (i, "train" if i < 800 else "test", i % 3, image.ravel().tolist())
        for i, image in enumerate(images)
    ]
    return create_df(spark, "id int, split string, label int, pixels array<int>", rows)


def test_saved_network_output_matches_reference_implementation(spark, tmp_path):
    network = Network.untrained(ALL_LAYER_TYPES)
    network.parameters[:] += np.float32(0.05)
    save_model(spark, network, str(tmp_path))
    saved_layers = spark.read.parquet(str(tmp_path)).first().layers
    images = make_random_pixels(4, 7, 9, 2)
    expected = [brute_force.apply_layers(saved_layers, image) for image in images]
    assert np.allclose(
        load_model(spark, str(tmp_path)).load()(images / 255), expected, atol=1e-12
    )


@pytest.mark.parametrize("flat", [False, True])
def test_gradient_matches_finite_differences_including_max_pool_ties(flat):
    rng = np.random.default_rng(0)
    labels = np.array([0, 2, 1, 2])
    parameters = rng.normal(
        0.05, 0.3, len(Network.untrained(ALL_LAYER_TYPES).parameters)
    )
    images = np.ones((4, 7, 9, 2)) if flat else rng.random((4, 7, 9, 2))

    def compute_loss(weights):
        return -np.log(
            forward(ALL_LAYER_TYPES, weights, images)[np.arange(4), labels]
        ).mean()

    expected = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert np.count_nonzero(expected) > len(parameters) / 2
    assert np.allclose(
        gradient(ALL_LAYER_TYPES, parameters, images, labels, rng), expected, atol=1e-7
    )


def test_custom_model_is_loaded_once_per_worker(spark, tmp_path):
    def load_custom_model():
        with open(tmp_path / "loads", "a") as log_file:
            print(os.getpid(), file=log_file)
        return lambda tensors: tensors.sum(axis=2)

    images_df = spark.range(0, 256, numPartitions=40).withColumn(
        "pixels", array("id", lit(0), lit(100), lit(0))
    )
    scored_df = score_with(images_df, load_custom_model, (2, 2)).select(
        "id", "probabilities", "prediction"
    )
    assert collect_sorted_rows(scored_df) == [
        (i, [i / 255, 100 / 255], int(i < 100)) for i in range(256)
    ]
    worker_pids = (tmp_path / "loads").read_text().split()
    assert len(worker_pids) == len(set(worker_pids)) < 40
