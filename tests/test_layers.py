import tracemalloc

import numpy as np
import pytest

from classmill.models import layers
from classmill.models.layers import Layer, forward
from classmill.models.network import Network
from tests.builders import make_random_pixels


def test_scale_pixels_divides_by_255():
    images = make_random_pixels(4, 7, 9, 2)
    assert np.array_equal(layers.scale_pixels(images), images / np.float32(255))


def test_fused_conv_and_max_pool_bounds_peak_memory():
    conv_pool_layers = (Layer("conv_valid", "relu", (3, 3, 1, 64)), Layer("max_pool"))
    parameters = Network.untrained(conv_pool_layers).parameters
    images = layers.scale_pixels(make_random_pixels(32, 10, 10, 1))
    tracemalloc.start()
    try:
        result = forward(conv_pool_layers, parameters, images)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * result.nbytes
