"""An image classification network, and batch inference on tensors with this or any other model."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from classmill.functions.pixels import flatten_pixels
from classmill.functions.predictions import top_class
from classmill.models.layers import Layer, forward, keep_scratch_memory, unpack
from classmill.schemas import PICTURE_SHAPE, SEED

# Called once per worker. Returns a function that maps a batch of tensors scaled to [0, 1] to one output row each.
ModelLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]

# Images per inference batch. Small batches keep a convolution's patches in the CPU cache.
SCORING_BATCH = 32


@dataclass(frozen=True, eq=False)
class Network:
    """A neural network defined by its layers, a flat vector of weights and biases, and its input image shape."""

    kind: ClassVar[str] = "network"

    layers: tuple[Layer, ...]
    parameters: np.ndarray
    input_shape: tuple[int, ...] = PICTURE_SHAPE

    @classmethod
    def untrained(cls, layers: Sequence[Layer], seed: int = SEED) -> Network:
        """Create a network with He initialisation, centring each unit's weights because its inputs are non-negative."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(
            sum(layer.weight_count + layer.bias_count for layer in layers), np.float32
        )
        for layer, (weights, _) in zip(layers, unpack(layers, parameters)):
            if layer.shape:
                fan_in = layer.weight_count // layer.bias_count
                samples = rng.normal(0, np.sqrt(2 / fan_in), (fan_in, layer.bias_count))
                weights[...] = (samples - samples.mean(axis=0)).reshape(layer.shape)
        return cls(tuple(layers), parameters)

    def load(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predict function (see ``ModelLoader``). It uses float64 so that batching does not affect results."""
        keep_scratch_memory()
        layers = self.layers
        parameters = self.parameters.astype(np.float64)
        return lambda tensors: forward(layers, parameters, tensors)

    def score(self, images: DataFrame) -> DataFrame:
        """Add ``probabilities`` and ``prediction`` to images that match this network's input shape."""
        return score_with(images, self.load, self.input_shape)

    def to_record(self) -> dict[str, Any]:
        layers = [
            {
                "kind": layer.kind,
                "activation": layer.activation,
                "shape": layer.shape,
                "weights": w.ravel(),
                "bias": b,
            }
            for layer, (w, b) in zip(self.layers, unpack(self.layers, self.parameters))
        ]
        return {"layers": layers, "input_shape": self.input_shape}

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Network:
        layers = tuple(
            Layer(layer["kind"], layer["activation"], tuple(layer["shape"]))
            for layer in record["layers"]
        )
        arrays = [
            np.asarray(layer[field], np.float32)
            for layer in record["layers"]
            for field in ("weights", "bias")
        ]
        return cls(
            layers,
            np.concatenate(arrays),
            tuple(record.get("input_shape") or PICTURE_SHAPE),
        )


def apply_model(
    load_model: ModelLoader, pixels: Column, input_shape: Sequence[int]
) -> Column:
    """Return model outputs for flattened 0-255 pixels, as arrays or bytes. Each Python worker loads the model once."""
    model_id = uuid.uuid4()

    def predict_batch(images: pa.Array) -> pa.Array:
        if (predict := ModelCache.get(model_id)) is None:
            ModelCache.add(model_id, predict := load_model())
        chunks = (
            images.slice(start, SCORING_BATCH)
            for start in range(0, len(images), SCORING_BATCH)
        )
        tensors = (
            flatten_pixels(chunk).reshape(len(chunk), *input_shape) / 255
            for chunk in chunks
        )
        rows = [
            row for batch in tensors for row in np.array(predict(batch), np.float64)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return arrow_udf(predict_batch, ArrayType(DoubleType()))(pixels)


def score_with(
    images: DataFrame, load_model: ModelLoader, input_shape: Sequence[int]
) -> DataFrame:
    """Add ``probabilities`` and ``prediction`` from any model, such as one trained in another framework.

    The length of each row's ``pixels`` must match ``input_shape``.
    """
    scored = images.withColumn(
        "probabilities", apply_model(load_model, col("pixels"), input_shape)
    )
    return scored.withColumn("prediction", top_class(col("probabilities")))


def score_with_networks(
    images: DataFrame,
    networks: Sequence[Network],
    input_shape: Sequence[int],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row of ``probabilities`` per image and ``model`` index. Pixels are serialised to Python only once."""

    def load_networks() -> Callable[[np.ndarray], np.ndarray]:
        predict_fns = [network.load() for network in networks]
        return lambda tensors: np.hstack([predict(tensors) for predict in predict_fns])

    output_sizes = [network.layers[-1].bias_count for network in networks]
    slices = [
        F.slice("outputs", 1 + sum(output_sizes[:index]), size)
        for index, size in enumerate(output_sizes)
    ]
    scored = images.select(
        *keep_cols,
        apply_model(load_networks, col("pixels"), input_shape).alias("outputs"),
    )
    return scored.select(
        *keep_cols, posexplode(array(*slices)).alias("model", "probabilities")
    )
