"""Streaming scoring jobs. The model is loaded once at startup and pinned to the output directory across restarts.

The queries are stateless, so they need no watermark and never drop late data. Writes are idempotent: the output tables
skip requests they already contain, which covers both redelivered requests and replayed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from classmill.models.logistic import LogisticModel
from classmill.models.network import Network
from classmill.models.tree import TreeModel
from classmill.plans import picture_serving, serving
from classmill.runtime import create_local_dataframe
from classmill.sources.datasets import append_dataset, read_if_present
from classmill.streaming.runner import StreamConfig
from classmill.tracking.registry import RegisteredModel, load_registered

_PIN_SCHEMA = "model_name string, model_version int"


def start_request_scorer(
    stream: StreamConfig, registered: RegisteredModel
) -> StreamingQuery:
    """Start a stream that scores and audits JSON requests. See ``plans.serving`` for the output."""
    registered.require(LogisticModel.kind, TreeModel.kind)
    pin_model(stream, registered)
    requests = stream.rows("score_requests")
    return stream.start(
        requests,
        lambda batch_df, _: serving.serve(registered, batch_df, stream.output_uri),
    )


def start_picture_scorer(
    stream: StreamConfig, registered: RegisteredModel
) -> StreamingQuery:
    """Start a stream that classifies image requests. See ``plans.picture_serving`` for the output."""
    registered.require(Network.kind)
    pin_model(stream, registered)
    requests = stream.rows("picture_requests")
    return stream.start(
        requests,
        lambda batch_df, _: picture_serving.serve(
            registered, batch_df, stream.output_uri
        ),
    )


def resolve_model(
    stream: StreamConfig, registry: DataFrame, name: str, version: int | None = None
) -> RegisteredModel:
    """Load the requested model version, defaulting to the stream's pinned version and then to the latest."""
    pinned = _read_pinned_model(stream)
    return load_registered(
        registry,
        name,
        pinned[1] if version is None and pinned and pinned[0] == name else version,
    )


def pin_model(stream: StreamConfig, registered: RegisteredModel) -> None:
    """Store the model name and version in the checkpoint directory. Raise if a different model is already pinned."""
    pinned = _read_pinned_model(stream)
    if pinned is None:
        row = {"model_name": registered.name, "model_version": registered.version}
        append_dataset(
            create_local_dataframe(stream.spark, [row], _PIN_SCHEMA), _pin_uri(stream)
        )
    elif pinned != (registered.name, registered.version):
        raise ValueError(
            f"The stream at {stream.output_uri} uses version {pinned[1]} of {pinned[0]!r}, and another model would "
            "answer redelivered requests again. Start that model with an output folder of its own."
        )


def _pin_uri(stream: StreamConfig) -> str:
    return f"{stream.progress_uri}/model"


def _read_pinned_model(stream: StreamConfig) -> tuple[str, int] | None:
    return read_if_present(stream.spark, _pin_uri(stream), _PIN_SCHEMA).first()
