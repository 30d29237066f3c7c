"""Classify base64-encoded images from JSON requests.

A job's output directory contains the ``replies`` and ``failures`` tables. Appends to both are idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from classmill.functions.general import utc_date
from classmill.functions.json_text import build_response_json
from classmill.functions.predictions import class_name
from classmill.models.network import ModelLoader, Network, score_with
from classmill.operators.pictures import (
    Adjustment,
    decode_pictures,
    build_input_adjustments,
)
from classmill.operators.requests import parse_picture_requests
from classmill.runtime import cached, run_concurrently, ensure_parallelism
from classmill.schemas import PICTURE_CLASSES, PICTURE_SHAPE
from classmill.sources.append_table import AppendTable
from classmill.tracking.registry import MODEL_COLUMNS, RegisteredModel, load_registered

_REQUEST_SCHEMA = "request_id bigint, model_name string, model_version int, run_id bigint, audit_date date"
_TABLE_LAYOUT = {
    "keys": (*MODEL_COLUMNS, "request_id"),
    "ranges": ("request_id",),
    "partition_by": ("audit_date",),
}

REPLIES = AppendTable(
    "replies",
    f"{_REQUEST_SCHEMA}, failed boolean, result string, reply string",
    **_TABLE_LAYOUT,
)
FAILURES = AppendTable("failures", f"{_REQUEST_SCHEMA}, reason string", **_TABLE_LAYOUT)


def decode_picture_requests(
    requests: DataFrame, adjustments: Sequence[Adjustment] = (), packed: bool = False
) -> DataFrame:
    """Return each request's ``audit_date``, ``status`` and decoded image."""
    audit_date = utc_date(col("received_at")).alias("audit_date")
    parsed = parse_picture_requests(
        requests.select("request_id", audit_date, "payload")
    )
    return decode_pictures(
        ensure_parallelism(parsed, source=requests), adjustments, packed=packed
    )


def classify_requests(
    load_model: ModelLoader,
    requests: DataFrame,
    classes: Sequence[str] = PICTURE_CLASSES,
) -> DataFrame:
    """Return one row per request: the predicted class as ``result`` and ``reply``, or ``failed`` with a ``reason``."""
    # Score failed requests with an all-zero placeholder image, which is cheaper than decoding all requests twice.
    pixels = coalesce("pixels", lit(bytes(math.prod(PICTURE_SHAPE))))
    images = decode_picture_requests(
        requests, build_input_adjustments(), packed=True
    ).withColumn("pixels", pixels)
    scored = score_with(images, load_model, PICTURE_SHAPE)
    failed = col("height").isNull()
    status = col("status")
    predicted_class = class_name(col("prediction"), classes)
    return scored.select(
        "request_id",
        "audit_date",
        failed.alias("failed"),
        when(~failed, predicted_class).alias("result"),
        when(~failed, build_response_json(predicted_class)).alias("reply"),
        when(status != "ok", status).when(failed, "not_a_picture").alias("reason"),
    )


def serve(registered: RegisteredModel, requests: DataFrame, output_uri: str) -> None:
    """Score requests and append the results to the ``replies`` and ``failures`` tables."""
    registered.require(Network.kind)
    with cached(
        registered.stamp(classify_requests(registered.model.load, requests))
    ) as replies:
        run_concurrently(
            requests.sparkSession,
            partial(REPLIES.append_new, replies, output_uri),
            partial(FAILURES.append_new, replies.filter("failed"), output_uri),
        )


def read_replies(
    spark: SparkSession, output_uri: str, registered: RegisteredModel
) -> DataFrame:
    """Read all stored replies for a registered network."""
    return registered.own_rows(REPLIES.read(spark, output_uri)).select(
        "request_id", "failed", "result", "reply"
    )


def score_pictures(
    registry: DataFrame,
    requests: DataFrame,
    output_uri: str,
    model_name: str,
    version: int | None = None,
) -> DataFrame:
    """Score a DataFrame of requests with a registered network, using its latest version by default."""
    registered = load_registered(registry, model_name, version)
    serve(registered, requests, output_uri)
    return read_replies(requests.sparkSession, output_uri, registered)
