"""Score JSON requests with a registered tabular model and keep an audit trail.

A job's output folder contains the ``replies``, ``audit`` and ``rejects`` tables. Writes are idempotent: only new
rows are appended, so a partially failed job or micro-batch can be safely rerun.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.functions.general import utc_date
from classmill.models.logistic import LogisticModel
from classmill.models.request_scoring import score_records
from classmill.models.selection import TabularModel
from classmill.models.tree import TreeModel
from classmill.operators.requests import format_replies
from classmill.runtime import cached, run_concurrently, create_local_dataframe
from classmill.schemas import TABLE_SCHEMAS
from classmill.sources.append_table import AppendTable
from classmill.tracking.registry import MODEL_COLUMNS, RegisteredModel, load_registered

_LINEAGE_SCHEMA = "model_name string, model_version int, run_id bigint, audit_date date"
_RANGE_COLUMNS = ("request_id",)
_PARTITION_COLUMNS = ("model_name", "audit_date")

AUDIT = AppendTable(
    "audit",
    f"request_id bigint, pos int, {_LINEAGE_SCHEMA}, input_json string, probability double, prediction int",
    keys=(*MODEL_COLUMNS, "request_id", "pos"),
    ranges=_RANGE_COLUMNS,
    partition_by=_PARTITION_COLUMNS,
)
REJECTS = AppendTable(
    "rejects",
    f"request_id bigint, pos int, {_LINEAGE_SCHEMA}, reason string, feature string, input_json string",
    keys=(*MODEL_COLUMNS, "request_id", "pos"),
    ranges=_RANGE_COLUMNS,
    partition_by=_PARTITION_COLUMNS,
)
REPLIES = AppendTable(
    "replies",
    f"request_id bigint, {_LINEAGE_SCHEMA}, result string, skipped array<int>, error string, reply string",
    keys=(*MODEL_COLUMNS, "request_id"),
    ranges=_RANGE_COLUMNS,
    partition_by=_PARTITION_COLUMNS,
)


def build_audit_records(registered: RegisteredModel, requests: DataFrame) -> DataFrame:
    """Return every request record with its prediction or rejection reason, model lineage and UTC date received."""
    registered.require(LogisticModel.kind, TreeModel.kind)
    dated_requests = requests.select(
        "request_id", utc_date(col("received_at")).alias("audit_date"), "payload"
    )
    scored = score_records(registered.model, dated_requests)
    result_columns = [
        "malformed",
        "input_json",
        "probability",
        "prediction",
        "reason",
        "feature",
    ]
    return registered.stamp(
        scored.select("request_id", "pos", "audit_date", *result_columns)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return malformed requests and records that could not be scored."""
    return records.filter(col("reason").isNotNull())


def serve(registered: RegisteredModel, requests: DataFrame, output_uri: str) -> None:
    """Parse and score requests once, and write their replies, audit rows and rejects."""
    with cached(build_audit_records(registered, requests)) as records:
        replies = registered.stamp(format_replies(records, carry=["audit_date"]))
        run_concurrently(
            requests.sparkSession,
            partial(AUDIT.append_new, records, output_uri),
            partial(REJECTS.append_new, get_rejected_records(records), output_uri),
            partial(REPLIES.append_new, replies, output_uri),
        )


def read_replies(
    spark: SparkSession, output_uri: str, registered: RegisteredModel
) -> DataFrame:
    """Read all stored replies for a registered model."""
    replies = registered.own_rows(REPLIES.read(spark, output_uri))
    return replies.select("request_id", "result", "skipped", "error", "reply")


def score_requests(
    registry: DataFrame,
    requests: DataFrame,
    output_uri: str,
    model_name: str,
    version: int | None = None,
) -> DataFrame:
    """Score a batch of requests with the named model, using its latest version by default."""
    registered = load_registered(registry, model_name, version)
    serve(registered, requests, output_uri)
    return read_replies(requests.sparkSession, output_uri, registered)


def smoke_test_model(spark: SparkSession, model: TabularModel) -> None:
    """Run one valid record through the production scoring path and raise unless it yields a valid probability."""
    record = dict.fromkeys(model.roles.numbers, 1) | dict.fromkeys(model.roles.text, "")
    if isinstance(model, LogisticModel):
        record |= {
            term.feature: term.category
            for term in model.terms
            if term.category is not None
        }
    request = create_local_dataframe(
        spark,
        [{"request_id": 0, "payload": json.dumps([record])}],
        TABLE_SCHEMAS["score_requests"],
    )
    result = (
        score_records(model, request).select("probability", "reason", "feature").first()
    )
    if result.probability is None or not 0 <= result.probability <= 1:
        raise RuntimeError(f"The model failed its trial request: {result}")
