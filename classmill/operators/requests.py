"""Parse JSON scoring requests into records, and format predictions as replies.

A request has ``request_id`` and ``payload``; any other columns are passed through. Rows with the same id are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from classmill.functions import json_text
from classmill.functions.general import with_columns_evaluated_once, quoted
from classmill.operators.features import FeatureRoles

# Sentinel position for the placeholder row of a request with no records.
NO_RECORD = -1

MALFORMED_MESSAGE = "The request must be a JSON array of records."


def is_record() -> Column:
    """Check whether a row is an array element rather than the placeholder for a request with no records."""
    return col("pos") != NO_RECORD


def get_request_field(key: str) -> Column:
    """Return the untyped value of a JSON object field, or null if the field is missing or null."""
    return col(f"fields.{quoted(key)}")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Duplicates are dropped map-side first; later grouping by id reuses the shuffle."""
    return requests.dropDuplicates(["request_id"])


def explode_request_records(requests: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Explode each payload into one row per array element, with its ``pos``, typed features and ``input_json``.

    A feature is null unless its value has the expected JSON type; ``fields`` keeps an object's untyped values. A
    request with no elements gets one placeholder row at ``NO_RECORD``, with the raw payload as input; it is flagged
    ``malformed`` unless the payload is an empty array.
    """
    payload = col("payload")
    elements = col("_elements")
    parsed = with_columns_evaluated_once(
        deduplicate_requests(requests),
        {"_elements": json_text.parse_json_array(payload)},
    )
    # Drop the payload in a separate projection before the explode, or it would be copied into every element's row.
    projected = parsed.select(
        *requests.drop("payload").columns,
        elements.isNull().alias("malformed"),
        when(array_size(elements) > 0, None).otherwise(payload).alias("_unparsed"),
        elements,
    )
    exploded = projected.select(
        "*", posexplode_outer(elements).alias("pos", "_element")
    ).drop("_elements")
    element, pos = col("_element"), col("pos")
    with_fields = with_columns_evaluated_once(
        exploded, {"fields": json_text.extract_object_fields(element, roles.columns)}
    )
    features = {
        name: (json_text.as_text if name in roles.text else json_text.as_number)(
            get_request_field(name)
        )
        for name in roles.columns
    }
    input_json = when(pos.isNull(), col("_unparsed")).otherwise(
        json_text.to_json_text(element)
    )
    metadata_cols = {"pos": coalesce(pos, lit(NO_RECORD)), "input_json": input_json}
    return (
        with_columns_evaluated_once(with_fields, features)
        .withColumns(metadata_cols)
        .drop("_element", "_unparsed")
    )


def parse_requests(requests: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Return ``request_id``, ``pos`` and the typed features for each element of every JSON array payload."""
    records = explode_request_records(requests.select("request_id", "payload"), roles)
    return records.filter(is_record()).select("request_id", "pos", *roles.columns)


def format_replies(scored: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per request: ordered predictions as ``result``, ``skipped`` positions, ``error`` and ``reply``.

    The size of each group is bounded by the size of a single payload.
    """
    indexed_prediction = when(
        is_record(),
        struct("pos", col("prediction").cast("double").cast("string").alias("text")),
    )
    skipped_pos = when(is_record() & col("prediction").isNull(), col("pos"))
    aggregated = scored.groupBy("request_id", *carry, "malformed").agg(
        array_join(sort_array(collect_list(indexed_prediction)).text, ",").alias(
            "result"
        ),
        sort_array(collect_list(skipped_pos)).alias("skipped"),
    )
    malformed = col("malformed")
    return aggregated.select(
        "request_id",
        *carry,
        when(~malformed, col("result")).alias("result"),
        when(~malformed, col("skipped")).alias("skipped"),
        when(malformed, "malformed").alias("error"),
        json_text.build_response_json(
            when(malformed, MALFORMED_MESSAGE).otherwise(col("result"))
        ).alias("reply"),
    )


def count_outcomes(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``requests`` (total and ``malformed``) and ``records`` (total, ``scored``, ``skipped``, ``positives``)."""
    prediction = col("prediction")
    return scored.groupBy(*group_cols).agg(
        count_if(col("pos") <= 0).alias("requests"),
        count_if("malformed").alias("malformed"),
        count_if(is_record()).alias("records"),
        count(prediction).alias("scored"),
        count_if(is_record() & prediction.isNull()).alias("skipped"),
        count_if(prediction == 1).alias("positives"),
    )


def parse_picture_requests(
    requests: DataFrame, image_key: str = "imagebase64"
) -> DataFrame:
    """Replace each request's payload with its base64-decoded image bytes (``content``) and a ``status``.

    The status is 'ok', 'malformed' (not a JSON object), 'no_image' (no string at ``image_key``) or 'bad_base64'.
    """
    with_document = with_columns_evaluated_once(
        deduplicate_requests(requests),
        {"_document": json_text.parse_json_document(col("payload"))},
    )
    with_fields = with_columns_evaluated_once(
        with_document,
        {"fields": json_text.extract_object_fields(col("_document"), [image_key])},
    )
    with_text = with_columns_evaluated_once(
        with_fields, {"_text": json_text.as_text(get_request_field(image_key))}
    )
    parsed = with_columns_evaluated_once(
        with_text, {"content": json_text.from_base64(col("_text"))}
    )
    status = (
        when(col("fields").isNull(), "malformed")
        .when(col("_text").isNull(), "no_image")
        .when(col("content").isNull(), "bad_base64")
        .otherwise("ok")
    )
    return parsed.select(
        *requests.drop("payload").columns, status.alias("status"), "content"
    )
