"""Queries that parse, score and audit JSON requests sent to the income model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.models.request_scoring import (
    VersionGroups,
    replay,
    score_by_version,
    find_unseen_categories,
)
from classmill.operators import requests
from classmill.operators.features import CENSUS_FEATURES
from classmill.plans import serving
from classmill.runtime import checkpoint, new_scratch_uri
from classmill.sources.datasets import read_table
from classmill.tracking.registry import (
    RegisteredModel,
    load_models_in_batches,
    load_registered,
)

MODEL_NAME = "income"

_NUMERIC_TYPES_SQL = "('BIGINT', 'UBIGINT', 'DOUBLE')"

# Shared CTEs that explode requests into records and features, then validate and score them with each model version.
SCORED_REQUESTS_SQL = f"""
WITH calls AS (
    SELECT DISTINCT *, (received_at AT TIME ZONE 'UTC')::DATE AS audit_date,
           coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) <> 'ARRAY' END, true) AS malformed
    FROM score_requests),
elements AS (
    SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS element
    FROM (SELECT request_id, json_extract(if(malformed, '[]', payload), '$[*]') AS items FROM calls)),
cells AS (
    SELECT request_id, pos, feature, list_position({list(CENSUS_FEATURES.columns)}, feature) AS place,
           json_type(element) = 'OBJECT' AS is_object, coalesce(json_type(element, '$.' || feature), 'NULL') AS type,
           feature IN {CENSUS_FEATURES.text} AS is_text,
           CASE WHEN is_text AND type = 'VARCHAR' THEN element ->> ('$.' || feature) END AS category,
           CASE WHEN NOT is_text AND type IN {_NUMERIC_TYPES_SQL} THEN (element ->> ('$.' || feature))::DOUBLE END AS amount
    FROM (SELECT *, unnest({list(CENSUS_FEATURES.columns)}) AS feature FROM elements)),
models AS (
    SELECT model_version AS version, run_id, intercept, terms, model_version = max(model_version) OVER () AS is_newest
    FROM model_registry WHERE model_name = 'income'),
weighed AS (
    SELECT cells.*, models.version, is_newest, intercept, if(is_text, 1, amount) * term.weight AS part,
           CASE WHEN is_object IS NOT TRUE THEN 'not_object' WHEN type = 'NULL' THEN 'missing'
                WHEN category IS NULL AND amount IS NULL THEN 'wrong_type'
                WHEN term IS NULL THEN 'unseen_category' END AS reason
    FROM cells
    JOIN (SELECT * EXCLUDE (terms), unnest({list(CENSUS_FEATURES.columns)}) AS feature FROM models) AS models
         USING (feature)
    LEFT JOIN (SELECT version, unnest(terms) AS term FROM models) AS terms ON terms.version = models.version
         AND term.feature = cells.feature AND term.category IS NOT DISTINCT FROM cells.category),
judged AS (
    SELECT request_id, pos, version, is_newest, arg_min(reason, place) AS fault,
           arg_min(feature, place) FILTER (reason <> 'not_object') AS faulty_feature,
           CASE WHEN count(reason) = 0 THEN intercept + sum(part) END AS margin, (margin > 0)::INT AS prediction
    FROM weighed GROUP BY request_id, pos, version, is_newest, intercept),
answers AS (
    SELECT request_id, version, is_newest, string_agg(prediction || '.0', ',' ORDER BY pos) AS joined,
           list(pos ORDER BY pos) FILTER (prediction IS NULL) AS unscored
    FROM judged GROUP BY ALL)
"""


def _read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def _load_released_model(spark: SparkSession, data_dir: str) -> RegisteredModel:
    return load_registered(read_table(spark, data_dir, "model_registry"), MODEL_NAME)


def _load_requested_versions(spark: SparkSession, data_dir: str) -> VersionGroups:
    """Load the registered model versions referenced by at least one request, once per version."""
    versions_df = read_table(spark, data_dir, "model_registry").filter(
        col("model_name") == MODEL_NAME
    )
    requested_versions_df = (
        _read_score_requests(spark, data_dir).select("model_version").distinct()
    )
    batches = load_models_in_batches(
        checkpoint(versions_df.join(requested_versions_df, "model_version"))
    )
    return ({entry.version: entry.model for entry in batch} for batch in batches)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse request payloads into one typed row per record, with its position in the request."""
    return requests.parse_requests(
        _read_score_requests(spark, data_dir), CENSUS_FEATURES
    )


_TYPED_FEATURES_SQL = ", ".join(
    f"max({'category' if name in CENSUS_FEATURES.text else 'amount'}) FILTER (feature = '{name}') AS {name}"
    for name in CENSUS_FEATURES.columns
)

PARSE_REQUESTS_SQL = f"{SCORED_REQUESTS_SQL} SELECT request_id, pos, {_TYPED_FEATURES_SQL} FROM cells GROUP BY ALL"


def reject_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejects table: requests and records the released model cannot score, with reasons."""
    output_dir = new_scratch_uri(spark, "serving")
    audit_df = serving.build_audit_records(
        _load_released_model(spark, data_dir), _read_score_requests(spark, data_dir)
    )
    serving.REJECTS.append_new(serving.get_rejected_records(audit_df), output_dir)
    return serving.REJECTS.read(spark, output_dir).select(
        "request_id", "pos", "reason", "feature"
    )


REJECT_INVALID_RECORDS_SQL = f"""{SCORED_REQUESTS_SQL}
SELECT request_id, pos, fault AS reason, faulty_feature AS feature FROM judged WHERE is_newest AND fault IS NOT NULL
UNION ALL SELECT request_id, -1, 'malformed', NULL FROM calls WHERE malformed
"""


def write_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table: every submitted record, its prediction and the model that scored it."""
    output_dir = new_scratch_uri(spark, "serving")
    serving.AUDIT.append_new(
        serving.build_audit_records(
            _load_released_model(spark, data_dir), _read_score_requests(spark, data_dir)
        ),
        output_dir,
    )
    return serving.AUDIT.read(spark, output_dir)


def request_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the released model and write the responses, audit trail and rejects."""
    registry_df = read_table(spark, data_dir, "model_registry")
    return serving.score_requests(
        registry_df,
        _read_score_requests(spark, data_dir),
        new_scratch_uri(spark, "serving"),
        MODEL_NAME,
    )


REQUEST_SCORING_JOB_SQL = f"""{SCORED_REQUESTS_SQL}
SELECT request_id, CASE WHEN NOT malformed THEN coalesce(joined, '') END AS result,
       CASE WHEN NOT malformed THEN coalesce(unscored, []) END AS skipped,
       CASE WHEN malformed THEN 'malformed' END AS error,
       json_object('result', coalesce(result, '{requests.MALFORMED_MESSAGE}'))::VARCHAR AS reply
FROM calls LEFT JOIN (FROM answers WHERE is_newest) USING (request_id)
"""


def score_requests_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with its requested model version."""
    return score_by_version(
        _load_requested_versions(spark, data_dir),
        CENSUS_FEATURES,
        _read_score_requests(spark, data_dir),
    )


SCORE_REQUESTS_BY_VERSION_SQL = f"""{SCORED_REQUESTS_SQL}
SELECT calls.request_id, model_version,
       CASE WHEN models.version IS NOT NULL AND NOT malformed THEN coalesce(joined, '') END AS result,
       CASE WHEN models.version IS NULL THEN 'no_model' WHEN malformed THEN 'malformed' END AS error
FROM calls LEFT JOIN models ON models.version = model_version
LEFT JOIN answers ON answers.request_id = calls.request_id AND answers.version = model_version
"""


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests against the latest model and compare its predictions with each requested version's."""
    latest_model = _load_released_model(spark, data_dir).model
    return replay(
        _load_requested_versions(spark, data_dir),
        latest_model,
        _read_score_requests(spark, data_dir),
    )


REPLAY_REQUESTS_SQL = f"""{SCORED_REQUESTS_SQL}
SELECT model_version, count(*) AS records, count(sent.prediction + newest.prediction) AS scored_both,
       count(sent.prediction) - scored_both AS only_old, count(newest.prediction) - scored_both AS only_new,
       count(*) FILTER (sent.prediction < newest.prediction) AS flipped_up,
       count(*) FILTER (sent.prediction > newest.prediction) AS flipped_down
FROM calls JOIN judged AS sent USING (request_id) JOIN judged AS newest USING (request_id, pos)
WHERE sent.version = model_version AND newest.is_newest GROUP BY model_version
"""


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unseen categories that cause the released model to skip records, and when they appeared."""
    return find_unseen_categories(
        _load_released_model(spark, data_dir).model,
        _read_score_requests(spark, data_dir),
    )


UNSEEN_CATEGORY_REPORT_SQL = f"""{SCORED_REQUESTS_SQL}
SELECT feature, category, count(*) AS records, count(DISTINCT request_id) AS requests,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM weighed JOIN calls USING (request_id) WHERE is_newest AND reason = 'unseen_category' GROUP BY ALL
"""
