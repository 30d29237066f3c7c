"""Score the records in JSON requests with tabular models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    split,
    struct,
    when,
)

from classmill.functions.general import column, with_columns_evaluated_once
from classmill.functions.predictions import margin_label
from classmill.models.logistic import LogisticModel, with_margin_by_version
from classmill.models.selection import TabularModel
from classmill.operators.features import FeatureRoles
from classmill.operators.requests import (
    format_replies,
    is_record,
    explode_request_records,
    get_request_field,
)
from classmill.runtime import checkpoint

# Groups of models keyed by version. Only one group is in memory at a time.
VersionGroups = Iterable[Mapping[int, LogisticModel]]


def score_records(model: TabularModel, requests: DataFrame) -> DataFrame:
    """Explode requests and add ``probability`` and ``prediction``, or a ``reason`` and first invalid ``feature``."""
    records = explode_request_records(requests, model.roles)
    joined = (
        model.with_rare_weights(records)
        if isinstance(model, LogisticModel)
        else records
    )
    scored = model.score(joined)
    temp_cols = set(joined.columns) - set(records.columns)
    error = (
        when(col("malformed"), "malformed")
        .when(~is_record() | col("prediction").isNotNull(), None)
        .when(col("fields").isNull(), "not_object")
        .otherwise(
            coalesce(
                *[_validation_error(model, feature) for feature in model.roles.columns]
            )
        )
    )
    validated = with_columns_evaluated_once(
        scored, {"_fault": split(error, ":", 2)}
    ).drop("fields", *temp_cols)
    return validated.withColumns(
        {"reason": get("_fault", 0), "feature": get("_fault", 1)}
    ).drop("_fault")


def _validation_error(model: TabularModel, feature: str) -> Column:
    """Return ``<reason>:<feature>`` if a record's value for this feature is invalid, otherwise null."""
    error = when(get_request_field(feature).isNull(), f"missing:{feature}")
    error = error.when(column(feature).isNull(), f"wrong_type:{feature}")
    if isinstance(model, LogisticModel) and feature in model.roles.text:
        error = error.when(
            model.contribution(feature).isNull(), f"unseen_category:{feature}"
        )
    return error


def score_by_version(
    groups: VersionGroups, roles: FeatureRoles, requests: DataFrame
) -> DataFrame:
    """Score each request with the model for its ``model_version``. Unmatched requests get the error 'no_model'."""
    version = col("model_version")
    known_versions = []

    def score_group(models: Mapping[int, LogisticModel]) -> DataFrame:
        known_versions.extend(models)
        scored = with_margin_by_version(
            explode_request_records(
                _filter_requests_for_models(models, requests), roles
            ),
            models,
            roles,
        )
        replies = format_replies(
            scored.withColumn("prediction", margin_label(col("margin"))),
            ["model_version"],
        )
        return replies.select("request_id", version, "result", "error")

    matched = _union_group_results(groups, score_group)
    unmatched = (
        requests.filter(version.isNull() | ~version.isin(known_versions))
        .select("request_id", version)
        .distinct()
    )
    return matched.unionByName(
        unmatched.withColumn("error", lit("no_model")), allowMissingColumns=True
    )


def replay(
    groups: VersionGroups, latest_model: LogisticModel, requests: DataFrame
) -> DataFrame:
    """Count the differences between the original predictions and the latest model's, per ``model_version``."""
    old_pred, new_pred = (margin_label(col(name)) for name in ("old", "new"))

    def compare_predictions(models: Mapping[int, LogisticModel]) -> DataFrame:
        records = explode_request_records(
            _filter_requests_for_models(models, requests), latest_model.roles
        ).filter(is_record())
        scored = latest_model.with_margin(
            with_margin_by_version(records, models, latest_model.roles, "old"), "new"
        )
        return scored.groupBy("model_version").agg(
            count("*").alias("records"),
            count_if(old_pred.isNotNull() & new_pred.isNotNull()).alias("scored_both"),
            count_if(old_pred.isNotNull() & new_pred.isNull()).alias("only_old"),
            count_if(old_pred.isNull() & new_pred.isNotNull()).alias("only_new"),
            count_if(old_pred < new_pred).alias("flipped_up"),
            count_if(old_pred > new_pred).alias("flipped_down"),
        )

    return _union_group_results(groups, compare_predictions)


def _filter_requests_for_models(
    models: Mapping[int, LogisticModel], requests: DataFrame
) -> DataFrame:
    return requests.filter(col("model_version").isin(*models)).select(
        "request_id", "model_version", "payload"
    )


def _union_group_results(
    groups: VersionGroups, func: Callable[[Mapping[int, LogisticModel]], DataFrame]
) -> DataFrame:
    """Union the results of ``func`` for each group. All but the last are checkpointed eagerly to free their models."""
    results: list[DataFrame] = []
    for models in groups:
        results[-1:] = map(checkpoint, results[-1:])
        results.append(func(models))
    return reduce(DataFrame.unionByName, results or [func({})])


def find_unseen_categories(model: LogisticModel, requests: DataFrame) -> DataFrame:
    """Return each category unknown to the model, with its record and request counts and first and last seen times."""
    text_roles = FeatureRoles.listed(model.roles.text, [])
    records = explode_request_records(
        requests.select("request_id", "received_at", "payload"), text_roles
    )
    records = model.with_rare_weights(records)
    unseen_exprs = {
        name: when(model.contribution(name).isNull(), column(name))
        for name in text_roles.columns
    }
    pairs = [
        struct(lit(name).alias("feature"), value.alias("category"))
        for name, value in unseen_exprs.items()
    ]
    unseen = records.select("request_id", "received_at", inline(array(*pairs))).filter(
        col("category").isNotNull()
    )
    # Pre-aggregating per request needs no shuffle and avoids a distinct count.
    return (
        unseen.groupBy("request_id", "received_at", "feature", "category")
        .count()
        .groupBy("feature", "category")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
