"""Train and release a classifier from any labelled table or set of CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, concat_ws, count, every, expr, lit, nullif

from classmill.functions.csv_text import DECIMAL_PATTERN
from classmill.functions.general import column, array_literal
from classmill.models.selection import AREA_COLUMNS, COUNT_COLUMNS, evaluate
from classmill.models.storage import save_model
from classmill.models.tabular_training import train_logistic, build_training_set
from classmill.operators.features import FeatureRoles
from classmill.operators.splits import holdout_rows, split_by_key, train_rows
from classmill.runtime import run_concurrently, materialize, create_local_dataframe
from classmill.sources.csv_files import read_by_header
from classmill.tracking.metrics_file import METRICS_SCHEMA, write_metrics
from classmill.tracking.runs import Run, get_holdout_metrics
from classmill.tracking.workspace import Workspace

_RESULT_SCHEMA = f"train_rows bigint, skipped_rows bigint, {COUNT_COLUMNS}, train_loss double, {AREA_COLUMNS}"
_TABLE_SCHEMA = "column_name string, role string, data_type string, row_count bigint, dropped_rows bigint"

_WHITESPACE = " \t\n\v\f\r"
_NON_FINITE_PATTERN = r"(?i)\A[+-]?(nan|inf|infinity)\z"


def release_from_csv(
    workspace: Workspace,
    uri: str,
    model_name: str,
    label: str,
    positive_class: str,
    key: str | None = None,
) -> DataFrame:
    """Train and release a logistic regression model that predicts whether ``label`` equals ``positive_class``.

    Column names come from the header, with ``-`` replaced by ``_``, and values are trimmed. Every column except
    ``label`` and ``key`` is a feature: numeric if all its values are numbers, otherwise text. Rows with an empty or
    non-finite value are dropped. The train/test split is keyed on ``key``, or on all columns if no key is given.

    Returns the ``train_release`` result row with ``numeric_features`` and ``text_features`` added. The run's
    ``table`` report records the schema and the counts of rows read and dropped.
    """
    spark = workspace.spark
    run = Run(model_name, "release")
    raw = read_by_header(spark, uri)
    label, key = (name and name.replace("-", "_") for name in (label, key))
    if missing := [name for name in (label, key) if name and name not in raw.columns]:
        raise ValueError(
            f"The files at {uri} have no column {missing[0]!r}, only {raw.columns}"
        )

    # Use positional aliases to avoid name collisions with columns added during training and scoring.
    aliases = {name: f"column_{index}" for index, name in enumerate(raw.columns)}
    features = {aliases[name]: name for name in aliases if name not in (label, key)}
    if not features:
        raise ValueError(f"The files at {uri} have no feature columns")
    trim_exprs = [
        nullif(btrim(column(name), lit(_WHITESPACE)), lit("")).alias(aliases[name])
        for name in aliases
    ]
    trimmed = materialize(raw.select(*trim_exprs))
    row_count, *numeric_flags = trimmed.agg(
        count("*"), *[every(_is_number(col(name))) for name in features]
    ).first()
    roles = FeatureRoles(
        tuple(features),
        tuple(
            name for name, is_number in zip(features, numeric_flags) if not is_number
        ),
    )

    typed = trimmed.dropna().select(
        *[
            col(name) if name in roles.text else col(name).try_cast("double")
            for name in features
        ],
        (col(aliases[label]) == positive_class).cast("int").alias("label"),
        (col(aliases[key]) if key else concat_ws(",", *trimmed.columns)).alias("key"),
    )
    all_finite = expr(
        " AND ".join(
            ["true", *(f"abs({name}) < double('inf')" for name in roles.numbers)]
        )
    )
    labelled = split_by_key(typed.filter(all_finite), "key")

    def write_table_report() -> None:
        counts = {"row_count": row_count, "dropped_rows": row_count - labelled.count()}
        report_rows = [
            counts
            | {
                "column_name": name,
                "role": {label: "label", key: "key"}.get(name, "feature"),
            }
            | {"data_type": "double" if aliases[name] in roles.numbers else "string"}
            for name in aliases
        ]
        workspace.report(
            run, table=create_local_dataframe(spark, report_rows, _TABLE_SCHEMA)
        )

    release_model = partial(
        train_release, workspace, run, labelled, roles, model_name, features
    )
    result, _ = run_concurrently(spark, release_model, write_table_report)
    feature_groups = {"numeric_features": roles.numbers, "text_features": roles.text}
    name_arrays = [
        array_literal([features[name] for name in names], "array<string>").alias(kind)
        for kind, names in feature_groups.items()
    ]
    return result.select(*name_arrays, "*")


def train_release(
    workspace: Workspace,
    run: Run,
    labelled: DataFrame,
    roles: FeatureRoles,
    model_name: str,
    input_names: Mapping[str, str] | None = None,
    reg: float = 0.0,
) -> DataFrame:
    """Fit encoders and a logistic regression model on a labelled table's train split, then evaluate and release it.

    ``input_names`` maps the table's feature columns to their names at inference time, if they differ.

    Returns a single result row. Test rows with a category unseen in training are counted as ``skipped_rows``, and
    ``train_loss`` includes any regularization penalty. The model is registered only after its artifacts are written.
    """
    spark = workspace.spark
    holdout = holdout_rows(labelled)
    training_set = build_training_set(train_rows(labelled), roles)
    if not training_set.rows:
        raise ValueError(f"No labelled train records to fit {model_name!r} on")
    fit = train_logistic(training_set, reg)
    [result], holdout_count = run_concurrently(
        spark, partial(evaluate, [fit.model], holdout), holdout.count
    )
    model = fit.model.renamed(input_names) if input_names else fit.model
    metrics = create_local_dataframe(
        spark, [result | {"run_id": run.run_id}], METRICS_SCHEMA
    )
    run_concurrently(
        spark,
        partial(save_model, spark, model, workspace.model_uri(model_name)),
        partial(write_metrics, metrics, workspace.run_uri(run, "metrics")),
        partial(
            workspace.log,
            {
                run: {"reg": reg, "columns": model.roles.columns}
                | get_holdout_metrics(result)
            },
        ),
    )
    workspace.register(
        model_name,
        run,
        model,
        f"Logistic regression fitted on {training_set.rows} rows",
    )
    counts = {
        "train_rows": training_set.rows,
        "skipped_rows": holdout_count - result["test_rows"],
    }
    return create_local_dataframe(
        spark, [result | counts | {"train_loss": fit.objective}], _RESULT_SCHEMA
    )


def _is_number(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN) | text.rlike(_NON_FINITE_PATTERN)
