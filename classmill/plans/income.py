"""Income classifier jobs: model exploration, tracked hyperparameter sweeps, release and serving."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from classmill.functions.general import all_not_null
from classmill.functions.predictions import class_name
from classmill.models.selection import (
    AREA_COLUMNS,
    COUNT_COLUMNS,
    Candidate,
    evaluate,
    score_with_models,
    sweep_hyperparameters,
)
from classmill.models.storage import save_model
from classmill.models.tabular_training import (
    train_logistic_on_number,
    build_training_set,
)
from classmill.operators.features import FeatureRoles
from classmill.operators.metrics import CONFUSION_CELLS, slice_predictions
from classmill.operators.splits import holdout_rows, split_by_key, train_rows
from classmill.operators.tables import describe_table, prepare_labelled_rows
from classmill.plans.release import train_release
from classmill.plans.serving import smoke_test_model, read_replies, serve
from classmill.runtime import run_concurrently, materialize, create_local_dataframe
from classmill.schemas import CENSUS_SCHEMA, INCOME_CLASSES
from classmill.sources.csv_files import (
    get_valid_records,
    parse_lines,
    read_lines,
    get_rejected_lines,
)
from classmill.tracking.registry import load_registered
from classmill.tracking.runs import HOLDOUT_METRICS, Run, get_holdout_metrics
from classmill.tracking.workspace import Workspace

# Range of weekly hours (exclusive bounds) around the single-feature model's decision boundary.
HOURS_RANGE = (65, 69)

_EXPLORATION_SCHEMA = f"candidate string, {COUNT_COLUMNS}, precision double, recall double, {AREA_COLUMNS}"
_RELEASE_COLUMNS = (
    "train_rows",
    "test_rows",
    "skipped_rows",
    "train_loss",
    *CONFUSION_CELLS,
    "au_roc",
    "au_prc",
)


def label_and_split(records: DataFrame) -> DataFrame:
    """Keep census records with no nulls and a valid income class, and add ``label`` and ``split``."""
    return split_by_key(
        prepare_labelled_rows(records, "income", INCOME_CLASSES), "record_id"
    )


def run_exploration(workspace: Workspace, input_uri: str) -> DataFrame:
    """Compare a single-feature regression, four regularization strengths and four tree depths on one census CSV split.

    Also reports the table's size and schema, the coefficients of the two unregularized regressions, and their test
    predictions within ``HOURS_RANGE``.
    """
    spark = workspace.spark
    run = Run("income", "exploration")
    records = _load_records(workspace, run, input_uri)
    labelled = label_and_split(records)
    hours_fit, sweep_candidates = run_concurrently(
        spark,
        partial(train_logistic_on_number, train_rows(labelled), "hours_per_week"),
        partial(_run_sweeps, labelled),
    )
    candidates = [
        Candidate("hours-only", "reg", 0.0, hours_fit.model, hours_fit),
        *sweep_candidates,
    ]
    results, _ = run_concurrently(
        spark,
        partial(
            evaluate,
            [candidate.model for candidate in candidates],
            holdout_rows(labelled),
        ),
        partial(_report_exploration, workspace, run, records, candidates),
    )
    rows = [
        {"candidate": candidate.name} | result
        for candidate, result in zip(candidates, results)
    ]
    return create_local_dataframe(spark, rows, _EXPLORATION_SCHEMA)


def run_tracked_sweep(
    workspace: Workspace, input_uri: str, experiment: str
) -> DataFrame:
    """Sweep regularization and tree depth on census CSV files as child runs of a new run, and return their summary.

    Each child run logs its hyperparameter, metrics and feature columns, and saves its model. The parent run logs
    'completed' last, so an interrupted sweep can be distinguished from a finished one.
    """
    spark = workspace.spark
    parent_run = Run(experiment, "sweep")
    labelled = label_and_split(_load_records(workspace, parent_run, input_uri))
    candidates_by_run = {
        parent_run.child(candidate.name): candidate
        for candidate in _run_sweeps(labelled)
    }
    save_tasks = [
        partial(save_model, spark, candidate.model, workspace.run_uri(run, "model"))
        for run, candidate in candidates_by_run.items()
    ]
    models = [candidate.model for candidate in candidates_by_run.values()]
    results, *_ = run_concurrently(
        spark, partial(evaluate, models, holdout_rows(labelled)), *save_tasks
    )
    workspace.log(
        {
            run: {
                candidate.parameter: candidate.value,
                "columns": candidate.model.roles.columns,
            }
            | get_holdout_metrics(result)
            for (run, candidate), result in zip(candidates_by_run.items(), results)
        }
    )
    workspace.log({parent_run: {"completed": len(candidates_by_run)}})
    return summarize_sweep_runs(workspace.run_log(), parent_run.run_id)


def summarize_sweep_runs(run_log: DataFrame, parent_run_id: int) -> DataFrame:
    """Return one row per child run of a tracked sweep, with its hyperparameter value and metrics."""

    def max_metric_value(*metrics: str) -> Column:
        return F.max(when(col("metric").isin(*metrics), col("metric_value")))

    metric_cols = {
        name: max_metric_value(metric) for name, metric in HOLDOUT_METRICS.items()
    }
    tp, fp, tn, fn = (
        metric_cols[name].cast("bigint").alias(name)
        for name in ("tp", "fp", "tn", "fn")
    )
    return (
        run_log.filter(col("parent_run_id") == parent_run_id)
        .groupBy("run_name", col("parent_run_id").cast("string").alias("parent_run"))
        .agg(
            max_metric_value("reg", "max_depth").alias("param_value"),
            (tp + fp + tn + fn).alias("test_rows"),
            (tp + fn).alias("test_positives"),
            *(tp, fp, tn, fn),
            *(metric_cols[name].alias(name) for name in ("au_roc", "au_prc")),
        )
    )


def train_and_release(
    workspace: Workspace, input_uri: str, model_name: str
) -> DataFrame:
    """Train a classifier on census CSV files, save and register it, write its metrics file and log the run."""
    run = Run(model_name, "release")
    labelled = label_and_split(_load_records(workspace, run, input_uri))
    return train_release(
        workspace, run, labelled, _infer_feature_roles(labelled), model_name
    ).select(*_RELEASE_COLUMNS)


def release_and_serve(
    workspace: Workspace, input_uri: str, requests: DataFrame, model_name: str
) -> DataFrame:
    """Release a model, reload it from the registry, smoke test it on one request, then serve all requests."""
    train_and_release(workspace, input_uri, model_name)
    registered = load_registered(workspace.registry(), model_name)
    smoke_test_model(workspace.spark, registered.model)
    output_uri = f"{workspace.root}/serving"
    serve(registered, requests, output_uri)
    return read_replies(workspace.spark, output_uri, registered)


def select_and_score(
    workspace: Workspace, records: DataFrame, model_name: str
) -> DataFrame:
    """Run a sweep, release the candidate with the best holdout ROC AUC, and score the records with a null income.

    Every such record is returned; if the model cannot score it, its predictions are null and ``reason`` says why.
    """
    parent_run = Run(model_name, "selection")
    labelled = label_and_split(records)
    candidates_by_run = {
        parent_run.child(candidate.name): candidate
        for candidate in _run_sweeps(labelled)
    }
    results = dict(
        zip(
            candidates_by_run,
            evaluate(
                [candidate.model for candidate in candidates_by_run.values()],
                holdout_rows(labelled),
            ),
        )
    )
    workspace.log(
        {
            run: {candidate.parameter: candidate.value}
            | get_holdout_metrics(results[run])
            for run, candidate in candidates_by_run.items()
        }
    )

    best_run = max(candidates_by_run, key=lambda run: results[run]["au_roc"] or 0.0)
    model = workspace.register(
        model_name,
        best_run,
        candidates_by_run[best_run].model,
        f"Best of a sweep: {best_run.run_name}",
    ).model
    skip_reason = when(all_not_null(model.roles.columns), "unseen_category").otherwise(
        "missing"
    )
    return model.score(records.filter(col("income").isNull())).select(
        "record_id",
        lit(best_run.run_name).alias("candidate"),
        lit(results[best_run]["au_roc"]).cast("double").alias("au_roc"),
        "probability",
        "prediction",
        class_name(col("prediction"), INCOME_CLASSES).alias("predicted_income"),
        when(col("probability").isNull(), skip_reason).alias("reason"),
    )


def _load_records(workspace: Workspace, run: Run, input_uri: str) -> DataFrame:
    """Parse the CSV files once, write the rejected lines to a run report, and return the valid records."""
    parsed = materialize(
        parse_lines(read_lines(workspace.spark, input_uri), CENSUS_SCHEMA)
    )
    workspace.report(run, rejected_lines=get_rejected_lines(parsed))
    return get_valid_records(parsed).drop("file_path")


def _report_exploration(
    workspace: Workspace, run: Run, records: DataFrame, candidates: list[Candidate]
) -> None:
    fits = {
        candidate.name: candidate.fit
        for candidate in candidates
        if (candidate.parameter, candidate.value) == ("reg", 0)
    }
    coefficients = [
        fit.coefficients().select(lit(name).alias("candidate"), "*")
        for name, fit in fits.items()
    ]
    report_cols = ["record_id", "income", "label", "hours_per_week"]
    scored = score_with_models(
        [fit.model for fit in fits.values()],
        holdout_rows(label_and_split(records)),
        report_cols,
    )
    predictions = scored.withColumn(
        "candidate", class_name(col("model"), list(fits))
    ).drop("model")
    workspace.report(
        run,
        table=describe_table(records),
        coefficients=reduce(DataFrame.unionByName, coefficients),
        hours_slice=slice_predictions(predictions, "hours_per_week", *HOURS_RANGE),
    )


def _infer_feature_roles(labelled: DataFrame) -> FeatureRoles:
    return FeatureRoles.from_schema(
        labelled.schema, exclude=("record_id", "income", "label", "split")
    )


def _run_sweeps(labelled: DataFrame) -> list[Candidate]:
    """Sweep hyperparameters. Categories are fitted on both splits so that every candidate can score every test row."""
    training_set = build_training_set(
        train_rows(labelled), _infer_feature_roles(labelled), categories_from=labelled
    )
    return sweep_hyperparameters(training_set)
