"""Scalability tests for column pruning, predicate pushdown, shuffles, data skew and codegen method size."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import count, spark_partition_id

from classmill.operators.curves import curve_points
from classmill.operators.entities import build_entities, call_outcomes
from classmill.plans.entities import entity_table
from classmill.plans.serving import build_audit_records
from classmill.queries import (
    census,
    evaluation,
    picture_evaluation,
    pictures,
    requests,
    runs,
    scoring,
)
from classmill.runtime import materialize
from classmill.schemas import CENSUS_SCHEMA
from classmill.sources.csv_files import (
    explode_delivery_lines,
    get_valid_records,
    parse_lines,
)
from classmill.sources.datasets import read_table
from classmill.tracking.registry import load_registered
from tests.builders import get_max_partition_rows, get_query_plan


def audited_requests(spark, data_dir):
    model = load_registered(read_table(spark, data_dir, "model_registry"), "income")
    return build_audit_records(model, read_table(spark, data_dir, "score_requests"))


def typed_csv_lines(spark, data_dir):
    return get_valid_records(
        parse_lines(
            explode_delivery_lines(read_table(spark, data_dir, "census_files")),
            CENSUS_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (pictures.describe_splits, "pixels"),
        (pictures.label_and_split_pictures, "content"),
        (runs.audit_lineage, "payload"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, data_dir, query, unread):
    schemas = re.findall(r"ReadSchema: .*", get_query_plan(query(spark, data_dir)))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (evaluation.slice_predictions, "GreaterThan(hours_per_week,65)"),
        (evaluation.filter_outcome, "GreaterThan(probability,0.5)"),
        (picture_evaluation.class_confusion_matrix, "EqualTo(split,test)"),
        (pictures.sample_pictures_for_review, "In(file_path"),
    ],
)
def test_filters_are_pushed_down(spark, data_dir, query, condition):
    assert any(
        condition in filters
        for filters in re.findall(
            r"PushedFilters: .*", get_query_plan(query(spark, data_dir))
        )
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (scoring.score_table, 0),
        (scoring.score_table_tree, 0),
        (census.fit_features, 0),
        (requests.parse_requests, 1),
    ],
)
def test_plan_has_no_extra_shuffles_or_python_udfs(spark, data_dir, query, shuffles):
    plan = get_query_plan(query(spark, data_dir), "simple")
    assert (plan.count("Exchange"), "Python" in plan) == (shuffles, False)


@pytest.mark.parametrize(
    "query",
    [
        census.fit_auto_features,
        scoring.score_table_tree,
        requests.replay_requests,
        audited_requests,
        typed_csv_lines,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, configure, query):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.codegen.hugeMethodLimit", "65535")
    assert (
        0
        < max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)",
                    get_query_plan(query(spark, data_dir), "codegen"),
                ),
            )
        )
        < 8000
    )


def test_samples_per_run_are_limited_before_shuffle(spark, data_dir):
    plan = get_query_plan(
        picture_evaluation.sample_predictions_for_review(spark, data_dir), "simple"
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_curve_points_distributes_large_run_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    scores_df = spark.range(64_000).selectExpr(
        "1 AS run", "int(id % 2) AS label", "0.5 + id / 1e12 AS probability"
    )
    counts_df = (
        curve_points(scores_df, ["run"])
        .groupBy(spark_partition_id())
        .agg(count("tp").alias("points"))
    )
    assert max(row.points for row in counts_df.collect()) < 64_000 / 5


@pytest.fixture
def large_joins(configure):
    """Disable broadcast joins and lower the AQE skew thresholds so small test tables are joined like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")


@pytest.mark.parametrize(
    "query", [evaluation.decision_boundary, evaluation.slice_predictions]
)
def test_hot_record_id_triggers_skew_join(spark, tmp_path, large_joins, query):
    score_exprs = [
        "id AS run_id",
        "if(id % 3 = 0, 0, id) AS record_id",
        "1 AS label",
        "0.7D AS probability",
    ]
    census_exprs = ["id AS record_id", "67 AS hours_per_week"]
    spark.range(90_000).selectExpr(*score_exprs).write.parquet(
        f"{tmp_path}/holdout_scores.parquet"
    )
    spark.range(90_000).selectExpr(*census_exprs).write.parquet(
        f"{tmp_path}/census_records.parquet"
    )
    result_df = query(spark, str(tmp_path))
    assert result_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_query_plan(result_df, "simple")


def test_call_outcomes_distributes_hot_key_across_partitions(
    spark, tmp_path, large_joins, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    call_log_df = spark.range(90_000).selectExpr(
        "id AS call_id",
        "timestamp_seconds(id) AS called_at",
        "if(id % 2 = 0, 'insert', 'get') AS op",
        "if(id % 3 = 0, 'hot', string(id)) AS row_key",
        *[f"'' AS {name}" for name in ("partition_key", "text", "color", "price")],
    )
    calls_df = materialize(call_log_df)
    table = replace(entity_table(spark, str(tmp_path)), rewrite_below_bytes=0)
    for batch_filter in ("call_id < 80000", "call_id >= 80000"):
        table.merge(build_entities(calls_df.filter(batch_filter)))
    assert [path.name[11:] for path in sorted(tmp_path.iterdir())] == [
        "snapshot",
        "changes",
    ]
    outcomes_df = call_outcomes(calls_df, table.read())
    assert outcomes_df.count() == 90_000
    assert get_max_partition_rows(outcomes_df) < 30_000 / 5
