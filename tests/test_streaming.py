"""Streaming tests that restart each job between batches and replay the last micro-batch to simulate crash recovery."""

import json
import os
import time
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from classmill.plans import serving
from classmill.plans.entities import entity_table
from classmill.sources.datasets import read_table
from classmill.streaming import ingest, monitoring, scoring
from classmill.streaming.runner import StreamConfig
from classmill.tracking.registry import RegisteredModel, load_registered, register_model
from tests.builders import (
    CSV_HEADER,
    PERSON,
    make_timestamp,
    csv_line,
    create_df,
    make_income_model,
    collect_sorted_rows,
    write_folder,
)

MODEL = RegisteredModel("income", 1, 7, make_income_model())

VALID_REQUEST = (
    1,
    make_timestamp(20),
    1,
    1,
    json.dumps([PERSON | {"hours_per_week": 60}, 5]),
)
MALFORMED_REQUEST = (2, make_timestamp(20), 1, 1, "[")
EARLY_REQUEST = (3, make_timestamp(1), 1, 1, "[]")
LATE_REQUEST = (0, make_timestamp(1), 1, 1, json.dumps([PERSON]))
REQUEST_BATCHES = [
    [VALID_REQUEST, VALID_REQUEST, EARLY_REQUEST],
    [MALFORMED_REQUEST, VALID_REQUEST, LATE_REQUEST],
]


@pytest.fixture
def stream(spark, tmp_path):
    (tmp_path / "in").mkdir()
    return StreamConfig(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def run_and_replay(stream, start_query):
    """Process all available input, then delete the last checkpoint commit and restart to replay that batch."""
    start_query(stream).awaitTermination()
    commits_dir = Path(stream.output_uri, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()
    replay_query = start_query(stream)
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == last_batch_id


def append_input_rows(stream, table, rows):
    create_df(stream.spark, table, rows).write.mode("append").parquet(stream.input_uri)


def process_batches(stream, table, batches, start_query):
    for batch in batches:
        append_input_rows(stream, table, batch)
        run_and_replay(stream, start_query)


def make_insert_call(call_id, day, row_key):
    return call_id, make_timestamp(day), "insert", "Car", row_key, None, None, None


def test_request_scorer_replies_and_audits_exactly_once(spark, stream):
    process_batches(
        stream,
        "score_requests",
        REQUEST_BATCHES,
        partial(scoring.start_request_scorer, registered=MODEL),
    )
    assert collect_sorted_rows(
        serving.read_replies(spark, stream.output_uri, MODEL).drop("reply")
    ) == [
        (0, "0.0", [], None),
        (1, "1.0", [1], None),
        (2, None, None, "malformed"),
        (3, "", [], None),
    ]
    audit_df, rejects_df = (
        table.read(spark, stream.output_uri)
        for table in (serving.AUDIT, serving.REJECTS)
    )
    assert collect_sorted_rows(audit_df.select("request_id", "pos")) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, -1),
        (3, -1),
    ]
    assert collect_sorted_rows(rejects_df.select("request_id", "pos")) == [
        (1, 1),
        (2, -1),
    ]


def test_late_requests_update_earlier_daily_counts(spark, stream):
    process_batches(
        stream,
        "score_requests",
        REQUEST_BATCHES,
        partial(monitoring.start_audit_counts, registered=MODEL),
    )
    assert collect_sorted_rows(
        monitoring.read_daily_counts(spark, stream.output_uri)
    ) == [
        (date(2024, 1, 1), 2, 0, 1, 1, 0, 0),
        (date(2024, 1, 20), 2, 1, 2, 1, 1, 1),
    ]


def test_evaluation_counts_duplicate_rows_but_not_replayed_batches(spark, stream):
    batches = [
        [(1, 1, 1, 0.9), (2, 1, 0, 0.5), (3, 1, None, 0.5)],
        [(1, 1, 1, 0.9), (1, 2, 1, 0.1), (1, 3, 0, 0.1)],
    ]
    process_batches(stream, "holdout_scores", batches, monitoring.start_evaluation)
    assert collect_sorted_rows(
        monitoring.read_run_metrics(spark, stream.output_uri)
    ) == [
        (1, 2, 0, 1, 1, 1.0, 2 / 3, 0.75),
        (2, 0, 0, 1, 0, None, None, 1.0),
    ]


def test_keeps_earliest_insert_even_if_it_arrives_late(spark, stream):
    first_batch = [make_insert_call(5, 9, "A"), make_insert_call(6, 9, "B")]
    second_batch = [
        make_insert_call(7, 1, "A"),
        make_insert_call(8, 9, "B"),
        make_insert_call(6, 9, "B"),
        make_insert_call(9, 1, None),
    ]
    process_batches(
        stream, "entity_calls", [first_batch, second_batch], ingest.start_entity_inserts
    )
    assert collect_sorted_rows(
        entity_table(spark, stream.output_uri).read().select("row_key", "call_id")
    ) == [("A", 7), ("B", 6)]


def test_census_files_are_ingested_once_regardless_of_age(spark, stream):
    content = "\n".join([CSV_HEADER, csv_line(1), csv_line(1), "2, short"])
    assert ingest.read_ingested_records(spark, stream.output_uri).isEmpty()
    for name, modified_at in (
        ("new.csv", make_timestamp(20)),
        ("sub/old.csv", make_timestamp(1).replace(year=1999)),
    ):
        write_folder(Path(stream.input_uri), {name: content})
        os.utime(Path(stream.input_uri, name), (modified_at.timestamp(),) * 2)
        run_and_replay(stream, ingest.start_census_ingest)
    records_df = ingest.read_ingested_records(spark, stream.output_uri).select(
        "file_path", "record_id"
    )
    assert (
        collect_sorted_rows(records_df)
        == [("new.csv", 1)] * 2 + [("sub/old.csv", 1)] * 2
    )
    assert spark.read.parquet(f"{stream.output_uri}/quarantine").count() == 2


def test_query_with_trigger_interval_keeps_running(spark, stream):
    query = ingest.start_entity_inserts(replace(stream, interval="1 second"))
    try:
        for count, row_key in enumerate("AB", start=1):
            append_input_rows(
                stream, "entity_calls", [make_insert_call(count, 1, row_key)]
            )
            query.processAllAvailable()
            assert entity_table(spark, stream.output_uri).read().count() == count
    finally:
        query.stop()


def test_ingests_hidden_census_files_added_before_or_after_startup(spark, stream):
    content = "\n".join([CSV_HEADER, csv_line(1)])
    paths = ["_late/d.csv", "d/.c.csv", "d/_b.csv", "d/a.csv"]

    def get_ingested_paths():
        return [
            path
            for [path] in collect_sorted_rows(
                ingest.read_ingested_records(spark, stream.output_uri).select(
                    "file_path"
                )
            )
        ]

    write_folder(Path(stream.input_uri), dict.fromkeys(paths[1:], content))
    run_and_replay(stream, ingest.start_census_ingest)
    assert get_ingested_paths() == paths[1:]
    query = ingest.start_census_ingest(replace(stream, interval="1 second"))
    try:
        write_folder(Path(stream.input_uri), {paths[0]: content})
        deadline = time.monotonic() + 60
        while (
            not any(progress.numInputRows for progress in query.recentProgress)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert get_ingested_paths() == paths
