"""Streaming ingestion of CSV deliveries and entity inserts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from classmill.operators.entities import valid_inserts
from classmill.plans.entities import entity_table
from classmill.runtime import cached, run_concurrently
from classmill.schemas import CENSUS_SCHEMA
from classmill.sources.csv_files import (
    get_valid_records,
    parse_lines,
    get_rejected_lines,
    read_lines_stream,
)
from classmill.sources.datasets import read_if_present, write_dataset
from classmill.sources.folders import make_folder
from classmill.sources.hidden_files import expose_hidden_files
from classmill.streaming.runner import StreamConfig


def start_census_ingest(stream: StreamConfig) -> StreamingQuery:
    """Append valid lines from incoming CSV files to ``records`` and invalid lines to ``quarantine``.

    Records have no key, so each micro-batch writes its own partition in both tables and a replay overwrites it.
    Files that Spark treats as hidden are ingested from their copies in ``exposed``.
    """

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(lines, CENSUS_SCHEMA)) as parsed_df:
            run_concurrently(
                lines.sparkSession,
                partial(
                    write_dataset,
                    get_valid_records(parsed_df),
                    f"{stream.output_uri}/records/batch={batch_id}",
                ),
                partial(
                    write_dataset,
                    get_rejected_lines(parsed_df),
                    f"{stream.output_uri}/quarantine/batch={batch_id}",
                ),
            )

    copies_uri = f"{stream.output_uri}/exposed"
    copy_hidden_files = partial(
        expose_hidden_files, stream.spark, stream.input_uri, copies_uri
    )
    make_folder(stream.spark, copies_uri)
    copy_hidden_files()
    query = stream.start(
        read_lines_stream(stream.spark, stream.reader(), stream.input_uri, copies_uri),
        write_batch,
    )
    stream.repeat_beside(query, copy_hidden_files)
    return query


def read_ingested_records(spark: SparkSession, output_uri: str) -> DataFrame:
    """Read the census records ingested so far, each with its ``file_path``."""
    return read_if_present(
        spark, f"{output_uri}/records", f"file_path string, {CENSUS_SCHEMA.toDDL()}"
    )


def start_entity_inserts(stream: StreamConfig) -> StreamingQuery:
    """Merge incoming inserts into the output table, keeping the earliest call per key even if it arrives late."""

    def merge_batch(inserts: DataFrame, _: int) -> None:
        entity_table(inserts.sparkSession, stream.output_uri).merge(inserts)

    return stream.start(valid_inserts(stream.rows("entity_calls")), merge_batch)
