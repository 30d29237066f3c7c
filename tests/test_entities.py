from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from classmill import commands
from classmill.plans.entities import apply_calls, entity_table, load_new_entities
from classmill.sources.datasets import read_table
from tests.builders import (
    make_timestamp,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)


def test_load_does_not_overwrite_existing_entities(spark, tmp_path):
    existing_call = (5, make_timestamp(9), "insert", "Car", "A", "stored", None, None)
    earlier_call = (1, make_timestamp(1), "insert", "Car", "A", "earlier", None, None)
    new_call = (2, make_timestamp(1), "insert", "Bike", "A", "new", None, None)
    for batch in (
        [existing_call],
        [earlier_call, new_call, new_call],
        [earlier_call, new_call],
    ):
        entities_df = load_new_entities(
            create_df(spark, "entity_calls", batch),
            str(tmp_path / "table"),
            str(tmp_path / "rejects"),
        )
    assert collect_sorted_rows(entities_df.select("partition_key", "text")) == [
        ("Bike", "new"),
        ("Car", "stored"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("call_id", "reason")
    ) == [(1, "conflict")]


def test_table_is_range_partitioned_by_key_and_lookups_are_read_only(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_exprs = "string(id % 2) AS partition_key", "string(id) AS row_key"
    value_exprs = (
        "'t' AS text",
        "string(NULL) AS color",
        "string(id % 4000) AS price",
        "id AS call_id",
        "now() AS called_at",
    )
    table = replace(entity_table(spark, str(tmp_path)), rewrite_below_bytes=0)
    for id_range in ((0, 8000), (8000, 8010)):
        table.merge(spark.range(*id_range).selectExpr(*key_exprs, *value_exprs))
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    def may_contain_key(path, *key):
        column_stats = [
            pq.read_metadata(path).row_group(0).column(i).statistics for i in range(2)
        ]
        return all(
            stats.min <= key_part <= stats.max
            for stats, key_part in zip(column_stats, key)
        )

    files = list(tmp_path.glob("*-snapshot/*.parquet"))
    assert (
        len(files) == 8
        and sum(may_contain_key(path, "1", "4005") for path in files) <= 2
    )
    entity_df = commands.get_entity(spark, str(tmp_path), "1", "4005")
    assert "EqualTo(partition_key,1), EqualTo(row_key,4005)" in get_query_plan(
        entity_df
    )
    assert collect_sorted_rows(entity_df) == [("1", "4005", True, "t", None, "5")]
    assert collect_sorted_rows(
        commands.get_entity(spark, str(tmp_path), "0", "4005")
    ) == [("0", "4005", False, None, None, None)]
    matches_df = commands.find_entities(spark, str(tmp_path), "price", "5")
    assert collect_sorted_rows(matches_df.select("row_key")) == [
        ("4005",),
        ("5",),
        ("8005",),
    ]
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    }


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    for read in (commands.get_entity, commands.find_entities):
        with pytest.raises(FileNotFoundError, match="No keyed table"):
            read(spark, str(tmp_path), "price", "5")
