import re

import pytest
from pyspark.sql.types import StructType

from classmill.schemas import CENSUS_SCHEMA
from classmill.sources.csv_files import (
    explode_delivery_lines,
    get_valid_records,
    parse_lines,
    read_csv,
    read_lines,
    get_rejected_lines,
)
from classmill.sources.datasets import read_table
from tests.builders import (
    CSV_HEADER,
    PERSON,
    csv_line,
    get_query_plan,
    collect_sorted_rows,
    write_folder,
)


def test_read_csv_strips_only_padding_and_quotes(spark, tmp_path):
    fields = {
        "native_country": '"Upper, Lower"',
        "age": '"41"',
        "race": '""',
        "sex": "?",
        "occupation": '" x "',
    }
    lines = [csv_line("+2", separator=" \t, ", **fields), csv_line(3, age="4.5")]
    folder = write_folder(tmp_path, {"one.csv": "\r\n".join([CSV_HEADER, *lines])})
    expected = PERSON | {
        "native_country": "Upper, Lower",
        "age": 41,
        "race": None,
        "sex": "?",
        "occupation": " x ",
    }
    assert collect_sorted_rows(read_csv(spark, folder, CENSUS_SCHEMA)) == [
        ("one.csv", 2, *expected.values(), ">50K")
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    folder = write_folder(
        tmp_path, {"big.csv": "\r\n".join([CSV_HEADER, *map(csv_line, range(500))])}
    )
    records_df = read_csv(spark, folder, CENSUS_SCHEMA)
    assert records_df.rdd.getNumPartitions() > 8
    assert collect_sorted_rows(records_df.select("record_id")) == [
        (record_id,) for record_id in range(500)
    ]


@pytest.mark.parametrize(
    "schema", [None, "`hours-per-week` int, share double, name string"]
)
def test_column_names_are_normalized_with_and_without_schema(spark, tmp_path, schema):
    folder = write_folder(
        tmp_path, {"one.csv": "hours-per-week , share, name\n 40 , 0.5, a b \n"}
    )
    records_df = read_csv(spark, folder, schema and StructType.fromDDL(schema)).drop(
        "file_path"
    )
    assert records_df.dtypes == [
        ("hours_per_week", "int"),
        ("share", "double"),
        ("name", "string"),
    ]
    assert collect_sorted_rows(records_df) == [(40, 0.5, "a b")]


@pytest.mark.parametrize("split_bytes", ["128m", "200"])
def test_hidden_data_files_are_read_and_lines_are_parsed_or_rejected(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    names = [
        "_a=b/e.csv",
        "_late/d.csv",
        "_metadata.csv",
        "d/.c.csv",
        "d/_b.csv",
        "d/a.csv",
        "x/x/_x %20+.csv",
    ]
    content = "\n".join(["", csv_line(1), "short", CSV_HEADER])
    markers = dict.fromkeys(
        ["_SUCCESS", "d/_temporary/0/part.csv", "d/.other.csv.crc"], content
    )
    parsed_df = parse_lines(
        read_lines(
            spark, write_folder(tmp_path, dict.fromkeys(names, content) | markers)
        ),
        CENSUS_SCHEMA,
    )
    assert collect_sorted_rows(
        get_valid_records(parsed_df).select("file_path", "record_id")
    ) == [(name, 1) for name in names]
    rejected_rows = collect_sorted_rows(
        get_rejected_lines(parsed_df).select("file_path", "line")
    )
    assert rejected_rows == [
        (name, line) for name in names for line in (CSV_HEADER, "short")
    ]


def test_schema_inference_includes_hidden_files(spark, tmp_path):
    folder = write_folder(tmp_path, {"a.csv": "n\n1\n", "_b.csv": "n\n2.5\n"})
    assert collect_sorted_rows(read_csv(spark, folder)) == [(1.0,), (2.5,)]


@pytest.mark.parametrize(
    ("name", "row"),
    [("a.csv", ("a.csv", 1)), ("_b.csv", ("_b.csv", 2)), ("a*", ("a.csv", 1))],
)
def test_read_csv_accepts_single_file_or_glob(spark, tmp_path, name, row):
    folder = write_folder(tmp_path, {"a.csv": "n\n1\n", "_b.csv": "n\n2\n"})
    assert collect_sorted_rows(
        read_csv(spark, f"{folder}/{name}", StructType.fromDDL("n int"))
    ) == [row]


def test_read_lines_does_not_send_lines_to_python_workers(spark, tmp_path, configure):
    folder = write_folder(tmp_path, {"one.csv": "\n".join([CSV_HEADER, csv_line(1)])})
    assert not re.search("Python|Arrow", get_query_plan(read_lines(spark, folder)))
    configure("spark.sql.files.maxPartitionBytes", "100")
    [python_node] = re.findall(
        ".*(?:Python|Arrow).*", get_query_plan(read_lines(spark, folder), "simple")
    )
    assert "value" not in python_node
