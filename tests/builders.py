"""Builders for small test inputs. All people, requests and files are synthetic."""

from __future__ import annotations

import base64
import gzip
import io
import json
import struct
import warnings
import zipfile
import zlib
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from classmill.models.logistic import LogisticModel, Term
from classmill.operators.features import CENSUS_FEATURES
from classmill.runtime import create_local_dataframe
from classmill.schemas import CENSUS_SCHEMA, TABLE_SCHEMAS
from tests.brute_force import predict_png_byte

PERSON = {
    "age": 40,
    "workclass": "Company",
    "fnlwgt": 1000,
    "education": "Degree",
    "education_num": 13,
    "marital_status": "Wed",
    "occupation": "Clerk",
    "relationship": "Partner",
    "race": "A",
    "sex": "F",
    "capital_gain": 0,
    "capital_loss": 0,
    "hours_per_week": 40,
    "native_country": "Veldoria",
}

CSV_HEADER = ", ".join(name.replace("_", "-") for name in CENSUS_SCHEMA.names)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of one of the library's tables."""
    ddl = (
        CENSUS_SCHEMA.toDDL()
        if schema == "census_records"
        else TABLE_SCHEMAS.get(schema, schema)
    )
    names = StructType.fromDDL(ddl).names
    return create_local_dataframe(
        spark, [dict(zip(names, row, strict=True)) for row in rows], ddl
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(entry["counts"] for entry in partition_ids.value_counts().to_pylist())


def write_tables(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> str:
    """Write each named table's rows to Parquet under ``folder``, using the library's schema for that table."""
    for name, rows in tables.items():
        create_df(spark, name, rows).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_stored_files(data_dir: str, table: str) -> dict[str, bytes | str]:
    return {
        row["file_path"]: row["content"] for row in read_stored_rows(data_dir, table)
    }


def write_folder(folder: Path, files: Mapping[str, bytes | str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_timestamp(day: int, hour: int = 12, month: int = 1) -> datetime:
    return datetime(2024, month, day, hour, tzinfo=UTC)


def csv_line(
    record_id: object, income: str = ">50K", separator: str = ", ", **changes: object
) -> str:
    return separator.join(
        str(value) for value in (record_id, *(PERSON | changes).values(), income)
    )


def make_income_model(
    intercept: float = -4.5, extra_workclasses: Sequence[str] = ()
) -> LogisticModel:
    """Build a logistic model covering ``PERSON``'s categories. By default it predicts 1 above 45 hours per week."""
    terms = [
        Term(name, None, 0.1 if name == "hours_per_week" else 0.0)
        for name in CENSUS_FEATURES.numbers
    ]
    terms += [Term(name, PERSON[name], 0.0) for name in CENSUS_FEATURES.text]
    terms += [Term("workclass", category, 1.0) for category in extra_workclasses]
    return LogisticModel(CENSUS_FEATURES, intercept, tuple(terms))


def make_random_pixels(*shape: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, shape, dtype=np.uint8)


def make_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    image: np.ndarray, filters: Sequence[int] = (0,), palette: np.ndarray | None = None
) -> bytes:
    """Encode an image as PNG, cycling through ``filters`` per scanline and splitting the data into two IDAT chunks."""
    height, width, channels = image.shape
    rows = [[0] * width * channels, *image.reshape(height, -1).tolist()]
    data = bytearray()
    for y, (prev_row, row) in enumerate(zip(rows, rows[1:])):
        filter_type = filters[y % len(filters)]
        data.append(filter_type)
        data.extend(
            (value - predict_png_byte(filter_type, row, prev_row, i, channels)) % 256
            for i, value in enumerate(row)
        )
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    compressed = zlib.compress(data)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            make_png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            b"" if palette is None else make_png_chunk(b"PLTE", palette.tobytes()),
            make_png_chunk(b"IDAT", compressed[:5]),
            make_png_chunk(b"IDAT", compressed[5:]),
            make_png_chunk(b"IEND", b""),
        ]
    )


def make_solid_png(height: int, width: int, colour: Sequence[int]) -> bytes:
    """Build a solid-colour RGB PNG. Fast even for large images."""
    compressor = zlib.compressobj(1)
    first_row = b"\0" + bytes(colour) * width
    repeated_row = b"\2" + bytes(3 * width)
    compressed = [
        compressor.compress(row) for row in [first_row, *[repeated_row] * (height - 1)]
    ]
    header = make_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    )
    data = make_png_chunk(b"IDAT", b"".join([*compressed, compressor.flush()]))
    return b"\x89PNG\r\n\x1a\n" + header + data + make_png_chunk(b"IEND", b"")


def make_image_payload(content: bytes) -> str:
    return json.dumps({"imagebase64": base64.b64encode(content).decode()})


def make_zip(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def encode_idx(
    magic: int, items: np.ndarray, count: int | None = None, trailer: bytes = b""
) -> bytes:
    header = (magic, len(items) if count is None else count, *items.shape[1:])
    return gzip.compress(
        struct.pack(f">{len(header)}I", *header)
        + items.astype(np.uint8).tobytes()
        + trailer
    )
