"""Queries that preprocess images from files, archives, requests and tensors into neural network inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, regexp_replace

from classmill.functions.general import base_name
from classmill.functions.pixels import to_rgb
from classmill.operators import pictures, requests
from classmill.operators.ordering import sample_for_review
from classmill.plans import picture_sets
from classmill.plans.picture_serving import decode_picture_requests
from classmill.runtime import new_scratch_uri, ensure_parallelism
from classmill.schemas import PICTURE_CLASSES
from classmill.sources.datasets import read_table
from classmill.sources.idx import validate_pairs


def _load_png_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "picture_files")
    return files.filter(pictures.is_png_path(col("file_path"))).select(
        "file_path", "content"
    )


def describe_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images by split and shape."""
    return pictures.describe_splits(read_table(spark, data_dir, "picture_tensors"))


DESCRIBE_SPLITS_SQL = """
SELECT split, height, width, channels, count(*) AS pictures, count(*) FILTER (label BETWEEN 0 AND 9) AS labelled
FROM picture_tensors GROUP BY ALL
"""


def prepare_picture_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a flat vector of scaled features with a one-hot target."""
    prepared = pictures.prepare_tensors(
        ensure_parallelism(read_table(spark, data_dir, "picture_tensors"))
    )
    return prepared.select("picture_id", "split", "features", "one_hot")


PREPARE_PICTURE_TENSORS_SQL = """
SELECT picture_id, split, list_transform(pixels, lambda value: (value / 255)::FLOAT) AS features,
       CASE WHEN label BETWEEN 0 AND 9 THEN list_transform(range(10), lambda i: (i = label)::FLOAT) END AS one_hot
FROM picture_tensors
"""


def conform_picture_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert decoded images to 32 x 32 RGB so greyscale and smaller ones can be scored; record the source shape."""
    conformed = pictures.adjust_pictures(
        ensure_parallelism(read_table(spark, data_dir, "picture_tensors")),
        pictures.build_input_adjustments(),
    )
    return conformed.drop(*pictures.SHAPE_COLUMNS)


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the image dataset partitioned by split and return its manifest."""
    tensors = ensure_parallelism(read_table(spark, data_dir, "picture_tensors"))
    return picture_sets.publish_pictures(tensors, new_scratch_uri(spark, "pictures"))


PUBLISH_DATASET_SQL = """
SELECT split, label, count(*) AS pictures, sum(len(pixels))::BIGINT AS value_count,
       coalesce(sum(list_sum(pixels)), 0)::BIGINT AS value_sum
FROM picture_tensors GROUP BY ALL
"""


def label_and_split_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each PNG file's class label and train/test split from its file name."""
    return pictures.label_from_path(
        _load_png_files(spark, data_dir).select("file_path"), "file_path"
    )


LABEL_AND_SPLIT_PICTURES_SQL = rf"""
SELECT file_path, CASE WHEN parts.n <> '' THEN parts.class END AS class_name, try_cast(parts.n AS INT) AS ordinal,
       list_position({list(PICTURE_CLASSES)}, class_name) - 1 AS label,
       CASE WHEN ordinal <= 180 THEN 'train' WHEN ordinal > 180 THEN 'test' END AS split,
       CASE WHEN ordinal IS NULL THEN 'bad_name' WHEN label IS NULL THEN 'unknown_class' ELSE 'ok' END AS status
FROM (SELECT file_path, regexp_extract(file_path, '([^/]*)_([0-9]{{1,9}})\.png$', ['class', 'n']) AS parts
      FROM picture_files WHERE ends_with(file_path, '.png'))
"""


def sample_pictures_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 PNG files for manual review."""
    title = regexp_replace(base_name(col("file_path")), r"\.png\z", "")
    sampled = sample_for_review(_load_png_files(spark, data_dir), "file_path")
    return sampled.select("file_path", "sample_rank", title.alias("title"), "content")


SAMPLE_PICTURES_FOR_REVIEW_SQL = r"""
SELECT file_path, row_number() OVER (ORDER BY md5('122423:' || file_path), file_path)::INT AS sample_rank,
       regexp_extract(file_path, '([^/]*)\.png$', 1) AS title, content
FROM picture_files WHERE ends_with(file_path, '.png') QUALIFY sample_rank <= 100
"""


def pictures_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid PNG file to three-channel RGB without resizing."""
    decoded = pictures.decode_pictures(
        ensure_parallelism(_load_png_files(spark, data_dir)), [to_rgb]
    ).dropna(subset="height")
    had_alpha = col("source_channels").isin(2, 4)
    return decoded.select(
        "file_path", "height", "width", had_alpha.alias("had_alpha"), "pixels"
    )


def archives_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled image table with train/test splits directly from the ZIP archives."""
    files = read_table(spark, data_dir, "picture_files")
    return picture_sets.archives_to_training_set(
        files, new_scratch_uri(spark, "training-set")
    )


def parse_picture_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the image bytes from each request, or report why parsing failed."""
    raw_requests = read_table(spark, data_dir, "picture_requests")
    parsed = requests.parse_picture_requests(
        raw_requests.select("request_id", "payload")
    )
    return parsed.withColumn("size_bytes", octet_length("content").cast("bigint"))


PARSE_PICTURE_REQUESTS_SQL = r"""
WITH documents AS (SELECT DISTINCT request_id, if(json_valid(payload), payload, 'null') AS json FROM picture_requests),
texts AS (SELECT *, regexp_replace(json ->> '$.imagebase64', '[\r\n]', '', 'g') AS text FROM documents)
SELECT request_id,
       CASE WHEN json_type(json) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(json, '$.imagebase64') IS DISTINCT FROM 'VARCHAR' THEN 'no_image'
            WHEN length(text) % 4 <> 0 OR NOT regexp_full_match(text, '[A-Za-z0-9+/]*={0,2}') THEN 'bad_base64'
            ELSE 'ok' END AS status,
       from_base64(CASE WHEN status = 'ok' THEN text END) AS content, octet_length(content) AS size_bytes
FROM texts
"""


def decode_request_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each request's image to pixels, or null if the request has no valid PNG."""
    decoded = decode_picture_requests(read_table(spark, data_dir, "picture_requests"))
    return decoded.select("request_id", *pictures.SHAPE_COLUMNS, "pixels")


def resize_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each request's image to the network's 32 x 32 RGB input, recording its source dimensions."""
    resized = decode_picture_requests(
        read_table(spark, data_dir, "picture_requests"),
        pictures.build_input_adjustments(),
    )
    return resized.dropna(subset="height").select(
        "request_id", "source_height", "source_width", "pixels"
    )


def validate_idx_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each IDX image file has a valid label file with the same item count."""
    return validate_pairs(read_table(spark, data_dir, "idx_files"))
