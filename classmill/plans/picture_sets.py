"""Jobs that convert raw archives and IDX digit files into image datasets on shared storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, col, count, left, length, lit

from classmill.functions.general import base_name
from classmill.operators.pictures import (
    scale_pixels,
    validate_picture_files,
    get_rejected_pictures,
    filter_valid_pictures,
)
from classmill.runtime import cached, run_concurrently
from classmill.schemas import SPLITS
from classmill.sources.archives import (
    read_archive_members,
    extract_archives,
    exclude_unreadable_archives,
    get_unreadable_archives,
)
from classmill.sources.datasets import publish_by_split, write_dataset
from classmill.sources.idx import join_labels, read_idx_files, validate_pairs


def unzip_archives(spark: SparkSession, store_uri: str, output_uri: str) -> DataFrame:
    """Extract every archive under ``store_uri`` into ``files/<archive path>/`` and return the extracted members.

    Unreadable archives are reported in the ``unreadable`` table.
    """
    members, unreadable = extract_archives(spark, store_uri, f"{output_uri}/files")
    write_dataset(unreadable, f"{output_uri}/unreadable")
    return members


def archives_to_training_set(files: DataFrame, output_uri: str) -> DataFrame:
    """Publish labelled images from archives as the ``pictures`` table, without writing small files.

    Unreadable archives and rejected members are written to the ``unused`` table with a reason.
    """
    with cached(
        validate_picture_files(
            read_archive_members(files, wanted=r"\.png\Z"), "member_name"
        )
    ) as validated:
        members = exclude_unreadable_archives(validated)
        unreadable = get_unreadable_archives(validated)
        rejected_members = get_rejected_pictures(
            members, ["archive_path", "member_name", "error"]
        )
        rejected_archives = unreadable.withColumn("reason", lit("unreadable_archive"))
        write_dataset(
            rejected_members.unionByName(rejected_archives, allowMissingColumns=True),
            f"{output_uri}/unused",
        )
        pictures = filter_valid_pictures(members).select(
            "archive_path", "member_name", "split", "label", "pixels"
        )
        return publish_by_split(pictures, f"{output_uri}/pictures")


def publish_pictures(pictures: DataFrame, uri: str) -> DataFrame:
    """Overwrite the image dataset at ``uri``, partitioned by split, and return a manifest of the published data."""
    pixel_sum = aggregate("pixels", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (
        publish_by_split(pictures, uri)
        .groupBy("split", "label")
        .agg(
            count("*").alias("pictures"),
            F.sum(array_size("pixels")).alias("value_count"),
            F.sum(pixel_sum).alias("value_sum"),
        )
    )


def load_labelled_digits(files: DataFrame, packed: bool = False) -> DataFrame:
    """Load train and test digits from valid ``<folder>/<split>-images.gz`` and ``-labels.gz`` file pairs."""
    stem, split = col("stem"), col("split")
    labelled = join_labels(files, packed).withColumn("split", base_name(stem))
    digits = labelled.filter(split.isin(*SPLITS) & stem.contains("/"))
    folder = left(stem, length(stem) - length(split) - 1)
    return digits.select(
        folder.alias("folder"),
        split,
        "item_index",
        "label",
        "height",
        "width",
        "pixels",
    )


def publish_digits(spark: SparkSession, store_uri: str, output_uri: str) -> DataFrame:
    """Publish the IDX files in the subfolders of ``store_uri`` as one labelled ``digits`` table with scaled pixels.

    File pairs that fail validation are reported in the ``faulty_pairs`` table.
    """
    files = read_idx_files(spark, store_uri)
    digits = load_labelled_digits(files).withColumn(
        "pixels", scale_pixels(col("pixels"), "double")
    )
    published, _ = run_concurrently(
        spark,
        partial(publish_by_split, digits, f"{output_uri}/digits"),
        partial(
            write_dataset,
            validate_pairs(files).filter(col("status") != "ok"),
            f"{output_uri}/faulty_pairs",
        ),
    )
    return published
