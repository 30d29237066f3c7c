"""Tests for binary files, ZIP archives and IDX digit files. The corrupt files are synthetic."""

from hashlib import md5

import numpy as np
import pytest
from pyspark.sql.functions import lit

from classmill.plans.picture_sets import (
    archives_to_training_set,
    publish_digits,
    unzip_archives,
)
from classmill.queries.pictures import validate_idx_pairs
from classmill.sources import archives, idx
from classmill.sources.files import list_files, read_files, write_files
from classmill.sources.idx import read_idx_images, read_idx_labels
from tests import brute_force
from tests.builders import (
    create_df,
    get_max_partition_rows,
    make_random_pixels,
    encode_png,
    collect_sorted_rows,
    write_folder,
    make_zip,
)
from tests.odd_tables import make_digit_files, make_image_files

FILES_SCHEMA = "file_path string, content binary"


def read_files_recursively(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_files_with_special_names_round_trip(spark, tmp_path):
    files = {
        "empty": b"",
        "_a/.b": b"1",
        "c d/e%20[f]*:g+.gz": b"2",
        "deep/1/2/3/é": bytes(range(256)),
    }
    folder = tmp_path / "with space é"
    write_files(create_df(spark, FILES_SCHEMA, files.items()), str(folder))
    assert read_files_recursively(folder) == files
    assert dict(read_files(spark, str(folder), lit(True)).collect()) == files


def test_path_traversal_and_listing_missing_folder_raise(spark, tmp_path):
    with pytest.raises(Exception, match="outside the target"):
        write_files(
            create_df(spark, FILES_SCHEMA, [("a/../../x", b"")]),
            str(tmp_path / "target"),
        )
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "target"))


def test_unzip_extracts_all_members_under_archive_folder(spark, tmp_path):
    names = [
        "../../../escape.txt",
        "/rooted.txt",
        "a",
        "a/b.txt",
        "a.b",
        "a.b/c.d",
        "./a.b",
        "x" * 400,
        "..",
        "é.png",
    ]
    source_files = make_image_files() | {
        "z/names.zip": make_zip(*[(name, name.encode()) for name in names])
    }
    source = write_folder(tmp_path / "store", source_files)
    output = tmp_path / "out"
    unzipped = {
        path: brute_force.unzip(content)
        for path, content in source_files.items()
        if path.endswith(".zip")
    }
    members = {
        (path, name): data for path in unzipped for name, data in unzipped[path].items()
    }
    expected = sorted(
        (*key, len(data), md5(data).hexdigest()) for key, data in members.items()
    )

    for _ in range(2):
        manifest_rows = unzip_archives(spark, source, str(output)).collect()
        assert sorted(row[:4] for row in manifest_rows) == expected
        assert read_files_recursively(output / "files") == {
            row.file_path: members[row[:2]] for row in manifest_rows
        }
    assert len({row.file_path for row in manifest_rows}) == len(members)
    assert all(
        row.file_path.startswith(row.archive_path + "/") for row in manifest_rows
    )
    assert (output / "files/z/one.zip/sub/dog_181.png").is_file()
    assert sorted(path.name for path in output.iterdir()) == ["files", "unreadable"]
    unreadable_df = spark.read.parquet(str(output / "unreadable")).select(
        "archive_path"
    )
    assert collect_sorted_rows(unreadable_df) == [
        ("z/damaged.zip",),
        ("z/nothing.zip",),
    ]


def test_large_archive_is_split_across_tasks_and_rejected_if_any_member_is_corrupt(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "BYTES_PER_TASK", 200_000)
    valid_zip = make_zip(*[(f"{n % 25}.txt", b"member %d" % n) for n in range(30)])
    source = write_folder(
        tmp_path / "store",
        {"a.zip": valid_zip, "b.zip": valid_zip.replace(b"member 29", b"damaged!!")},
    )
    manifest_df = unzip_archives(spark, source, str(tmp_path / "out"))
    assert get_max_partition_rows(manifest_df) < manifest_df.count() == 25
    assert read_files_recursively(tmp_path / "out/files") == {
        f"a.zip/{n % 25}.txt": b"member %d" % n for n in range(5, 30)
    }


def test_oversized_member_does_not_invalidate_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_MAX_CELL_BYTES", 100_000)
    valid_png = encode_png(make_random_pixels(32, 32, 3))
    oversized_content = bytes(20_000_000)
    source_files = {
        "a.zip": make_zip(("dog_1.png", oversized_content), ("cat_1.png", valid_png))
    }
    manifest_df = unzip_archives(
        spark, write_folder(tmp_path / "store", source_files), str(tmp_path / "out")
    )
    checksums = [
        ("cat_1.png", md5(valid_png).hexdigest()),
        ("dog_1.png", md5(oversized_content).hexdigest()),
    ]
    assert (
        collect_sorted_rows(manifest_df.select("member_name", "content_md5"))
        == checksums
    )
    images_df = archives_to_training_set(
        create_df(spark, FILES_SCHEMA, source_files.items()), str(tmp_path / "set")
    )
    assert collect_sorted_rows(images_df.select("member_name")) == [("cat_1.png",)]


def test_list_files_fails_fast_on_filesystem_unreachable_from_tasks(
    spark, tmp_path, configure
):
    configure("fs.viewfs.mounttable.made-up.link./in", tmp_path.as_uri())
    with pytest.raises(ValueError, match="cannot reach viewfs"):
        list_files(spark, "viewfs://made-up/in")


@pytest.mark.parametrize("held_bytes", [1, 2**20])
def test_idx_readers_return_items_from_readable_files(
    spark, tmp_path, monkeypatch, held_bytes
):
    monkeypatch.setattr(idx, "_KEPT_BYTES", held_bytes)
    monkeypatch.setattr(idx, "BATCH_BYTES", held_bytes)
    folder = write_folder(tmp_path, make_digit_files())
    files = sorted(make_digit_files().items())
    arrays_by_path = {
        path: parsed[1]
        for path, data in files
        if (parsed := brute_force.read_idx(path, data))
    }
    items = [
        (path, index, item)
        for path, array in arrays_by_path.items()
        for index, item in enumerate(array)
    ]
    assert collect_sorted_rows(read_idx_images(spark, folder)) == [
        (path, index, *item.shape, item.ravel().tolist())
        for path, index, item in items
        if item.shape
    ]
    assert collect_sorted_rows(read_idx_labels(spark, folder)) == [
        (path, index, item, np.eye(10)[item].tolist() if item < 10 else None)
        for path, index, item in items
        if not item.shape
    ]


def test_publish_digits_outputs_valid_pairs_with_scaled_pixels(spark, tmp_path):
    published_df = publish_digits(
        spark,
        write_folder(tmp_path / "store", make_digit_files()),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(published_df) == [
        (*key, label, *image.shape, (image.ravel() / 255).tolist())
        for key, (label, image) in sorted(
            brute_force.pair_digits_with_labels(make_digit_files()).items()
        )
    ]
    assert spark.read.parquet(str(tmp_path / "out/faulty_pairs")).count() == 6
