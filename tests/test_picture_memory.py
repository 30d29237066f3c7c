from pyspark.sql.functions import array_distinct, lit, size

from classmill.functions import pixels
from classmill.functions.batches import BATCH_BYTES
from classmill.operators.pictures import (
    adjust_pictures,
    decode_pictures,
    build_input_adjustments,
)
from tests.builders import make_solid_png, collect_sorted_rows


def test_upscaled_images_are_emitted_in_bounded_arrow_batches(spark, monkeypatch):
    original_as_arrow_lists = pixels.as_arrow_lists
    max_bytes = BATCH_BYTES

    def checked_as_arrow_lists(images):
        if (list_array := original_as_arrow_lists(images)).nbytes > max_bytes:
            raise MemoryError(f"A batch holds {list_array.nbytes} bytes")
        return list_array

    monkeypatch.setattr(pixels, "as_arrow_lists", checked_as_arrow_lists)
    ids_df = spark.range(0, 2000, numPartitions=1)
    single_pixel_df = ids_df.selectExpr(
        "id",
        "1 AS height",
        "1 AS width",
        "1 AS channels",
        "array(int(id % 256)) AS pixels",
    )
    files_df = ids_df.withColumn("content", lit(make_solid_png(1, 1, (7, 7, 7))))
    summary_cols = "id", size("pixels"), array_distinct("pixels")
    assert collect_sorted_rows(
        adjust_pictures(single_pixel_df, build_input_adjustments()).select(
            *summary_cols
        )
    ) == [(i, 3072, [i % 256]) for i in range(2000)]
    assert collect_sorted_rows(
        decode_pictures(files_df, build_input_adjustments()).select(*summary_cols)
    ) == [(i, 3072, [7]) for i in range(2000)]
