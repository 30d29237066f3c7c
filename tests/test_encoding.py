from collections import Counter

import pytest
from pyspark.sql.functions import col, current_date, when

from classmill.functions.general import map_lookup
from classmill.operators.categories import (
    CategoryIndex,
    index_categories,
    index_label,
    one_hot_categories,
)
from classmill.operators.features import FeatureEncoder, FeatureRoles
from classmill.operators.tables import encode_classes, normalize_columns
from tests.builders import create_df, collect_sorted_rows

ROLES = FeatureRoles(("amount", "colour", "only"), text=("colour", "only"))


@pytest.fixture(scope="module")
def things(spark):
    rows = [
        (1, 2.5, "red", "x"),
        (2, 0.0, "", "x"),
        (3, -1.0, "red", "x"),
        (4, 7.0, "blue", "x"),
    ]
    return create_df(spark, "id int, amount double, colour string, only string", rows)


@pytest.fixture(scope="module")
def many_values(spark):
    """Return skewed, high-cardinality data: a third of the rows share one name and most other names occur once or twice."""
    name = when(col("id") % 3 == 0, "hot").when(
        col("id") % 50 > 0, (col("id") % 2000).cast("string")
    )
    return spark.range(3000).select(
        "id", name.alias("name"), (col("id") % 4).cast("string").alias("few")
    )


def rank_by_frequency(values):
    counts = Counter(value for value in values if value is not None)
    return {
        value: rank
        for rank, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }


def test_category_indices_are_contiguous_across_partitions(many_values, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        index_categories(many_values, ["name", "few"])
        .filter("column_name = 'name'")
        .collect()
    )
    assert {row.category: row.category_index for row in rows} == rank_by_frequency(
        row.name for row in many_values.collect()
    )


@pytest.mark.parametrize("max_held", [0, 10, 100_000])
def test_category_indices_are_independent_of_memory_limit(many_values, max_held):
    index = CategoryIndex.fit(many_values, ["name", "few"], max_held)
    rows = index.transform(many_values).collect()
    expected = rank_by_frequency(row.name for row in rows)
    assert sum(map(len, index.held.values())) <= max_held
    assert index.sizes == {"name": len(expected), "few": 4}
    assert len(rows) == 3000
    assert all(
        row.name_index == expected.get(row.name) and row.few_index == row.id % 4
        for row in rows
    )


@pytest.mark.parametrize("drop_last", [True, False])
def test_vector_slots_are_independent_of_memory_limit(many_values, drop_last):
    roles = FeatureRoles(("few", "id", "name"), ("few", "name"))
    indices = (
        CategoryIndex.fit(many_values, roles.text, max_in_memory)
        for max_in_memory in (9999, 6)
    )
    full_encoder, bounded_encoder = (
        FeatureEncoder(roles, index, drop_last) for index in indices
    )
    overflow_slots = {
        row.place: (row.feature, row.category)
        for row in bounded_encoder.overflow_slots().collect()
    }
    assert len(bounded_encoder.slots()) <= 7
    assert bounded_encoder.slots() | overflow_slots == full_encoder.slots()


@pytest.mark.parametrize("padding", [0, 500])
def test_map_lookup_accepts_arbitrary_string_keys(spark, padding):
    keys = ["", " ", "'\"\\", "${x}", "é", "é", "\U0001f600", "long" * 20_000]
    mapping = {key: i / 7 for i, key in enumerate([*keys, *map(str, range(padding))])}
    df = create_df(spark, "key string", [(key,) for key in [*keys, "absent", None]])
    df = df.withColumn("value", map_lookup(mapping, col("key"), "double"))
    assert all(value == mapping.get(key) for key, value in df.collect())


@pytest.mark.parametrize("drop_last", [True, False])
def test_sparse_columns_match_ml_vectors(things, drop_last):
    encoder = FeatureEncoder.fit(things, ROLES, drop_last)
    for row in encoder.assemble(encoder.sparse(things)).collect():
        dense = row.features.toArray()
        assert row.size == len(dense) == len(encoder.slots())
        assert (row.positions, row.entries) == (
            dense.nonzero()[0].tolist(),
            dense[dense != 0].tolist(),
        )


def test_unseen_categories_raise_or_are_skipped(things):
    encoder = FeatureEncoder.fit(things.filter("id < 4"), ROLES)
    assert collect_sorted_rows(encoder.sparse(things, invalid="skip").select("id")) == [
        (1,),
        (2,),
        (3,),
    ]
    with pytest.raises(Exception, match="unseen value of feature colour"):
        encoder.sparse(things).collect()


def test_single_category_feature_encodes_to_empty_vector(things):
    assert collect_sorted_rows(
        one_hot_categories(things.filter("id = 1"), ["only"], ["id"])
    ) == [(1, "only", 0, None)]


def test_positive_class_can_be_majority_class(things):
    labelled_df = index_label(things, "colour", positive="red")
    assert collect_sorted_rows(labelled_df.select("id", "label")) == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
    ]


def test_feature_roles_reject_unsupported_types(things):
    with pytest.raises(TypeError, match="seen"):
        FeatureRoles.from_schema(things.withColumn("seen", current_date()).schema)


def test_encode_classes_raises_on_unknown_class(things):
    assert collect_sorted_rows(
        encode_classes(things, "colour", ["blue", "", "red"]).select("label")
    ) == [(0,), (1,), (2,), (2,)]
    with pytest.raises(Exception, match="Unknown class: blue"):
        encode_classes(things, "colour", ["", "red"]).collect()


def test_column_names_are_normalized_unless_they_collide(things):
    assert normalize_columns(things.toDF("a-b", "c.d-e", "f g", "h")).columns == [
        "a_b",
        "c.d_e",
        "f g",
        "h",
    ]
    with pytest.raises(ValueError, match="a_b"):
        normalize_columns(things.toDF("a-b", "a_b", "c", "d"))
