"""Indexing of categorical columns by descending frequency, with ties broken by code point order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from classmill.functions.general import column, with_columns_evaluated_once, map_lookup
from classmill.operators.ordering import running_totals
from classmill.runtime import checkpoint

# Maximum number of categories that an index keeps in memory and sends to every task.
MAX_HELD_CATEGORIES = 200_000


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` for each ``column_name`` and non-null ``category`` in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category").filter(
        col("category").isNotNull()
    )
    return unpivoted_df.groupBy("column_name", "category").agg(
        count("*").alias("row_count")
    )


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category's ``category_index`` and ``row_count``. Supports columns of any cardinality."""
    counts_df = count_categories(df, columns).withColumn("values", lit(1))
    ranked_df = running_totals(
        counts_df, ["column_name"], [desc("row_count"), asc("category")], ["values"]
    )
    index = (col("running_values") - 1).cast("int")
    return ranked_df.select(
        "column_name", "category", index.alias("category_index"), "row_count"
    )


def index_column(name: str) -> str:
    """Return the name of the index column for column ``name``."""
    return f"{name}_index"


@dataclass(frozen=True)
class CategoryIndex:
    """A fitted category-to-index mapping for a set of categorical columns.

    ``held`` lists each column's most frequent categories (usually all of them) in index order, for in-memory lookup.
    Categories beyond the memory limit stay in the ``overflow`` DataFrame and are resolved with a join.
    """

    held: Mapping[str, Sequence[str]]
    sizes: Mapping[str, int]
    overflow: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_in_memory: int | None = None
    ) -> CategoryIndex:
        """Fit the index, keeping at most ``max_in_memory`` categories on the driver."""
        max_in_memory = MAX_HELD_CATEGORIES if max_in_memory is None else max_in_memory
        category_counts = (
            count_categories(df, columns).take(max_in_memory + 1) if columns else []
        )
        overflow_df, overflow_sizes = None, {}
        if len(category_counts) > max_in_memory:
            ranked_df = checkpoint(index_categories(df, columns))
            fits_in_memory = col("category_index") < max_in_memory // len(columns)
            category_counts = ranked_df.filter(fits_in_memory).collect()
            overflow_df = ranked_df.filter(~fits_in_memory)
            overflow_sizes = dict(overflow_df.groupBy("column_name").count().collect())
        vocab: dict[str, list[str]] = {name: [] for name in columns}
        for row in sorted(
            category_counts, key=lambda row: (-row.row_count, row.category)
        ):
            vocab[row.column_name].append(row.category)
        return cls(
            vocab,
            {name: len(vocab[name]) + overflow_sizes.get(name, 0) for name in columns},
            overflow_df,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each column. Null and unseen values get a null index."""
        index_exprs = {
            index_column(name): map_lookup(
                {value: index for index, value in enumerate(values)},
                column(name),
                "int",
            )
            for name, values in self.held.items()
        }
        indexed_df = with_columns_evaluated_once(df, index_exprs)
        for name, values in self.held.items():
            if self.sizes[name] > len(values):
                overflow_df = self.overflow.filter(col("column_name") == name).select(
                    "category", "category_index"
                )
                indexed_df = fill_from_table(
                    indexed_df, index_column(name), column(name), overflow_df
                )
        return indexed_df


def fill_from_table(
    df: DataFrame, name: str, key: Column, table: DataFrame
) -> DataFrame:
    """Fill nulls in column ``name`` from a two-column (key, value) lookup table of any size.

    Rows with a null key or an existing value (the frequent keys) need no match, so their join keys are salted to
    avoid skew.
    """
    hash_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    salt = when(column(name).isNull() & key.isNotNull(), 0).otherwise(
        xxhash64(*hash_cols)
    )
    salted_df = df.withColumn("_key", struct(key.alias("text"), salt.alias("salt")))
    lookup_df = table.toDF("text", "_found").selectExpr(
        "struct(text, 0L AS salt) AS _key", "_found"
    )
    joined_df = salted_df.join(lookup_df, "_key", "left")
    return joined_df.withColumn(name, coalesce(column(name), "_found")).drop(
        "_key", "_found"
    )


def index_label(df: DataFrame, label: str, positive: str | None = None) -> DataFrame:
    """Add a numeric ``label`` column indexed by descending frequency, so the majority class is 0.

    If ``positive`` is given, that value becomes class 1 and all others class 0, regardless of frequency.
    """
    if positive is not None:
        return df.withColumn("label", (column(label) == positive).cast("int"))
    indexed_df = CategoryIndex.fit(df, [label]).transform(df)
    return indexed_df.withColumn("label", column(index_column(label))).drop(
        index_column(label)
    )


def one_hot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and non-null column, with its one-hot vector's ``size`` and ``hot_position``.

    The least frequent category is dropped from the vector, so its ``hot_position`` is null.
    """
    index = CategoryIndex.fit(df, columns)
    one_hot_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(index.sizes[name] - 1).alias("size"),
            column(index_column(name)).alias("hot_position"),
        )
        for name in columns
    ]
    position = col("hot_position")
    encoded_df = (
        index.transform(df)
        .select(*keep, inline(array(*one_hot_structs)))
        .filter(position.isNotNull())
    )
    return encoded_df.withColumn("hot_position", nullif(position, col("size")))
