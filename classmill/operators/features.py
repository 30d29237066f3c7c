"""Feature vector encoding: numeric columns pass through unscaled and categorical columns are one-hot encoded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from classmill.functions.general import all_not_null, column, map_lookup
from classmill.operators.categories import CategoryIndex, index_column
from classmill.schemas import CENSUS_SCHEMA

Invalid = Literal["error", "skip"]

# The feature name and category (None for numeric features) of one vector slot.
FeatureSlot = tuple[str, str | None]

_FEATURE_TYPES = (StringType, NumericType, BooleanType)


@dataclass(frozen=True)
class FeatureRoles:
    """A model's input columns in vector order. Columns listed in ``text`` are categorical; the rest are numeric."""

    columns: tuple[str, ...]
    text: tuple[str, ...]

    @classmethod
    def listed(
        cls, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
    ) -> FeatureRoles:
        """Create roles from explicit column lists, with categorical features ordered before numeric ones."""
        return cls((*categorical_cols, *numeric_cols), tuple(categorical_cols))

    @classmethod
    def from_schema(
        cls, schema: StructType, exclude: Sequence[str] = ()
    ) -> FeatureRoles:
        """Infer roles from column types, in schema order. Raises ``TypeError`` for unsupported types."""
        fields = [field for field in schema if field.name not in exclude]
        unsupported_cols = [
            field.name
            for field in fields
            if not isinstance(field.dataType, _FEATURE_TYPES)
        ]
        if unsupported_cols:
            raise TypeError(
                f"Columns are neither text nor numbers; convert or exclude them: {unsupported_cols}"
            )
        categorical_cols = [
            field.name for field in fields if isinstance(field.dataType, StringType)
        ]
        return cls(tuple(field.name for field in fields), tuple(categorical_cols))

    @property
    def numbers(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.text)

    @property
    def schema(self) -> StructType:
        """The schema used to read input for a model with these roles."""
        types = {
            name: StringType() if name in self.text else DoubleType()
            for name in self.columns
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )


CENSUS_FEATURES = FeatureRoles.from_schema(
    CENSUS_SCHEMA, exclude=("record_id", "income")
)


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted feature vector encoder. ``drop_last`` omits each categorical column's least frequent category.

    ``invalid`` controls how null or unseen values are handled: 'error' fails the job and 'skip' drops the row.
    """

    roles: FeatureRoles
    index: CategoryIndex
    drop_last: bool = True

    @classmethod
    def fit(
        cls, df: DataFrame, roles: FeatureRoles, drop_last: bool = True
    ) -> FeatureEncoder:
        """Fit the category index for all categorical features in a single scan of ``df``."""
        return cls(roles, CategoryIndex.fit(df, roles.text), drop_last)

    def width(self, name: str) -> int:
        """Return the number of vector slots that a feature occupies."""
        return (
            max(self.index.sizes[name] - self.drop_last, 0)
            if name in self.roles.text
            else 1
        )

    @property
    def starts(self) -> dict[str, int]:
        """The start offset of each feature in the vector."""
        return dict(
            zip(
                self.roles.columns,
                accumulate(map(self.width, self.roles.columns), initial=0),
            )
        )

    @property
    def size(self) -> int:
        return sum(map(self.width, self.roles.columns))

    def slots(self) -> dict[int, FeatureSlot]:
        """Map each vector position to its feature and category, excluding overflow categories."""
        return {
            start + offset: (name, category)
            for name, start in self.starts.items()
            for offset, category in enumerate(
                self.index.held.get(name, [None])[: self.width(name)]
            )
        }

    def overflow_slots(self) -> DataFrame:
        """Return ``place``, ``feature`` and ``category`` for overflow slots. ``index.overflow`` must not be None."""
        feature = col("column_name")
        index = col("category_index")
        widths = {name: self.width(name) for name in self.roles.text}
        slots_df = self.index.overflow.filter(
            index < map_lookup(widths, feature, "int")
        )
        position = map_lookup(self.starts, feature, "int") + index
        return slots_df.select(
            position.alias("place"), feature.alias("feature"), "category"
        )

    def sparse(self, df: DataFrame, invalid: Invalid = "error") -> DataFrame:
        """Add the sparse feature vector as plain columns: ``size``, non-zero ``positions`` and their ``entries``."""
        positions, entries = [], []
        for name, start in self.starts.items():
            if name in self.roles.text:
                index = column(index_column(name))
                position = index + start
                entry = (index < self.width(name)).cast("double")
            else:
                position = lit(start)
                entry = column(name).cast("double")
            positions.append(when(entry != 0, position).otherwise(-1))
            entries.append(entry)
        return self._indexed(df, invalid).select(
            *map(column, df.columns),
            lit(self.size).alias("size"),
            array_remove(array(*positions), -1).alias("positions"),
            array_remove(array(*entries), 0.0).alias("entries"),
        )

    def assemble(self, df: DataFrame, invalid: Invalid = "error") -> DataFrame:
        """Add the same vector as ``sparse``, as a Spark ML vector column named ``features``."""
        one_hot_cols = {
            name: f"{name}_block" for name in self.roles.text if self.width(name)
        }
        encoded_df = self._indexed(df, invalid)
        for name in one_hot_cols:
            # Setting the cardinality in the column metadata lets OneHotEncoder fit without scanning the data.
            attribute = {"type": "nominal", "num_vals": self.index.sizes[name]}
            encoded_df = encoded_df.withMetadata(
                index_column(name), {"ml_attr": attribute}
            )
        if one_hot_cols:
            index_cols = [index_column(name) for name in one_hot_cols]
            encoder = OneHotEncoder(
                inputCols=index_cols,
                outputCols=list(one_hot_cols.values()),
                dropLast=self.drop_last,
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        input_cols = [
            one_hot_cols.get(name, name)
            for name in self.roles.columns
            if self.width(name)
        ]
        return (
            VectorAssembler(inputCols=input_cols, outputCol="features")
            .transform(encoded_df)
            .select(*df.columns, "features")
        )

    def _indexed(self, df: DataFrame, invalid: Invalid) -> DataFrame:
        if invalid not in ("error", "skip"):
            raise ValueError(f"invalid must be 'error' or 'skip', not {invalid!r}")
        source_cols = {
            name: index_column(name) if name in self.roles.text else name
            for name in self.roles.columns
        }
        indexed_df = self.index.transform(df)
        if invalid == "skip":
            return indexed_df.filter(all_not_null(list(source_cols.values())))
        return indexed_df.withColumns(
            {
                source_col: coalesce(
                    column(source_col),
                    raise_error(f"Null or unseen value of feature {name}"),
                )
                for name, source_col in source_cols.items()
            }
        )


def select_model_columns(
    encoded_df: DataFrame, keep: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Select the ``keep`` columns, the label and whichever feature vector columns are present."""
    vector_cols = [
        name
        for name in ("features", "size", "positions", "entries")
        if name in encoded_df.columns
    ]
    return encoded_df.select(*keep, label, *vector_cols)


def fit_features(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    label: str = "label",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit an encoder on the given columns of ``df`` and return the encoded rows."""
    encoder = FeatureEncoder.fit(
        df, FeatureRoles.listed(categorical_cols, numeric_cols)
    )
    return select_model_columns(encoder.sparse(df), keep, label)


def fit_auto_features(
    train_df: DataFrame, df: DataFrame, label: str = "label", keep: Sequence[str] = ()
) -> DataFrame:
    """Fit an encoder on all columns of ``train_df`` except ``label`` and ``keep``, then encode ``df``.

    Rows with a null feature or a category not seen in ``train_df`` are dropped.
    """
    encoder = FeatureEncoder.fit(
        train_df, FeatureRoles.from_schema(train_df.schema, exclude=[label, *keep])
    )
    return select_model_columns(encoder.sparse(df, invalid="skip"), keep, label)
