"""A fitted logistic regression model, scored as a single column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from classmill.functions.general import column, with_columns_evaluated_once, map_lookup
from classmill.functions.predictions import margin_label, sigmoid
from classmill.operators.categories import fill_from_table
from classmill.operators.features import FeatureRoles

TERM_SCHEMA = "feature string, category string, weight double"


class Term(NamedTuple):
    """The weight of a numeric feature, or of one category of a categorical feature."""

    feature: str
    category: str | None
    weight: float


@dataclass(frozen=True)
class RareTerms:
    """A ``TERM_SCHEMA`` lookup ``table`` for categories that do not fit in memory, and the ``features`` it covers."""

    features: tuple[str, ...]
    table: DataFrame

    def of(self, feature: str) -> DataFrame:
        """Return the ``category`` and ``weight`` rows for one feature."""
        return self.table.filter(col("feature") == feature).select("category", "weight")


@dataclass(frozen=True)
class LogisticModel:
    """A combined encoder and classifier. Known categories are in ``terms`` and, for very large models, ``rare``."""

    kind: ClassVar[str] = "logistic"

    roles: FeatureRoles
    intercept: float
    terms: tuple[Term, ...]
    rare: RareTerms | None = None

    @property
    def rare_features(self) -> tuple[str, ...]:
        return self.rare.features if self.rare else ()

    def weights(self, feature: str) -> dict[str | None, float]:
        """Return a feature's weights from ``terms``, keyed by category. A numeric feature has the single key None."""
        return {
            term.category: term.weight for term in self.terms if term.feature == feature
        }

    def with_rare_weights(self, df: DataFrame) -> DataFrame:
        """Join the weight columns that ``contribution`` needs for features with rare terms. A no-op for most models."""
        for feature in self.rare_features:
            if (weight_col := _weight_column(feature)) not in df.columns:
                weighted_df = df.withColumn(
                    weight_col,
                    map_lookup(self.weights(feature), column(feature), "double"),
                )
                df = fill_from_table(
                    weighted_df, weight_col, column(feature), self.rare.of(feature)
                )
        return df

    def contribution(self, feature: str) -> Column:
        """Return a feature's contribution to the margin, or null for a null value or unseen category."""
        if feature in self.rare_features:
            return column(_weight_column(feature))
        if feature in self.roles.text:
            return map_lookup(self.weights(feature), column(feature), "double")
        return column(feature).cast("double") * self.weights(feature).get(None, 0.0)

    def with_margin(self, df: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add the log odds of label 1; null for a row that cannot be scored."""
        joined = self.with_rare_weights(df)
        margin = sum(map(self.contribution, self.roles.columns), lit(self.intercept))
        return with_columns_evaluated_once(joined, {output_col: margin}).drop(
            *set(joined.columns) - set(df.columns)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction``; all null for a row that cannot be scored."""
        margin = col("margin")
        return self.with_margin(df).withColumns(
            {"probability": sigmoid(margin), "prediction": margin_label(margin)}
        )

    def renamed(self, mapping: Mapping[str, str]) -> LogisticModel:
        """Return a copy of the model with its input columns renamed."""
        roles = FeatureRoles(
            *(
                tuple(mapping[name] for name in cols)
                for cols in (self.roles.columns, self.roles.text)
            )
        )
        terms = tuple(
            term._replace(feature=mapping[term.feature]) for term in self.terms
        )
        rare_terms = self.rare and RareTerms(
            tuple(mapping[name] for name in self.rare.features),
            self.rare.table.replace(dict(mapping), subset="feature"),
        )
        return LogisticModel(roles, self.intercept, terms, rare_terms)

    def to_record(self) -> dict[str, Any]:
        terms = [term._asdict() for term in self.terms]
        return {
            "intercept": self.intercept,
            "terms": terms,
            "rare_features": self.rare_features,
        }

    @classmethod
    def from_record(
        cls, record: Mapping[str, Any], roles: FeatureRoles
    ) -> LogisticModel:
        return cls(
            roles, record["intercept"], tuple(Term(**term) for term in record["terms"])
        )


def with_margin_by_version(
    df: DataFrame,
    models: Mapping[int, LogisticModel],
    roles: FeatureRoles,
    output_col: str = "margin",
) -> DataFrame:
    """Add each row's margin using the model for its ``model_version``; null if that version is not in ``models``.

    The version is part of every lookup key, so the work per row does not grow with the number of live models.
    """
    version_key = col("model_version").cast("string")
    margin = map_lookup(
        {str(version): model.intercept for version, model in models.items()},
        version_key,
        "double",
    )
    for feature in roles.columns:
        weights = {version: model.weights(feature) for version, model in models.items()}
        if feature not in roles.text:
            lookup = {
                str(version): model_weights.get(None, 0.0)
                for version, model_weights in weights.items()
            }
            margin += column(feature).cast("double") * map_lookup(
                lookup, version_key, "double"
            )
            continue
        key = concat(version_key, lit(":"), column(feature))
        lookup = {
            f"{version}:{value}": weights[version][value]
            for version in models
            for value in weights[version]
        }
        weight = map_lookup(lookup, key, "double")
        rare_dfs = [
            model.rare.of(feature).withColumn(
                "category", concat(lit(f"{version}:"), "category")
            )
            for version, model in models.items()
            if feature in model.rare_features
        ]
        if rare_dfs:
            weight_col = _weight_column(feature)
            df = fill_from_table(
                df.withColumn(weight_col, weight),
                weight_col,
                key,
                reduce(DataFrame.union, rare_dfs),
            )
            weight = column(weight_col)
        margin += weight
    return with_columns_evaluated_once(df, {output_col: margin}).drop(
        *map(_weight_column, roles.text)
    )


def _weight_column(feature: str) -> str:
    return f"_weight_of_{feature}"
