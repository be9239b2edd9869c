"""Feature engineering and model fitting helpers shared by the delay models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.operators.relational import join_lookup


def with_group_effects(
    examples: DataFrame,
    groups: Mapping[str, Sequence[str]],
    deviation: Column,
    prior_weight: float,
) -> DataFrame:
    """Add one target-encoded column per grouping: the smoothed mean ``deviation`` of the group on other days.

    ``deviation`` must be null for examples excluded from training. Leaving out an example's own ``day``
    prevents target leakage, and ``prior_weight`` is a pseudo-count that shrinks the effects of rare groups towards
    zero. The effects stay in DataFrames, so they scale to any number of routes, trips or segments.
    """
    encoded_examples = examples
    for name, keys in groups.items():
        group_window = Window.partitionBy(*keys)
        total, count = (
            F.sum(column).over(group_window) - F.col(column)
            for column in ("total", "count")
        )
        effects = (
            examples.groupBy(*keys, "day")
            .agg(
                F.coalesce(F.sum(deviation), F.lit(0.0)).alias("total"),
                F.count(deviation).alias("count"),
            )
            .select(*keys, "day", (total / (count + prior_weight)).alias(name))
        )
        encoded_examples = join_lookup(encoded_examples, effects, [*keys, "day"])
    return encoded_examples


def build_training_set(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the examples with a non-null ``label`` and assemble their features into a vector."""
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    return examples.filter("label IS NOT NULL").select(
        "label", vector.alias("features")
    )


def linear_score(
    features: Sequence[str], coefficients: Sequence[float], intercept: float
) -> Column:
    """Convert a fitted linear model to a native column expression, so that scoring uses Spark's code generation."""
    return sum(
        (F.col(name) * float(weight) for name, weight in zip(features, coefficients)),
        F.lit(float(intercept)),
    )


def fit_ridge(examples: DataFrame, features: Sequence[str]) -> Column:
    """Fit a lightly regularized ridge regression in one pass, and return its prediction as a column expression."""
    model = LinearRegression(solver="normal", regParam=0.1).fit(
        build_training_set(examples, features)
    )
    return linear_score(features, model.coefficients, model.intercept)
