"""Shared classifier utilities: bounded stratified sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.columns import doc_id
from signalbox.sources.scratch import materialize_and_measure

_NEWTON_STEPS = 50


def sample_per_class(
    df: DataFrame, labels: DataFrame, label_column: str, max_per_class: int
) -> DataFrame:
    """Return the rows of up to ``max_per_class`` documents per class (0 and 1), sampled by hash.

    Adds ``label`` and ``weight``, the number of labelled documents that each sampled one represents. Null ids and
    labels other than 0 and 1 are ignored; conflicting labels resolve to 1.
    """
    labelled = labels.filter(F.col("doc_id").isNotNull()).select(
        doc_id(), F.col(label_column).cast("int").alias("label")
    )
    labelled, class_counts = materialize_and_measure(
        labelled.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label")),
        F.array(*(F.count_if(F.col("label") == label) for label in (0, 1))),
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5

    def sample_class(label: int) -> DataFrame:
        # Pre-filter so that each task doesn't contribute a full sample to the global limit.
        candidates = labelled.filter(
            (F.col("label") == label)
            & (sample_key * class_counts[label] <= 2 * max_per_class + 100)
        )
        weight = F.lit(max(class_counts[label] / max_per_class, 1.0))
        return (
            candidates.orderBy(sample_key, "doc_id")
            .limit(max_per_class)
            .withColumn("weight", weight)
        )

    return df.join(F.broadcast(sample_class(0).union(sample_class(1))), "doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Return the intercept and coefficients of a ridge logistic regression, using Newton's method with step halving.

    Empty input yields all zeros. If only one class is present, the result is an intercept-only model.
    """
    if len(np.unique(labels)) < 2:
        return np.append(
            np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
            np.zeros(features.shape[1]),
        )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-2)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    weights = weights / weights.mean()

    def loss(candidate: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ candidate))
            + penalty * candidate @ candidate / 2
        )

    params = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ params)
        hessian = design.T * (
            weights * probs * (1 - probs)
        ) @ design + penalty * np.eye(len(params))
        step = np.linalg.solve(
            hessian, design.T @ (weights * (labels - probs)) - penalty * params
        )
        while np.abs(step).max() > 1e-8 and loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.abs(step).max() <= 1e-8:
            break
    return np.append(params[0] - params[1:] @ (mean / scale), params[1:] / scale)
