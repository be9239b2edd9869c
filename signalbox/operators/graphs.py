"""Iterative, join-based graph algorithms. Each runs to convergence and materializes its state between passes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.relational import join_lookup, union_all
from signalbox.sources.scratch import materialize, materialize_and_measure

_STEPS_PER_PASS = 12


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node ID in its ``component``.

    Nodes that have only self-loops are excluded.
    """
    endpoints = F.explode(F.array("node", "component")).alias("node")
    return (
        compute_component_mapping(edge_list).select(endpoints, "component").distinct()
    )


def compute_component_mapping(edge_list: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``node`` to ``component``, its minimum reachable node ID.

    The minimum node of each component is omitted.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each pass at least halves the length of a chain, and adjacency lists are never
    collected.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = materialize(edges.filter("high != low").distinct())
    low, lowest = F.col("low"), F.col("lowest")
    has_changes = True
    while has_changes:
        min_neighbors = edges.groupBy("high").agg(F.min(low)).toDF("low", "lowest")
        large_star = join_lookup(edges, min_neighbors, "low").select(
            "high",
            F.coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("moved"),
        )
        small_star = (
            join_lookup(
                large_star,
                large_star.groupBy("high").agg(F.min(low).alias("lowest")),
                "high",
            )
            .groupBy(
                F.when(low == lowest, F.col("high")).otherwise(low).alias("high"),
                lowest.alias("low"),
            )
            .agg(F.max(F.col("moved") | (low != lowest)).alias("moved"))
        )
        edges, has_changes = materialize_and_measure(small_star, F.count_if("moved"))
    return edges.select(F.col("high").alias("node"), low.alias("component"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``node``'s root by pointer jumping along ``parent`` links, doubling the distance each pass.

    ``status`` is 'rooted' if the chain ends at a node without a parent, 'orphan' if it ends at an unknown ID,
    and 'cycle' if it never ends. ``root`` is the last ID in the chain, and ``depth`` the number of hops to it.
    """
    is_root = F.col("parent").isNull()
    chains = parents.select(
        "node",
        F.when(is_root, "rooted").alias("status"),
        F.coalesce("parent", "node").alias("root"),
        (~is_root).cast("bigint").alias("depth"),
    )
    nb_unresolved, prev_nb_unresolved = -1, None
    # Each pass resolves a node of every unfinished finite chain, so no progress means only cycles remain.
    while nb_unresolved not in (0, prev_nb_unresolved):
        ancestors = chains.select(
            F.col("node").alias("root"),
            F.struct("status", "root", "depth").alias("onward"),
        )
        next_chains = join_lookup(chains, ancestors, "root").select(
            "node",
            F.when(F.col("onward").isNull(), "orphan")
            .otherwise(F.col("onward.status"))
            .alias("status"),
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        )
        prev_nb_unresolved = nb_unresolved
        chains, nb_unresolved = materialize_and_measure(
            next_chains, F.count_if(F.col("status").isNull())
        )
    is_resolved = F.col("status").isNotNull()
    return chains.select(
        "node",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(is_resolved, F.col("root")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` from edges with ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score uniformly, like teleportation, so it is enough to solve
    ``x = 1 + damping * P x`` and normalize the result. Each pass runs twelve power iterations and then applies
    reduced rank extrapolation, which saves two thirds of the iterations on a railway network. The algorithm
    stops when the maximum relative change in an iteration is at most ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_weight = (F.col("weight") * damping / F.col("outflow")).alias("share")
    # Self-loops with a null share carry each node's previous values into the next iteration.
    transitions = materialize(
        union_all(
            [
                join_lookup(edges, out_weights, "source").select(
                    F.col("source").alias("node"), "target", transition_weight
                ),
                nodes.select("node", F.col("node").alias("target")),
            ]
        )
    )
    ranks = nodes.select("node", F.lit(1 / (1 - damping)).alias("value"))
    use_extrapolation = True
    prev_total_delta = math.inf
    max_relative_delta = math.inf
    while max_relative_delta > tolerance:
        iterates, gram_matrix, total_delta, max_relative_delta = _run_power_iterations(
            transitions, ranks
        )
        # Plain power iteration always reduces the total delta. Disable extrapolation if it undoes that progress.
        use_extrapolation = (
            use_extrapolation and total_delta < prev_total_delta * damping
        )
        weights = (
            _compute_extrapolation_weights(gram_matrix) if use_extrapolation else [1.0]
        )
        weighted_sum_sql = " + ".join(
            f"x[{lag}] * {float(weight)!r}D" for lag, weight in enumerate(weights)
        )
        ranks = iterates.selectExpr("node", f"{weighted_sum_sql} AS value")
        prev_total_delta = total_delta
    return ranks.select(
        "node", (F.col("value") / ranks.agg(F.sum("value")).scalar()).alias("score")
    )


def _run_power_iterations(
    transitions: DataFrame, ranks: DataFrame
) -> tuple[DataFrame, np.ndarray, float, float]:
    """Run one pass of power iterations, storing each node's iterates in the array ``x``, newest first.

    Also returns the Gram matrix of the deltas between iterates, and the last iteration's total absolute delta
    and maximum relative delta.
    """
    iterates = ranks.select("node", F.array("value").alias("x"))
    next_values = F.expr(
        "array_prepend(first(if(share IS NULL, x, NULL), true), 1 + nvl(sum(share * x[0]), 0)) AS x"
    )
    for _ in range(_STEPS_PER_PASS):
        iterates = (
            join_lookup(transitions, iterates, "node", "inner")
            .groupBy(F.expr("target AS node"))
            .agg(next_values)
        )

    deltas = [f"(x[{lag}] - x[{lag + 1}])" for lag in range(_STEPS_PER_PASS)]
    rows, columns = np.tril_indices(_STEPS_PER_PASS)
    metric_exprs = [f"sum(abs{deltas[0]})", f"max(abs{deltas[0]} / greatest(x[0], 1))"]
    metric_exprs += [
        f"sum({deltas[row]} * {deltas[column]})" for row, column in zip(rows, columns)
    ]
    iterates, metrics = materialize_and_measure(
        iterates, F.expr(f"array({', '.join(metric_exprs)})")
    )

    total_delta, max_relative_delta, *lower_triangle = (
        value or 0.0 for value in metrics
    )
    gram_matrix = np.empty((_STEPS_PER_PASS, _STEPS_PER_PASS))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = lower_triangle
    return iterates, gram_matrix, total_delta, max_relative_delta


def _compute_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimize the norm of the combined deltas, given their Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    if not norms.all():
        return np.ones(1)
    normalized_gram = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(normalized_gram, 1 / norms) / norms
    return weights / weights.sum()
