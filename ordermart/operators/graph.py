"""Connected components and PageRank as joins and aggregations."""

from itertools import pairwise
from operator import mul

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import SaltedJoin, join_lookup
from ordermart.sources.scratch import materialize

_STEPS_PER_JOB = 8
_STEP_SCORE_COLUMNS = [f"after_{step}" for step in range(_STEPS_PER_JOB + 1)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node in undirected edges (`a`, `b`) with no self-loops.

    A component is identified by its smallest node. Large-star and small-star steps (Kiveris
    et al., 2014) converge in a logarithmic number of iterations, even on a long chain.
    """
    links = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links = materialize(links)
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    roots = links.select("low", "low").distinct()
    return links.union(roots).toDF("node", "component")


def _get_min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_lookup(links, _get_min_neighbours(links, "low"), "low")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(links, _get_min_neighbours(links, "high"), "high")
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one link."""
    endpoints = links.select("high", F.lit(True)).union(
        links.select("low", F.lit(False))
    )
    has_extra_links = (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    return (
        endpoints.toDF("node", "is_high")
        .groupBy("node")
        .agg(has_extra_links)
        .filter("tangled")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank for distinct nodes and edges (`src`, `dst`, `weight`).

    Returns (`node`, `score`). A dangling node distributes its score evenly across all nodes. That
    only scales every score by the same factor, so its contribution is dropped and the scores are
    normalized to sum to 1 at the end.

    Every few steps, iteration restarts from the combination of iterates with the smallest residual
    (reduced rank extrapolation; Sidi, 2008), which saves most of the steps of plain power
    iteration. It stops when no score's relative change in a step exceeds `tolerance`.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transition_weight = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = join_lookup(edges, out_weights, "src").select(
        "src", "dst", transition_weight
    )
    # Zero-weight self-loops retain nodes with no incoming edges and carry earlier scores forward.
    links = materialize(transitions.union(nodes.select("node", "node", F.lit(0.0))))
    scores = nodes.withColumn("score", F.lit(1.0))
    if links.isEmpty():
        return scores
    salted_join = SaltedJoin(links, "src")
    # Partition the links once. Partitions lost with an executor are rebuilt from the stored table.
    links = salted_join.place(links).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        links.count()
        while True:
            history = materialize(_run_power_iterations(scores, links, salted_join))
            score, total, max_change = _extrapolate_scores(history)
            if max_change <= tolerance:
                return history.select("node", (score / total).alias("score"))
            scores = history.select("node", score)
    finally:
        links.unpersist()


def _run_power_iterations(
    scores: DataFrame, links: DataFrame, salted_join: SaltedJoin
) -> DataFrame:
    """Return each node's initial and per-step scores for one job, in `_STEP_SCORE_COLUMNS`.

    With no hot keys to salt, the join reuses the aggregation's partitioning: one shuffle per step.
    """
    history, is_self_loop = scores.toDF("node", _STEP_SCORE_COLUMNS[0]), F.col(
        "src"
    ) == F.col("dst")
    for prev_col, next_col in pairwise(_STEP_SCORE_COLUMNS):
        prev_scores = [
            F.max(F.when(is_self_loop, F.col(name))).alias(name)
            for name in history.columns[1:]
        ]
        next_score = (1 + F.sum(F.col("share") * F.col(prev_col))).alias(next_col)
        src_scores = history.withColumnRenamed("node", "src").hint("shuffle_hash")
        contributions = salted_join.join(links, src_scores, "inner")
        history = contributions.groupBy(F.col("dst").alias("node")).agg(
            *prev_scores, next_score
        )
    return history


def _extrapolate_scores(history: DataFrame) -> tuple[Column, float, float]:
    """Return the scores to restart from, their total, and their maximum relative change.

    To guarantee convergence, extrapolation is used only if its residual is below the last step's.
    """
    iterates = [F.col(name) for name in _STEP_SCORE_COLUMNS[1:]]
    deltas = [
        F.col(next_col) - F.col(prev_col)
        for prev_col, next_col in pairwise(_STEP_SCORE_COLUMNS)
    ]
    scale = F.greatest(iterates[-1], F.lit(1.0))
    weights = _min_residual_weights(
        history, [delta / F.sqrt(scale) for delta in deltas]
    )
    candidates = [
        (iterates[-1], deltas[-1]),
        (sum(map(mul, iterates, weights)), sum(map(mul, deltas, weights))),
    ]
    agg_exprs = (
        F.array(F.sum(F.abs(delta)), F.sum(score), F.max(F.abs(delta) / scale))
        for score, delta in candidates
    )
    stats = history.agg(*agg_exprs).first()
    best_index = stats.index(min(stats))
    _, total, max_change = stats[best_index]
    return candidates[best_index][0], total, max_change


def _min_residual_weights(history: DataFrame, deltas: list[Column]) -> list[float]:
    """Return weights that sum to 1 and minimize the L2 norm of the weighted sum of `deltas`."""
    count = len(deltas)
    dot_products = history.agg(
        *(F.sum(left * right) for left in deltas for right in deltas)
    ).first()
    gram_matrix = np.reshape(dot_products, (count, count)) / (max(dot_products) or 1)
    # Regularize the system, since nearly collinear deltas would make it singular.
    weights = np.linalg.solve(gram_matrix + 1e-13 * np.eye(count), np.ones(count))
    return (weights / weights.sum()).tolist()
