"""Iterative graph algorithms implemented as joins. Each pass is materialized to truncate lineage."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.operators.joins import broadcast_or_salted_join, join_aggregates
from hitwatch.session import get_shuffle_partitions
from hitwatch.sources.tables import materialize

# PageRank iterations between materializations.
ITERATIONS_PER_PASS = 8
# High-degree nodes are salted into parts of about this many outgoing edges, to spread the work across tasks.
LINKS_PER_PART = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges `a, b` with the smallest node in its component: `node, component`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They shrink a long chain geometrically and never collect a component
    in one task.
    """
    parent_edges = edges.selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    ).filter("child != parent")
    parent_edges = materialize(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges.selectExpr(
        "explode(array(child, parent)) AS node", "parent AS component"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its smallest parent, if it has one."""
    min_parents = edges.groupBy(F.col("child").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    with_min_parent = join_aggregates(edges, min_parents, "parent", "left")
    return with_min_parent.selectExpr(
        "child", "coalesce(smallest, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    with_min_parent = join_aggregates(
        edges, edges.groupBy("child").agg(F.min("parent").alias("smallest")), "child"
    )
    return with_min_parent.selectExpr(
        "if(parent = smallest, child, parent) AS child", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank, the stationary distribution of a random walk: `node, score`.

    `edges` has columns `source, target, share`, with the shares of each source summing to 1. The walk
    follows an edge with probability `damping`; otherwise, and from any dangling node, it teleports to
    a random node. Iteration stops when the L1 error of the scores is provably within `tolerance`.

    The scores are proportional to the solution of `score = 1 + incoming contributions`. Each pass propagates the
    residual of that equation along the edges several times. It then adds either the sum of those steps (plain
    power iteration) or the linear combination of them that minimizes the residual (reduced rank extrapolation),
    whichever is better. The edges are partitioned once, so an iteration only shuffles per-node values.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    transitions = materialize(
        edges.select("source", "target", (F.col("share") * damping).alias("chance"))
    )
    edges, nodes = _materialize_graph(transitions)
    # This is only a cache: partitions lost with an executor are recomputed from the materialized table.
    partitioned_edges = edges.repartition(
        get_shuffle_partitions(edges.sparkSession), "source", "part"
    )
    partitioned_edges = partitioned_edges.sortWithinPartitions(
        "source", "part"
    ).persist()
    try:
        partitioned_edges.count()
        scores = nodes.selectExpr("*", "0D AS score", "1D AS flow")
        total_score, residual_norm = 0.0, nodes.count()
        while 2 * residual_norm > tolerance * (1 - damping) * total_score:
            scores, total_score, residual_norm = _run_page_rank_pass(
                scores, partitioned_edges
            )
    finally:
        partitioned_edges.unpersist()
    return scores.select("node", (F.col("score") / (total_score or 1)).alias("score"))


def _materialize_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the `source, target, chance` edges with a `part` salt, and the nodes as `node, last_part`."""
    endpoints = edges.selectExpr(
        "stack(2, source, chance, target, NULL) AS (node, chance)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.expr(f"count(chance) DIV {LINKS_PER_PART} AS last_part")
        )
    )
    salted_edges = broadcast_or_salted_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).selectExpr(
        "source", "target", "chance", "pmod(xxhash64(target), last_part + 1) AS part"
    )
    # A zero-weight self-loop carries each node's state through an iteration, even if it has no incoming edges.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS chance", "0L AS part", "last_part"
    )
    return (
        materialize(salted_edges.unionByName(self_loops, allowMissingColumns=True)),
        nodes,
    )


def _run_page_rank_pass(
    scores: DataFrame, edges: DataFrame
) -> tuple[DataFrame, float, float]:
    """Run one pass over `node, last_part, score, flow`, where `flow` is the residual.

    Returns the updated scores, their sum and the L1 norm of the residual.
    """
    residual_columns = [f"flow_{step}" for step in range(ITERATIONS_PER_PASS)]
    for name in residual_columns:
        scores = _propagate_residual(scores, edges, name)
    propagated = materialize(scores)
    # Adding one step's flow to the scores subtracts it from the residual and adds the next step's flow instead.
    residual_deltas = [
        f"({current} - {following})"
        for current, following in zip(residual_columns, [*residual_columns[1:], "flow"])
    ]
    inner_products = propagated.selectExpr(
        *(
            f"sum({a} * {b})"
            for a in residual_deltas
            for b in (*residual_deltas, residual_columns[0])
        )
    ).first()
    normal_equations = np.reshape(inner_products, (len(residual_deltas), -1))
    optimal_weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-13
    )[0]

    def build_update_sql(weights: Sequence[float]) -> tuple[str, str]:
        score_delta, residual_delta = (
            " + ".join(f"{float(w)!r}D * {x}" for w, x in zip(weights, terms))
            for terms in (residual_columns, residual_deltas)
        )
        return f"score + {score_delta}", f"{residual_columns[0]} - ({residual_delta})"

    candidates = [
        build_update_sql(optimal_weights),
        build_update_sql([1] * len(residual_columns)),
    ]
    metrics = propagated.selectExpr(
        *(
            f"array(sum(abs({residual_sql})), sum({score_sql}))"
            for score_sql, residual_sql in candidates
        )
    ).first()
    (residual_norm, total_score), (score_sql, residual_sql) = min(
        zip(metrics, candidates)
    )
    return (
        propagated.selectExpr(
            "node", "last_part", f"{score_sql} AS score", f"{residual_sql} AS flow"
        ),
        total_score,
        residual_norm,
    )


def _propagate_residual(
    scores: DataFrame, edges: DataFrame, previous_flow_column: str
) -> DataFrame:
    """Propagate each node's `flow` along its edges, keeping the old value as `previous_flow_column`."""
    state_columns = [
        name for name in scores.columns if name not in ("node", "last_part")
    ]
    replicated_scores = scores.selectExpr(
        "node AS source", *state_columns, "explode(sequence(0L, last_part)) AS part"
    )
    state_aggregates = [
        f"max(if(last_part IS NULL, NULL, {name})) AS {previous_flow_column if name == 'flow' else name}"
        for name in state_columns
    ]
    by_target = replicated_scores.join(edges, ["source", "part"]).groupBy(
        F.expr("target AS node")
    )
    return by_target.agg(
        *map(
            F.expr,
            [
                "max(last_part) AS last_part",
                *state_aggregates,
                "sum(chance * flow) AS flow",
            ],
        )
    )
