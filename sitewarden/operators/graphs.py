"""Algorithms on a directed graph, given as distinct (``src``, ``dst``) edges."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    first,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import materialize, materialize_measuring

_EXTRAPOLATED_CYCLES = 8


def breadth_first_search(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the single-column ``sources``, with its ``depth``.

    ``reached_from`` is the node's smallest predecessor at the previous depth.
    """
    null_node = lit(None).cast(sources.schema[0].dataType)
    visited = sources.toDF("node").withColumns(
        {"depth": lit(0), "reached_from": null_node}
    )
    for depth in itertools.count():
        frontier = visited.filter(col("depth") == depth).withColumnRenamed(
            "node", "src"
        )
        frontier_edges = lookup_join(edges, frontier, "src", "inner")
        visited, max_depth = materialize_measuring(
            visited.union(frontier_edges.select("dst", col("depth") + 1, "src"))
            .groupBy("node")
            .agg(F.min(struct("depth", "reached_from")).alias("way"))
            .select("node", "way.*"),
            F.max("depth"),
        )
        if max_depth != depth + 1:
            return visited


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    steps_per_cycle: int = 12,
    fan_out: int = 10_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``; dangling nodes distribute theirs uniformly.

    Before being normalized to sum to 1, the scores solve ``score = 1 + damped inflow``. That form
    needs no global aggregate between steps, so a cycle of steps runs as one job. Each cycle's
    iterates are then combined by reduced-rank extrapolation, which avoids the slow convergence
    caused by closed loops in the graph. Iteration stops when another step would change every score
    by less than the relative ``tolerance``.
    """
    vertices, num_vertices = materialize_measuring(
        _build_vertices(nodes, edges, damping, fan_out), count("*")
    )
    if not num_vertices:
        return vertices.select("id.node", "score")
    for cycle in itertools.count():
        iterates = materialize(_run_power_iterations(vertices, steps_per_cycle))
        # Extrapolation can stall on rare graphs, whereas plain power iteration always converges.
        weights = np.eye(steps_per_cycle)[-1]
        if cycle < _EXTRAPOLATED_CYCLES:
            weights = _least_norm_weights(iterates, steps_per_cycle)
        vertices, residual, total_score = materialize_measuring(
            _extrapolate_scores(iterates, weights),
            F.max(F.abs("move")),
            F.sum(when(col("id.relay") == 0, col("score"))),
        )
        if residual < tolerance:
            non_relays = vertices.filter(col("id.relay") == 0)
            return non_relays.select(
                "id.node", (col("score") / total_score).alias("score")
            )


def _build_vertices(
    nodes: DataFrame, edges: DataFrame, damping: float, fan_out: int
) -> DataFrame:
    """Build each node's adjacency list, ``targets``, and the ``share`` of its score sent to each.

    A node with more than ``fan_out`` outgoing edges sends its score through relay vertices that
    split those edges by hash. This delays propagation by one step but does not change the solution.
    """

    def make_vertex_id(node_col: str, relay: Column) -> Column:
        return struct(col(node_col).alias("node"), relay.cast("int").alias("relay"))

    no_relay, out_degree = lit(0), col("count")
    relay_id = 1 + pmod(xxhash64("dst"), ceil(out_degree / fan_out))
    links = lookup_join(edges, edges.groupBy("src").count(), "src").select(
        make_vertex_id(
            "src", when(out_degree > fan_out, relay_id).otherwise(no_relay)
        ).alias("id"),
        make_vertex_id("dst", no_relay).alias("target"),
        (damping / out_degree).alias("share"),
    )
    relays = links.filter(col("id.relay") > 0).select("id").distinct()
    relay_links = relays.select(make_vertex_id("id.node", no_relay), "id", lit(1.0))
    all_nodes = nodes.toDF("node").select(
        make_vertex_id("node", no_relay), lit(None), lit(None)
    )
    return (
        links.union(relay_links)
        .union(all_nodes)
        .groupBy("id")
        .agg(collect_list("target").alias("targets"), F.max("share").alias("share"))
        .withColumn("score", lit(1.0))
    )


def _run_power_iterations(vertices: DataFrame, steps: int) -> DataFrame:
    """Replace ``score`` with its value after each step (``scores``) and the deltas (``moves``).

    Each step is one shuffle: a vertex sends contributions to its targets and its state to itself.
    """
    target = explode(array_append("targets", None)).alias("target")
    is_self_message = col("target").isNull()
    restart = (col("id.relay") == 0).cast("double")
    contribution = when(is_self_message, restart).otherwise(
        col("share") * element_at("scores", -1)
    )
    state = first(
        when(is_self_message, struct("targets", "share", "scores")), ignorenulls=True
    )
    receiver = coalesce("target", "id").alias("id")
    agg_exprs = [
        state["targets"].alias("targets"),
        state["share"].alias("share"),
        concat(state["scores"], array(F.sum(contribution))).alias("scores"),
    ]
    vertices = vertices.withColumn("scores", array("score"))
    for _ in range(steps):
        vertices = vertices.select("*", target).groupBy(receiver).agg(*agg_exprs)
    new_scores = F.slice("scores", 2, steps)
    deltas = zip_with(
        new_scores, F.slice("scores", 1, steps), lambda curr, prev: curr - prev
    )
    return vertices.withColumns({"scores": new_scores, "moves": deltas})


def _least_norm_weights(iterates: DataFrame, steps: int) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the norm of the combined score deltas."""
    products = flatten(
        transform("moves", lambda a: transform("moves", lambda b: a * b))
    )
    sums = iterates.select(posexplode(products)).groupBy("pos").sum("col").collect()
    gram = np.reshape([total for _, total in sorted(sums)], (steps, steps))

    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return np.eye(steps)[-1]
    scaled_gram = gram / np.outer(norms, norms) + 1e-12 * np.eye(steps)
    weights = np.linalg.solve(scaled_gram, 1 / norms) / norms
    return weights / weights.sum()


def _extrapolate_scores(iterates: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute each vertex's extrapolated ``score`` and its relative residual, ``move``."""

    def weighted_sum(name: str) -> Column:
        terms = zip_with(
            name, lit(weights.tolist()), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    extrapolated = iterates.withColumn("score", weighted_sum("scores"))
    residual = weighted_sum("moves") / greatest("score", lit(1.0))
    return extrapolated.withColumn("move", residual).drop("scores", "moves")
