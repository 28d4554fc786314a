"""Connected components of a graph given as an edge list."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct
from pyspark.sql.types import LongType

from sitewarden.operators.joins import lookup_join
from sitewarden.schemas import build_schema
from sitewarden.workspace import materialize, materialize_measuring

Batches = Iterator[pd.DataFrame]


def connected_components(edges: DataFrame, batches_per_merge: int = 200) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``.

    Uses randomised contraction. Edges are partitioned by node, and each task runs union-find on
    its own edges, taking the node with the lowest random rank as root. Each node keeps its
    lowest-ranked root across tasks, and these roots form the next, smaller graph. A star collapses
    in one iteration, even a long chain shrinks by a constant factor, and a high-degree node's edges
    may be split across tasks. The component ID is an arbitrary node of that component. A task holds
    at most ``batches_per_merge`` Arrow batches at a time.
    """
    node_type = edges.schema[0].dataType
    membership_schema = build_schema(node=node_type, root=node_type, rank=LongType())
    edges = edges.toDF("node", "other").dropna()
    labels = []
    for seed in itertools.count():
        reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
        symmetric_edges = edges.select(
            inline(array(struct("node", "other"), reversed_edge))
        )
        merged = materialize(
            symmetric_edges.hint("rebalance", "node").mapInPandas(
                _make_partition_merger(seed, batches_per_merge), membership_schema
            )
        )
        # A node has one row per task that processed it. Nodes that shared a root stay connected.
        min_root = F.min(struct("rank", "root"))
        labels.append(merged.groupBy("node").agg(min_root["root"].alias("component")))
        edges, num_edges = materialize_measuring(
            merged.select(
                "root", min_root.over(Window.partitionBy("node"))["root"].alias("node")
            )
            .distinct()
            .select(
                "node", F.min("node").over(Window.partitionBy("root")).alias("other")
            )
            .where(col("node") != col("other")),
            count("*"),
        )
        if not num_edges:
            break

    components = labels.pop()
    while labels:
        parent_labels = components.toDF("component", "merged_into")
        components = lookup_join(labels.pop(), parent_labels, "component").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def _make_partition_merger(
    seed: int, batches_per_merge: int
) -> Callable[[Batches], Batches]:
    """Build the per-partition union-find as a closure, so executors need not import the package."""

    def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        parent = np.arange(num_nodes)
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        return parent

    def merge(batches: Batches) -> Batches:
        while chunk := list(itertools.islice(batches, batches_per_merge)):
            edges = pd.concat(chunk)
            codes, nodes = pd.factorize(np.concatenate([edges["node"], edges["other"]]))
            ranks = pd.util.hash_array(
                pd.util.hash_array(nodes) + np.uint64(seed)
            ).view(np.int64)
            rank_order = np.argsort(ranks)
            nodes = nodes[rank_order]
            ranks = ranks[rank_order]
            left, right = np.split(np.argsort(rank_order)[codes], 2)
            roots = find_roots(len(nodes), left, right)
            yield pd.DataFrame(
                {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
            )

    return merge
