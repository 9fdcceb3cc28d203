"""Connected components by star contraction.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Between iterations, each task also contracts the edges in its own
partition, which quickly shrinks dense clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.functions.sql import alias_exprs
from chandlery.operators.joins import lookup_join
from chandlery.workspace import stage

EDGES_PER_TASK = 500_000


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        stars = contract_to_stars(edges["node"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch(list(stars), schema=edges.schema)


def _find_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*alias_exprs(least_root="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = _find_min_roots(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(least_root, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return lookup_join(edges, _find_min_roots(edges), ["node"], "inner").selectExpr(
        "IF(root = least_root, node, root) AS node", "least_root AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one outgoing edge and every ``root`` has none."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (member, is_leaf)")
        .groupBy("member")
        .agg(*alias_exprs(tangled="bool_or(is_leaf) AND count(*) > 1"))
        .filter("tangled")
        .isEmpty()
    )


def find_connected_components(
    graph: DataFrame, src: str, dst: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``graph`` has one row per edge. Node IDs must be non-null strings or numbers.
    """
    edges = graph.selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    edges = stage(edges, "component-links")
    max_edges = edges.count()
    while True:
        partitioned = edges.repartition(1 + max_edges // edges_per_task)
        edges = stage(
            partitioned.mapInArrow(_contract_partition, edges.schema), "component-links"
        )
        if _is_star_forest(edges):
            return edges
        # Neither star operation increases the edge count, so this is an upper bound.
        max_edges = edges.count()
        edges = _small_star(_large_star(edges).distinct()).distinct()
