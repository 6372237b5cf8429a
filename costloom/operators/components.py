"""Connected components of each tenant's graph.

Most tenants have only a few edges, which one task handles with a single union-find pass. Tenants whose
edge count exceeds the group limit are processed with joins only, using the alternating large-star and
small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is polylogarithmic in the component size, regardless of its diameter.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.operators.skew import find_large_groups, lookup_join
from costloom.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (`tenant_id`, `node`, `lower`) to one edge from each node to its component's minimum node.

    `lower` is less than `node` in both input and output, so a component's minimum node has no row of its own.
    """
    edges = materialize(edges.select("tenant_id", "node", "lower"))
    large_groups = find_large_groups(edges, ["tenant_id"])
    small_df = edges if large_groups is None else large_groups.join(edges, "left_anti")
    components_df = small_df.groupBy("tenant_id").applyInArrow(
        _union_find, edges.schema
    )
    return (
        components_df
        if large_groups is None
        else components_df.unionByName(
            _merge_into_stars(large_groups.join(edges, "left_semi"))
        )
    )


def _union_find(edges: pa.Table) -> pa.Table:
    parents = {}

    def find_root(node):
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for edge in zip(edges["node"].to_pylist(), edges["lower"].to_pylist()):
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    nodes = list(parents)
    tenant_id = edges["tenant_id"][0].as_py()
    return pa.table(
        [[tenant_id] * len(nodes), nodes, [find_root(node) for node in nodes]],
        schema=edges.schema,
    )


def _merge_into_stars(edges: DataFrame) -> DataFrame:
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("tenant_id", F.col("node").alias(key_col)).agg(
        F.min("lower").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges, "lower"), ["tenant_id", "lower"]
    )
    return joined_df.select(
        "tenant_id", "node", F.coalesce("lowest", "lower").alias("lower")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges, "node"), ["tenant_id", "node"]
    )
    node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return joined_df.select(
        "tenant_id", node.alias("node"), F.col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges.select(
        "tenant_id", F.posexplode(F.array("node", "lower")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("tenant_id", "end").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees_df.filter("side = 0 AND edges > 1").isEmpty()
