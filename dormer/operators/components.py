"""Connected components for graphs of any size and topology."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.operators.lookup import lookup
from dormer.operators.sizing import materialize_unless_small
from dormer.sources.scratch import materialize

# Number of Arrow batches a task holds in memory at once: about two million edges by default.
_BATCHES_IN_MEMORY = 200


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each linked `node` in a two-column edge list with the smallest node in its `component`.

    Each iteration relinks edge endpoints to their smallest neighbours, until every component is a
    star rooted at its smallest node (Liu and Tarjan, "Simple concurrent labeling algorithms for
    connected components", 2019). Path lengths roughly halve per iteration, the edge count never
    grows, and no task has to hold an entire component or all the neighbours of a node.
    """
    edges_df = materialize(_contract_edges(edges_df))
    while not (
        unconverged_df := materialize_unless_small(_find_unconverged_nodes(edges_df))
    ).isEmpty():
        joined_df = edges_df
        for endpoint in ("low", "high"):
            joined_df = lookup(
                joined_df,
                unconverged_df.toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
                profile=edges_df,
            )
        # The edge from a node to its own parent is kept and redirected to the grandparent.
        relinked_df = joined_df.selectExpr(
            "coalesce(low_parent, low)", "IF(high_parent < low, high_parent, high)"
        )
        edges_df = materialize(_contract_edges(relinked_df))
    return edges_df.selectExpr(
        "explode(array(low, high)) AS node", "low AS component"
    ).distinct()


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, with `low` as the root and `high` as the leaf.

    This preserves connectivity with fewer and shorter paths, reducing the number of iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_IN_MEMORY):
            pairs = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, node_indices = np.unique(pairs, return_inverse=True)
            roots = np.arange(len(nodes))
            while np.any(
                (edge_roots := roots[node_indices.reshape(pairs.shape)])[0]
                != edge_roots[1]
            ):
                np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while np.any(roots[roots] != roots):
                    roots = roots[roots]
            is_leaf = nodes[roots] != nodes
            yield pa.record_batch(
                {"low": nodes[roots][is_leaf], "high": nodes[is_leaf]}
            )

    no_self_loops_df = edges_df.toDF("one", "other").filter("one != other")
    rebalanced_df = no_self_loops_df.selectExpr("bigint(one)", "bigint(other)").hint(
        "rebalance"
    )
    return rebalanced_df.mapInArrow(contract_partition, "low bigint, high bigint")


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's root nor a leaf, with their smallest neighbour."""
    adjacency_df = edges_df.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)"
    )
    nodes_df = adjacency_df.groupBy("node").agg(
        F.expr("min(neighbour) AS parent"), F.expr("max(neighbour) AS largest")
    )
    return nodes_df.filter("parent < node AND parent < largest").select(
        "node", "parent"
    )
