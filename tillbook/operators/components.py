"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tillbook.operators.skew import join_dimension
from tillbook.session import materialize

# Number of Arrow batches a task contracts at once: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges ``(node, other)`` between bigint IDs.

    The label is one of the component's node IDs. Isolated nodes, including those with only self-loops, are omitted.

    Each node is merged into its neighbour with the lowest random rank, and the contracted graph is
    solved recursively. Each pass removes a constant fraction of the nodes, so even a long chain needs
    only a logarithmic number of passes, and a node's adjacency list is never collected in one task.
    """
    ranks = {
        f"{endpoint}_rank": xxhash64(endpoint, lit(seed))
        for endpoint in ("node", "other")
    }
    star_edges = materialize(
        _contract_local_components(
            edges.filter("node != other").distinct().withColumns(ranks)
        )
    )
    # Edges now point to the lower-ranked node, and the root of each star has a self-loop.
    labels = star_edges.groupBy("node").agg(
        min_by("other", "other_rank").alias("component")
    )
    if star_edges.isEmpty():
        return labels
    labels = materialize(labels)
    relabelled = join_dimension(
        star_edges.join(labels, "node"),
        labels.toDF("other", "other_component"),
        "other",
        "inner",
    )
    contracted_edges = relabelled.select("component", "other_component").toDF(
        "node", "other"
    )
    final_labels = connected_components(contracted_edges, seed + 1).toDF(
        "component", "final"
    )
    return join_dimension(labels, final_labels, "component").select(
        "node", coalesce("final", "component").alias("component")
    )


def _contract_local_components(ranked_edges: DataFrame) -> DataFrame:
    """Link each node directly to the lowest-ranked node reachable within its chunk of the partition.

    This preserves connectivity and merges locally connected nodes in a single pass.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            edges = pa.Table.from_batches(chunk)
            ranks, first_indices, endpoints = np.unique(
                np.concatenate([edges["node_rank"], edges["other_rank"]]),
                return_index=True,
                return_inverse=True,
            )
            nodes = np.concatenate([edges["node"], edges["other"]])[first_indices]
            left, right = np.split(endpoints, 2)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                [nodes, nodes[root], ranks[root]], ["node", "other", "other_rank"]
            )

    return ranked_edges.mapInArrow(
        contract_partition, "node bigint, other bigint, other_rank bigint"
    )
