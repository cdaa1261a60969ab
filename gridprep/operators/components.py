"""Compute connected components for many graphs of any size at once."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gridprep.functions.sql import to_columns
from gridprep.sources.workspace import materialize

# Target number of edges that a single task contracts in memory.
DEFAULT_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame,
    graph_keys: Sequence[str] = (),
    edges_per_task: int = DEFAULT_EDGES_PER_TASK,
) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``lowest``) and ``size``.

    ``edges`` has the ``graph_keys`` columns and bigint endpoints ``a`` and ``b``; an isolated node is
    a self-loop. Each graph is split into parts of up to about ``edges_per_task`` edges, which are hashed
    into batches of about that size. Each batch contracts its local components to single nodes. Components
    that share a node are linked by an edge in the next iteration, until no edges remain.
    """
    labels = _label_components(
        materialize(edges.select(*graph_keys, "a", "b")),
        graph_keys,
        edges_per_task,
        step=0,
    )
    component_stats = labels.groupBy(*graph_keys, "label").agg(
        *to_columns("min(node) AS lowest", "count(*) AS size")
    )
    return labels.join(materialize(component_stats), [*graph_keys, "label"]).drop(
        "label"
    )


def _label_components(
    edges: DataFrame, graph_keys: Sequence[str], edges_per_task: int, step: int
) -> DataFrame:
    """Return each ``node`` with a ``label`` that identifies its component."""
    nodes = _contract_components(
        _assign_batches(edges, graph_keys, edges_per_task), graph_keys, step
    ).groupBy(*graph_keys, "node")
    merged = materialize(
        nodes.agg(
            *to_columns("min_by(root, priority) AS label", "collect_set(root) AS roots")
        )
    )
    boundary_nodes = merged.where("size(roots) > 1")
    if boundary_nodes.isEmpty():
        return merged.drop("roots")
    remaining_edges = boundary_nodes.selectExpr(
        *graph_keys, "label AS a", "explode(array_remove(roots, label)) AS b"
    ).distinct()
    root_labels = _label_components(
        materialize(remaining_edges), graph_keys, edges_per_task, step + 1
    )
    label_mapping = root_labels.selectExpr(
        *graph_keys, "node AS label", "label AS renamed"
    )
    joined = merged.join(label_mapping, [*graph_keys, "label"], "left")
    return materialize(
        joined.selectExpr(*graph_keys, "node", "nvl(renamed, label) AS label")
    )


def _assign_batches(
    edges: DataFrame, graph_keys: Sequence[str], edges_per_task: int
) -> DataFrame:
    """Add a ``batch`` column. Only the keys of multi-part graphs are broadcast, at most one row per batch."""
    n_batches = edges.count() // edges_per_task + 1
    if not graph_keys:
        return edges.selectExpr("*", f"pmod(xxhash64(a, b), {n_batches}) AS batch")
    large_graphs = (
        edges.groupBy(*graph_keys)
        .agg(expr(f"count(*) div {edges_per_task} + 1 AS n_parts"))
        .where("n_parts > 1")
    )
    batch_expr = f"pmod(hash({', '.join(graph_keys)}) + pmod(xxhash64(a, b), nvl(n_parts, 1)), {n_batches}) AS batch"
    return edges.join(broadcast(large_graphs), list(graph_keys), "left").selectExpr(
        *graph_keys, "a", "b", batch_expr
    )


def _contract_components(
    edges: DataFrame, graph_keys: Sequence[str], step: int
) -> DataFrame:
    """Map each node to the ``root`` of its local component within each batch.

    The root is the node with the lowest ``priority``, a hash seeded by ``step``. On average, each
    iteration therefore eliminates a constant fraction of the nodes, regardless of graph diameter.
    """

    def contract_batch(batch: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat(
            batch[[*graph_keys, column]].rename(columns={column: "node"})
            for column in "ab"
        )
        endpoints["priority"] = pd.util.hash_array(
            endpoints["node"].to_numpy() + (step << 40)
        ).view(np.int64)
        grouped = endpoints.groupby([*graph_keys, "priority", "node"], sort=True)
        nodes = grouped.size().index.to_frame(index=False)
        roots = _find_component_roots(
            len(nodes), *grouped.ngroup().to_numpy().reshape(2, -1)
        )
        return nodes.assign(
            root=nodes["node"].to_numpy()[roots],
            priority=nodes["priority"].to_numpy()[roots],
        )

    schema = edges.selectExpr(
        *graph_keys, "a AS priority", "a AS node", "a AS root"
    ).schema
    return edges.groupBy("batch").applyInPandas(contract_batch, schema)


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorized union-find, linking each edge's higher root to its lower one until no edge spans two trees."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
