"""Traverse successor chains to their terminal nodes using pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions.sql import to_columns
from gridprep.operators.joins import lookup_join
from gridprep.sources.workspace import materialize


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Follow successors from every node until the chain ends or revisits a node.

    ``nodes`` has ``case_id``, a unique ``node``, its ``weight`` and its ``successor``, which is null
    or a node in the same case. For each node, return the ``last`` node visited, the number of nodes
    visited (``length``), their ``total`` weight and whether the walk reaches a cycle (``loops``).
    The number of joins is logarithmic in the length of the longest walk.
    """
    initial_walks = materialize(
        nodes.selectExpr(
            "case_id",
            "node",
            "successor",
            "node AS last",
            "1L AS length",
            "weight AS total",
            "node AS lowest",
            "bigint(NULL) AS loop_id",
        )
    )
    walks = _extend_walks(initial_walks)
    result = walks.filter("loop_id IS NULL")
    cyclic_walks = walks.filter("loop_id IS NOT NULL")
    if not cyclic_walks.isEmpty():
        result = result.unionByName(
            _extend_walks(materialize(_resolve_cycles(initial_walks, cyclic_walks)))
        )
    return result.selectExpr(
        "case_id", "node", "last", "length", "total", "loop_id IS NOT NULL AS loops"
    )


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Double the length of unfinished walks until each one terminates or is found to contain a cycle.

    If both halves of a walk have the same minimum node, that node was visited twice. It is
    therefore the minimum node of the cycle and is used as its ``loop_id``.
    """
    while not walks.filter("successor IS NOT NULL AND loop_id IS NULL").isEmpty():
        join_condition = expr(
            "near.case_id = far.case_id AND near.successor = far.node"
        )
        doubled = (
            walks.alias("near")
            .join(walks.alias("far"), join_condition)
            .selectExpr(
                "near.case_id",
                "near.node",
                "far.successor",
                "far.last",
                "near.length + far.length AS length",
                "near.total + far.total AS total",
                "least(near.lowest, far.lowest) AS lowest",
                "coalesce(far.loop_id, IF(near.lowest = far.lowest, far.lowest, NULL)) AS loop_id",
            )
        )
        walks = materialize(
            doubled.unionByName(walks.filter("successor IS NULL")).hint("rebalance")
        )
    return walks


def _resolve_cycles(initial_walks: DataFrame, cyclic_walks: DataFrame) -> DataFrame:
    """Reset the cyclic walks, marking those that start on a cycle as complete after one full traversal.

    All cyclic walks have the same length and have reached their cycle, so their successors are
    exactly the nodes that lie on cycles.
    """
    cycle_nodes = cyclic_walks.selectExpr(
        "case_id", "successor AS node", "loop_id"
    ).distinct()
    cycle_edges = initial_walks.drop("loop_id").join(cycle_nodes, ["case_id", "node"])
    cycle_totals = cycle_edges.groupBy("case_id", "loop_id").agg(
        *to_columns("count(*) AS length", "sum(total) AS total")
    )
    endpoints = cycle_edges.selectExpr(
        "case_id", "loop_id", "successor AS node", "node AS last"
    )
    completed_walks = lookup_join(endpoints, cycle_totals, ["case_id", "loop_id"])
    tail_walks = initial_walks.join(
        cyclic_walks, ["case_id", "node"], "left_semi"
    ).join(cycle_nodes, ["case_id", "node"], "left_anti")
    return tail_walks.unionByName(completed_walks, allowMissingColumns=True)
