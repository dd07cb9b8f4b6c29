"""Traverse linked lists of any length that are stored as rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.operators.skew import HotKeys, lookup_join
from histmart.sources.scratch import stage


def traverse_chains(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Return the nodes reachable from the head of each chain, numbered from 1 in ``step``.

    ``links`` has the ``chain_keys`` columns, ``node`` (unique within a chain), ``successor`` and
    ``is_first`` (true for at most one node). Traversal stops at a null successor, or before one that
    is missing or already visited.
    """
    links = links.select(*chain_keys, "node", "successor", "is_first")
    long_chains = HotKeys.find(links, chain_keys, exactly=True)
    result = _traverse_small_chains(long_chains.without(links), chain_keys)
    return (
        result.unionByName(
            _traverse_by_pointer_doubling(long_chains.only(links), chain_keys)
        )
        if long_chains
        else result
    )


def _traverse_small_chains(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Traverse chains whose exact size is known to be small enough to collect into a single row.

    A binary search maps each successor to its index in the sorted array, and pointer doubling then runs
    on that array. A node without a valid successor points to itself, so every path ends in duplicates.
    """
    grouped = links.groupBy(*chain_keys).agg(
        F.expr("sort_array(collect_list(struct(node, successor, is_first))) as links")
    )
    strides_sql = "transform(sequence(int(log2(size(links))), 0, -1), power -> shiftleft(1, power))"
    search_sql = "aggregate(strides, 0, (at, by) -> if(get(links, at + by).node <= link.successor, at + by, at), {})"
    pointers_sql = f"transform(links, (link, own) -> {search_sql.format('at -> if(links[at].node = link.successor, at, own)')})"
    path_sql = f"""aggregate(
        strides,
        named_struct('path', array(int(array_position(links.is_first, true)) - 1), 'jumps', {pointers_sql}),
        (walk, stride) -> named_struct(
            'path', concat(walk.path, transform(walk.path, place -> walk.jumps[place])),
            'jumps', transform(walk.jumps, place -> walk.jumps[place])),
        walk -> transform(array_distinct(walk.path), place -> links[place].node))"""
    chains_with_head = grouped.filter(
        "array_contains(links.is_first, true)"
    ).withColumn("strides", F.expr(strides_sql))
    visited = chains_with_head.selectExpr(
        *chain_keys, f"posexplode({path_sql}) as (offset, node)"
    )
    return visited.selectExpr(*chain_keys, "node", "bigint(offset + 1) as step")


def _traverse_by_pointer_doubling(
    links: DataFrame, chain_keys: Sequence[str]
) -> DataFrame:
    """Traverse chains by pointer doubling: each iteration doubles the length of the numbered prefix.

    At the start of an iteration, the first ``stride`` nodes have a ``step``, and every ``successor``
    points ``stride`` links ahead.
    """
    nodes = stage(
        links.selectExpr(
            *chain_keys, "node", "successor", "if(is_first, 1L, null) as step"
        )
    )
    stride = 1
    while not nodes.filter(f"step = {stride}").isEmpty():
        successors = nodes.selectExpr(
            *chain_keys, "node as successor", "successor as twice_ahead"
        )
        reached = (
            nodes.filter("step is not null and successor is not null")
            .groupBy(*chain_keys, F.col("successor").alias("node"))
            .agg((F.min("step") + stride).alias("reached_at"))
        )
        updated = lookup_join(
            lookup_join(nodes, successors, [*chain_keys, "successor"]),
            reached,
            [*chain_keys, "node"],
        )
        updated = updated.selectExpr(
            *chain_keys,
            "node",
            "twice_ahead as successor",
            "coalesce(step, reached_at) as step",
        )
        nodes = stage(updated)
        stride *= 2
    return nodes.filter("step is not null").drop("successor")
