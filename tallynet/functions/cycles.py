"""Cycle detection for a directed graph whose edges are stored as source and destination arrays."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dfs_postorder(
    adjacency: Mapping[int, list[int]], roots: Iterable[int]
) -> Iterator[list[int]]:
    """Run a depth-first search from each unvisited root and yield its newly visited nodes in postorder."""
    visited = set()
    for root in (root for root in roots if root not in visited):
        visited.add(root)
        postorder, stack = [], [(root, iter(adjacency[root]))]
        while stack:
            next_node = next(
                (node for node in stack[-1][1] if node not in visited), None
            )
            if next_node is None:
                postorder.append(stack.pop()[0])
            else:
                visited.add(next_node)
                stack.append((next_node, iter(adjacency[next_node])))
        yield postorder


def nodes_on_cycles(sources: Sequence[int], destinations: Sequence[int]) -> list[int]:
    """Return the nodes of strongly connected components that contain an edge (Kosaraju's algorithm, linear time)."""
    children = defaultdict(list)
    parents = defaultdict(list)
    for source, destination in zip(sources, destinations):
        children[source].append(destination)
        parents[destination].append(source)
    postorder = [node for tree in _dfs_postorder(children, sources) for node in tree]
    components = _dfs_postorder(parents, reversed(postorder))
    return [
        node
        for component in components
        for node in component
        if len(component) > 1 or node in parents[node]
    ]


def find_cycle_nodes(sources: Column, destinations: Column) -> Column:
    """Apply :func:`nodes_on_cycles` to a table with one row per graph."""

    @pandas_udf("array<int>")
    def cycle_nodes_udf(
        source_arrays: pd.Series, destination_arrays: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(nodes_on_cycles, source_arrays, destination_arrays), dtype=object
        )

    return cycle_nodes_udf(sources, destinations)
