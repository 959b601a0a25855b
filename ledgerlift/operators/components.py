"""Compute connected components by iterative graph contraction.

In each iteration, every node takes the label of a connected node, and only edges between different
labels are kept. Labels are chosen by a new random priority each time, which shrinks any graph,
including long paths, by a constant fraction per iteration (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each task also runs union-find on its local edges, so
iterations become much more effective as the graph shrinks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from ledgerlift.scratch import ScratchSpace
from ledgerlift.session import materialize

# Maximum number of Arrow batches of edges that a task buffers at once.
BATCHES_IN_MEMORY = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (graph, node, label) for every linked node, given edges (graph, a, b) with bigint nodes.

    ``graph`` is a non-null name that separates independent graphs. Nodes share a label if and only
    if a path connects them. The label is an arbitrary node of the component.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        label_history = []
        edges = scratch.store("edges", _normalize_edges(edges))
        while not edges.isEmpty():
            labels = scratch.store(
                f"labels{len(label_history)}", _choose_labels(edges, len(label_history))
            )
            label_history.append(labels)
            contracted = _apply_labels(_apply_labels(edges, "a", labels), "b", labels)
            edges = scratch.store("edges", _normalize_edges(contracted))

        final_labels = (
            label_history.pop()
            if label_history
            else edges.selectExpr("graph", "a AS node", "b AS label")
        )
        for labels in reversed(label_history):
            final_labels = _apply_labels(labels, "label", final_labels)
        return materialize(final_labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.selectExpr("graph", "least(a, b) AS a", "greatest(a, b) AS b")
    return undirected.where("a <> b").distinct()


def _apply_labels(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr("graph", f"node AS {column}", "label AS new_label")
    joined = rows.join(mapping, ["graph", column], "left")
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the candidate label with the lowest priority value.

    Edges are partitioned by node, and those of a high-degree node are split across tasks.
    """
    bidirectional_edges = edges.unionByName(
        edges.selectExpr("graph", "b AS a", "a AS b")
    )
    prioritized_edges = bidirectional_edges.hint("rebalance", "graph", "a").withColumns(
        {f"{side}_priority": xxhash64(side, lit(seed)) for side in ("a", "b")}
    )
    candidates = prioritized_edges.mapInPandas(
        _make_partition_labeller(),
        "graph string, node bigint, label bigint, priority bigint",
    )
    return candidates.groupBy("graph", "node").agg(
        min_by("label", "priority").alias("label")
    )


def _make_partition_labeller() -> (
    Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
):
    """Build the ``mapInPandas`` function as a closure, so executors need not import this package."""

    def find_component_roots(
        src: np.ndarray, dst: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        parent = np.arange(num_nodes)
        while (parent[src] != parent[dst]).any():
            endpoint_roots = parent[src], parent[dst]
            np.minimum.at(
                parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return parent

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered_batches := list(islice(batches, BATCHES_IN_MEMORY)):
            edges, node_key = pd.concat(buffered_batches), ["priority", "graph", "node"]
            endpoints = pd.concat(
                edges[[f"{side}_priority", "graph", side]].set_axis(node_key, axis=1)
                for side in "ab"
            )
            node_indices = endpoints.groupby(node_key).ngroup().to_numpy()
            nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
            roots = nodes.iloc[
                find_component_roots(*np.split(node_indices, 2), len(nodes))
            ]
            yield nodes.assign(
                label=roots["node"].to_numpy(), priority=roots["priority"].to_numpy()
            )

    return label_partition
