"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.operators.skew import lookup
from clinlake.storage import materialize, materialize_steps

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per non-isolated node of the graph with edges ``(a, b)``.

    Each component is identified by one of its nodes. Every iteration contracts nodes into their neighbours, which
    shrinks the graph by a constant factor regardless of topology, so a chain of n nodes takes about log n iterations.
    Once at most ``settings.MAX_EDGES_PER_TASK`` edges remain, union-find labels them in a single task.
    """
    return materialize_steps(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    max_edges = settings.MAX_EDGES_PER_TASK.get(edges.sparkSession)
    edges = _deduplicate_edges(edges)
    mappings = []
    while edges.count() > max_edges:
        mappings.append(_merge_targets(edges, seed=len(mappings)))
        for endpoint in ("a", "b"):
            edges = _rename_nodes(edges, endpoint, mappings[-1])
        edges = _deduplicate_edges(edges)

    schema = edges.toDF("node", "component").schema
    labels = edges.coalesce(1).mapInArrow(_union_find, schema)
    for mapping in reversed(mappings):
        labels = _rename_nodes(mapping, "component", materialize(labels)).select(
            "node", "component"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loops.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("node"))
        for col in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("lowest")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("lowest")["node"].alias("component"))
    )


def _rename_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF(column, "_new_name"), [column])
    return joined.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    first_batch = next(batches, None)
    if first_batch is None:
        return
    for batch in itertools.chain([first_batch], batches):
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    nodes = list(parent)
    node_type = first_batch["a"].type
    yield pa.record_batch(
        {
            "node": pa.array(nodes, node_type),
            "component": pa.array(map(find_root, nodes), node_type),
        }
    )
