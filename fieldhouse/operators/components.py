"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Before any shuffle, each task contracts its partition's edges into star graphs. Components
contained in one partition are resolved immediately, and the rest are left with far fewer edges.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fieldhouse.operators.joins import lookup
from fieldhouse.session import materialize_to_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges that a task buffers before contracting them.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the edge list `(a, b)` to a `component`, identified by one of its nodes.

    Each iteration merges every node into the lowest-hash node that any task finds connected to it,
    until all tasks agree on every node. This shrinks any graph by a constant fraction, so even a
    chain spread across all partitions converges in a logarithmic number of iterations, and a
    high-degree node produces only one row per task. `max_edges_per_task` bounds memory use and
    does not affect component membership.
    """
    mappings: list[DataFrame] = []
    while True:
        # Use each salt for two iterations, enough for a star to collapse into its lowest-hash node.
        salt = len(mappings) // 2
        star_edges_df = materialize_to_files(
            _contract_partitions(edges_df, salt, max_edges_per_task)
        )
        mapping_df = materialize_to_files(
            star_edges_df.groupBy(col("a").alias("node")).agg(
                expr(f"min_by(b, xxhash64(b, {salt})) AS target"),
                expr("min(b) <> max(b) AS disputed"),
            )
        )
        mappings.append(mapping_df.drop("disputed"))
        if mapping_df.filter("disputed").isEmpty():
            break
        edges_df = _relabel_edges(star_edges_df, mappings[-1])

    labels_df = mappings.pop().toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = lookup(
            mapping_df, labels_df.withColumnRenamed("node", "target"), "target", "left"
        )
        labels_df = labels_df.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return labels_df


def _contract_partitions(
    edges_df: DataFrame, salt: int, max_edges_per_task: int
) -> DataFrame:
    """Return an edge from each node `a` to the lowest-hash node `b` in its task-local component."""
    edges_df = edges_df.selectExpr("array(a, b) AS ends").selectExpr(
        "ends[0] AS a", "ends[1] AS b"
    )
    hashed_df = edges_df.selectExpr(
        "*", *(f"xxhash64({endpoint}, {salt}) AS hash_{endpoint}" for endpoint in "ab")
    )
    return hashed_df.mapInArrow(
        partial(_contract_batches, limit=max_edges_per_task),
        edges_df.schema.toNullable(),
    )


def _contract_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(batch[start : start + limit])
            if sum(map(len, buffer)) >= limit:
                yield _union_find(pa.Table.from_batches(buffer))
                buffer = []
    if buffer:
        yield _union_find(pa.Table.from_batches(buffer))


def _union_find(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorised union-find: link each root to its lowest neighbour, then compress paths."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode("encode")
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate([edges["hash_a"], edges["hash_b"]])
    hash_order = np.argsort(hashes)
    active_edges = np.argsort(hash_order)[codes].reshape(2, -1)
    parents = np.arange(len(hashes))
    while active_edges.size:
        np.minimum.at(parents, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        active_edges = parents[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"a": nodes, "b": nodes.take(parents)})


def _relabel_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return (
        lookup(edges_df, mapping_df.toDF("a", "new_a"), "a")
        .transform(lookup, mapping_df.toDF("b", "new_b"), "b")
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
