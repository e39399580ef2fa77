"""Connected components by iterative graph contraction.

Each iteration range-partitions the edges, and each task reduces its partition to one root per node. A node assigned
several roots links them, and those links form the next, smaller graph. Roots are chosen by hash, which shrinks long
chains by a constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). The partition key includes both endpoints, so even a high-degree node's edges are split across tasks.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from barrilake.functions.columns import named
from barrilake.operators.joins import join_dimension
from barrilake.sources.scratch import materialize

# Target partition size, since a task holds its edges in memory. Reduced by up to 10x if cores would otherwise be idle.
EDGES_PER_TASK = 250_000


def build_shared_attribute_edges(
    members_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Build edges (``node``, ``other``) between nodes with equal ``attributes``: one per member, not one per pair."""
    members_df = materialize(members_df.select("node", *attributes).distinct())
    # min() over strings uses a sort-based aggregate, which is much faster when the first grouping key is numeric.
    grouped = members_df.groupBy(F.hash(*attributes), *attributes)
    hubs_df = grouped.agg(F.min("node").alias("other"), count("*").alias("n_members"))
    shared_hubs_df = hubs_df.filter(col("n_members") > 1).select(*attributes, "other")
    return join_dimension(members_df, shared_hubs_df, attributes, "inner").select(
        "node", "other"
    )


def _find_local_roots(
    edges_df: DataFrame, n_partitions: int, seed: Column
) -> DataFrame:
    """Return (``node``, ``root``) per partition, where the root is the lowest-hash node in the local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = list(batches)
        if not edge_batches:
            return
        # Index the nodes in hash order.
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "other") for batch in edge_batches]
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [
                batch[column]
                for column in ("node_hash", "other_hash")
                for batch in edge_batches
            ]
        )
        hash_order = np.argsort(hashes)
        src, dst = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)

        # Union-find: attach each edge's larger root to the smaller and compress paths, until its endpoints share a root.
        parent = np.arange(len(hash_order))
        while not np.array_equal(src, dst):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            src, dst = parent[src], parent[dst]
        yield pa.record_batch(
            {
                "node": endpoints.dictionary.take(hash_order),
                "root": endpoints.dictionary.take(hash_order[parent]),
            }
        )

    node_type = dict(edges_df.dtypes)["node"]
    return (
        edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .repartitionByRange(n_partitions, "node", "other")
        .withColumns(
            {"node_hash": xxhash64(seed, "node"), "other_hash": xxhash64(seed, "other")}
        )
        .mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
    )


def _relabel(labels_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Replace each ``component`` in ``labels_df`` with the one it was merged into in ``merged_df``, if any."""
    mapping_df = merged_df.select(
        col("node").alias("component"), col("component").alias("_merged_into")
    )
    joined_df = join_dimension(labels_df, mapping_df, ["component"])
    return joined_df.withColumn(
        "component", coalesce("_merged_into", "component")
    ).select(*labels_df.columns)


def with_connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component`` to ``nodes_df``: the id of a representative node of each node's connected component.

    ``nodes_df.node`` and the edge endpoints (``node``, ``other``) must be non-null strings or numbers.
    """
    n_cores = nodes_df.sparkSession.sparkContext.defaultParallelism
    levels = [nodes_df.withColumn("component", col("node"))]
    for seed in map(lit, itertools.count()):
        edges_df = materialize(edges_df.filter(col("node") != col("other")))
        min_partitions = 2 * edges_df.count() / edges_per_task
        n_partitions = math.ceil(max(min_partitions, min(10 * min_partitions, n_cores)))
        if n_partitions == 0:
            break
        roots_df = materialize(_find_local_roots(edges_df, n_partitions, seed))
        min_roots_df = roots_df.groupBy("node").agg(
            F.min(struct(xxhash64(seed, "root"), "root"))["root"].alias("component")
        )
        levels.append(min_roots_df)
        if n_partitions == 1:
            break
        edges_df = (
            roots_df.join(min_roots_df, "node")
            .select("root", "component")
            .toDF("node", "other")
            .distinct()
        )

    # Propagate labels from the smallest graph back to the largest, so each level is joined only once.
    labels_df = levels.pop()
    while levels:
        labels_df = _relabel(levels.pop(), labels_df)
    return labels_df


def with_component_totals(
    labeled_df: DataFrame, /, **aggregations: Column
) -> DataFrame:
    """Add per-component ``aggregations`` to each row, without shuffling a whole component to a single task."""
    labeled_df = materialize(labeled_df)
    return join_dimension(
        labeled_df,
        labeled_df.groupBy("component").agg(*named(aggregations)),
        ["component"],
    )
