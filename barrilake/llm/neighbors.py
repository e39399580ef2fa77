"""Approximate nearest neighbor search by inner product, using a k-means tree that indexes every row.

Leaves are concatenated and split into equal-sized shards, so a large leaf spans several shards. Each query traverses
the tree in best-bin-first order and is routed to the shards that contain its leaves. The search budget (rows visited
per query) is calibrated against an exact search on a sample of the queries.
"""

import itertools
import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from barrilake.functions.columns import is_finite, is_true
from barrilake.llm.arrays import (
    expand_group_sizes,
    sizes_to_offsets,
    find_run_starts,
    splitmix64,
)
from barrilake.llm.kmeans_tree import KMeansTree, fit_kmeans_tree
from barrilake.llm.sampling import bounded_sample
from barrilake.operators.joins import join_dimension
from barrilake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum number of values used to fit the tree, e.g. 65,536 vectors of 64 dimensions.
MAX_SAMPLE_VALUES = 2**22
MAX_CALIBRATION_QUERIES = 256
# Each task processes roughly this many indexed rows and this many queries.
TILE_ROWS = 8_192

_QUERIES_PER_BATCH = 256
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """K-means tree index. ``rows`` holds each valid vector and its ``leaf``; leaf i starts at ``leaf_starts[i]``."""

    rows: DataFrame
    tree: KMeansTree
    leaf_starts: np.ndarray


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows with a null id or a null, zero or non-finite vector.

    Duplicate ids keep the smallest vector. Shorter vectors are treated as zero-padded. Other columns are dropped.
    """
    embedding = col("embedding")
    is_valid = forall(embedding, lambda x: is_true(is_finite(x))) & exists(
        embedding, lambda x: x != 0
    )
    valid_df = vectors.select(col("vec_id").cast("long"), embedding).filter(
        isnotnull("vec_id") & is_valid
    )
    return valid_df.groupBy("vec_id").agg(F.min(embedding).alias("embedding"))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, n_dims: int) -> np.ndarray:
    row_indices, col_indices = expand_group_sizes(
        pc.list_value_length(rows["embedding"]).to_numpy()
    )
    matrix = np.zeros((rows.num_rows, max(n_dims, col_indices.max(initial=0) + 1)))
    matrix[row_indices, col_indices] = pc.list_flatten(rows["embedding"]).to_numpy()
    return matrix[:, :n_dims]


def _assign_leaves(
    tree: KMeansTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "leaf",
            pa.array(
                tree.leaves_of(_to_embedding_matrix(batch, tree.centers.shape[1]))
            ),
        )


def build_index(
    vectors: DataFrame,
    branching: int = 32,
    leaf_rows: int = 64,
    max_sample_values: int = MAX_SAMPLE_VALUES,
) -> VectorIndex:
    """Fit a tree on a sample of at most ``max_sample_values`` values and assign every valid vector to a leaf."""
    vectors = materialize(filter_valid_vectors(vectors))
    n_dims = vectors.agg(F.max(size("embedding"))).first()[0] or 1
    sample = (
        bounded_sample(vectors, ["vec_id"], max(max_sample_values // n_dims, 1))
        .toArrow()
        .sort_by("vec_id")
    )
    tree = fit_kmeans_tree(
        (
            _to_embedding_matrix(sample, n_dims)
            if sample.num_rows
            else np.zeros((1, n_dims))
        ),
        branching,
        leaf_rows,
    )
    schema = f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, leaf long"
    rows = materialize(vectors.mapInArrow(partial(_assign_leaves, tree), schema))
    leaf_sizes = dict(rows.groupBy("leaf").count().collect())
    return VectorIndex(
        rows,
        tree,
        sizes_to_offsets(
            [leaf_sizes.get(leaf, 0) for leaf in range(len(tree.leaf_numbers))]
        ),
    )


def _compute_top_k_hits(
    queries: pa.Table, rows: pa.Table, search_groups: list[tuple], k: int
) -> pa.Table:
    """Return each query's top ``k`` hits. A search group pairs sorted query indices with the row indices to score."""
    n_dims = pc.max(pc.list_value_length(rows["embedding"])).as_py() or 1
    query_matrix = _to_embedding_matrix(queries, n_dims)
    row_matrix = _to_embedding_matrix(rows, n_dims)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    # Matrix multiplication has no fixed summation order, so it only preselects candidates, with a rounding tolerance.
    tolerance = (
        1e-15
        * n_dims
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max(initial=0)
    )
    hits = [(query_ids[:0], vec_ids[:0], tolerance[:0])]
    for batch_start in range(0, len(query_matrix), _QUERIES_PER_BATCH):
        top_scores = np.full((_QUERIES_PER_BATCH, k), -np.inf)
        candidates = hits[:1]
        for group_queries, group_rows in search_groups:
            group_queries = group_queries[
                slice(
                    *group_queries.searchsorted(
                        [batch_start, batch_start + _QUERIES_PER_BATCH]
                    )
                )
            ]
            if len(group_queries):
                is_not_self = query_ids[group_queries, None] != vec_ids[group_rows]
                scores = np.where(
                    is_not_self,
                    query_matrix[group_queries] @ row_matrix[group_rows].T,
                    -np.inf,
                )
                top_scores[group_queries - batch_start] = top_k = np.partition(
                    np.hstack([top_scores[group_queries - batch_start], scores]), -k
                )[:, -k:]
                query_pos, row_pos = np.nonzero(
                    is_not_self
                    & (scores >= top_k[:, :1] - tolerance[group_queries, None])
                )
                candidates.append(
                    (
                        group_queries[query_pos],
                        group_rows[row_pos],
                        scores[query_pos, row_pos],
                    )
                )
        query_idx, row_idx, score = map(np.concatenate, zip(*candidates))
        is_candidate = (
            score >= top_scores[query_idx - batch_start, 0] - tolerance[query_idx]
        )
        query_idx, row_idx = query_idx[is_candidate], row_idx[is_candidate]
        score = sum(
            query_matrix[query_idx, dim] * row_matrix[row_idx, dim]
            for dim in range(n_dims)
        )
        ranks = expand_group_sizes(np.bincount(query_idx - batch_start))[1]
        selected = np.lexsort((vec_ids[row_idx], -score, query_idx))[ranks < k]
        hits.append(
            (
                query_ids[query_idx[selected]],
                vec_ids[row_idx[selected]],
                score[selected],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def find_exact_neighbors(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact nearest neighbors of a small set of queries with a single full scan."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = [(np.arange(queries.num_rows), np.arange(batch.num_rows))]
            yield from _compute_top_k_hits(
                queries, pa.table(batch), all_pairs, k
            ).to_batches()

    return _rank_hits(index.rows.mapInArrow(scan_batches, _HITS_SCHEMA), k)


def calibrate_search_budget(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int = MAX_CALIBRATION_QUERIES,
) -> int:
    """Return the rows to visit per query, increased until sample recall minus two standard errors meets ``recall``."""
    sample = bounded_sample(
        filter_valid_vectors(queries), ["vec_id"], max_queries
    ).toArrow()
    ground_truth = index.rows.join(
        broadcast(find_exact_neighbors(index, sample, k)), "vec_id"
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )

    # For each true neighbor, count the rows its query visits before reaching that neighbor's leaf.
    leaf_sizes = np.diff(index.leaf_starts)
    search_costs = []
    for query_id, query in zip(
        sample["vec_id"].to_pylist(),
        _to_embedding_matrix(sample, index.tree.centers.shape[1]),
    ):
        if query_id in true_leaves:
            leaf_order = np.fromiter(index.tree.best_first(query), np.int64)
            search_costs.append(
                sizes_to_offsets(leaf_sizes[leaf_order])[
                    np.argsort(leaf_order)[true_leaves[query_id]]
                ]
            )
    n_visited = k + 1
    while search_costs and n_visited < index.leaf_starts[-1]:
        recalls = np.array([(costs < n_visited).mean() for costs in search_costs])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            logger.info(
                "Recall %.3f after %d of %d rows",
                recalls.mean(),
                n_visited,
                index.leaf_starts[-1],
            )
            break
        n_visited = math.ceil(1.05 * n_visited)
    return n_visited


def _route_queries(
    tree: KMeansTree,
    leaf_starts: list[int],
    n_visited: int,
    tile_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and target shard, listing the leaves to search in that shard."""
    leaf_ranges = list(itertools.pairwise(leaf_starts))
    shards_by_leaf = [
        range(start // tile_rows, -(-stop // tile_rows)) if stop > start else ()
        for start, stop in leaf_ranges
    ]
    for batch in batches:
        for batch_start in range(0, batch.num_rows, _QUERIES_PER_BATCH):
            queries = batch.slice(batch_start, _QUERIES_PER_BATCH)
            routes = defaultdict(list)
            for row, query in enumerate(
                _to_embedding_matrix(queries, tree.centers.shape[1])
            ):
                remaining_budget = n_visited
                for leaf in tree.best_first(query):
                    for shard in shards_by_leaf[leaf]:
                        routes[row, shard].append(leaf)
                    remaining_budget -= leaf_ranges[leaf][1] - leaf_ranges[leaf][0]
                    if remaining_budget <= 0:
                        break
            if routes:
                rows, shards = map(pa.array, zip(*routes))
                routed = queries.take(rows).append_column("shard", shards)
                yield routed.append_column(
                    "leaves", pa.array(routes.values(), pa.list_(pa.int32()))
                )


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return dict(zip(keys[order][starts].tolist(), np.split(values[order], starts[1:])))


def _search_tile(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    leaves = queries["leaves"].combine_chunks()
    queries_by_leaf = _group_by_key(
        leaves.flatten().to_numpy(), leaves.value_parent_indices().to_numpy()
    )
    rows_by_leaf = _group_by_key(rows["leaf"].to_numpy(), np.arange(rows.num_rows))
    return _compute_top_k_hits(
        queries,
        rows,
        [
            (queries_by_leaf[leaf], rows_by_leaf[leaf])
            for leaf in queries_by_leaf.keys() & rows_by_leaf.keys()
        ],
        k,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbors for each query that passes ``filter_valid_vectors``.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision inner
    product summed in dimension order. Ties go to the smaller id, and a query never matches the row with its own id.
    """
    queries = materialize(filter_valid_vectors(queries))
    leaf_starts = index.leaf_starts
    route = partial(
        _route_queries,
        index.tree,
        leaf_starts.tolist(),
        calibrate_search_budget(index, queries, k, recall),
        tile_rows,
    )
    schema = f"vec_id long, embedding {dict(queries.dtypes)['embedding']}, shard long, leaves array<int>"
    routed_df = materialize(queries.mapInArrow(route, schema))

    def assign_shards(leaves: pa.Array, vec_ids: pa.Array) -> pa.Array:
        offsets_in_leaf = (
            splitmix64(vec_ids.to_numpy().view(np.uint64)).view(np.int64)
            % np.diff(leaf_starts)[leaves]
        )
        return pa.array((leaf_starts[leaves] + offsets_in_leaf) // tile_rows)

    # Handle skew by splitting a hot shard's queries into blocks and replicating the shard once per block.
    block_counts = materialize(
        routed_df.groupBy("shard").agg(ceil(count("*") / tile_rows).alias("n_blocks"))
    )
    query_df = join_dimension(routed_df, block_counts, ["shard"]).withColumn(
        "block", pmod(xxhash64("vec_id"), "n_blocks")
    )
    index_df = index.rows.withColumn(
        "shard", arrow_udf(assign_shards, "long").asNondeterministic()("leaf", "vec_id")
    )
    index_df = join_dimension(index_df, block_counts, ["shard"], "inner")
    index_df = index_df.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    tiles = (
        query_df.drop("n_blocks")
        .groupBy("shard", "block")
        .cogroup(index_df.drop("n_blocks").groupBy("shard", "block"))
    )
    return _rank_hits(tiles.applyInArrow(partial(_search_tile, k), _HITS_SCHEMA), k)
