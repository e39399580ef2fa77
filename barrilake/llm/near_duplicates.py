"""Near-duplicate document clustering: BagMinHash LSH finds candidates, and exact shingle overlap verifies them.

Identical shingle bags are first collapsed into one node. Nodes that share an LSH bucket are then compared in two
passes, which yield the same connected components as an all-pairs comparison within every bucket:

1. Compare each node with the leader of each of its buckets. This connects most of a duplicate cluster in linear time.
2. If a leader's followers still span several components, compare those outside the largest one with all followers.
   Near duplicates share many buckets but few leaders, so each text is replicated to only a few tiles.

Comparisons run in bounded-size tiles regardless of bucket size, and each tile emits only edges between components.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barrilake.llm.arrays import sizes_to_offsets, iter_chunk_slices, make_text_udf
from barrilake.llm.bagminhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from barrilake.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_rows,
    doc_id_from_key,
    key_columns,
    unwrap_rows,
    sanitize_text,
)
from barrilake.llm.storage import stored_result
from barrilake.operators.graph import with_connected_components
from barrilake.operators.grouping import top_n_per_key
from barrilake.operators.joins import join_dimension, salted_join
from barrilake.sources.scratch import materialize

_SHINGLES_PER_BLOCK = 2**19
_COLUMNS_PER_MATMUL = 4_096
_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default LSH bands miss 5 in a million pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 40
    band_slots: int = 6
    nodes_per_side: int = 512


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(
            *bags.weighted(), similarity.n_bands * similarity.band_slots
        ),
        similarity.n_bands,
    )
    buckets = pa.ListArray.from_arrays(
        sizes_to_offsets(np.full(len(texts), similarity.n_bands)), band_keys.ravel()
    )
    digests = pa.array(map(xxhash.xxh3_128_digest, bags), pa.binary())
    return pa.StructArray.from_arrays(
        [digests, np.diff(bags.offsets), buckets], ["digest", "n_shingles", "buckets"]
    )


def _compute_intersection_sizes(
    probes: Sequence[np.ndarray], members: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every probe-member pair by multiplying incidence matrices."""
    sizes = [len(elements) for elements in (*probes, *members)]
    rows, (codes, uniques) = np.repeat(np.arange(len(sizes)), sizes), pd.factorize(
        np.concatenate([*probes, *members])
    )
    present_on_side = np.zeros((2, len(uniques)), bool)
    present_on_side[(rows >= len(probes)).astype(int), codes] = True
    is_shared = present_on_side[0] & present_on_side[1]
    shared_mask = is_shared[codes]
    rows = rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]

    overlaps = np.zeros((len(probes), len(members)))
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMNS_PER_MATMUL):
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_PER_MATMUL, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_MATMUL)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence[: len(probes)] @ incidence[len(probes) :].T
    return overlaps


def _find_spanning_edges(
    probe_components: Sequence[int],
    member_components: Sequence[int],
    is_similar: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield edges between components that preserve the connectivity of all similar probe-member pairs."""
    member_roots = np.array(member_components)
    for probe_index in np.flatnonzero(is_similar.any(axis=1)):
        root, *other_roots = np.union1d(
            member_roots[is_similar[probe_index]], probe_components[probe_index]
        ).tolist()
        if other_roots:
            member_roots[np.isin(member_roots, other_roots)] = root
            yield from ((other, root) for other in other_roots)


def _compare_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                columns = (
                    batch[name][chunk].to_pylist()
                    for name in ("tile", "is_probe", "component")
                )
                yield from zip(
                    *columns,
                    build_shingle_bags(
                        batch["text"][chunk], similarity.shingle_words
                    ).as_sets(),
                )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_rows in itertools.groupby(iter_rows(), itemgetter(0)):
            sides = [], []
            for _, is_probe, *node in tile_rows:
                sides[is_probe].append(node)
            if all(sides):
                (member_components, member_sets), (probe_components, probe_sets) = (
                    zip(*side) for side in sides
                )
                overlaps = _compute_intersection_sizes(probe_sets, member_sets)
                unions = (
                    np.add.outer(
                        list(map(len, probe_sets)), list(map(len, member_sets))
                    )
                    - overlaps
                )
                yield from _find_spanning_edges(
                    probe_components,
                    member_components,
                    overlaps / unions >= similarity.threshold,
                )

    edges = iter_edges()
    while edge_batch := list(itertools.islice(edges, 10_000)):
        yield pa.record_batch(list(zip(*edge_batch)), ["node", "other"])


def _build_similarity_edges(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges that connect two ``component`` ids whenever a ``group`` contains a similar probe-member pair.

    Both sides are hash-partitioned into blocks, and each pair of a probe block and a member block forms a tile.
    """

    def count_blocks(side: str) -> Column:
        by_count = count_if(side) / similarity.nodes_per_side
        by_size = (
            F.sum(when(col(side), least("n_shingles", lit(_SHINGLES_PER_BLOCK))))
            / _SHINGLES_PER_BLOCK
        )
        return ceil(greatest(by_count, by_size))

    def assign_tiles(
        side: str, own_blocks_col: str, other_blocks_col: str
    ) -> DataFrame:
        side_rows = with_block_counts.where(side).withColumn(
            own_blocks_col, pmod(xxhash64("node"), own_blocks_col)
        )
        side_rows = side_rows.withColumn(
            other_blocks_col, explode(sequence(lit(0), col(other_blocks_col) - 1))
        )
        tile = xxhash64("group", "probe_blocks", "member_blocks").alias("tile")
        return side_rows.select(
            "node", "component", tile, lit(side == "is_probe").alias("is_probe")
        )

    groups = materialize(groups)
    block_counts = groups.groupBy("group").agg(
        count_blocks("is_probe").alias("probe_blocks"),
        count_blocks("is_member").alias("member_blocks"),
    )
    with_block_counts = join_dimension(groups, block_counts, ["group"])
    block_columns = "probe_blocks", "member_blocks"
    tiles = materialize(
        assign_tiles("is_probe", *block_columns).union(
            assign_tiles("is_member", *reversed(block_columns))
        )
    )
    tiles_with_text = (
        salted_join(tiles, texts, ["node"], "inner")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return materialize(
        tiles_with_text.mapInArrow(
            partial(_compare_tiles, similarity), "node long, other long"
        ).distinct()
    )


def _find_colliding_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with the bucket's size and ``leader`` (smallest node id)."""
    postings = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        count("*").alias("n_nodes"), F.min("node").alias("leader")
    )
    return materialize(
        join_dimension(
            postings, bucket_stats.where(col("n_nodes") > 1), ["bucket"], "inner"
        )
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    return members.select(col("leader").alias("group"), "node", "n_shingles").distinct()


def _build_leader_groups(members: DataFrame) -> DataFrame:
    is_leader = col("node") == col("group")
    return _group_by_leader(members).withColumns(
        {"component": col("node"), "is_probe": is_leader, "is_member": ~is_leader}
    )


def _find_unmerged_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return groups whose followers span several components, marking nodes outside the largest one as probes."""
    followers = members.where((col("n_nodes") > 2) & (col("node") != col("leader")))
    followers = materialize(_group_by_leader(followers).join(components, "node"))
    component_stats = followers.groupBy("group", "component").count().groupBy("group")
    component_stats = component_stats.agg(
        count("*").alias("n_parts"),
        F.max(struct("count", "component")).alias("largest"),
    )
    unmerged = join_dimension(
        followers, component_stats.where(col("n_parts") > 1), ["group"], "inner"
    )
    is_probe = col("component") != col("largest.component")
    return unmerged.select(
        *followers.columns, is_probe.alias("is_probe"), lit(True).alias("is_member")
    )


@stored_result
def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``DOC_KEY_COLUMNS``, the key of its cluster's ``first`` row, ``is_first`` and ``class_size``."""
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity),
        "digest binary, n_shingles long, buckets array<long>",
    )
    sketches = docs.select(*key_columns(), sketch_udf(sanitize_text()).alias("sketch"))
    sketches = materialize(
        sketches.select(
            *DOC_KEY_COLUMNS, monotonically_increasing_id().alias("node"), "sketch.*"
        )
    )
    nodes = materialize(
        top_n_per_key(sketches, ["digest"], [*DOC_KEY_COLUMNS, "node"], 1)
    )
    members = _find_colliding_buckets(nodes)

    candidates = nodes.select(*DOC_KEY_COLUMNS, "node").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    texts = (
        docs.select(*key_columns(), "text")
        .join(candidates, DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    texts = materialize(texts.select("node", sanitize_text().alias("text")))
    leader_edges = _build_similarity_edges(
        _build_leader_groups(members), texts, similarity
    )
    initial_components = with_connected_components(
        texts.select("node"), leader_edges, _EDGES_PER_TASK
    )
    follower_edges = _build_similarity_edges(
        _find_unmerged_groups(members, initial_components), texts, similarity
    )

    components = with_connected_components(
        nodes.select("node", "digest"),
        leader_edges.union(follower_edges),
        _EDGES_PER_TASK,
    ).drop("node")
    labelled = materialize(
        join_dimension(
            sketches.select(*DOC_KEY_COLUMNS, "node", "digest"), components, ["digest"]
        )
    )
    cluster_stats = labelled.groupBy("component").agg(
        F.min(struct(*DOC_KEY_COLUMNS, "node")).alias("first"),
        count("*").alias("class_size"),
    )
    is_first = col("node") == col("first.node")
    return join_dimension(labelled, cluster_stats, ["component"]).select(
        *DOC_KEY_COLUMNS, "first", is_first.alias("is_first"), "class_size"
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest id), ``class_size`` and ``kept`` flag.

    A cluster is a connected component of document pairs whose weighted Jaccard similarity over full-text shingles
    meets the threshold. ``kept`` is true for one row per cluster. Word matching is exact and case-sensitive. Null and
    blank texts form one cluster. Repeated rows count as duplicates, null ids sort last, and other columns are ignored.
    """
    return _assign_clusters(docs, similarity).select(
        doc_id_from_key().alias("doc_id"),
        doc_id_from_key("first.id_key").alias("class_id"),
        "class_size",
        col("is_first").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``kept`` row of each cluster from ``cluster_near_duplicates``, with all its original columns."""
    representative_keys = (
        _assign_clusters(docs, similarity).where("is_first").select(*DOC_KEY_COLUMNS)
    )
    return unwrap_rows(
        wrap_rows(docs)
        .join(representative_keys, DOC_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
