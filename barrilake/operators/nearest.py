"""Exact k-nearest-neighbor (kNN) join on the sphere, with a cost that scales with local point density.

A site is a distinct query location, a target is a candidate neighbor, and a probe pairs a site with one cell of a
3D grid.

1. Deduplicate query rows by location, and keep at most k targets per location.
2. Use neighbors along a Z-order curve to find an upper bound on each site's search radius (Zhang, Li and Jestes,
   "Efficient parallel kNN joins for large data in MapReduce", 2012).
3. Probe the few cells that cover each site's radius, using the finest grid level that the radius allows.
4. Subdivide cells with many probes and many targets, tightening the search radii, until no dense cells remain.

Groups with only a few targets use a brute-force search instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    nth_value,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from barrilake.functions.columns import sum_of
from barrilake.functions.geo import (
    EARTH_RADIUS_M,
    COORDINATE_COLUMNS,
    cartesian_coordinates,
    metres_to,
    z_order,
)
from barrilake.operators.grouping import (
    top_n_per_key,
    find_large_groups,
    split_by_group_size,
)
from barrilake.operators.joins import join_dimension
from barrilake.operators.reshape import union_all, union_with_source_label
from barrilake.sources.scratch import materialize

# All pairwise distances within a group or cell are computed only if one side has at most this many rows.
DENSE_CELL_THRESHOLD = 128

_AXES = ["x", "y", "z"]
# A cell at level n is a cube with a side length of 2^n metres.
_CELL_COLUMNS = ["level", "cube_x", "cube_y", "cube_z"]
_FINEST_LEVEL = -10
_LEVELS_PER_SPLIT = 2
_UNBOUNDED_RADIUS_M = 4.0 * EARTH_RADIUS_M


def _padded_radius() -> Column:
    """Return the search radius plus a tolerance for floating-point error."""
    return col("radius") * 1.0000001 + 1e-6


def _side() -> Column:
    return F.pow(2.0, "level")


def _assign_cells(targets_df: DataFrame) -> DataFrame:
    return targets_df.withColumns(
        {f"cube_{axis}": floor(col(axis) / _side()) for axis in _AXES}
    )


def _count_sites_and_targets(
    sites_df: DataFrame, targets_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count the rows of each input per key, as ``n_sites`` and ``n_targets``."""
    dfs_by_label = {
        "n_sites": sites_df.select(*key_cols),
        "n_targets": targets_df.select(*key_cols),
    }
    count_exprs = (
        count_if(col("_side") == label).alias(label) for label in dfs_by_label
    )
    return (
        union_with_source_label(dfs_by_label, "_side")
        .groupBy(*key_cols)
        .agg(*count_exprs)
    )


def _compute_search_radii(
    query_df: DataFrame,
    targets_df: DataFrame,
    group_cols: Sequence[str],
    count: int,
    max_radius_m: float,
) -> DataFrame:
    """Return each site with a ``radius`` that covers ``count`` targets and therefore bounds its nearest neighbors."""
    z_order_df = _count_sites_and_targets(
        query_df, targets_df, [*group_cols, *COORDINATE_COLUMNS]
    ).withColumn("z_order", z_order())
    # Any set of targets gives a valid upper bound, so range partitions of the curve can be processed independently.
    partitioned_df = materialize(
        z_order_df.repartitionByRange(*group_cols, "z_order").withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_window = Window.partitionBy(*group_cols, "_slice")
    cumulative_window = partition_window.orderBy("z_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbor_window = partition_window.orderBy("target_no").rangeBetween(-count, count)

    has_targets = col("n_targets") > 0
    target_coords = when(
        has_targets,
        array_repeat(struct(*COORDINATE_COLUMNS), col("n_targets").cast("int")),
    )
    distances = sort_array(transform(flatten("nearby"), metres_to))
    return (
        partitioned_df.withColumn(
            "target_no", count_if(has_targets).over(cumulative_window)
        )
        .withColumn("nearby", collect_list(target_coords).over(neighbor_window))
        .filter(col("n_sites") > 0)
        .select(
            *group_cols,
            *COORDINATE_COLUMNS,
            least(get(distances, count - 1), lit(max_radius_m)).alias("radius"),
        )
    )


def _filter_cells_within_radius(probes_df: DataFrame) -> DataFrame:
    """Prune cells beyond the radius. This is safe because Euclidean distance never exceeds great-circle distance."""

    def axis_distance(axis: str) -> Column:
        distance_to_center = F.abs(col(axis) - (col(f"cube_{axis}") + 0.5) * _side())
        return greatest(distance_to_center - _side() / 2, lit(0.0))

    return probes_df.filter(
        sum_of(axis_distance(axis) ** 2 for axis in _AXES) <= _padded_radius() ** 2
    )


def _build_probes(sites_df: DataFrame) -> DataFrame:
    """Return one row per site and cell that intersects its search sphere.

    Cells are at least as wide as the sphere, so each site has at most eight probes.
    """
    level = greatest(ceil(log2(2 * _padded_radius())), lit(_FINEST_LEVEL)).cast("int")
    probes_df = sites_df.withColumns({**cartesian_coordinates(), "level": level})
    for axis in _AXES:
        min_cell, max_cell = (
            floor(bound / _side())
            for bound in (col(axis) - _padded_radius(), col(axis) + _padded_radius())
        )
        probes_df = probes_df.withColumn(
            f"cube_{axis}", explode(sequence(min_cell, max_cell))
        )
    return _filter_cells_within_radius(probes_df)


def _expand_to_probed_levels(
    targets_df: DataFrame, probes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replicate each target to every grid level probed in its group, and assign its cell at that level."""
    group_hash = xxhash64(lit(0), *group_cols).alias("_group")
    levels_df = probes_df.groupBy(group_hash).agg(collect_set("level").alias("levels"))
    joined_df = join_dimension(
        targets_df.select("*", group_hash), levels_df, ["_group"], "inner"
    )
    return _assign_cells(
        joined_df.withColumn("level", explode("levels")).drop("_group", "levels")
    )


def _subdivide_cells(
    probes_df: DataFrame, targets_df: DataFrame, group_cols: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Reassign probes and targets to non-empty subcells, pruning probes whose subcell is beyond the radius."""
    targets_df = materialize(
        _assign_cells(targets_df.withColumn("level", col("level") - _LEVELS_PER_SPLIT))
    )
    occupied_cells_df = targets_df.groupBy(*group_cols, *_CELL_COLUMNS).agg(
        F.min(struct(*COORDINATE_COLUMNS)).alias("member")
    )
    subcells_df = occupied_cells_df.select(
        *group_cols,
        (col("level") + _LEVELS_PER_SPLIT).alias("level"),
        *(
            shiftright(f"cube_{axis}", _LEVELS_PER_SPLIT).alias(f"cube_{axis}")
            for axis in _AXES
        ),
        struct(*_CELL_COLUMNS).alias("part"),
        "member",
    )
    subcell_probes_df = join_dimension(
        probes_df, subcells_df, [*group_cols, *_CELL_COLUMNS], "inner"
    ).withColumn("to_member", metres_to("member"))

    # Each subcell has one representative target, so the nearest ``count`` of these give a new bound on the radius.
    distance_window = Window.partitionBy(*group_cols, *COORDINATE_COLUMNS).orderBy(
        "to_member"
    )
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    radius = least(
        "radius", nth_value("to_member", count).over(unbounded_window)
    ).alias("radius")
    return (
        materialize(
            _filter_cells_within_radius(
                subcell_probes_df.select(
                    *group_cols, *COORDINATE_COLUMNS, radius, *_AXES, "part.*"
                )
            )
        ),
        targets_df,
    )


def _find_candidate_pairs(
    probes_df: DataFrame,
    targets_df: DataFrame,
    group_cols: Sequence[str],
    count: int,
    dense_threshold: int,
) -> DataFrame:
    """Join probes to targets by cell, subdividing cells until one side has at most ``dense_threshold`` rows.

    This keeps the number of pairs linear. The small side is the dimension of the join, so the other can be any size.
    """
    cell_keys = [*group_cols, *_CELL_COLUMNS]
    pair_dfs = []
    is_hot_cell = (col("n_sites") > dense_threshold) & (col("n_targets") > 0)
    should_subdivide = (col("n_targets") > dense_threshold) & (
        col("level") > _FINEST_LEVEL
    )

    def filter_to_cells(df: DataFrame, cells_df: DataFrame) -> DataFrame:
        return join_dimension(df, cells_df, cell_keys, "left_semi")

    while True:
        probe_cells_df = probes_df.select(*cell_keys, *COORDINATE_COLUMNS, "radius")
        target_cells_df = targets_df.select(*cell_keys, "target")
        hot_cells_df = materialize(
            _count_sites_and_targets(probes_df, targets_df, cell_keys).filter(
                is_hot_cell
            )
        )
        if hot_cells_df.isEmpty():
            return union_all(
                [
                    *pair_dfs,
                    join_dimension(target_cells_df, probe_cells_df, cell_keys, "inner"),
                ]
            )

        dense_cells_df = hot_cells_df.filter(should_subdivide)
        sparse_cells_df = hot_cells_df.filter(~should_subdivide)
        pair_dfs.append(
            join_dimension(
                target_cells_df,
                join_dimension(probe_cells_df, hot_cells_df, cell_keys, "left_anti"),
                cell_keys,
                "inner",
            )
        )
        pair_dfs.append(
            join_dimension(
                filter_to_cells(probe_cells_df, sparse_cells_df),
                filter_to_cells(target_cells_df, sparse_cells_df),
                cell_keys,
                "inner",
            )
        )
        if dense_cells_df.isEmpty():
            return union_all(pair_dfs)
        probes_df, targets_df = _subdivide_cells(
            filter_to_cells(probes_df, dense_cells_df),
            filter_to_cells(targets_df, dense_cells_df),
            group_cols,
            count,
        )


def _search_by_grid(
    query_df: DataFrame,
    targets_df: DataFrame,
    group_cols: Sequence[str],
    count: int,
    within_m: float,
    dense_threshold: int,
) -> DataFrame:
    site_keys = [*group_cols, *COORDINATE_COLUMNS]
    targets_df = materialize(top_n_per_key(targets_df, site_keys, ["target"], count))
    probes_df = materialize(
        _build_probes(
            _compute_search_radii(query_df, targets_df, group_cols, count, within_m)
        )
    )

    target_cells_df = _expand_to_probed_levels(
        targets_df.withColumns(cartesian_coordinates()), probes_df, group_cols
    )
    pairs_df = _find_candidate_pairs(
        probes_df, target_cells_df, group_cols, count, dense_threshold
    ).withColumn("distance_m", metres_to("target"))
    in_range_df = pairs_df.filter(
        col("distance_m") <= least(_padded_radius(), lit(within_m))
    )

    top_k_df = top_n_per_key(
        in_range_df.select(*site_keys, "distance_m", "target"),
        site_keys,
        ["distance_m", "target"],
        count,
    )
    sorted_neighbors = sort_array(collect_list(struct("distance_m", "target")))
    return join_dimension(
        query_df,
        top_k_df.groupBy(*site_keys).agg(sorted_neighbors.alias("nearest")),
        site_keys,
    )


def _search_brute_force(
    query_df: DataFrame,
    targets_df: DataFrame,
    group_cols: Sequence[str],
    count: int,
    within_m: float,
) -> DataFrame:
    """Compare each row with every target in its group, which is cheaper than a grid search for small groups."""
    target_lists_df = targets_df.groupBy(*group_cols).agg(
        collect_list("target").alias("nearest")
    )
    candidates = transform(
        "nearest",
        lambda target: struct(
            metres_to(target).alias("distance_m"), target.alias("target")
        ),
    )
    in_range = F.filter(
        candidates, lambda candidate: candidate["distance_m"] <= within_m
    )
    return join_dimension(query_df, target_lists_df, group_cols).withColumn(
        "nearest", F.slice(sort_array(in_range), 1, count)
    )


def with_nearest_neighbors(
    query_df: DataFrame,
    targets_df: DataFrame,
    target_id_col: str,
    count: int,
    group_cols: Sequence[str] = (),
    within_m: float = _UNBOUNDED_RADIUS_M,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Add a ``nearest`` array to ``query_df`` with the ``count`` closest targets in the same group.

    The array is empty or null if there are none. Each element holds ``distance_m`` and a ``target`` struct, sorted by
    distance and then by ``target_id_col``, which must be unique. Both inputs need valid coordinates and non-null
    group keys, and are read more than once.
    """
    target_cols = [
        target_id_col,
        *(
            name
            for name in targets_df.columns
            if name not in (*group_cols, target_id_col)
        ),
    ]
    targets_df = targets_df.select(
        *group_cols, *COORDINATE_COLUMNS, struct(*target_cols).alias("target")
    )
    if not group_cols:
        return _search_by_grid(
            query_df, targets_df, group_cols, count, within_m, dense_threshold
        )

    large_groups_df = find_large_groups(targets_df, group_cols, dense_threshold)
    small_group_dfs, large_group_dfs = zip(
        split_by_group_size(query_df, large_groups_df),
        split_by_group_size(targets_df, large_groups_df),
    )
    brute_force_df = _search_brute_force(*small_group_dfs, group_cols, count, within_m)
    return (
        brute_force_df
        if large_groups_df.isEmpty()
        else union_all(
            [
                brute_force_df,
                _search_by_grid(
                    *large_group_dfs, group_cols, count, within_m, dense_threshold
                ),
            ]
        )
    )
