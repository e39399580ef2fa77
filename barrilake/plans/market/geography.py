"""Geospatial analysis of listings: nearest neighbors, hotspots and duplicate dwelling detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    nullif,
    posexplode,
    struct,
    when,
)

from barrilake.functions.columns import is_positive
from barrilake.functions.geo import (
    COORDINATE_COLUMNS,
    grid_index,
    has_valid_coordinates,
)
from barrilake.operators.graph import (
    build_shared_attribute_edges,
    with_component_totals,
    with_connected_components,
)
from barrilake.operators.nearest import with_nearest_neighbors
from barrilake.plans.market.adverts import (
    get_current_listings,
    has_property_code,
    is_for_sale,
    get_latest_observations,
    get_priced_listings,
)
from barrilake.plans.places.directory import has_place
from barrilake.schemas import PLACE_ID_COLUMNS
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader

# Grid cell IDs are row-major. The offsets cover four of a cell's eight neighbors; the other four link to it via their own offsets.
_CELLS_PER_ROW = 2**32
_FORWARD_NEIGHBOR_OFFSETS = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)


def find_nearest_resolved_listings(
    listings: DataFrame, lookup: DataFrame, within_m: float = 250.0
) -> DataFrame:
    """Match each geolocated listing with no resolved place to the nearest resolved listing within ``within_m`` meters, if any."""
    geolocated = materialize(
        get_current_listings(
            listings, lookup, COORDINATE_COLUMNS, has_valid_coordinates()
        ).drop("last_seen")
    )
    unresolved = geolocated.filter(~has_place())
    resolved = geolocated.filter(has_place())
    with_neighbors = with_nearest_neighbors(
        unresolved, resolved, "property_code", count=1, within_m=within_m
    )
    return with_neighbors.withColumn("donor", get("nearest", 0)).select(
        "property_code",
        col("donor.target.property_code").alias("donor_code"),
        "donor.target.district_id",
        "donor.target.neighborhood_id",
        "donor.distance_m",
    )


def find_comparables(
    listings: DataFrame, lookup: DataFrame, count: int = 5
) -> DataFrame:
    """For each sale listing, find the ``count`` nearest other sale listings with the same place and number of rooms."""
    match_keys = [*PLACE_ID_COLUMNS, "rooms"]
    is_eligible = is_for_sale() & isnotnull("rooms") & has_valid_coordinates()
    resolved = get_priced_listings(
        listings, lookup, is_eligible, ["rooms", *COORDINATE_COLUMNS]
    ).filter(has_place())
    candidates = materialize(
        resolved.select("property_code", *match_keys, *COORDINATE_COLUMNS, "price_m2")
    )
    # Fetch one extra neighbor, because the results usually include the listing itself.
    with_neighbors = with_nearest_neighbors(
        candidates, candidates, "property_code", count + 1, match_keys
    )
    comparables = F.filter(
        "nearest",
        lambda neighbor: neighbor["target"]["property_code"] != col("property_code"),
    )
    return with_neighbors.select(
        "property_code",
        posexplode(F.slice(comparables, 1, count)).alias("position", "other"),
    ).select(
        "property_code",
        (col("position") + 1).alias("neighbor_no"),
        col("other.target.property_code").alias("comparable_code"),
        "other.distance_m",
        col("other.target.price_m2").alias("comparable_m2"),
    )


def cluster_duplicate_dwellings(listings: DataFrame) -> DataFrame:
    """Assign each property code a dwelling ID by clustering codes that share a photo or the same coordinates, size and rooms."""
    has_layout = has_valid_coordinates() & is_positive("size") & isnotnull("rooms")
    observations = listings.filter(has_property_code()).select(
        col("property_code").alias("node"),
        nullif("thumbnail", lit("")).alias("photo"),
        when(has_layout, struct(*COORDINATE_COLUMNS, "size", "rooms")).alias("layout"),
    )
    attributes = observations.selectExpr(
        "node", "stack(2, photo, NULL, NULL, layout) AS (photo, layout)"
    )
    non_null_attributes = attributes.filter(isnotnull("photo") | isnotnull("layout"))
    edges = build_shared_attribute_edges(
        non_null_attributes.withColumn("trait", struct("photo", "layout")), ["trait"]
    )
    components = with_connected_components(
        observations.select("node").distinct(), edges
    )
    clusters = with_component_totals(
        components, dwelling_id=F.min("node"), n_codes=F.count("*")
    )
    return clusters.select(col("node").alias("property_code"), "dwelling_id", "n_codes")


def find_hotspots(
    listings: DataFrame, cells_per_degree: int = 512, min_properties: int = 5
) -> DataFrame:
    """Label each dense grid cell with its hotspot: the connected component of dense cells that share an edge or corner."""
    positions = get_latest_observations(listings, COORDINATE_COLUMNS).filter(
        has_valid_coordinates()
    )
    by_cell = positions.groupBy(
        *(grid_index(column, cells_per_degree) for column in COORDINATE_COLUMNS)
    )
    dense_cells = (
        by_cell.count()
        .filter(col("count") >= min_properties)
        .toDF("cell_y", "cell_x", "n_properties")
    )

    nodes = materialize(
        dense_cells.withColumn("node", col("cell_y") * _CELLS_PER_ROW + col("cell_x"))
    )
    candidate_edges = nodes.select(
        "node",
        explode(
            array(*(col("node") + offset for offset in _FORWARD_NEIGHBOR_OFFSETS))
        ).alias("other"),
    )
    edges = candidate_edges.join(
        nodes.select(col("node").alias("other")), "other", "left_semi"
    )
    hotspots = with_component_totals(
        with_connected_components(nodes, edges),
        hotspot_y=min_by("cell_y", "node"),
        hotspot_x=min_by("cell_x", "node"),
        hotspot_cells=F.count("*"),
        hotspot_properties=F.sum("n_properties"),
    )
    return hotspots.drop("node", "component")


def locate_unresolved_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the neighborhood of listings with missing or unknown place names from the nearest neighbor within 250 meters."""
    tables = TableReader(spark, data_dir)
    return find_nearest_resolved_listings(tables["listings"], tables["lookup_listings"])


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest comparables for each sale listing, for use in valuation."""
    tables = TableReader(spark, data_dir)
    return find_comparables(tables["listings"], tables["lookup_listings"])


def duplicate_dwelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that advertise the same dwelling under different property codes."""
    return cluster_duplicate_dwellings(TableReader(spark, data_dir)["listings"])


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high listing density, regardless of neighborhood boundaries."""
    return find_hotspots(TableReader(spark, data_dir)["listings"])
