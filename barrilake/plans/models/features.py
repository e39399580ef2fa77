"""Property and neighborhood feature engineering for the price models."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, ln, zeroifnull

from barrilake.functions.casts import cast_string
from barrilake.functions.columns import clamp, is_positive
from barrilake.plans.indicators.places import read_socioeconomic_indicators
from barrilake.plans.market.adverts import get_current_listings, is_for_sale, price_m2
from barrilake.schemas import PLACE_ID_COLUMNS
from barrilake.sources.tables import TableReader

# Sale prices per square meter outside this range are treated as data entry errors.
MIN_PRICE_M2, MAX_PRICE_M2 = 500, 20_000
FIRST_TEST_DAY = date(2020, 11, 1)

# Feature name -> (source column, transform). Null results are filled with 0.
_FEATURE_TRANSFORMS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "log_size": ("size", ln),
    "rooms": ("rooms", lambda rooms: rooms),
    "bathrooms": ("bathrooms", lambda bathrooms: bathrooms),
    "has_lift": ("has_lift", lambda flag: flag),
    "exterior": ("exterior", lambda flag: flag),
    "needs_work": ("status", lambda status: status == "renew"),
    "is_new": ("status", lambda status: status == "newdevelopment"),
    "log_income": ("average_family_income", lambda income: ln(income / 100)),
    "unemployed_per_100": ("unemployed_per_100", lambda rate: rate),
    "is_penthouse": (
        "property_type",
        lambda property_type: property_type == "penthouse",
    ),
    "is_duplex": ("property_type", lambda property_type: property_type == "duplex"),
    "is_studio": ("property_type", lambda property_type: property_type == "studio"),
    "is_chalet": ("property_type", lambda property_type: property_type == "chalet"),
    "is_ground_floor": ("floor", lambda floor: floor == "bj"),
    "storey": ("floor", lambda floor: clamp(cast_string(floor, "int"), 0, 10)),
    "has_parking": (
        "parking_space",
        lambda parking: parking["is_parking_space_included_in_price"],
    ),
}
HOME_FEATURES = [
    "log_size",
    "rooms",
    "bathrooms",
    "has_lift",
    "exterior",
    "needs_work",
    "is_new",
]
PLACE_FEATURES = ["log_income", "unemployed_per_100"]
MAIN_FEATURES = [*HOME_FEATURES, *PLACE_FEATURES]
DETAIL_FEATURES = [name for name in _FEATURE_TRANSFORMS if name not in MAIN_FEATURES]


def feature(name: str) -> Column:
    """Return the named feature as a double column, with nulls filled with 0."""
    source_column, transform = _FEATURE_TRANSFORMS[name]
    return zeroifnull(transform(col(source_column)).cast("double")).alias(name)


def get_source_columns(features: Iterable[str]) -> list[str]:
    """Return the distinct source columns required by the given features."""
    return list(dict.fromkeys(_FEATURE_TRANSFORMS[name][0] for name in features))


def is_plausible_sale() -> Column:
    return (
        is_for_sale()
        & is_positive("size")
        & price_m2().between(MIN_PRICE_M2, MAX_PRICE_M2)
    )


def build_model_inputs(
    listings: DataFrame,
    lookup: DataFrame,
    indicators: DataFrame,
    extra_features: Sequence[str] = (),
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Compute ``MAIN_FEATURES`` and ``extra_features`` for each plausibly priced sale listing with place indicators."""
    place_indicators = indicators.select(
        *PLACE_ID_COLUMNS, *get_source_columns(PLACE_FEATURES)
    )
    columns = [
        "operation",
        "price",
        *get_source_columns([*HOME_FEATURES, *extra_features]),
    ]
    sale_listings = get_current_listings(
        listings, lookup, columns, is_plausible_sale(), [place_indicators]
    )
    return sale_listings.filter(isnotnull("unemployed_per_100")).select(
        "property_code",
        *PLACE_ID_COLUMNS,
        "last_seen",
        "price",
        "size",
        (col("last_seen") >= first_test_day).alias("is_test"),
        *map(feature, [*MAIN_FEATURES, *extra_features]),
    )


def read_model_inputs(
    tables: TableReader, extra_features: Sequence[str] = ()
) -> DataFrame:
    return build_model_inputs(
        tables["listings"],
        tables["lookup_listings"],
        read_socioeconomic_indicators(tables),
        extra_features,
    )


def price_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price models' feature table: sale listings joined to neighborhood income and unemployment."""
    return read_model_inputs(TableReader(spark, data_dir))
