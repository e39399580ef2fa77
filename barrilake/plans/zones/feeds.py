"""Definitions of the three source feeds, with the column mappings and validation rules used to format them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from barrilake.functions.columns import named
from barrilake.functions.text import name_key
from barrilake.operators import screening
from barrilake.operators.reshape import ColumnMapping, standardize_columns
from barrilake.operators.screening import ValidationRule
from barrilake.schemas import LISTING_SCHEMA, LINEAGE_COLUMNS, PLACE_NAME_COLUMNS
from barrilake.sources import landing


@dataclass(frozen=True)
class Scope:
    """Formatted zone filters: the city, the snapshot file prefix of one period, and the placeholder place to exclude."""

    municipality: str = "Barcelona"
    file_prefix: str = "2020"
    unknown_place: str = "No consta"

    def listing_rules(self) -> list[ValidationRule]:
        return [
            screening.starts_with("source_file", self.file_prefix, "file_not_selected"),
            screening.equals("municipality", self.municipality, "out_of_scope"),
        ]


DEFAULT_SCOPE = Scope()


def with_name_keys(df: DataFrame) -> DataFrame:
    """Add ``district_n`` and ``neighborhood_n``, the normalized join keys for ``district`` and ``neighborhood``."""
    return df.withColumns(
        {"district_n": name_key("district"), "neighborhood_n": name_key("neighborhood")}
    )


def aggregate_by_spelling(df: DataFrame, /, **aggregations: Column) -> DataFrame:
    """Aggregate by raw place names before adding name keys, so normalization runs once per spelling, not per row."""
    return with_name_keys(df.groupBy(*PLACE_NAME_COLUMNS).agg(*named(aggregations)))


def has_plausible_year() -> Column:
    return col("year").between(1900, 2100)


@dataclass(frozen=True)
class Feed:
    """A source feed's dataset name, archive and lookup tables, column mappings, validation rules and file reader."""

    name: str
    archive: str
    lookup: str
    columns: tuple[ColumnMapping, ...]
    rules: Callable[[Scope], list[ValidationRule]]
    read_landed: Callable[[SparkSession, str, Scope], DataFrame]

    def source_of(self, column_name: str) -> str:
        """Return the name of the raw column that maps to the given formatted column."""
        return next(
            mapping.source for mapping in self.columns if mapping.name == column_name
        )

    def typed(self, raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Rename and cast the raw columns, keeping any lineage columns. The statistics office's codes are dropped."""
        raw_columns = raw_df.columns
        mappings = [
            mapping for mapping in self.columns if mapping.source in raw_columns
        ]
        return standardize_columns(
            raw_df,
            mappings,
            keep=[
                *passthrough_columns,
                *(name for name in LINEAGE_COLUMNS if name in raw_columns),
            ],
        )

    def formatted(
        self, raw_df: DataFrame, scope: Scope = DEFAULT_SCOPE, *passthrough_columns: str
    ) -> DataFrame:
        """Filter to valid rows, rename and cast their columns, and add name keys. Rows are not deduplicated."""
        return with_name_keys(
            self.typed(
                screening.filter_valid_rows(raw_df, self.rules(scope)),
                *passthrough_columns,
            )
        )


def _required_place_rules(
    district_column: str, neighborhood_column: str
) -> list[ValidationRule]:
    return [
        screening.is_present(district_column, "missing_district"),
        screening.is_present(neighborhood_column, "missing_neighborhood"),
    ]


LISTINGS = Feed(
    name="listings",
    archive="listings",
    lookup="lookup_listings",
    columns=tuple(
        ColumnMapping(field.name, field.name, field.dataType.simpleString())
        for field in LISTING_SCHEMA
    ),
    rules=lambda scope: [
        *scope.listing_rules(),
        *_required_place_rules("district", "neighborhood"),
    ],
    read_landed=lambda spark, path, scope: landing.parse_listings(
        landing.read_files(spark, path, scope.file_prefix)
    ),
)

# Income rows with the unknown-place placeholder are kept because their population counts toward the city total.
INCOME = Feed(
    name="income",
    archive="income_rows",
    lookup="lookup_income",
    columns=(
        ColumnMapping("nom_districte", "district"),
        ColumnMapping("any_ref", "year", "int"),
        ColumnMapping("nom_barri", "neighborhood"),
        ColumnMapping("index_rfd", "average_family_income", "double"),
        ColumnMapping("poblacio", "population", "int"),
    ),
    rules=lambda scope: _required_place_rules("nom_districte", "nom_barri"),
    read_landed=lambda spark, path, scope: landing.read_income(spark, path),
)

UNEMPLOYMENT = Feed(
    name="unemployment",
    archive="unemployment_records",
    lookup="lookup_income",
    columns=(
        ColumnMapping("nom_districte", "district"),
        ColumnMapping("nom_barri", "neighborhood"),
        ColumnMapping("any_ref", "year", "int"),
        ColumnMapping("mes", "month", "int"),
        ColumnMapping("nombre", "count", "int"),
        ColumnMapping("demanda_ocupacio", "demand_type"),
        ColumnMapping("sexe", "sex"),
    ),
    rules=lambda scope: [
        *_required_place_rules("nom_districte", "nom_barri"),
        screening.is_not_placeholder(
            "nom_districte", scope.unknown_place, "unknown_place"
        ),
        screening.is_not_placeholder("nom_barri", scope.unknown_place, "unknown_place"),
    ],
    read_landed=lambda spark, path, scope: landing.parse_unemployment(
        landing.read_files(spark, path)
    ),
)

FEEDS = {feed.name: feed for feed in (LISTINGS, INCOME, UNEMPLOYMENT)}
