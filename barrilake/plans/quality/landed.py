"""Profile the raw landed files, before any type casting or row filtering."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
)

from barrilake.functions.documents import deduplicate_by_path
from barrilake.operators.grouping import top_n_per_key
from barrilake.operators.reshape import union_all, union_with_source_label
from barrilake.plans.zones.feeds import DEFAULT_SCOPE, Scope
from barrilake.schemas import INCOME_HEADER, LOOKUP_SCHEMA, LOOKUP_TABLE_NAMES
from barrilake.sources import landing
from barrilake.sources.replay import restore_landing
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader, create_local_dataframe

_CSV_COLUMNS = {
    "income": list(INCOME_HEADER.values()),
    **dict.fromkeys(LOOKUP_TABLE_NAMES, LOOKUP_SCHEMA.names),
}
_COLUMN_KEYS = ["dataset", "column_name"]
_CELL_SCHEMA = "struct<column_name: string, json_type: string, text: string>"


def _parse_csv_cells(csv_df: DataFrame, column_names: list[str]) -> DataFrame:
    values = [col(column) for column in csv_df.columns]
    cells = (
        struct(lit(name), lit("string"), value).cast(_CELL_SCHEMA)
        for name, value in zip(column_names, values)
    )
    return csv_df.select(array(*cells).alias("cells"))


def _parse_json_cells(
    files: DataFrame, item_extractor: Callable[..., Column]
) -> DataFrame:
    items = files.select(
        explode(landing.extract_item_fields(item_extractor)).alias("fields")
    ).filter(isnotnull("fields"))
    cells = deduplicate_by_path(
        F.filter("fields", lambda field: field["json_type"] != "object")
    )
    return items.select(cells.cast(f"array<{_CELL_SCHEMA}>").alias("cells"))


def _canonical_json() -> Column:
    """Serialize a cell as canonical JSON, so that equal values have identical text. Nulls stay null."""
    json_type = col("json_type")
    text = col("text")
    number = (text.cast("double") + 0.0).cast("string")
    return (
        when(text.isNull() | (json_type == "boolean"), text)
        .when(json_type == "number", replace(number, lit("Infinity"), lit("1e999")))
        .when(json_type == "array", coalesce(to_json(try_parse_json(text)), text))
        .otherwise(btrim(to_json(array(text)), lit("[]")))
    )


def profile_landing(
    spark: SparkSession,
    landing_paths: landing.LandingPaths,
    scope: Scope = DEFAULT_SCOPE,
    n_samples: int = 10,
) -> DataFrame:
    """Profile each dataset column: observed types, row, null and exact distinct counts, and a JSON array of samples.

    The columns of JSON files are inferred from their fields. A row counts as null where such a field is absent, null or
    an object. Each file is parsed once, and the work is partitioned by value rather than by column.
    """
    snapshots = landing.read_files(
        spark, landing_paths.path("listings"), scope.file_prefix
    )
    datasets = {
        "listings": _parse_json_cells(snapshots, landing.advert_list),
        "unemployment": _parse_json_cells(
            landing.read_files(spark, landing_paths.path("unemployment")),
            landing.record_list,
        ),
        "income": _parse_csv_cells(
            landing.read_income(spark, landing_paths.path("income")),
            _CSV_COLUMNS["income"],
        ),
        **{
            name: _parse_csv_cells(
                landing.read_lookup(spark, landing_paths.path(name)),
                LOOKUP_SCHEMA.names,
            )
            for name in LOOKUP_TABLE_NAMES
        },
    }
    # Append a null sentinel cell to every row, so that the same aggregation also yields the row counts.
    cells = union_with_source_label(datasets, "dataset").select(
        "dataset", inline(array_append("cells", lit(None)))
    )
    cell_counts = materialize(cells.groupBy(*cells.columns).count())
    row_counts = dict(
        cell_counts.filter(isnull("column_name")).select("dataset", "count").collect()
    )

    by_value = cell_counts.filter(isnotnull("column_name")).groupBy(
        *_COLUMN_KEYS, "json_type", _canonical_json().alias("value")
    )
    value_counts = by_value.agg(F.sum("count").alias("count"))
    samples = top_n_per_key(
        value_counts.filter(isnotnull("value")), _COLUMN_KEYS, ["value"], n_samples
    )
    samples = samples.select(*_COLUMN_KEYS, col("value").alias("sample"))
    # Placeholder rows don't affect the counts, but ensure that empty CSV files still get an all-zero profile.
    placeholders = [
        (dataset, name, "string")
        for dataset, names in _CSV_COLUMNS.items()
        for name in names
    ]
    placeholders = create_local_dataframe(
        spark, placeholders, "dataset string, column_name string, json_type string"
    )

    total_rows = create_map(
        *(lit(item) for name in datasets for item in (name, row_counts.get(name, 0)))
    )[col("dataset")]
    by_column = union_all([value_counts, samples, placeholders]).groupBy(*_COLUMN_KEYS)
    return by_column.agg(
        array_join(sort_array(collect_set("json_type")), ", ").alias("data_type"),
        total_rows.cast("bigint").alias("n_rows"),
        (total_rows - F.sum(when(isnotnull("value"), col("count")).otherwise(0))).alias(
            "n_null"
        ),
        count("value").alias("n_distinct"),
        format_string(
            "[%s]", array_join(sort_array(collect_list("sample")), ",")
        ).alias("sample_values"),
    )


def profile_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns, types, null counts, distinct counts and sample values of the raw CSV and JSON files."""
    return profile_landing(spark, restore_landing(TableReader(spark, data_dir)))
