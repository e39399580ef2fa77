"""Validate landed files before loading them. All checks take rows of (``file_name``, ``landed_at``, ``body``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    json_tuple,
    least,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from barrilake.functions.casts import cast_string
from barrilake.functions.columns import is_true
from barrilake.functions.documents import (
    parse_csv_line,
    csv_lines,
    csv_width,
    is_blank,
    is_json,
)
from barrilake.operators.joins import join_dimension
from barrilake.operators.reshape import union_with_source_label
from barrilake.schemas import INCOME_HEADER
from barrilake.session import run_concurrently
from barrilake.sources.landing import (
    advert_list,
    extract_item_fields,
    parse_pages,
    record_list,
)
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader
from barrilake.sources.zones import Zone

ITEM_EXTRACTORS = {"listing_files": advert_list, "unemployment_pages": record_list}


def flag_duplicate_files(
    files: DataFrame, name_column: str, content_column: str
) -> DataFrame:
    """Add ``copy_of``: the name of the earliest landed file with the same content, or null for that file itself."""
    original = min_by(name_column, struct("landed_at", name_column)).alias("original")
    content_groups = files.groupBy(content_column).agg(
        original, count("*").alias("n_files")
    )
    with_original = join_dimension(
        files, content_groups.filter(col("n_files") > 1), [content_column]
    )
    return with_original.select(
        *files.columns, nullif("original", name_column).alias("copy_of")
    )


def check_json_files(files: DataFrame, table_name: str, quarantine: Zone) -> DataFrame:
    """Return a ``verdict`` for each file of a table in ``ITEM_EXTRACTORS``, with duplicates flagged in ``copy_of``.

    Files without a list of items are written to ``quarantine``. Bodies are parsed once and compared by their
    SHA-256 digests to avoid shuffling them.
    """
    verdict = (
        when(col("n_items") > 0, "ok")
        .when(col("n_items") == 0, "empty")
        .when(is_blank("body"), "blank")
        .when(is_json("body"), "no_list")
        .otherwise("broken")
    )
    check_columns = {
        "verdict": verdict,
        "digest": when(~is_blank("body"), sha2("body", 256)),
        "body": when(isnull("n_items"), col("body")),
    }
    with_item_counts = files.withColumn(
        "n_items", array_size(ITEM_EXTRACTORS[table_name]()).cast("bigint")
    )
    checked_files = materialize(with_item_counts.withColumns(check_columns))
    quarantine.publish(
        table_name, checked_files.filter(isnull("n_items")).drop("n_items", "digest")
    )
    return flag_duplicate_files(checked_files, "file_name", "digest").select(
        "file_name", "verdict", "n_items", "copy_of"
    )


def check_income_files(files: DataFrame) -> DataFrame:
    """Validate each CSV file's header and count the lines with too few or too many fields."""
    n_fields = len(INCOME_HEADER)
    expected_header = lit(list(INCOME_HEADER.values()))
    parsed_files = files.withColumn("lines", csv_lines("body")).select(
        "file_name",
        parse_csv_line(get("lines", 0), INCOME_HEADER).alias("header"),
        csv_width(get("lines", 0)).alias("header_width"),
        transform(F.slice("lines", 2, array_size("lines")), csv_width).alias("widths"),
    )
    actual_header = array(*(f"header.{name}" for name in INCOME_HEADER))
    header_state = (
        when(isnull("header_width"), "missing")
        .when(col("header_width") != n_fields, "different")
        .when(actual_header == expected_header, "expected")
        .when(sort_array(actual_header) == sort_array(expected_header), "reordered")
        .otherwise("different")
    )
    widths_by_metric = {
        "n_lines": col("widths"),
        "n_short": F.filter("widths", lambda width: width < n_fields),
        "n_long": F.filter("widths", lambda width: width > n_fields),
    }
    line_counts = (
        array_size(widths).cast("bigint").alias(name)
        for name, widths in widths_by_metric.items()
    )
    return parsed_files.select(
        "file_name", header_state.alias("header_state"), *line_counts
    )


def build_field_inventory(files: DataFrame) -> DataFrame:
    """List every field and value type in JSON-array files, including undeclared fields, with item and file counts."""
    adverts = files.select(
        "file_name", explode(extract_item_fields(advert_list)).alias("fields")
    )
    field_types = array_distinct(arrays_zip("fields.field_path", "fields.json_type"))
    fields = adverts.select("file_name", inline(field_types))
    per_file = fields.groupBy(*fields.columns).agg(count("*").alias("n_items"))
    return per_file.groupBy("field_path", "json_type").agg(
        F.sum("n_items").alias("n_items"),
        count("*").alias("n_files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )


def check_page_completeness(files: DataFrame) -> DataFrame:
    """Compare each API resource's declared total with the number of distinct records in its fetched pages."""
    pages = parse_pages(files).filter(isnotnull("resource_id"))
    records = pages.select(
        "resource_id", "total", posexplode_outer("records").alias("position", "record")
    )
    with_raw_ids = records.select("*", json_tuple("record", "_id").alias("written_id"))
    per_id = with_raw_ids.groupBy(
        "resource_id", cast_string("written_id", "bigint").alias("record_id")
    ).agg(
        count_if(zeroifnull("position") == 0).alias("n_pages"),
        F.max("total").alias("total"),
        count("position").alias("n_records"),
    )
    counts = per_id.groupBy("resource_id").agg(
        F.sum("n_pages").alias("n_pages"),
        F.max("total").alias("declared_total"),
        F.sum("n_records").alias("n_records"),
        count("record_id").alias("n_distinct"),
    )
    n_missing = col("declared_total") - least("n_distinct", "declared_total")
    return counts.withColumns(
        {"n_missing": n_missing, "is_complete": is_true(n_missing == 0)}
    )


def json_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank, malformed, error-response, empty and duplicate JSON files, and quarantine the unreadable ones."""
    tables = TableReader(spark, data_dir)
    quarantine = Zone.named(spark, "quarantine")
    results = run_concurrently(
        spark,
        lambda table_name: check_json_files(tables[table_name], table_name, quarantine),
        ITEM_EXTRACTORS,
    )
    return union_with_source_label(results, "table_name")


def income_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find income files whose header or field counts would put values into the wrong columns."""
    return check_income_files(TableReader(spark, data_dir)["income_files"])


def listing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in the listing files, to detect schema drift from the portal."""
    return build_field_inventory(TableReader(spark, data_dir)["listing_files"])


def unemployment_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the records in each resource's fetched pages add up to its declared total."""
    return check_page_completeness(TableReader(spark, data_dir)["unemployment_pages"])
