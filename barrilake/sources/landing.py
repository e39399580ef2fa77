"""Readers and parsers for landing zone files.

JSON documents are not splittable, so each is read as one row (``file_name``, ``landed_at``, ``body``) and files are
parsed in parallel. The parsers accept these rows from a directory, a stream or a table, and return raw rows with
the same column names and lineage as the archive tables.
"""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    from_json,
    inline_outer,
    isnotnull,
    lit,
    posexplode,
    replace,
    struct,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from barrilake.functions.casts import cast_string
from barrilake.functions.columns import named
from barrilake.functions.documents import (
    as_written,
    parse_csv_line,
    csv_lines,
    flatten_json_fields,
    parse_json,
    with_types,
)
from barrilake.operators.sizing import coalesce_small_files
from barrilake.schemas import (
    LISTING_SCHEMA,
    INCOME_HEADER,
    LANDED_FILE_SCHEMA,
    LOOKUP_SCHEMA,
    ROW_ID_COLUMNS,
    UNEMPLOYMENT_FIELDS,
    string_schema,
)
from barrilake.sources import filesystem
from barrilake.sources.tables import UNLIMITED_FILE_AGE

logger = logging.getLogger(__name__)

_FILE_LINEAGE_COLUMNS = [*ROW_ID_COLUMNS, "landed_at"]

# File name characters that make Spark skip, reject or decompress a file are escaped on landing, e.g. ":" as %~3A.
_ESCAPE_PREFIX = "%~"
_RESERVED_EXTENSIONS = "_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zst|zstd"
_UNSAFE_FILE_NAME_PATTERN = re.compile(
    rf"\A[_.]|[:/\\\x00-\x1f]|%(?=~)|\.(?=(?:{_RESERVED_EXTENSIONS})\Z)"
)

# Use a nullValue that never occurs, so an empty field is read as null while a quoted "" stays an empty string.
_LOOKUP_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\0",
    "enforceSchema": False,
}


@dataclass(frozen=True)
class LandingPaths:
    """Landing path of each dataset, relative to ``root``. A lookup path is a CSV file or a directory of CSV files."""

    root: str
    listings: str = "listings"
    income: str = "income"
    unemployment: str = "unemployment"
    lookup_income: str = "lookups/lookup_income.csv"
    lookup_listings: str = "lookups/lookup_listings.csv"

    def path(self, dataset: str) -> str:
        return f"{self.root}/{getattr(self, dataset)}"


def make_file_name_escaper() -> Callable[[str], str]:
    """Return a function that escapes a file name so these readers can load the file and recover its original name."""
    return partial(
        _UNSAFE_FILE_NAME_PATTERN.sub,
        lambda match: f"{_ESCAPE_PREFIX}{ord(match[0]):02X}",
    )


def _decoded_file_name() -> Column:
    """Return the decoded name of each row's source file. Spark percent-encodes it but leaves plus signs as they are."""
    encoded_name = replace(
        "_metadata.file_name", lit(_ESCAPE_PREFIX.replace("%", "%25")), lit("%")
    )
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def _warn_about_hidden_files(spark: SparkSession, folder: str, extension: str) -> None:
    for path in filesystem.matching(spark, f"{folder}/[_.]*{extension}"):
        logger.warning(
            "Spark skips %s. Name it %s to have it read.",
            path,
            make_file_name_escaper()(path.rpartition("/")[2]),
        )


def _to_landed_files(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _decoded_file_name(), "_metadata.file_modification_time", "value"
    ).toDF(*LANDED_FILE_SCHEMA.names)


def read_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read one row per non-empty file in ``folder`` whose name starts with ``prefix``. Other files are never opened."""
    _warn_about_hidden_files(spark, folder, ".json")
    return coalesce_small_files(
        _to_landed_files(
            spark.read.text(folder, wholetext=True, pathGlobFilter=f"{prefix}*")
        )
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Streaming version of ``read_files``. Each micro-batch reads at most ``files_per_batch`` files."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return _to_landed_files(reader.text(folder, wholetext=True))


def read_income(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.csv`` files in ``folder`` as string columns mapped by position. Large files are split.

    Spark logs a warning for each file whose header differs from the expected one.
    """
    _warn_about_hidden_files(spark, folder, ".csv")
    schema = string_schema(INCOME_HEADER.values())
    income_df = spark.read.csv(
        folder, schema=schema, header=True, escape='"', pathGlobFilter="*.csv"
    )
    return coalesce_small_files(
        income_df.select("*", _decoded_file_name()).toDF(*INCOME_HEADER, "source_file")
    )


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup table from CSV as unmodified strings. The job fails if the header does not match the schema."""
    return spark.read.csv(path, schema=LOOKUP_SCHEMA, **_LOOKUP_CSV_OPTIONS)


def advert_list(prepare: Callable[[Column], Column] = as_written) -> Column:
    """Parse a snapshot file's ``body`` into an array of JSON strings, so a malformed item cannot affect the others."""
    return parse_json("body", "array<string>", prepare)


def parse_page_result(prepare: Callable[[Column], Column] = as_written) -> Column:
    """Parse ``resource_id``, ``total`` and ``records`` from an API response ``body``, leaving records as JSON strings."""
    response_schema = (
        "struct<result:struct<resource_id:string,total:string,records:array<string>>>"
    )
    return parse_json("body", response_schema, prepare)["result"]


def record_list(prepare: Callable[[Column], Column] = as_written) -> Column:
    return parse_page_result(prepare)["records"]


def extract_item_fields(parse_items: Callable[..., Column]) -> Column:
    """Flatten all fields, declared or not, of each ``advert_list`` or ``record_list`` item. Non-objects yield null."""
    return transform(
        parse_items(with_types),
        lambda item: when(item.startswith("{"), flatten_json_fields(item)),
    )


def _expand_struct(struct_col: Column) -> Column:
    """Expand a parsed struct into columns. The generator blocks predicate pushdown, so filters do not re-parse it."""
    return inline_outer(array(struct_col))


def _explode_json_objects(
    files_df: DataFrame,
    items: Column,
    schema: StructType,
    *passthrough_cols: str,
    **item_arrays: Column,
) -> DataFrame:
    """Explode ``items`` into one row per JSON object, with lineage. ``item_no`` also counts non-object elements."""
    zipped = arrays_zip(items.alias("text"), *named(item_arrays))
    exploded_df = files_df.select(
        "file_name",
        "landed_at",
        *passthrough_cols,
        posexplode(zipped).alias("position", "item"),
    )
    return exploded_df.filter(col("item.text").startswith("{")).select(
        _expand_struct(from_json("item.text", schema)),
        *(f"item.{name}" for name in item_arrays),
        *passthrough_cols,
        col("file_name").alias("source_file"),
        (col("position") + 1).cast("bigint").alias("item_no"),
        "landed_at",
    )


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


def to_raw_field(field: StructField) -> StructField:
    """Convert a field to the portal's raw form: camelCase names, with string leaves that accept any JSON type."""
    is_struct = isinstance(field.dataType, StructType)
    data_type = (
        StructType([to_raw_field(child) for child in field.dataType])
        if is_struct
        else StringType()
    )
    return StructField(_to_camel_case(field.name), data_type)


def _cast_raw_field(field: StructField, parent: str = "") -> Column:
    """Cast a field that was read using ``to_raw_field`` to its declared type."""
    source_path = parent + _to_camel_case(field.name)
    if not isinstance(field.dataType, StructType):
        return cast_string(source_path, field.dataType.simpleString())
    child_cols = [
        _cast_raw_field(child, f"{source_path}.").alias(child.name)
        for child in field.dataType
    ]
    return when(isnotnull(source_path), struct(*child_cols))


def parse_listings(files_df: DataFrame, /, **item_arrays: Column) -> DataFrame:
    """Parse JSON array files into one typed row per listing.

    All files use the same declared schema, so fields are matched by name and missing ones are null. Invalid values
    become null without dropping the listing; a file that is not one complete array yields no rows. Each array in
    ``item_arrays`` has one element per item in the file and becomes an additional column.
    """
    raw_df = _explode_json_objects(
        files_df,
        advert_list(),
        StructType([to_raw_field(field) for field in LISTING_SCHEMA]),
        **item_arrays,
    )
    return raw_df.select(
        *map(_cast_raw_field, LISTING_SCHEMA), *item_arrays, *_FILE_LINEAGE_COLUMNS
    ).toDF(*LISTING_SCHEMA.names, *item_arrays, *_FILE_LINEAGE_COLUMNS)


def parse_pages(files_df: DataFrame) -> DataFrame:
    """Parse each API response into ``resource_id``, ``total`` and ``records``, all null if it failed or is malformed."""
    pages_df = files_df.select(
        "file_name", "landed_at", _expand_struct(parse_page_result())
    )
    return pages_df.withColumn("total", cast_string("total", "bigint"))


def parse_unemployment(files_df: DataFrame) -> DataFrame:
    """Parse API responses into one raw row per record."""
    source_fields = UNEMPLOYMENT_FIELDS.values()
    raw_df = _explode_json_objects(
        parse_pages(files_df),
        col("records"),
        string_schema(["_id", *source_fields]),
        "resource_id",
    )
    records_df = raw_df.select(
        cast_string("_id", "bigint"),
        *source_fields,
        "resource_id",
        *_FILE_LINEAGE_COLUMNS,
    )
    return records_df.toDF(
        "record_id", *UNEMPLOYMENT_FIELDS, "resource_id", *_FILE_LINEAGE_COLUMNS
    )


def parse_income(files_df: DataFrame) -> DataFrame:
    """Parse whole files into the same rows as ``read_income``, for jobs that need line positions and arrival times."""
    lines_df = files_df.filter(col("file_name").endswith(".csv")).select(
        col("file_name").alias("source_file"),
        "landed_at",
        posexplode(csv_lines("body")).alias("item_no", "line"),
    )
    return lines_df.filter(col("item_no") > 0).select(
        _expand_struct(parse_csv_line("line", INCOME_HEADER)),
        "source_file",
        col("item_no").cast("bigint"),
        "landed_at",
    )
