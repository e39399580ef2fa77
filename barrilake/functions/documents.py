"""Column expressions for validating and parsing the raw contents of JSON and CSV files."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_repeat,
    coalesce,
    concat,
    flatten,
    from_csv,
    from_json,
    lit,
    map_entries,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    when,
)

from barrilake.functions.columns import ColumnOrName, as_column, is_true

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches an unquoted numeric field value with a fraction or exponent. The lookbehind anchors on the key's closing
# quote: an opening or escaped quote cannot follow a word character.
_UNQUOTED_DECIMAL_PATTERN = r'("(?<=\w")\s*+:\s*+)(-?\d++[.eE][-+.eE\d]*+)'
# Matches the start of a string array element that looks like a JSON object.
_OBJECT_LIKE_STRING_PATTERN = r'([\[,]\s*+")(?=\{|\\u007[bB])'
_STRING_VALUE_PREFIX_PATTERN = r'\G((?:[^"]++|"(?:[^"\\]++|\\.)*+"\s*+:)*+")'
_STRING_REMAINDER_PATTERN = r'((?:[^"\\]++|\\.)*+")'
_QUOTED_CSV_FIELD_PATTERN = r'(\A|,)"(?:[^"]++|"")*+(?:"|\z)'


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only ASCII whitespace."""
    return ~is_true(as_column(text).rlike(r"\S"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_wrapped_json(
    body: Column, schema: str, prefix: str = "", suffix: str = ""
) -> Column:
    """Parse the body as the ``value`` field of a wrapper object that ends with a ``complete`` sentinel field.

    Spark's parser stops after the first value and returns partial results on error, so only the sentinel shows that
    the whole body was parsed. Trailing text can parse as extra fields, or as extra elements when wrapped in brackets,
    but never as both.
    """
    wrapped = concat(lit('{"value":' + prefix), body, lit(suffix + ',"complete":true}'))
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _is_complete_json(body: ColumnOrName, *brackets: str) -> Column:
    return _parse_wrapped_json(as_column(body), "complete boolean", *brackets)[
        "complete"
    ].isNotNull()


def is_json(body: ColumnOrName) -> Column:
    """Return true if the body is a single complete JSON value, else false. Spark limits nesting to 1,000 levels."""
    return _is_complete_json(body) & _is_complete_json(body, "[", "]")


def as_written(body: Column) -> Column:
    """Preprocess JSON so that parsing values as strings neither reformats numbers nor mistakes strings for objects."""
    has_object_like_string = body.contains('"{') | body.contains(r'"\u007')
    disambiguated = when(
        has_object_like_string, regexp_replace(body, _OBJECT_LIKE_STRING_PATTERN, "$1 ")
    ).otherwise(body)
    return regexp_replace(disambiguated, _UNQUOTED_DECIMAL_PATTERN, '$1"$2"')


def with_types(body: Column) -> Column:
    """Prefix each JSON string value with an apostrophe, so any value's first character identifies its type."""
    return regexp_replace(
        body, _STRING_VALUE_PREFIX_PATTERN + _STRING_REMAINDER_PATTERN, "$1'$2"
    )


def parse_json(
    body: ColumnOrName,
    data_type: str,
    preprocess: Callable[[Column], Column] = as_written,
) -> Column:
    """Preprocess the body and parse it as the DDL type ``data_type``.

    Return null unless the body is a single complete JSON value matching that type.
    """
    document = _parse_wrapped_json(
        preprocess(as_column(body)), f"value {data_type}, complete boolean"
    )
    value = _evaluate_once(
        document, lambda parsed: when(parsed["complete"], parsed["value"])
    )
    return when(_is_complete_json(body, "[", "]"), value)


def deduplicate_by_path(fields: Column) -> Column:
    """Deduplicate an array of fields by ``field_path``, keeping the last occurrence."""

    def deduplicate(entries: Column) -> Column:
        paths = entries["field_path"]
        size = F.size(entries)
        last_entries = F.filter(
            entries,
            lambda x, i: i + array_position(reverse(paths), x["field_path"]) == size,
        )
        return when(F.size(array_distinct(paths)) == size, entries).otherwise(
            last_entries
        )

    return _evaluate_once(fields, deduplicate)


def _describe_field(field: Column) -> Column:
    text = field["text"]
    type_by_prefix = str_to_map(lit("':string,{:object,[:array,t:boolean,f:boolean"))
    json_type = when(text.isNull(), "null").otherwise(
        coalesce(type_by_prefix[text.substr(1, 1)], lit("number"))
    )
    untagged_text = (
        when(text.startswith("'"), substr(text, lit(2)))
        .when(
            text.startswith("["),
            regexp_replace(
                text,
                f"{_STRING_VALUE_PREFIX_PATTERN}'{_STRING_REMAINDER_PATTERN}",
                "$1$2",
            ),
        )
        .when(~text.startswith("{"), replace(text, lit("Infinity"), lit("1e999")))
    )
    return struct(
        field["field_path"].alias("field_path"),
        json_type.alias("json_type"),
        untagged_text.alias("text"),
    )


def flatten_json_fields(json_object: Column) -> Column:
    """Recursively flatten a JSON object tagged by ``with_types`` into an array of fields. Arrays are not traversed.

    Each field has a dot-separated ``field_path``, a ``json_type`` and a ``text``: the value itself for strings, null
    for nulls and objects, and JSON otherwise. If an object has duplicate keys, the last occurrence is kept.
    """

    def parse_fields(text: Column, prefix: Column) -> Column:
        def to_field(entry: Column) -> Column:
            return struct(
                concat(prefix, entry["key"]).alias("field_path"),
                entry["value"].alias("text"),
            )

        return deduplicate_by_path(
            transform(map_entries(from_json(text, "map<string, string>")), to_field)
        )

    def expand_level(acc: Column, _: Column) -> Column:
        objects = F.filter(acc["level"], lambda field: field["text"].startswith("{"))
        children = transform(
            objects,
            lambda field: parse_fields(
                field["text"], concat(field["field_path"], lit("."))
            ),
        )
        return struct(
            concat(acc["above"], acc["level"]).alias("above"),
            flatten(children).alias("level"),
        )

    empty_fields = array().cast("array<struct<field_path: string, text: string>>")
    initial_state = struct(
        empty_fields.alias("above"), parse_fields(json_object, lit("")).alias("level")
    )
    # The number of opening braces is an upper bound on the nesting depth.
    n_braces = octet_length(json_object) - octet_length(replace(json_object, lit("{")))
    return transform(
        aggregate(array_repeat(lit(0), n_braces), initial_state, expand_level)["above"],
        _describe_field,
    )


def csv_lines(body: ColumnOrName) -> Column:
    """Split a CSV file into an array of non-blank lines, stripping the byte order mark and line endings."""
    text = regexp_replace(coalesce(body, lit("")), r"\A\uFEFF", "")
    return F.filter(split(text, r"\r\n?|\n"), lambda line: line.rlike(r"[^\x00-\x20]"))


def parse_csv_line(line: ColumnOrName, column_names: Iterable[str]) -> Column:
    """Parse a CSV line into a struct of strings, mapping fields by position. Empty and missing fields are null."""
    return from_csv(
        line, ", ".join(f"{name} string" for name in column_names), {"escape": '"'}
    )


def csv_width(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    return (
        regexp_count(regexp_replace(line, _QUOTED_CSV_FIELD_PATTERN, "$1"), lit(","))
        + 1
    )
