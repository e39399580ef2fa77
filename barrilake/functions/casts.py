"""Safe casts that return null for invalid values instead of failing the job, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from barrilake.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
DOUBLE_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def cast_string(text: ColumnOrName, target_type: str) -> Column:
    """Cast a string column to ``target_type``.

    Numeric casts ignore surrounding spaces. Integer casts truncate decimals and reject exponents; double casts accept
    both. Literals such as ``NaN``, decimal commas and integer overflow return null.
    """
    text = as_column(text)
    if target_type == "string":
        return text
    if target_type in ("int", "bigint"):
        return when(
            text.rlike(INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(target_type),
        )
    if target_type == "double":
        return when(text.rlike(DOUBLE_PATTERN), text.try_cast(target_type))
    if target_type == "boolean":
        return when(text.isin("true", "false"), text.try_cast(target_type))
    return text.try_cast(target_type)


def safe_cast(value: ColumnOrName, source_type: str, target_type: str) -> Column:
    """Cast a value from ``source_type`` to ``target_type``, returning null on failure."""
    if source_type == "string":
        return cast_string(value, target_type)
    return (
        as_column(value)
        if source_type == target_type
        else as_column(value).try_cast(target_type)
    )
