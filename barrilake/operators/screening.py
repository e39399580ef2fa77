"""Row-level validation, where a single list of rules defines both the valid rows and the rejection reasons."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from barrilake.functions.columns import all_of


class ValidationRule(NamedTuple):
    """A row passes if the ``holds`` predicate is true. If it is false or null, the row is rejected with ``reason``."""

    reason: str
    holds: Column


def equals(column: str, value: str, reason: str) -> ValidationRule:
    """Require the column to equal ``value`` exactly. The match is sensitive to case, accents and whitespace."""
    return ValidationRule(reason, col(column) == value)


def starts_with(column: str, prefix: str, reason: str) -> ValidationRule:
    return ValidationRule(reason, col(column).startswith(prefix))


def is_present(column: str, reason: str) -> ValidationRule:
    return ValidationRule(reason, isnotnull(column))


def is_not_placeholder(column: str, placeholder: str, reason: str) -> ValidationRule:
    """Require the column to be neither null nor the placeholder that the source uses for unknown values."""
    return ValidationRule(reason, col(column) != placeholder)


def filter_valid_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(all_of(rule.holds for rule in rules))


def filter_rejected_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that fail any rule, with all their columns and the ``reason`` of the first failed rule."""
    reasons = [when(rule.holds, None).otherwise(rule.reason) for rule in rules]
    return df.withColumn("reason", coalesce(*reasons)).filter(isnotnull("reason"))
