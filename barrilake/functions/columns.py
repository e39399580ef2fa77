"""Column aliasing helpers and null- and NaN-aware predicates."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this predicate is pushed down to Parquet."""
    return all_of(map(isnotnull, columns))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(number: ColumnOrName) -> Column:
    """Return true if the number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def is_positive(number: ColumnOrName) -> Column:
    """Return true if the number is finite and greater than 0."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def clamp(number: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the number to the range from ``low`` to ``high``. Null input returns ``low``."""
    return least(greatest(number, lit(low)), lit(high))
