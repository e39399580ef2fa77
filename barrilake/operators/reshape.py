"""Schema transformations: rename and cast columns, flatten structs, and union DataFrames with different schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barrilake.functions.casts import safe_cast


class ColumnMapping(NamedTuple):
    """Maps the column ``source`` to the output column ``name`` with data type ``kind``."""

    source: str
    name: str
    kind: str = "string"


class LeafField(NamedTuple):
    """A top-level column or nested field that is not itself a struct."""

    path: tuple[str, ...]
    kind: str

    @property
    def name(self) -> str:
        return ".".join(self.path)

    @property
    def selector(self) -> str:
        """The backtick-quoted path, safe to select even if names contain special characters."""
        return ".".join(map(_quote_identifier, self.path))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def standardize_columns(
    df: DataFrame, mappings: Iterable[ColumnMapping], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename, cast and reorder columns in one projection, appending the ``keep`` columns. Invalid values become null."""
    source_types = dict(df.dtypes)
    mappings = [
        *mappings,
        *(ColumnMapping(name, name, source_types[name]) for name in keep),
    ]
    cast_exprs = (
        safe_cast(
            _quote_identifier(mapping.source),
            source_types[mapping.source],
            mapping.kind,
        )
        for mapping in mappings
    )
    return df.select(*cast_exprs).toDF(*(mapping.name for mapping in mappings))


def move_columns_to_front(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the front."""
    return df.select(*names, *(name for name in df.columns if name not in names))


def leaves(schema: StructType, parent_path: tuple[str, ...] = ()) -> list[LeafField]:
    """Recursively list the leaf fields of a schema, in order. Arrays and maps are treated as leaves."""
    leaf_fields = []
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            leaf_fields += leaves(field.dataType, path)
        else:
            leaf_fields.append(LeafField(path, field.dataType.simpleString()))
    return leaf_fields


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten every struct into one column per field. A null struct yields null in each of its columns."""
    leaf_fields = leaves(df.schema)
    return df.select(*(leaf.selector for leaf in leaf_fields)).toDF(
        *(separator.join(leaf.path) for leaf in leaf_fields)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns and struct fields are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(
    dfs_by_name: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Apply ``union_all``, prepending a ``label_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
