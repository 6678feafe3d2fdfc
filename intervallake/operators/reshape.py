"""Reshaping: flattening nested records and selecting columns by name pattern."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_paths(schema: T.StructType, path: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """The keys that lead to each field that is no struct itself."""
    for field in schema.fields:
        here = path + (field.name,)
        if isinstance(field.dataType, T.StructType):
            yield from leaf_paths(field.dataType, here)
        else:
            yield here


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """One column per leaf of nested structs, named parent<sep>child; lists stay as they are.

    Absent keys are already NULL in a struct, so they stay NULL.  Names that
    collide after joining fail, instead of one silently shadowing the other.
    """
    cols: list[Column] = []
    names: list[str] = []
    for path in leaf_paths(df.schema):
        col = F.col(f"`{path[0]}`")
        for part in path[1:]:
            col = col.getField(part)
        names.append(sep.join(path))
        cols.append(col.alias(names[-1]))
    if len(set(names)) != len(names):
        raise ValueError(f"flattened names collide: {names}")
    return df.select(*cols)


def columns_matching(df: DataFrame, prefix: str | None = None,
                     contains: str | None = None) -> list[str]:
    """Names of the columns that start with ``prefix`` and/or contain ``contains``."""
    return [c for c in df.columns
            if (prefix is None or c.startswith(prefix)) and (contains is None or contains in c)]


def cast_columns(df: DataFrame, names: Sequence[str], fn) -> DataFrame:
    """Apply a column function to each named column in one projection."""
    return df.withColumns({n: fn(F.col(f"`{n}`")) for n in names})
