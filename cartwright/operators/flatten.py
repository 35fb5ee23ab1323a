"""Flattening nested records into one column per leaf field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(prefix: list[str], dtype: T.DataType, sep: str) -> list[tuple[list[str], str]]:
    if isinstance(dtype, T.StructType):
        out = []
        for field in dtype.fields:
            out += _leaves(prefix + [field.name], field.dataType, sep)
        return out
    return [(prefix, sep.join(prefix))]


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Open nested structs at any depth into columns named by their path joined with ``sep``.

    Top-level scalar columns come first in input order, then the leaves of each struct column in
    input order. Arrays stay whole, so the row count never changes; a null struct gives null in
    all of its leaves.
    """
    scalars = [f for f in df.schema.fields if not isinstance(f.dataType, T.StructType)]
    structs = [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
    columns: list[Column] = [F.col(f"`{f.name}`") for f in scalars]
    for field in structs:
        for path, name in _leaves([field.name], field.dataType, sep):
            col = F.col(f"`{path[0]}`")
            for part in path[1:]:
                col = col.getField(part)
            columns.append(col.alias(name))
    return df.select(*columns)
