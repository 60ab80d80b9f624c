"""Schemas of functions that add columns to Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores behind it as tell it from the columns of ``df``."""
    longest = max(map(len, df.columns), default=0)
    return [n if n.lower() not in map(str.lower, df.columns) else n.ljust(longest + 1, "_") for n in names]


def with_fields(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` followed by the fields of ``ddl``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])
