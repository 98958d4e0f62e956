"""Joins from a large fact to a small dimension.

A dimension is broadcast only after its size is measured: its row count
times the schema's row width must stay under a byte bound. Beyond the bound
the join is left to a shuffle join, where adaptive execution still splits
skewed keys. The fact side is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in estimated bytes, that is sent whole to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


# Bytes assumed per value of each type when sizing a dimension.
TYPE_WIDTH = {"string": 32, "int": 4, "bigint": 8, "double": 8, "float": 4, "boolean": 1, "date": 4, "timestamp": 8}


def row_width(df: DataFrame) -> int:
    return sum(TYPE_WIDTH.get(f.dataType.simpleString(), 64) for f in df.schema.fields)


def estimated_bytes(df: DataFrame) -> int:
    """Row count times the schema's row width (one small job)."""
    return df.count() * max(row_width(df), 1)


def bounded_broadcast(dim: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``dim`` marked for broadcast when its measured size is within ``max_bytes``."""
    return F.broadcast(dim) if estimated_bytes(dim) <= max_bytes else dim
