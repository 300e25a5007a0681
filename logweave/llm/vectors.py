"""Vectors as whole numbers, so that distances and products are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole(vector: Column | str, scale: int, limit: int) -> Column:
    """Components as ``floor(scale * x)``; those beyond ``limit`` on either side count as that limit."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(limit)), F.lit(-limit)).cast("int"))


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """Arrays of one length as the rows of a matrix of longs."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(rows, -1) if rows else np.zeros((0, 0), np.int64)
