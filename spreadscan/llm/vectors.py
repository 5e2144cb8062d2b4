"""Vectors of whole numbers, and their rows as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components as whole numbers, floor(factor * x); null if a component or the vector is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers; short rows end in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy().astype(np.float64)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def number_lists(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column with one list for each row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
