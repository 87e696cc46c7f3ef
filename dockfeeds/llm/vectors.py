"""What the jobs on embedding vectors share: which vectors are usable, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for a vector with entries that are all finite numbers; false for null and empty ones."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
