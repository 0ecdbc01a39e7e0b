"""Vectors of an Arrow batch as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_rows(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the vectors that have `size` components, none null or non-finite."""
    fits = np.flatnonzero(pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = vectors.take(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(fits), size)
    finite = np.isfinite(values).all(axis=1)
    return fits[finite], values[finite]
