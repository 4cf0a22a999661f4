"""Numeric column expressions and Arrow/NumPy helpers for array code running on executors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expm1, forall, lit, stddev_pop, when

# Standard deviations below this are too small to divide by, so those channels use a scale of 1.
MIN_DEVIATION = 1e-8
# Exponential scales of the asymmetric penalty, in cycles. Overestimating RUL is penalized more heavily.
EARLY_SCALE = 13
LATE_SCALE = 10


def smooth_l1(error: Column) -> Column:
    """Return the smooth L1 training loss: quadratic for errors within one cycle, linear beyond."""
    return when(F.abs(error) < 1, 0.5 * error * error).otherwise(F.abs(error) - 0.5)


def asymmetric_penalty(error: Column) -> Column:
    """Return the non-negative penalty for an RUL error (predicted minus actual), or infinity on overflow."""
    return expm1(when(error < 0, -error / EARLY_SCALE).otherwise(error / LATE_SCALE))


def exact_mean(column: Column | str) -> Column:
    """Aggregate a column to its mean, with no rounding error for constant input."""
    return when(F.min(column) == F.max(column), F.min(column)).otherwise(avg(column))


def exact_std(column: Column | str) -> Column:
    """Aggregate a column to its population standard deviation, exactly 0 for constant input of any magnitude.

    Merging partial moments can shift their means by one unit in the last place (ULP), which would
    give a large constant a standard deviation above `MIN_DEVIATION`.
    """
    return when(F.min(column) == F.max(column), 0.0).otherwise(stddev_pop(column))


def usable_scale(std: Column) -> Column:
    """Return the standard deviation, or 1 if it is too small to divide by."""
    return when(std < MIN_DEVIATION, 1.0).otherwise(std)


def is_finite_vector(vector: Column | str, size: int) -> Column:
    """Check that an array has exactly `size` elements, none null, NaN or infinite. Never returns null."""
    return coalesce(
        (F.size(vector) == size)
        & forall(vector, lambda value: F.abs(value) < math.inf),
        lit(False),
    )


def to_tensor(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equally shaped, possibly nested lists to a NumPy array."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    shape = [len(values)]
    while pa.types.is_nested(values.type):
        flattened = values.flatten()
        shape.append(len(flattened) // len(values))
        values = flattened
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def from_tensor(tensor: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column with one row per index of its first axis."""
    column = pa.array(tensor.ravel())
    for size in reversed(tensor.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, size, dtype=np.int32), column
        )
    return column


def group_indices_by_value(column: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct value of an Arrow column with its row indices."""
    encoded = column.dictionary_encode()
    codes = encoded.indices.to_numpy()
    for code, value in enumerate(encoded.dictionary.to_pylist()):
        yield value, np.flatnonzero(codes == code)


def window_statistics(windows: np.ndarray) -> list[np.ndarray]:
    """Return the mean, population standard deviation, last value and last-minus-first delta per window and channel."""
    # Subtract the last reading so a constant channel has a standard deviation of exactly 0.
    length = windows.shape[1]
    last_values = windows[:, -1]
    offsets = windows - last_values[:, None]
    mean_offsets = np.full(length, 1 / length) @ offsets
    variances = np.einsum("wtc,wtc->wc", offsets, offsets) / length - mean_offsets**2
    return [
        last_values + mean_offsets,
        np.sqrt(np.maximum(variances, 0)),
        last_values,
        last_values - windows[:, 0],
    ]


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision, leaving all-zero rows unchanged."""
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=vectors, where=norms > 0)
