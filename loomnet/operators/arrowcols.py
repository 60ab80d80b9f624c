"""Conversions between Arrow list columns and NumPy matrices inside Arrow batch functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def list_to_matrix(arr: pa.Array, width: int, dtype=np.float64) -> np.ndarray:
    """A list column whose rows all hold ``width`` values → an (n, width) matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, width), dtype=dtype)
    offsets = arr.offsets.to_numpy()
    values = arr.values.to_numpy(zero_copy_only=False)
    start = offsets[0]
    flat = values[start:start + n * width]
    return np.asarray(flat, dtype=dtype).reshape(n, width)


def matrix_to_list(m: np.ndarray, value_type=pa.float64()) -> pa.Array:
    """An (n, k) matrix → a list column of n rows of k values."""
    n = m.shape[0]
    k = int(np.prod(m.shape[1:])) if m.ndim > 1 else 1
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32), pa.int32())
    values = pa.array(np.ascontiguousarray(m).reshape(-1), value_type)
    return pa.ListArray.from_arrays(offsets, values)


def chunks(n: int, size: int):
    for start in range(0, n, size):
        yield start, min(n, start + size)


def matrix_to_binary(m: np.ndarray) -> pa.Array:
    """Each row of an (n, k) matrix as one binary value: k bytes if all cells are whole numbers
    from 0 to 255, else k float32 numbers."""
    with np.errstate(invalid="ignore"):
        small = m.astype(np.uint8)
    m = np.ascontiguousarray(small if (small == m).all() else m.astype(np.float32))
    n = m.shape[0]
    width = m.itemsize * (m.size // n if n else 0)
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32) if n else np.zeros(1, np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets.buffers()[1], pa.py_buffer(m.tobytes())])


def binary_to_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """Inverse of ``matrix_to_binary``: rows of ``width`` values, widened to float64."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    out = np.empty((len(arr), width))
    if len(arr) == 0:
        return out
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int32)[arr.offset: arr.offset + len(arr) + 1]
    data = np.frombuffer(arr.buffers()[2], dtype=np.uint8)
    wide = np.diff(offsets) > width
    cuts = [0, *(np.flatnonzero(wide[1:] != wide[:-1]) + 1).tolist(), len(arr)]
    for a, b in zip(cuts, cuts[1:]):  # rows that were stored in the same way
        out[a:b] = data[offsets[a]: offsets[b]].view(np.float32 if wide[a] else np.uint8).reshape(b - a, width)
    return out
