"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa

from afterward.session import register_module_by_value

register_module_by_value(__name__)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists with ``width`` numbers each, as one matrix row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Cut a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
