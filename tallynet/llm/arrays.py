"""Build Arrow output columns for kernels from flat arrays."""

import numpy as np
import pyarrow as pa

from tallynet.llm.words import ranges


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into consecutive binary values of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract one binary value per byte range. Ranges may overlap."""
    return to_binary_array(data[ranges(starts, ends - starts)], ends - starts)


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte ranges from the strings at ``offsets``. Each range must lie within one string."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    bytes_removed = np.append(0, np.cumsum(ends - starts))[
        np.searchsorted(starts, offsets)
    ]
    return to_binary_array(data[keep_mask], np.diff(offsets - bytes_removed))


def build_struct_lists(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray
) -> pa.Array:
    """Build one list of structs per row. Entries must be sorted by row index."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), entries
    )
