"""Executor-side conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lists_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    flat_values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat_values.reshape(len(vectors), -1 if len(vectors) else 0)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    sizes = pc.list_value_length(lists)
    return (sizes.fill_null(0) if sizes.null_count else sizes).to_numpy()


def pack_lists(lists: pa.Array, dtype: np.dtype | type) -> pa.Array:
    """Pack each numeric list into one binary value, which Spark copies in bulk rather than per element."""
    flat_values = pc.list_flatten(lists).to_numpy().astype(dtype)
    offsets = (
        np.append(0, list_sizes(lists).cumsum(dtype=np.int64)) * flat_values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat_values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def is_packed(values: pa.Array) -> bool:
    """Return whether a column holds binary values from :func:`pack_lists` rather than lists."""
    return values.type in (pa.binary(), pa.large_binary())


def unpack_lists(values: pa.Array, dtype: np.dtype | type) -> pa.Array:
    """Unpack the output of :func:`pack_lists`. A list column is returned unchanged."""
    if not is_packed(values):
        return values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        "i4" if values.type == pa.binary() else "i8",
        values.offset + len(values) + 1,
    )
    offsets = (
        offsets[values.offset :].astype(np.int64)
        >> np.dtype(dtype).itemsize.bit_length() - 1
    )
    return pa.LargeListArray.from_arrays(
        pa.array(offsets), np.frombuffer(data or b"", dtype, offsets[-1])
    )


def to_cell(column: pa.Array) -> pa.Array:
    """Serialize an entire column to a single binary value in Arrow IPC format."""
    batch = pa.record_batch([column], ["column"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return pa.array([sink.getvalue().to_pybytes()])


def from_cell(cell: pa.Scalar) -> pa.Array:
    """Deserialize a column serialized by :func:`to_cell`."""
    return pa.ipc.open_stream(cell.as_py()).read_next_batch()[0]


def sum_rows_by_index(matrix: np.ndarray, index_lists: pa.Array) -> np.ndarray:
    """Sum the matrix rows selected by each index list, vectorizing over lists of equal length."""
    row_indices = index_lists.flatten().to_numpy()
    sizes = list_sizes(index_lists)
    order = np.argsort(sizes.astype(np.min_scalar_type(sizes.max())), kind="stable")
    starts = sizes.cumsum() - sizes
    sums = np.empty((len(sizes), matrix.shape[1]))
    for size_group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        positions = np.arange(sizes[size_group[0]])[:, None] + starts[size_group]
        sums[size_group] = matrix.take(row_indices.take(positions), axis=0).sum(axis=0)
    return sums


def scatter_add_rows(
    totals: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    repeats: np.ndarray | int = 1,
) -> None:
    """Scatter-add ``values`` into ``totals`` in place, applying each row to the next ``repeats`` row ``indices``."""
    indices = indices.astype(np.intp)
    width = values.shape[1]
    # Pack two columns into each complex number to halve the number of scattered writes.
    pairs = np.zeros((len(values), width + width % 2))
    sums = np.zeros(((width + 1) // 2, len(totals)), complex)
    pairs[:, :width] = values
    for pair_sums, pair in zip(sums, pairs.view(complex).T):
        np.add.at(pair_sums, indices, pair.repeat(repeats))
    totals += sums.T.copy().view(float)[:, :width]
