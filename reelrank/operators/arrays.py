"""Arrow and NumPy conversions and array helpers for use within Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements per intermediate matrix: large enough for efficient BLAS calls, small enough to stay in cache.
CHUNK_CELLS = 1 << 21

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

ArrowColumn = pa.Array | pa.ChunkedArray


def column_to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def ragged(column: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Return the row offsets and flattened values of a list or map column."""
    lists = _to_contiguous_array(column)
    offsets = (
        column_to_numpy(lists.offsets).astype(np.int64)
        if len(lists)
        else np.zeros(1, np.int64)
    )
    return offsets - offsets[0], lists.values[offsets[0] : offsets[-1]]


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and concatenated UTF-8 bytes of a string column."""
    offsets = np.append(0, np.cumsum(column_to_numpy(pc.binary_length(texts))))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    return offsets, np.frombuffer(joined[0].as_py(), np.uint8)


def list_column_to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return column_to_numpy(ragged(column)[1]).reshape(len(column), -1)


def matrix_to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column. Inverse of :func:`list_column_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def pack_matrix(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """Pack each matrix row into a binary value, which Spark copies in bulk instead of converting each element."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(matrix[0].nbytes), len(matrix), buffers)


def unpack_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a matrix. Inverse of :func:`pack_matrix`."""
    rows = column.cast(pa.binary(len(column[0].as_py()))).combine_chunks()
    data = rows.buffers()[1].slice(
        rows.offset * rows.type.byte_width, len(rows) * rows.type.byte_width
    )
    return np.frombuffer(data, dtype).reshape(len(rows), -1)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged column."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate(([0], boundaries, [len(values)]))
        if len(values)
        else np.zeros(1, np.int64)
    )


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the indices where it occurs."""
    order = np.argsort(labels, kind="stable")
    offsets = run_offsets(labels[order])
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield labels[order[start]], order[start:end]


def number_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Return, for each matrix row, the number of identical rows that precede it."""
    labels = column_to_numpy(pack_matrix(matrix).dictionary_encode().indices)
    group_sizes = np.bincount(labels)
    duplicate_ranks = np.empty(len(matrix), np.int64)
    duplicate_ranks[np.argsort(labels, kind="stable")] = concat_ranges(
        np.zeros_like(group_sizes), group_sizes
    )
    return duplicate_ranks


def chunks(table: pa.Table, width: int) -> Iterator[pa.Table]:
    """Yield table slices of about ``CHUNK_CELLS`` matrix elements each, given ``width`` elements per row."""
    rows_per_chunk = max(1, CHUNK_CELLS // max(1, width))
    for start in range(0, len(table), rows_per_chunk):
        yield table.slice(start, rows_per_chunk)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: float
) -> Iterator[pa.Table]:
    """Combine ``batches`` into non-empty tables, flushing once the buffer reaches ``target_bytes`` or input ends."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def find_in_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` found in ``sorted_values``, and their positions in that array."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def seeded_uniform(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate ``width`` uniform values in [0, 1] per id, determined only by the full 64-bit id and the seed."""
    states = splitmix64(ids.astype(np.uint64)) ^ splitmix64(
        np.array([seed % 2**64], np.uint64)
    )
    return (
        splitmix64(
            states[:, None] + GOLDEN_RATIO * np.arange(1, width + 1, dtype=np.uint64)
        )
        / 2.0**64
    )


def _to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as one array, avoiding ``combine_chunks`` where possible.

    ``combine_chunks`` copies even a single chunk, which could be an entire memory-mapped file.
    """
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
