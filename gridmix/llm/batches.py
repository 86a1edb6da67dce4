"""Utilities for processing an Arrow text column in bounded-size slices within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 21


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` without splitting a text. Nulls become empty strings."""
    offsets = segment_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    slice_starts = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1)).tolist()
    for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
        yield texts[start:end].fill_null("")
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield ``(other_columns, texts)`` for each slice of the ``text`` column."""
    for batch in batches:
        other_columns = batch.drop_columns("text")
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            yield other_columns.slice(offset, len(texts)), texts
            offset += len(texts)


def append_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets delimiting each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``byte_view``."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(lengths.sum()) - np.repeat(segment_offsets(lengths), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(lengths)[non_empty], dtype=sums.dtype
    )
    return sums
