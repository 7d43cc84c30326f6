"""Arrow helpers that use bounded sub-batches to keep task memory independent of input size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SUB_BATCH_BYTES = 2**19
SUB_BATCH_ROWS = 2**11


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def portions(texts: pa.Array, max_bytes: int = SUB_BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`; an oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SUB_BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    texts: Column,
    max_bytes: int = SUB_BATCH_BYTES,
) -> Column:
    """Apply `function` to sub-batches of `texts` as an Arrow UDF. `texts` must have no nulls."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in portions(batch, max_bytes):
                yield function(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it to filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(texts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` to about `target_rows` rows, splitting only between keys."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        while len(keys) > target_rows and keys[target_rows - 1] != keys[-1]:
            split_index = int(np.searchsorted(keys, keys[target_rows - 1], "right"))
            yield pending[:split_index]
            pending = pending[split_index:]
            keys = keys[split_index:]
    if pending is not None and len(pending):
        yield pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of `values` delimited by `offsets`."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` into consecutive segments of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
