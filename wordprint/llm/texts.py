"""Vectorized word splitting and hashing over Arrow string arrays, for use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import StructType

from wordprint.functions.arrays import lengths_to_offsets, ranges

# Arrays are processed in chunks of about this size to bound task memory usage.
CHUNK_SIZE = 2**21
# Fixed size added per row, so that chunks of empty texts are bounded too.
_ROW_OVERHEAD = 64
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few chunks, unless the session already sets a limit.

    The default is 64 MB, which both the executor and the Python worker would hold in memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * CHUNK_SIZE)


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks sized by bytes (strings) or elements (lists), never splitting a single value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_SIZE)) + 1
    for start, stop in pairwise([0, *boundaries, len(values)]):
        yield values[start:stop]
    # Python workers are reused across tasks and would otherwise retain their peak memory usage.
    pa.default_memory_pool().release_unused()


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches at the ``iter_chunks`` boundaries of ``column``."""
    for batch in batches:
        start = 0
        for chunk in iter_chunks(batch[column]):
            yield batch.slice(start, len(chunk))
            start += len(chunk)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` per chunk. ``func`` must preserve array length."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(func, iter_chunks(values))

    return arrow_udf(apply, return_type)


def with_text_features(
    df: DataFrame, column: str, func: Callable[[pa.Array], list], schema: str
) -> DataFrame:
    """Add the columns in the DDL ``schema``, computed by ``func`` from the texts in ``column``.

    ``func`` must return one array per field. Null texts are passed to it as empty strings.
    """
    limit_arrow_batch_size(df.sparkSession)
    names = StructType.fromDDL(schema).names
    features_udf = chunked_udf(
        lambda texts: pa.StructArray.from_arrays(func(texts), names), schema
    )
    features = features_udf(coalesce(col(column), lit("")))
    return df.withColumns({name: features[name] for name in names})


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list, given the flattened integer or boolean values and the list lengths."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def filter_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Keep the list elements selected by ``mask``, a boolean array over the flattened values."""
    if mask.all():
        return lists
    return build_list_array(
        lists.flatten().filter(mask), sum_lists(mask, list_lengths(lists))
    )


def concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists, combining ``group_sizes[i]`` of them into output ``i``."""
    return build_list_array(
        lists.flatten(), sum_lists(list_lengths(lists), group_sizes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and each value's byte length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    return filter_lists(tokens, pc.binary_length(tokens.flatten()).to_numpy() > 0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its 8-byte blocks."""
    data, n_bytes = flatten_bytes(strings)
    starts = lengths_to_offsets(n_bytes)[:-1]
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        masked_blocks = blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return combine_hashes(n_remaining.view(np.uint64), masked_blocks)

    hashes = hash_blocks(starts, n_bytes)
    multi_block_ids = np.flatnonzero(n_bytes > 8)
    n_extra_blocks = (n_bytes[multi_block_ids] - 1) // 8
    string_ids = np.repeat(multi_block_ids, n_extra_blocks)
    block_offsets = 8 * ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        string_ids,
        hash_blocks(
            starts[string_ids] + block_offsets, n_bytes[string_ids] - block_offsets
        ),
    )
    return hashes


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash ordered pairs of 64-bit values using the SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` consecutive values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def hash_last_axis(values: np.ndarray) -> np.ndarray:
    """Hash an integer array along its last axis."""
    hashes = np.ones(values.shape[:-1], np.uint64)
    for column in np.moveaxis(values, -1, 0):
        hashes = combine_hashes(hashes, column.astype(np.uint64))
    return hashes
