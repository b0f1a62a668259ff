"""Serialise numeric arrays as binary blobs in a DataFrame column.

Spark transfers a blob as raw bytes, whereas it converts and encodes an array element by element.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ledgerspark.llm.arrays import lengths_to_offsets

BLOB_DDL = "struct<is_compressed: boolean, bytes: binary>"

# Smaller blobs stay uncompressed, which avoids per-blob work for arrays with many short rows.
_MIN_COMPRESSION_BYTES = 1024


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each row of a ragged array to bytes. The values may themselves be matrix rows."""
    values = np.ascontiguousarray(values)
    byte_offsets = (np.asarray(offsets) * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode_blobs(
    values: np.ndarray, offsets: np.ndarray, planes: int = 1
) -> pa.StructArray:
    """Encode each row of a ragged array as a ``BLOB_DDL`` struct.

    Set ``planes`` to the item size in bytes to byte-shuffle the values before compression. This
    works well for sorted values, which share their high bytes but never repeat.
    """
    blobs, compress = (
        to_binary_array(values, offsets),
        zstandard.ZstdCompressor(level=1).compress,
    )
    should_compress = pc.greater_equal(pc.binary_length(blobs), _MIN_COMPRESSION_BYTES)
    compressed = [
        compress(
            np.frombuffer(blob.as_buffer(), np.uint8).reshape(-1, planes).T.ravel()
        )
        for blob in blobs.filter(should_compress)
    ]
    blobs = pc.replace_with_mask(
        blobs, should_compress, pa.array(compressed, pa.binary())
    )
    return pa.StructArray.from_arrays(
        [should_compress, blobs], ["is_compressed", "bytes"]
    )


def decode_blobs(
    column: pa.Array | pa.ChunkedArray, dtype: type, planes: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of blobs into a flat array of values and its row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    is_compressed, blobs = column.flatten()
    decompress = zstandard.ZstdDecompressor().decompress
    parts = blobs.to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(blobs).to_numpy().copy()
    for row in np.flatnonzero(is_compressed.to_numpy(zero_copy_only=False)):
        parts[row] = (
            np.frombuffer(decompress(parts[row]), np.uint8)
            .reshape(planes, -1)
            .T.ravel()
        )
        sizes[row] = len(parts[row])
    return (
        np.frombuffer(b"".join(parts), dtype),
        lengths_to_offsets(sizes) // np.dtype(dtype).itemsize,
    )
