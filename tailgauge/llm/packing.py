"""Pack words or counts into compressed blobs to avoid shuffling one row per value."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tailgauge.llm.batches import buffers_to_strings, strings_to_buffers


def pack_words(words: pa.Array, slices: list[slice]) -> list[bytes]:
    """Compress each slice of ``words`` into one blob. Words must not contain newlines."""
    data, offsets = strings_to_buffers(pc.binary_replace_slice(words, 0, 0, "\n"))
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(data[offsets[span.start] : offsets[span.stop]]) for span in slices]


def unpack_words(blobs: pa.ChunkedArray) -> pa.DictionaryArray:
    """Decode the words from all blobs, in order, into a dictionary-encoded array."""
    data = np.frombuffer(b"".join([*_decompress_cells(blobs), b"\n"]), np.uint8)
    lines = buffers_to_strings(
        data, np.flatnonzero(data == ord("\n")), pa.large_string()
    )
    encoded = lines.dictionary_encode()
    dictionary = pc.binary_replace_slice(encoded.dictionary, 0, 1, "").cast(pa.string())
    return pa.DictionaryArray.from_arrays(encoded.indices, dictionary)


def pack_numbers(matrix: np.ndarray, slices: list[slice]) -> list[bytes]:
    """Compress each column slice of an integer matrix into one blob.

    A blob starts with the byte width (how many of each value's eight bytes are used), followed by
    that many byte planes, least significant first.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    matrix = np.ascontiguousarray(matrix, "<i8")
    byte_width = (int(matrix.view("<u8").max(initial=1)).bit_length() + 7) // 8
    planes = (
        matrix[..., None].view(np.uint8)[..., :byte_width].transpose(2, 0, 1).copy()
    )
    return [
        compress(bytes([byte_width]) + planes[..., span].tobytes()) for span in slices
    ]


def unpack_numbers(blobs: pa.ChunkedArray, num_rows: int) -> np.ndarray:
    """Decode the matrix in each blob and concatenate them column-wise."""

    def decode_matrix(data: bytes) -> np.ndarray:
        planes = np.frombuffer(data, np.uint8)[1:].reshape(data[0], num_rows, -1)
        return sum(
            plane.astype(np.int64) << 8 * byte_index
            for byte_index, plane in enumerate(planes)
        )

    return np.hstack([decode_matrix(data) for data in _decompress_cells(blobs)])


def _decompress_cells(blobs: pa.ChunkedArray) -> Iterator[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(blob.as_py()) for blob in blobs)
