"""Working on Arrow batches of texts inside tasks, in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tailgauge.llm.columns import null_to_empty

# So much text is worked on at once, besides one text of any length.
SLICE_BYTES = 4 * 2**20
# Work that sums nothing across texts gains little from large slices, whose arrays take some forty
# times the room of the text.
_MMAP_THRESHOLD_BYTES = 2**20

# What a task may spend on remembering results by word, and roughly what an entry costs.
_MEMO_BYTES = 48 * 2**20
_ENTRY_BYTES = 130
_CHARACTER_BYTES = 4

# The bytes in which the UTF-8 form of a white-space character can end.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()],
)

TextFunction = Callable[[pa.Array], pa.Array]


class TokenizedTexts(NamedTuple):
    """Texts cut into words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def sanitize_utf8(text: Column | str) -> Column:
    """A text that Python can take: never null, and with U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(null_to_empty(text))


def map_texts(
    text: Column | str, start: Callable[[], TextFunction], result_type: str
) -> Column:
    """One result per text. Each task calls ``start`` for the function that handles its slices."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = start()
        for texts in batches:
            for rows in slice_by_bytes(texts, _MMAP_THRESHOLD_BYTES):
                yield compute(texts[rows])
        # The worker outlives the task, and Arrow would keep the freed memory from the next one.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, result_type)(sanitize_utf8(text))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Consecutive stretches of whole texts that each hold about ``limit`` bytes."""
    stretch = np.cumsum(pc.binary_length(texts).to_numpy()) // limit
    return find_runs(stretch)


def find_runs(values: np.ndarray) -> list[slice]:
    """The stretches over which an array keeps its value."""
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(cuts) if end > start]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of a row of sequences starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of a row of sequences, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, without a copy, and the strings' offsets in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of ``raw_bytes``, as large strings or large binaries."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Cut texts at ASCII white space, which is dropped."""
    parts = pc.ascii_split_whitespace(texts)
    filled = pc.greater(pc.binary_length(parts.values), 0)
    offsets = lengths_to_offsets(filled.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    coded = parts.values.filter(filled).dictionary_encode()
    return TokenizedTexts(coded.dictionary, coded.indices.to_numpy(), offsets)


def split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Cut texts before spaces, keeping every byte and never dividing a run of white space."""
    data, offsets = strings_to_buffers(texts)
    is_cut = np.append(data == ord(" "), True)
    is_cut[1:] &= ~_IS_WHITESPACE_END_BYTE[data]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    coded = buffers_to_strings(data, cuts, pa.large_string()).dictionary_encode()
    return TokenizedTexts(
        coded.dictionary, coded.indices.to_numpy(), np.searchsorted(cuts, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same on every machine."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordCache:
    """Results by word, computed in bulk for new words, and forgotten when they grow too large."""

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._compute = compute
        self._known = {}
        self._bytes = 0

    def __call__(self, distinct: pa.Array) -> list:
        if self._bytes > _MEMO_BYTES:
            self._known, self._bytes = {}, 0
        known = self._known
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in words if word not in known]
        known.update(zip(new, self._compute(new), strict=True))
        self._bytes += _ENTRY_BYTES * len(new) + _CHARACTER_BYTES * sum(map(len, new))
        return [known[word] for word in words]
