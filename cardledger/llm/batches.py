"""Array helpers for the work inside a task. Each handles many texts at once, in bounded chunks."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

# The multipliers of SplitMix64.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([(1 << 8 * n) - 1 for n in range(9)])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to about ``limit``. No item is cut."""
    before = np.cumsum(sizes) - sizes
    edges = [*run_starts(before // limit), len(sizes)]
    return (slice(start, stop) for start, stop in itertools.pairwise(edges))


def text_slices(
    texts: pa.Array, limit: int = CHUNK_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Runs of texts of about ``limit`` bytes, where each text counts ``row_bytes`` extra."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_size(sizes + row_bytes, limit)


def map_text_batches(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    text: str = "text",
    **chunking: int
) -> Column:
    """A column with one result of ``function`` per text. Bytes that are no UTF-8 read as U+FFFD."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts, **chunking):
                yield function(texts[rows])
        # A worker outlives its task, and would otherwise hold on to its largest batches.
        pa.default_memory_pool().release_unused()

    # Declared thus, the function is not evaluated a second time for a filter on its result.
    return F.arrow_udf(apply, returns).asNondeterministic()(F.make_valid_utf8(text))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive items, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each item's elements; 0 for an item without any."""
    kind = np.int64 if values.dtype == bool else values.dtype
    filled = np.diff(offsets) > 0
    totals = np.zeros(len(filled), kind)
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return totals


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts that ``to_bytes`` would take apart into these arrays."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list per item."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def rows_to_lists(matrix: np.ndarray) -> pa.Array:
    """One list per row of a matrix."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """One struct per element of the equally long fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers, in which every bit depends on every other."""
    mixed = values.view(np.uint64) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more 64-bit value each."""
    mixed = hashes + values.view(np.uint64)
    mixed += _GOLDEN
    mixed *= _MIX_1
    mixed ^= mixed >> 29
    return mixed


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, with A-Z in lower case, and the offsets of each text's words."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    # A space before each text keeps the texts apart; eight at the end can be read as one number.
    spaced = np.insert(data, np.append(offsets[:-1], [len(data)] * 8), 32)
    is_space = (spaced == 32) | (spaced - np.uint8(9) < 5)
    edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    eight_at = np.ndarray(len(spaced) - 7, "<u8", spaced, strides=(1,))

    def hash_of_eight(at: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        eight = eight_at[at] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(eight + bytes_left.view(np.uint64) * _MIX_2)

    hashes = hash_of_eight(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    word = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    rest = hash_of_eight(starts[word] + skipped, lengths[word] - skipped)
    hashes[long] += segment_sums(rest, lengths_to_offsets(further))
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
