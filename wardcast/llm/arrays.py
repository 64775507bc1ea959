"""Array helpers for the work inside tasks: bounded slices, ragged ranges and hashed words."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the working arrays of one slice to stay in the processor's cache.
SLICE_BYTES = 1 << 19
PAIRS_PER_BLOCK = 1 << 15

# The constants of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def nth_hash(seeds: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The ``nth`` number, from 0, of the pseudo-random sequence that each seed starts."""
    return mix64(seeds + (nth.astype(np.uint64) + 1) * GOLDEN)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``(owner, nth)`` with ``nth < counts[owner]``, in order."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh ``limit`` at most; a heavier item is a slice of its own."""
    totals = np.concatenate([[0], np.cumsum(weights)])
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(totals, totals[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def iter_index_pairs(stops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All ``(i, j)`` with ``i < j < stops[i]``, a bounded block at a time."""
    counts = np.maximum(stops - np.arange(len(stops)) - 1, 0)
    for part in slices_by_weight(counts, PAIRS_PER_BLOCK):
        owner, nth = ragged_indices(counts[part])
        yield part.start + owner, part.start + owner + 1 + nth


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slices of about ``SLICE_BYTES`` of text, and of a sixteenth as many rows at most."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, SLICE_BYTES
    )


def split_text_arrays(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Arrays of texts cut into ``text_slices``, with nulls as empty texts."""
    for texts in arrays:
        texts = texts.fill_null("")
        yield from (texts[part] for part in text_slices(texts))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into the ``text_slices`` of their column ``text``."""
    for batch in batches:
        yield from (batch[part] for part in text_slices(batch["text"]))


def list_array(values: np.ndarray | pa.Array, counts: Iterable[int]) -> pa.ListArray:
    """``values`` dealt into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def columns_to_numpy(rows: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the ``len(texts) + 1`` offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word between ASCII white space, and the index of its text."""
    words = pc.ascii_split_whitespace(texts)
    data, offsets = utf8_buffers(words.flatten())
    sizes = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return nth_hash(
            eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)],
            bytes_left,
        )

    hashes = chunks(offsets[:-1], sizes)
    long = np.flatnonzero(sizes > 8)
    word, nth = ragged_indices((sizes[long] - 1) // 8)
    word, skipped = long[word], 8 * (nth + 1)
    np.add.at(
        hashes, word, mix64(chunks(offsets[word] + skipped, sizes[word] - skipped))
    )
    owners = np.repeat(
        np.arange(len(texts)), pc.list_value_length(words).fill_null(0).to_numpy()
    )
    return (hashes, owners) if sizes.all() else (hashes[sizes > 0], owners[sizes > 0])
