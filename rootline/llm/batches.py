"""Utilities for reading Arrow text batches as bytes, words and byte n-grams in bounded-size chunks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of context bytes before an n-gram's last byte. With the leading marker, this fills 64 bits.
MAX_ORDER = 6

_GRAMS_AT_ONCE = 1 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each has at most ``size`` bytes of ``text``, or a single row."""
    for batch in batches:
        _, offsets = get_text_buffers(batch["text"])
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the text offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with each text's offsets into it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_word), lengths_to_offsets(
        segment_sums(is_word, tokens.offsets.to_numpy())
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to boundary offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning zero for empty segments. The offsets must span all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any ``[start, end)`` interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    (transitions,) = (padded[1:] != padded[:-1]).nonzero()
    return transitions[::2], transitions[1::2]


def eight_byte_windows(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of each sliding eight-byte window as a big-endian uint64."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=1)


def truncate_grams(grams: np.ndarray, order: int) -> np.ndarray:
    """Truncate n-grams to their last byte and the ``order`` bytes preceding it."""
    marker = 1 << 8 * (order + 1)
    return grams & (marker - 1) | marker


def byte_grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of n-grams, one n-gram per byte, with each text's offsets into the chunk.

    An n-gram is packed into an integer whose base-256 digits are a marker 1, up to ``order`` preceding bytes
    of the same text, and the byte itself, so ``gram >> 8`` is the byte's context.
    """
    data, offsets = get_text_buffers(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    for start in range(0, len(data), _GRAMS_AT_ONCE):
        grams = truncate_grams(
            eight_byte_windows(padded[start : start + _GRAMS_AT_ONCE + 7]), order
        ).view(np.int64)
        for context_length in reversed(range(order)):
            prefix_indices = offsets + (context_length - start)
            prefix_indices = prefix_indices[
                (prefix_indices >= 0) & (prefix_indices < len(grams))
            ]
            grams[prefix_indices] = truncate_grams(
                grams[prefix_indices], context_length
            )
        yield grams, np.clip(offsets - start, 0, len(grams))


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts, len(unique_keys)).astype(np.int64)
