"""Utilities for running NumPy code on size-bounded blocks of text inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 2048


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF.

    `func` receives a block of complete texts and must return one value per text. Nulls are passed as empty strings.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in batch_slices(
                pc.binary_length(batch).to_numpy(), BLOCK_BYTES, BLOCK_ROWS
            ):
                yield func(batch[row_slice])

    return arrow_udf(process_batches, return_type)(sanitize_utf8(text))


def apply_model(
    model_func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Run `apply_to_texts` with a broadcast model, loaded once per worker. The model must be bounded in size."""
    broadcast_func = SparkSession.active().sparkContext.broadcast(
        _PickledWithCode(model_func)
    )
    return apply_to_texts(lambda texts: broadcast_func.value(texts), text, return_type)


class _PickledWithCode:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    A plain broadcast would pickle the value's classes by reference, without their code.
    """

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def sanitize_utf8(text: Column) -> Column:
    """Convert nulls to empty strings and replace malformed UTF-8 so that Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def batch_slices(sizes: np.ndarray, max_size: int, max_items: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, each within both limits. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_array(offsets: np.ndarray, values) -> pa.Array:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """Dictionary-encoded words for a block of texts. Text i has vocabulary indices `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def without_empty(self) -> "Words":
        """Return a copy with empty-string words removed."""
        is_nonempty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.ids]
        return Words(
            self.vocabulary,
            self.ids[is_nonempty],
            sizes_to_offsets(is_nonempty)[self.offsets],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    ).without_empty()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which makes every output bit depend on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_hashes(
    words: Words, word_hashes: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Hash the `shingle_size`-word shingle starting at each word. Shingles are truncated at the end of each text."""
    positions = np.arange(len(word_hashes)) + words.owners() * shingle_size
    padded = np.zeros(len(word_hashes) + len(words.offsets) * shingle_size, np.uint64)
    padded[positions] = word_hashes
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[offset : offset + len(window_hashes)]
    return mix64(window_hashes[positions])
