"""Outlines encode each word as one letter, so Spark can compare texts without fetching or aligning them.

Equal words map to the same letter, so the edit distance between outlines is a lower bound on the word-level edit
distance. The outlines compared here share both their first seed and their last seed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    exists,
    length,
    lit,
    repeat,
    replace,
    reverse,
    sequence,
    split,
    struct,
    substring,
    when,
)

from rollmark.llm.expressions import let
from rollmark.llm.seeds import hash_words

FIRST_LETTER = ord("0")


def hashes_to_letter_indices(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to an index in the 64-letter alphabet."""
    return word_hashes >> 58


def outlines(texts: pa.Array) -> pa.Array:
    """Encode each full text as an outline."""
    hashes, offsets = hash_words(texts)
    letters = hashes_to_letter_indices(hashes).astype(np.uint8) + FIRST_LETTER
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)
    )


def letter_bitmask(outline: Column) -> Column:
    """Return a 64-bit mask of the letters present in an outline."""

    def set_bit(mask: Column, letter: Column) -> Column:
        return mask.bitwiseOR(
            call_function(
                "shiftleft", lit(1).cast("long"), F.ascii(letter) - FIRST_LETTER
            )
        )

    return aggregate(split(outline, ""), lit(0).cast("long"), set_bit)


def _starts_with_repeated_word(outline: Column, seed_words: int) -> Column:
    return outline.startswith(repeat(substring(outline, 1, 1), seed_words))


def strip_repeated_ends(outline: Column, seed_words: int) -> Column:
    """Remove every occurrence of a letter if the outline's first or last seed consists only of that letter.

    An alignment can absorb any number of these repeats. Removing a letter from both outlines never increases their
    edit distance.
    """
    stripped = outline
    for side in (outline, reverse(outline)):
        stripped = replace(
            stripped,
            when(
                _starts_with_repeated_word(side, seed_words), substring(side, 1, 1)
            ).otherwise(""),
        )
    return stripped


def _count_first_run_seeds(
    left: Column, right: Column, seed_words: int, max_words: int
) -> Column:
    """Count the seeds in the first run of any alignment, using binary search to find the common prefix."""

    def extend_prefix(prefix_len: Column, stride: Column) -> Column:
        next_len = prefix_len + stride
        return when(
            substring(left, 1, next_len) == substring(right, 1, next_len), next_len
        ).otherwise(prefix_len)

    strides = lit([1 << power for power in reversed(range(max_words.bit_length()))])
    n_seeds = aggregate(strides, lit(0), extend_prefix) - seed_words + 1
    return when(_starts_with_repeated_word(left, seed_words), 1).otherwise(n_seeds)


def may_share_inner_seed(
    left: Column, right: Column, seed_words: int, max_words: int
) -> Column:
    """Check whether an alignment of two outlines of at most `max_words` can have a run between its first and last."""
    margins = struct(
        _count_first_run_seeds(left, right, seed_words, max_words).alias("head"),
        _count_first_run_seeds(
            reverse(left), reverse(right), seed_words, max_words
        ).alias("tail"),
    )

    def has_inner_match(query: Column, target: Column, margin: Column) -> Column:
        # Cast to binary for constant-time indexing; indexing a string requires scanning its characters.
        query, target = query.cast("binary"), target.cast("binary")
        first = margin["head"] + 1
        last = length(query) - seed_words + 1 - margin["tail"]
        found = exists(
            sequence(first, last),
            lambda pos: target.contains(substring(query, pos, seed_words)),
        )
        return (first <= last) & found

    return let(
        margins,
        lambda margin: has_inner_match(left, right, margin)
        | has_inner_match(right, left, margin),
    )
