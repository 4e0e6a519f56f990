"""Document fingerprints as bottom-k sketches of shingle hashes (Broder, 1997), in built-in functions only."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    flatten,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rollmark.llm.expressions import let, map_sliding_windows

MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """A sketch is the ascending array of the `k` least distinct hashes of a text's word shingles.

    Sets of fewer than `k` shingles are held whole, and all figures on them are exact. Otherwise the standard error
    of a resemblance is at most 0.5 / sqrt(k). Only sketches made with the same settings can be compared.
    """

    k: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """The sketch of a text, in lower case and split at white space.

        A text of fewer words than a shingle is one shingle. A null or blank text has the empty sketch.
        """

        def hashes(words: Column) -> Column:
            shingles = map_sliding_windows(
                words, self.shingle_words, lambda _, run: xxhash64(*run)
            )
            is_short = size(words).between(1, self.shingle_words - 1)
            return when(is_short, array(xxhash64(words))).otherwise(shingles)

        words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
        return self._least(let(words, hashes))

    def merge(self, *sketches: Column) -> Column:
        """The sketch of the union. Parts that overlap by all but one word of a shingle give that of their text."""
        return self._least(flatten(array_compact(array(*sketches))))

    def merge_groups(
        self, parts: DataFrame, by: Sequence[str], sketch: str = "sketch"
    ) -> DataFrame:
        """One merged sketch per group of any size: each task passes on only its `k` least hashes of a group."""
        hashes = parts.select(*by, explode_outer(sketch).alias(sketch)).distinct()
        ranked = hashes.select(
            struct(*by).alias("group"),
            col(sketch).alias("hash"),
            row_number()
            .over(Window.partitionBy(*by).orderBy(asc_nulls_last(sketch)))
            .alias("rank"),
        )
        merged = (
            ranked.filter(col("rank") <= self.k)
            .groupBy("group")
            .agg(collect_list("hash").alias("hashes"))
        )
        return merged.select("group.*", sort_array("hashes").alias(sketch))

    def distinct_shingles(self, sketch: Column) -> Column:
        """An unbiased estimate of the number of distinct shingles, from how low the k-th hash lies."""
        share_below = (array_max(sketch).cast("double") + 2.0**63 + 1) / 2.0**64
        return when(size(sketch) < self.k, size(sketch).cast("double")).otherwise(
            (self.k - 1) / share_below
        )

    def resemblance(self, first: Column, second: Column) -> Column:
        """The estimated Jaccard similarity. Two empty sets are alike and give 1."""
        return self._compare(
            first,
            second,
            lambda n_first, n_second, n_both: n_first + n_second - n_both,
            second,
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of the shingles of `part` that `whole` has too; 1 if `part` is empty.

        It is null if `whole` is so much larger that its sketch covers no hash of `part`.
        """
        return self._compare(part, whole, lambda n_part, n_whole, n_both: n_part, part)

    def _least(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _compare(
        self,
        first: Column,
        second: Column,
        total: Callable[..., Column],
        also_empty: Column,
    ) -> Column:
        """Shared hashes over a total, counted in the range of hashes in which both sketches are complete."""
        ends = [
            when(size(sketch) >= self.k, array_max(sketch))
            for sketch in (first, second)
        ]

        def ratio(limit: Column) -> Column:
            sizes = [
                size(F.filter(sketch, lambda value: value <= limit))
                for sketch in (first, second)
            ]
            return let(
                size(array_intersect(first, second)),
                lambda both: try_divide(both, total(*sizes, both)),
            )

        is_void = (size(first) == 0) & (size(also_empty) == 0)
        return when(is_void, 1.0).otherwise(let(least(*ends, lit(MAX_HASH)), ratio))


def to_hex(sketch: Column) -> Column:
    """A sketch as text, with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(fingerprint: Column) -> Column:
    """The sketch that `to_hex` wrote."""
    digits = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(digits, lambda value: conv(value, 16, -10).cast("long"))
