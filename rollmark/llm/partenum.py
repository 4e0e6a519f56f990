"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of word shingles.

Sets that meet the Jaccard threshold have a bounded symmetric difference. For each band of set sizes, the shingle hash
space is partitioned into groups of three parts. Each pair of parts in a group yields one signature: the hash of the
set's elements in those parts. A single differing element leaves one of its group's signatures unchanged, so similar
sets are guaranteed to share a signature when the number of groups exceeds half the number of differences.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollmark.llm.blocks import mix64, shingle_hashes, split_words

PARTS_PER_GROUP = 3
SUBSETS = np.array(list(combinations(range(PARTS_PER_GROUP), PARTS_PER_GROUP - 1)))
# Using more groups than the guarantee requires lets each set drop its sparsest signatures, which many sets would share.
GROUPS_PER_DIFFERENCE = 0.625
PARITY_WORDS = 16


def parities(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap with one bit per hash bucket, set if the bucket holds an odd number of shingles.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes, Teodoro and Melo, 2020).
    """
    n_bits = 64 * PARITY_WORDS
    counts = np.bincount((shingles >> 32).view(np.int64) % n_bits, minlength=n_bits)
    return np.packbits(counts & 1).view(np.uint64)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme under which two shingle sets are similar if 100 * |intersection| >= `percent` * |union|."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie between 1 and 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text after lowercasing ASCII letters.

        A non-blank text with fewer than `shingle_words` words yields a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = shingle_hashes(words, words.hashes(), self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            shingles = np.sort(
                hashes[start : max(end - self.shingle_words + 1, min(start + 1, end))]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Compute signatures such that every similar set shares at least one. An empty set has none.

        A pair matches in the size band of its smaller set; band b covers the sizes with bit length b.
        """
        min_match_size = -(-len(shingles) * self.percent // 100)
        bands = range(
            max(min_match_size.bit_length(), 1), len(shingles).bit_length() + 1
        )
        return np.concatenate(
            [shingles[:0], *(self._in_band(shingles, band) for band in bands)]
        )

    def _max_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _in_band(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return enough of a set's smallest signatures in `band` that the allowed differences cannot change them all.

        This is prefix filtering: only mismatched signatures sort before the smallest one that two sets share, so both
        keep it. The high bits encode the element count, so rarer signatures that cover more elements sort first.
        """
        max_size = (1 << band) - 1
        n_parts = (
            int(self._max_differences(max_size) * GROUPS_PER_DIFFERENCE) + 1
        ) * PARTS_PER_GROUP
        part_ids = (shingles % np.uint64(n_parts)).view(np.int64)
        part_hashes = mix64(
            np.arange(band << 32, (band << 32) + n_parts, dtype=np.uint64)
        )
        np.add.at(part_hashes, part_ids, shingles)

        sizes = (
            np.bincount(part_ids, minlength=n_parts)
            .reshape(-1, PARTS_PER_GROUP)
            .T[SUBSETS]
            .sum(axis=1)
        )
        hashes = part_hashes.reshape(-1, PARTS_PER_GROUP).T[SUBSETS].sum(axis=1)
        signatures = np.maximum(31 - sizes, 0).view(np.uint64) << 59 | hashes >> 5

        # It takes one difference to change a group's smallest signature, and a second to change all of them.
        cutoffs = np.concatenate([signatures.min(axis=0), signatures.max(axis=0)])
        max_differences = self._max_differences(min(len(shingles), max_size))
        return signatures[
            signatures <= np.partition(cutoffs, max_differences)[max_differences]
        ]
