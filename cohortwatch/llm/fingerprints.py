"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in each
bin. Empty bins are filled from non-empty ones by optimal densification (Shrivastava, 2017). Only the low-order
bits of each bin are stored, and the estimate is corrected for chance collisions (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import offsets_to_segment_ids, splitmix64, slice_batches
from cohortwatch.llm.frames import sanitise_text
from cohortwatch.llm.words import hash_shingles

_EMPTY_BIN = np.uint64(2**64 - 1)
_HEX_DIGITS_PER_STEP = 8


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme with ``bins`` values of ``bits`` bits each, over shingles of ``shingle_words`` words.

    Fingerprints are comparable only within one scheme. The default uses 128 bytes, for a standard error below 0.04.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the bins must fill whole 32-bit words"
            )

    def fingerprint(self, column: str) -> Column:
        """Return the fingerprint of a text column as a hexadecimal string.

        The full text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
        forms a single shingle. Null, empty and blank texts all get the fingerprint of the empty set.
        """

        @F.arrow_udf("string")
        def minhash(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            packed = (
                row
                for batch in batches
                for row in self.pack(self.signatures(batch["text"]))
            )
            return pa.array([row.tobytes().hex() for row in packed], pa.string())

        return minhash(sanitise_text(column))

    def likeness(self, left_col: Column, right_col: Column) -> Column:
        """Estimate the Jaccard similarity of two fingerprints, from 0 to 1, or return null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def add_differing_bins(acc: Column, start: Column) -> Column:
            left, right = (
                F.conv(
                    F.substring(fingerprint, start, _HEX_DIGITS_PER_STEP), 16, 10
                ).cast("long")
                for fingerprint in (left_col, right_col)
            )
            return F.aggregate(F.array(left.bitwiseXOR(right)), acc, add_nonzero_bins)

        def add_nonzero_bins(acc: Column, diff_bits: Column) -> Column:
            folded = diff_bits
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(diff_bits, shift))
            return acc + F.bit_count(folded.bitwiseAND(low_bit_mask))

        starts = F.lit(list(range(1, self.bins * self.bits // 4, _HEX_DIGITS_PER_STEP)))
        match_rate = 1 - F.aggregate(starts, F.lit(0), add_differing_bins) / self.bins
        collision_prob = 0.5**self.bits
        similarity = F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )
        return F.when(left_col.isNotNull() & right_col.isNotNull(), similarity)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return a row of ``bins`` values per text: its ``least_hashes``, each rehashed with its bin index.

        Without rehashing, bins densified from the same hash would have perfectly correlated chance collisions.
        """
        return splitmix64(self.least_hashes(texts) + splitmix64(np.arange(self.bins)))

    def least_hashes(self, texts: pa.Array) -> np.ndarray:
        """Return the minimum shingle hash per bin, with empty bins densified. A hash's high bits select its bin."""
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes,
            offsets_to_segment_ids(offsets) * self.bins + self._bin_of(hashes),
            hashes,
        )
        return self._densify(min_hashes.reshape(-1, self.bins))

    def pack(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the low-order bits of each bin into one row of bytes per text."""
        low_bits = signatures.astype(np.uint8) & np.uint8((1 << self.bits) - 1)
        shifts = np.arange(0, 8, self.bits, dtype=np.uint8)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(low_bits), -1, len(shifts)) << shifts, axis=2
        )

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).view(
            np.int64
        )

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill empty bins from non-empty ones. Each bin has its own random probe sequence, shared by all texts."""
        is_filled = min_hashes != _EMPTY_BIN
        rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        probes = np.arange(self.bins)
        while len(rows):
            source_bins = self._bin_of(splitmix64(probes))[bins]
            found = is_filled[rows, source_bins]
            min_hashes[rows[found], bins[found]] = min_hashes[
                rows[found], source_bins[found]
            ]
            rows, bins = rows[~found], bins[~found]
            probes += self.bins
        return min_hashes


def with_fingerprints(documents: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name.

    Rows are processed independently, without a shuffle: duplicates are preserved, ids and other columns may be
    null, and empty input returns an empty result.
    """
    return documents.withColumn("fingerprint", scheme.fingerprint("text"))
