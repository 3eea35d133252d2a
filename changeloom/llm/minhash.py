"""Document fingerprinting with one-permutation MinHash, using only built-in column functions.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and Zhang, 2012). Each
empty bin follows its own probe sequence until it finds a non-empty bin (optimal densification; Shrivastava, 2017).
Only the lowest b bits of each bin are stored, and the estimate is corrected for random collisions (Li and König,
2010). All computation is per row, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.frames import WORD, let, text_or_empty

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters. Fingerprints are only comparable if they were built with the same config."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit words, with bits up to 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the bit-packed bins of a non-null text as an array of longs, ignoring case and whitespace."""
        word_hashes = F.transform(
            F.regexp_extract_all(F.lower(text), F.lit(WORD), 0),
            lambda word: F.xxhash64(word),
        )
        sorted_hashes = F.sort_array(let(word_hashes, self._shingle_hashes))
        return let(
            let(let(sorted_hashes, self._bin_minima), self._densified), self._packed
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        distance = F.aggregate(
            F.zip_with(left, right, self._unequal_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        bias = 2.0**-self.bits
        return F.when(
            distance.isNotNull(),
            F.greatest(F.lit(0.0), (1 - distance / self.bins - bias) / (1 - bias)),
        )

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        """Return non-negative shingle hashes. A short text is one shingle, as xxhash64 skips out-of-range nulls."""

        def hash_shingle(start: Column) -> Column:
            shingle = (F.get(word_hashes, start + i) for i in range(self.shingle_words))
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            ),
            hash_shingle,
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash. The top bits of a hash are its bin index."""

        def get_bin(value: Column) -> Column:
            return F.shiftright(value, 64 - self.bins.bit_length()).cast("int")

        minima = F.filter(
            sorted_hashes,
            lambda x, i: ~get_bin(x).eqNullSafe(get_bin(F.get(sorted_hashes, i - 1))),
        )
        return let(
            minima,
            lambda values: F.map_from_arrays(F.transform(values, get_bin), values),
        )

    def _densified(self, min_by_bin: Column) -> Column:
        """Return a value for every bin. Empty bins try direct probes, then fall back to all bins in hash order."""

        def fill_bin(minima: Column, empty_bin: Column) -> Column:
            probes = (
                F.pmod(F.hash(empty_bin, F.lit(attempt)), F.lit(self.bins))
                for attempt in range(_DIRECT_PROBES)
            )
            sort_keys = F.transform(
                F.map_keys(min_by_bin),
                lambda i: F.hash(i, empty_bin).cast("long") * self.bins + i,
            )
            fallback_bin = F.pmod(F.array_min(sort_keys), F.lit(self.bins)).cast("int")
            return F.coalesce(
                *(F.get(minima, probe) for probe in (*probes, fallback_bin))
            )

        minima = F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1)),
            lambda i: F.try_element_at(min_by_bin, i),
        )
        return let(
            minima,
            lambda bins: F.transform(
                bins, lambda value, i: F.coalesce(value, fill_bin(bins, i))
            ),
        )

    def _packed(self, values: Column) -> Column:
        """Pack each bin's low bits. Rehashing with the bin index makes bins sharing a value collide independently."""
        bins_per_word = 64 // self.bits

        def get_low_bits(bin_index: Column) -> Column:
            return F.xxhash64(F.get(values, bin_index), bin_index).bitwiseAND(
                2**self.bits - 1
            )

        def pack_word(first_bin: Column) -> Column:
            parts = (
                F.shiftleft(get_low_bits(first_bin + i), i * self.bits)
                for i in range(bins_per_word)
            )
            return reduce(Column.bitwiseOR, parts)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)), pack_word
        )

    def _unequal_bins(self, left: Column, right: Column) -> Column:
        """Count the bins that differ between two packed words by ORing each bin's XOR bits into its lowest bit."""
        diff_bits = left.bitwiseXOR(right)
        folded = reduce(
            Column.bitwiseOR,
            (F.shiftrightunsigned(diff_bits, shift) for shift in range(self.bits)),
        )
        low_bit_mask = (
            -1 if self.bits == 1 else sum(1 << bit for bit in range(0, 64, self.bits))
        )
        return F.bit_count(folded.bitwiseAND(low_bit_mask))


def with_fingerprints(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add a MinHash ``fingerprint`` column computed from the text.

    Null text is treated as empty, and all texts without words share one fingerprint. Rows are processed
    independently, so identical texts and duplicate rows get identical fingerprints.
    """
    return docs.withColumn("fingerprint", config.fingerprint(text_or_empty()))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
