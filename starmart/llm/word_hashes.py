"""64-bit hashes of word sequences, and a filter of fixed size that holds many of them.

The filter only saves work: it lets every hash through that was put in and some others besides, more of them the
fuller it is. What passes is always checked by an exact join.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.udf import ship_by_value

ship_by_value(__name__)

FILTER_BITS = 26        # the filter has 2 ** FILTER_BITS bits, 8 MB
PART_BITS = 15          # bits of one part of it, as Spark's bitmap function builds them
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))   # A to Z in lower case, other bytes as they are
WORDS_REMEMBERED = 500_000


class WordHashes(dict):
    """Hashes by word, each computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbours in an array of word hashes."""
    runs = max(0, len(words) - size + 1)
    total = np.full(runs, size, np.uint64)
    for n in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[n:n + runs]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return total ^ (total >> np.uint64(29))


def collect_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter, as bytes, of all hashes in a long ``column``; its size does not depend on how many there are."""
    place = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    parts = (hashes.groupBy(F.shiftright(place, PART_BITS).alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << PART_BITS) - 1))).alias("bits")).collect())
    bits = np.zeros((1 << (FILTER_BITS - PART_BITS), 1 << (PART_BITS - 3)), np.uint8)
    for row in parts:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each hash."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
