"""A filter that tells, in any task, which keys belong to a large set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28  # 128 kB to 32 MB, whatever the number of keys
_MAP_BITS = 32768  # of each bitmap that bitmap_construct_agg makes


@dataclass
class KeyFilter:
    """Passes every key of the set and few others: one in ``BITS_PER_KEY``, or
    more once the set outgrows ``MOST_BITS``.  Use it to leave work out, and
    decide by an exact join or count afterwards."""

    flags: Broadcast
    bits: int

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter":
        """Filter for the 64-bit hashes in the column ``key``."""
        bits = LEAST_BITS
        while bits < min(MOST_BITS, BITS_PER_KEY * keys.count()):
            bits *= 2
        bit = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
        maps = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("map")).collect()
        flags = np.zeros((bits // _MAP_BITS, _MAP_BITS // 8), np.uint8)
        for row in maps:
            flags[row["part"] - 1] = np.frombuffer(row["map"], np.uint8)
        return cls(keys.sparkSession.sparkContext.broadcast(flags.ravel()), bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key (unsigned 64-bit) passes."""
        bit = keys & np.uint64(self.bits - 1)
        return (self.flags.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
