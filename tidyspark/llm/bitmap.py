"""A set of 64-bit hashes in bounded memory, with which tasks leave out rows early."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 bits for each hash, and at most 2**29 (64 MB).
BITS_FOR_EACH, LEAST_BITS, MOST_BITS = 16, 1 << 16, 1 << 29


def bits_for(hashes: int) -> int:
    """The size of a bitmap for so many hashes."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_FOR_EACH * hashes).bit_length()))


class Bitmap:
    """A set of hashes that may hold a few others too. The leading bits of the hashes must be evenly spread."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - (bits.bit_length() - 1))
        self.bytes = np.zeros(bits // 8, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return (self.bytes[(at >> np.uint64(3)).astype(np.intp)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def with_all(self, hashes: DataFrame) -> Bitmap:
        """Add the only column of ``hashes``. Spark sets the bits of each 8 bytes; at most all of them reach the driver."""
        place = F.shiftrightunsigned(hashes.columns[0], int(self.shift))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
        found = hashes.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        joined = Bitmap(8 * len(self.bytes))
        joined.bytes = self.bytes.copy()
        joined.bytes.view("<i8")[found["at"].to_numpy()] |= found["bits"].to_numpy()
        return joined


def may_be_in(table: DataFrame, key: str) -> Column:
    """Whether the ``key`` of a row occurs in the stored ``table``; a few other rows pass too.

    Rows that fail need no shuffle to be joined with the table.
    """
    hashed = F.xxhash64(key)
    known = table.sparkSession.sparkContext.broadcast(Bitmap(bits_for(table.count())).with_all(table.select(hashed.alias("hash"))))

    @F.arrow_udf("boolean")
    def has(hashes: pa.Array) -> pa.Array:
        return pa.array(known.value.has(hashes.to_numpy().view(np.uint64)))

    return has(hashed)
