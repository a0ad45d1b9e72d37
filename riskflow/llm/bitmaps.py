"""Sets of 64-bit hashes as bitmaps of fixed size, to filter rows in tasks before an exact step.

A bitmap holds every hash that was put in and some that were not.  The more
hashes, the more of the others pass; a filter then saves less work, and the
exact step after it still decides.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, as a power of two: 16 MB.
POWER = 27


def broadcast_bitmap(hashes: DataFrame) -> Broadcast:
    """The long column ``hash`` as a bitmap; at most the bitmap's own size reaches Spark's driver."""
    bit = F.shiftrightunsigned("hash", 64 - POWER)
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    cells = hashes.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(flag).alias("bits")).toArrow()
    bitmap = np.zeros(1 << POWER - 6, np.int64)
    bitmap[cells["at"].to_numpy()] = cells["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap.tobytes())


def may_hold(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Whether the bitmap may hold each hash."""
    bit = hashes >> np.uint64(64 - POWER)
    cells = np.frombuffer(bitmap.value, np.uint64)
    return (cells[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
