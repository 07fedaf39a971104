"""A small test that keeps most rows out of a join in which they have no partner."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the largest bitmap: 16 MB, whatever the number of keys.
MOST = 1 << 27


def likely_in(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """Return a condition that holds for every value of ``key`` and for few others.

    The values set bits of one bitmap, 16 bits for each key as long as its bound
    allows. With more keys than that it lets more rows through, never fewer.
    """
    bits = min(MOST, max(1 << 15, 1 << (16 * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    parts = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for part, found in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect():
        bitmap[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, dtype=np.uint8)

    def test(hashes: pa.Array) -> pa.Array:
        at = hashes.to_numpy() % bits
        return pa.array((bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda value: F.arrow_udf(test, "boolean")(F.xxhash64(value))
