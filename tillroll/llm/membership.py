"""A set of 64-bit keys as a bit table of bounded size, to skip rows early.

The table answers "maybe" or "certainly not". It has at most ``MAX_WORDS``
words of 64 bits, however many keys it holds; with more keys it lets more rows
through, and the exact join that follows drops them. So it may be sent to all
executors at any scale, and results never depend on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 20


def bit_table(keys: DataFrame, key: str) -> np.ndarray:
    """The table of the non-null values of ``keys[key]``, a bigint column. ``keys`` is read twice."""
    keys = keys.select(F.col(key).alias("key")).where("key IS NOT NULL")
    size, enough = 1 << 10, min(MAX_WORDS, keys.count())
    while size < enough:
        size *= 2
    word = F.col("key").bitwiseAND(F.lit(size - 1))
    bits = F.expr("shiftleft(1L, CAST(shiftrightunsigned(key, 58) AS INT)) | shiftleft(1L, CAST(shiftrightunsigned(key, 52) & 63 AS INT))")
    found = keys.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits")).toArrow()
    table = np.zeros(size, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def maybe_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the table."""
    bits = (np.uint64(1) << (keys >> np.uint64(58))) | (np.uint64(1) << ((keys >> np.uint64(52)) & np.uint64(63)))
    return table[(keys & np.uint64(len(table) - 1)).astype(np.int64)] & bits == bits
