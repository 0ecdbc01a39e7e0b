"""A bit table of hashes: set membership in fixed memory, whatever the size of the set.

It only saves work. Rows whose hash is not marked are surely not in the set and can skip a
join or a shuffle; the others go on to be looked up exactly. A very large set marks most
bits, and then more rows take the exact way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of 2^BITS bits with one marked for each value of the column `hash`."""
    bit = F.shiftrightunsigned("hash", 64 - BITS)
    words = hashes.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits")
    )
    table = np.zeros(1 << (BITS - 5), dtype="<u4")
    rows = words.toPandas()
    table[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint8)


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7)) & 1 == 1


def among(hash_: Column, hashes: DataFrame) -> Column:
    """False where `hash_` is surely no value of the column `hash` of `hashes`."""
    table = bit_table(hashes)

    @F.pandas_udf("boolean")
    def test(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield pd.Series(marked(table, values.to_numpy(dtype=np.int64)))

    return test(hash_)
