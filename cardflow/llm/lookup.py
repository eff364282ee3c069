"""Looking up values by key where a few keys may hold a large share of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with over 1 / HOT_PARTS of all rows is hot, so there are fewer hot keys than this.
HOT_PARTS = 1000


def look_up(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``values``, which has each ``key`` once and in ``n`` the number of rows with it.

    The few hot keys are sent to every task, so their rows stay where they are;
    only the others are shuffled. Both tables are read twice and should be
    written ones. Rows whose key is null or not in ``values`` are left out.
    """
    total = values.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") * HOT_PARTS > total
    hot, rest = F.broadcast(values.where(is_hot).drop("n")), values.where(~is_hot).drop("n")
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(rest, key))


def place_filter(places: DataFrame, bits: int) -> np.ndarray:
    """A bit for each of 2**bits places, set where column ``place`` holds its number.

    It has the same size for any number of rows, so it can be sent to all tasks
    to leave out most rows that a join would drop.
    """
    place = places.select(F.shiftright("place", 6).cast("int").alias("at"), (F.col("place") % 64).cast("int").alias("bit"))
    words = place.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    filled = np.zeros(1 << bits - 6, np.int64)
    filled[words["at"].to_numpy()] = words["bits"].to_numpy()
    return filled.view(np.uint8)


def is_set(filled: np.ndarray, place: int | np.ndarray) -> bool | np.ndarray:
    """Whether the filter has the bit of each place."""
    return filled[place >> 3] >> (place & 7) & 1 == 1
