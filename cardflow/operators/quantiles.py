"""Large-payment thresholds taken as quantiles of successful VND amounts.

The exact quantile (linear interpolation between the two neighbouring order
statistics) is found without sorting or collecting the values: approximate
quantiles pick pivots around the wanted rank, and exact counts prove one of
them right or narrow the values to those between them. Each round is a
distributed aggregation; only pivots and counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators.populations import DateRange, ok_rows, vnd_amount

# Accuracy of the approximate quantiles that choose the pivots (rank error 1/accuracy).
PIVOT_ACCURACY = 100_000
THRESHOLD_SCHEMA = T.StructType([T.StructField("threshold", T.DoubleType(), True)])


def ok_amounts(store: DataFrame, rng: DateRange) -> DataFrame:
    """Non-null VND amounts of the successful non-fraud rows in the range (column ``v``)."""
    values = ok_rows(store, rng).select(vnd_amount().alias("v"))
    return values.where(F.col("v").isNotNull())


def _value_at(values: DataFrame, rank: int, n: int) -> tuple[float, int]:
    """The value at ``rank`` (0-based, ascending) of ``n`` values, and how many values are not above it.

    Counts prove the result: fewer than rank + 1 values lie below it and at
    least as many at or below. Each round takes approximate quantiles of the
    values still possible, close around the rank, and counts the values under
    and at them. Values on the wrong side drop out, and with them at least one
    distinct value, so the search always ends.
    """
    low, high, below, size = None, None, 0, n
    margin = 2.0 / PIVOT_ACCURACY
    while True:
        inside = values
        if low is not None:
            inside = inside.where(F.col("v") > F.lit(low))
        if high is not None:
            inside = inside.where(F.col("v") < F.lit(high))
        at = (rank - below + 0.5) / size
        fractions = [max(0.0, at - margin), at, min(1.0, at + margin)]
        pivots = sorted(set(inside.agg(F.percentile_approx("v", fractions, PIVOT_ACCURACY)).first()[0]))
        under = [c for p in pivots for c in (F.count_if(F.col("v") < F.lit(p)), F.count_if(F.col("v") <= F.lit(p)))]
        counts = inside.agg(*under).first()
        start, end = below, below + size
        for i, pivot in enumerate(pivots):
            less, upto = start + counts[2 * i], start + counts[2 * i + 1]
            if less <= rank < upto:
                return pivot, upto
            if upto <= rank:
                low, below = pivot, upto
            else:
                high, end = pivot, less
                break
        size = end - below


def exact_quantile(values: DataFrame, q: float) -> float | None:
    """Quantile ``q`` of column ``v``: x(i) + (p - i)(x(i+1) - x(i)) with p = q(n - 1), i = floor(p).

    None when there are no values.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError(f"quantile must be within [0, 1], got {q}")
    # The rounds all read the same single column: keep it on the executors
    # (memory, spilling to disk) instead of scanning the store each round.
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_quantile(values, q)
    finally:
        values.unpersist()


def _exact_quantile(values: DataFrame, q: float) -> float | None:
    n = values.count()
    if n == 0:
        return None
    p = q * (n - 1)
    i = min(math.floor(p), n - 1)
    value, upto = _value_at(values, i, n)
    if p == i or i + 1 < upto:
        return value
    above = values.where(F.col("v") > F.lit(value)).agg(F.min("v")).first()[0]
    return value + (p - i) * (above - value)


def approx_quantile(values: DataFrame, q: float, rank_error: float = 0.001) -> DataFrame:
    """One row: a value of ``v`` whose rank is within ``rank_error`` x n of q x n (null if none).

    One aggregation with a mergeable sketch per task; memory does not grow with n.
    """
    accuracy = max(10_000, math.ceil(10.0 / rank_error))
    return values.agg(F.percentile_approx("v", q, accuracy).alias("threshold"))


def threshold_frame(spark: SparkSession, threshold: float | None) -> DataFrame:
    """A one-row frame holding a computed threshold."""
    return spark.createDataFrame([(threshold,)], THRESHOLD_SCHEMA)
