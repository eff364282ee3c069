"""Reports by hour, merchant, city, state and weekday.

Each report is one conditional aggregation over the successful non-fraud rows
and the fraud rows together: a single shuffle on the report key, with partial
aggregation before it, so a key holding a large share of the rows is reduced
on the map side and never lands whole on one task. Fraud counts are matched
to their key inside that aggregation, not by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.datetime import day_name, hour_of_day
from cardflow.operators.populations import DateRange, fraud_rows, ok_rows, vnd_amount
from cardflow.schema import BIG_AMOUNT_VND

# VND amounts are summed exactly as decimals, so totals do not depend on row
# order or partitioning, then returned as double. Four places (1/10000 VND)
# keep every amount's decimal value while dropping the binary noise of the
# double it is stored as.
SUM_DECIMAL = "decimal(24,4)"

# Report keys: the hour is derived from the time text, the others are columns.
DIMENSIONS = ("hour", "merchant_name", "merchant_city", "merchant_state")

# The published table each dimension report becomes.
DIMENSION_TABLES = {
    "hour": "df_hour",
    "merchant_name": "df_merchant",
    "merchant_city": "df_city",
    "merchant_state": "df_state",
}


def dimension_key(key: str) -> Column:
    """How a report key is derived from a stored row."""
    if key not in DIMENSIONS:
        raise ValueError(f"unknown report key {key!r}; expected one of {DIMENSIONS}")
    return hour_of_day("time") if key == "hour" else F.col(key)


def exact_sum(column: str | Column) -> Column:
    """Sum of a double column, nulls ignored; 0.0 when empty. Exact and order independent below 10^20."""
    values = F.col(column) if isinstance(column, str) else column
    exact = values.try_cast(SUM_DECIMAL)
    total = F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))
    # Amounts too large for the decimal are added as doubles.
    return total + F.coalesce(F.sum(F.when(exact.isNull(), values)), F.lit(0.0))


def fraud_rate(fraud: Column, ok: Column) -> Column:
    """fraud / (ok + fraud) * 100, and 0.0 when there is no fraud."""
    return F.when(fraud == 0, F.lit(0.0)).otherwise(fraud / (ok + fraud) * 100)


def _threshold(threshold: float | Column | None) -> Column:
    if isinstance(threshold, Column):
        return threshold
    return F.lit(threshold).cast("double")


def dimension_report(
    store: DataFrame,
    fraud_store: DataFrame,
    key: str,
    rng: DateRange,
    threshold: float | Column | None = BIG_AMOUNT_VND,
) -> DataFrame:
    """Per key: OK volume and VND value, fraud rate and count of large OK payments.

    Keys with no OK row are absent even when they have fraud; null keys count
    nowhere. ``threshold`` is compared strictly; a null threshold counts nothing.
    The hour report has no value column.
    """
    key_expr = dimension_key(key)
    ok = ok_rows(store, rng).select(
        key_expr.alias(key), vnd_amount().alias("amount_vnd"), F.lit(True).alias("is_ok")
    )
    fr = fraud_rows(fraud_store, rng).select(
        key_expr.alias(key), F.lit(None).cast("double").alias("amount_vnd"), F.lit(False).alias("is_ok")
    )
    rows = ok.unionByName(fr).where(F.col(key).isNotNull())
    limit = _threshold(threshold)
    agg = rows.groupBy(key).agg(
        F.count_if(F.col("is_ok")).alias("transaction_count"),
        exact_sum("amount_vnd").alias("sum_amount"),
        F.count_if(F.col("is_ok") & (F.col("amount_vnd") > limit)).alias("count_big_amount"),
        F.count_if(~F.col("is_ok")).alias("fraud_count"),
    ).where(F.col("transaction_count") > 0)
    rate = fraud_rate(F.col("fraud_count"), F.col("transaction_count")).alias("fraud_rate")
    if key == "hour":
        return agg.select(key, "transaction_count", rate, "count_big_amount")
    return agg.select(key, "transaction_count", "sum_amount", rate, "count_big_amount")


def day_of_week_report(store: DataFrame, rng: DateRange) -> DataFrame:
    """Per weekday name: OK volume and VND value. Fraud is not considered."""
    ok = ok_rows(store, rng).select(
        day_name("transaction_date").alias("day_of_week"), vnd_amount().alias("amount_vnd")
    )
    return ok.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum("amount_vnd").alias("sum_amount"),
    )


def top_fraud_rate(merchant_report: DataFrame, k: int = 20) -> DataFrame:
    """The k merchants with the highest fraud rate, ranked 1..k.

    Ties are broken by volume (higher first), then by merchant name. Each task
    keeps its own top k before a single merge, so only k rows per task move.
    """
    order = [F.desc("fraud_rate"), F.desc("transaction_count"), F.asc("merchant_name")]
    top = merchant_report.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "merchant_name", "transaction_count", "sum_amount", "fraud_rate", "count_big_amount"
    )
