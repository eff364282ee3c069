"""Per card holder activity and risk: the user report and the metrics behind it.

Rows are first reduced to one row per (user, day) with partial aggregation, so
even a card holder with a large share of all rows becomes at most one row per
calendar day before the per-user window. The 7-day rolling count is a range
window over those daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.populations import DateRange, fraud_rows, non_fraud_rows, vnd_amount
from cardflow.schema import HIGH_VOLUME_7D, ROLLING_DAYS


def daily_activity(store: DataFrame, fraud_store: DataFrame | None, rng: DateRange) -> DataFrame:
    """One row per (user, transaction_date) with NF rows, NF rows with an amount,
    NF rows with an error, and FR rows (none when ``fraud_store`` is None).
    Null users are left out."""
    nf = non_fraud_rows(store, rng).select(
        "user",
        "transaction_date",
        F.lit(True).alias("is_nf"),
        vnd_amount().isNotNull().alias("has_amount"),
        F.col("errors").isNotNull().alias("has_error"),
    )
    rows = nf
    if fraud_store is not None:
        fr = fraud_rows(fraud_store, rng).select(
            "user",
            "transaction_date",
            F.lit(False).alias("is_nf"),
            F.lit(False).alias("has_amount"),
            F.lit(False).alias("has_error"),
        )
        rows = nf.unionByName(fr)
    rows = rows.where(F.col("user").isNotNull())
    return rows.groupBy("user", "transaction_date").agg(
        F.count_if(F.col("is_nf")).alias("nf_rows"),
        F.count_if(F.col("is_nf") & F.col("has_amount")).alias("amount_rows"),
        F.count_if(F.col("is_nf") & F.col("has_error")).alias("error_rows"),
        F.count_if(~F.col("is_nf")).alias("fraud_rows"),
    )


def _with_rolling(daily: DataFrame) -> DataFrame:
    window = (
        Window.partitionBy("user")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-(ROLLING_DAYS - 1), 0)
    )
    return daily.withColumn("transactions_in_7d", F.sum("amount_rows").over(window))


def rolling_count_7d(store: DataFrame, rng: DateRange) -> DataFrame:
    """For each user and day with NF rows: NF rows with an amount in that day and the six before."""
    daily = daily_activity(store, None, rng)
    return _with_rolling(daily).select(
        "user", "transaction_date", F.col("transactions_in_7d").cast("bigint")
    )


def user_risk_metrics(store: DataFrame, fraud_store: DataFrame, rng: DateRange) -> DataFrame:
    """Per user with NF or FR rows: errored NF rows, FR rows and the peak 7-day NF count."""
    return metrics_from_daily(daily_activity(store, fraud_store, rng))


def metrics_from_daily(daily: DataFrame) -> DataFrame:
    """Per-user metrics from daily rows (user, transaction_date, amount_rows, error_rows, fraud_rows)."""
    rolled = _with_rolling(daily)
    return rolled.groupBy("user").agg(
        F.sum("error_rows").cast("bigint").alias("error_count"),
        F.sum("fraud_rows").cast("bigint").alias("fraud_count"),
        F.coalesce(F.max("transactions_in_7d"), F.lit(0)).cast("bigint").alias("current_transactions_7d"),
    )


def user_metric_means(metrics: DataFrame) -> DataFrame:
    """Number of users and the mean error and fraud counts over all of them."""
    return metrics.agg(
        F.count(F.lit(1)).alias("user_count"),
        F.avg("error_count").alias("avg_error_count"),
        F.avg("fraud_count").alias("avg_fraud_count"),
    )


def user_report(metrics: DataFrame) -> DataFrame:
    """Peak 7-day activity, the high-volume flag, and errors / fraud above the all-user mean.

    The two means are scalar subqueries over the same metrics, so no cross
    join is needed. Pass checkpointed metrics (``cardflow.session.materialize``)
    so the subqueries and the flags read one small table instead of each
    recomputing the metrics from the stores.
    """
    avg_error = metrics.agg(F.avg("error_count")).scalar()
    avg_fraud = metrics.agg(F.avg("fraud_count")).scalar()
    return metrics.select(
        "user",
        "current_transactions_7d",
        (F.col("current_transactions_7d") >= HIGH_VOLUME_7D).alias("is_high_volume_7d"),
        (F.col("error_count") > avg_error).alias("error_beyond_avg"),
        (F.col("fraud_count") > avg_fraud).alias("fraud_beyond_avg"),
    )


def fraud_only_users(store: DataFrame, fraud_store: DataFrame, rng: DateRange) -> DataFrame:
    """Users with FR rows and no NF row in the range, with their FR row count."""
    nf = non_fraud_rows(store, rng).select("user", F.lit(True).alias("is_nf"))
    fr = fraud_rows(fraud_store, rng).select("user", F.lit(False).alias("is_nf"))
    per_user = (
        nf.unionByName(fr)
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.count_if(F.col("is_nf")).alias("nf_rows"),
            F.count_if(~F.col("is_nf")).alias("fraud_count"),
        )
    )
    return per_user.where(F.col("nf_rows") == 0).select("user", "fraud_count")
