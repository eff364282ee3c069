"""All six reports from one scan of the stores.

Publishing the daily reports reads both stores once: the rows of the range
are aggregated with one grouping set per report key (hour, merchant, city,
state, weekday) plus (user, day) for the activity window, in a single
shuffle with partial aggregation before it. The aggregated result, one row per
key and per active user-day, is checkpointed and every report is cut from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.datetime import day_name, hour_of_day
from cardflow.operators import users
from cardflow.operators.populations import DateRange, fraud_rows, non_fraud_rows, vnd_amount
from cardflow.operators.reports import DIMENSION_TABLES, exact_sum, fraud_rate
from cardflow.schema import BIG_AMOUNT_VND
from cardflow.session import job_folder, materialize

# Grouping columns, and the grouping sets: one per report key, and user-day.
KEYS = [
    "hour",
    "merchant_name",
    "merchant_city",
    "merchant_state",
    "day_of_week",
    "user",
    "transaction_date",
]
SETS = {
    "hour": ["hour"],
    "merchant_name": ["merchant_name"],
    "merchant_city": ["merchant_city"],
    "merchant_state": ["merchant_state"],
    "day_of_week": ["day_of_week"],
    "user_day": ["user", "transaction_date"],
}


def _grouping_id(columns: list[str]) -> int:
    """Spark's grouping_id of a set: one bit per grouping column not in the set."""
    return sum(1 << (len(KEYS) - 1 - i) for i, c in enumerate(KEYS) if c not in columns)


def _report_rows(store: DataFrame, fraud_store: DataFrame, rng: DateRange) -> DataFrame:
    keys = [
        hour_of_day("time").alias("hour"),
        F.col("merchant_name"),
        F.col("merchant_city"),
        F.col("merchant_state"),
        day_name("transaction_date").alias("day_of_week"),
        F.col("user"),
        F.col("transaction_date"),
    ]
    nf = non_fraud_rows(store, rng).select(
        *keys,
        vnd_amount().alias("amount_vnd"),
        F.lit(True).alias("is_nf"),
        F.col("errors").isNull().alias("is_ok"),
    )
    fr = fraud_rows(fraud_store, rng).select(
        *keys,
        F.lit(None).cast("double").alias("amount_vnd"),
        F.lit(False).alias("is_nf"),
        F.lit(False).alias("is_ok"),
    )
    return nf.unionByName(fr)


def aggregate_once(
    store: DataFrame,
    fraud_store: DataFrame,
    rng: DateRange,
    threshold: float | Column | None = BIG_AMOUNT_VND,
) -> DataFrame:
    """One row per report key and per active (user, day), with every count the reports use."""
    limit = threshold if isinstance(threshold, Column) else F.lit(threshold).cast("double")
    ok, nf, amount = F.col("is_ok"), F.col("is_nf"), F.col("amount_vnd")
    grouped = _report_rows(store, fraud_store, rng).groupingSets(list(SETS.values()), *KEYS)
    return grouped.agg(
        F.grouping_id().alias("gid"),
        F.count_if(ok).alias("ok_rows"),
        exact_sum(F.when(ok, amount)).alias("sum_amount"),
        F.count_if(ok & (amount > limit)).alias("big_rows"),
        F.count_if(~nf).alias("fraud_rows"),
        F.count_if(nf).alias("nf_rows"),
        F.count_if(nf & amount.isNotNull()).alias("amount_rows"),
        F.count_if(nf & ~ok).alias("error_rows"),
    )


def _of_set(aggregated: DataFrame, name: str) -> DataFrame:
    return aggregated.where(F.col("gid") == _grouping_id(SETS[name]))


def _dimension(aggregated: DataFrame, key: str) -> DataFrame:
    rows = _of_set(aggregated, key).where(F.col(key).isNotNull() & (F.col("ok_rows") > 0))
    rate = fraud_rate(F.col("fraud_rows"), F.col("ok_rows")).alias("fraud_rate")
    count = F.col("ok_rows").alias("transaction_count")
    big = F.col("big_rows").alias("count_big_amount")
    if key == "hour":
        return rows.select(key, count, rate, big)
    return rows.select(key, count, "sum_amount", rate, big)


def all_reports(
    store: DataFrame,
    fraud_store: DataFrame,
    rng: DateRange,
    threshold: float | Column | None = BIG_AMOUNT_VND,
) -> dict[str, DataFrame]:
    """The six reports by table name, all cut from one written aggregation.

    It is stored by grouping set, so each report reads only its own rows.
    """
    spark = store.sparkSession
    path = job_folder(spark, "report_aggregate")
    combined = aggregate_once(store, fraud_store, rng, threshold)
    combined.write.partitionBy("gid").parquet(path)
    aggregated = spark.read.schema(combined.schema).parquet(path)
    daily = _of_set(aggregated, "user_day").where(F.col("user").isNotNull())
    metrics = materialize(users.metrics_from_daily(daily))
    built = {"df_user": users.user_report(metrics)}
    for key, table in DIMENSION_TABLES.items():
        built[table] = _dimension(aggregated, key)
    weekdays = _of_set(aggregated, "day_of_week").where(F.col("ok_rows") > 0)
    built["df_day_of_week"] = weekdays.select(
        "day_of_week", F.col("ok_rows").alias("transaction_count"), "sum_amount"
    )
    return built
