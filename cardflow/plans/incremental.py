"""The six cumulative reports kept up to date from newly stored rows.

Each run reads only the files that reached the stores since the last one and
reduces their rows to counts per report key and day. These counts add up, so
the reports for any run date come from the stored counts alone, and a late row
with an old date counts as if it had always been there.

The files already read are noted in a stream checkpoint. Counts are stored
under the number of the micro-batch they come from: a run that stopped before
noting a batch reads it again and its counts replace the earlier ones.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.datetime import day_name, hour_of_day
from cardflow.operators import users
from cardflow.operators.populations import DateRange, vnd_amount
from cardflow.operators.reports import DIMENSION_TABLES, SUM_DECIMAL, fraud_rate
from cardflow.schema import BIG_AMOUNT_VND, LABEL_FRAUD, LABEL_NON_FRAUD, STORE_DATA, STORE_FRAUD, STORE_SCHEMA
from cardflow.session import materialize, run_id
from cardflow.sources.tables import finished_runs

# What rows are counted by, besides the day. The weekday follows from the day alone.
KEYS = ["hour", "merchant_name", "merchant_city", "merchant_state", "user"]
COUNTS = ["ok_rows", "big_rows", "fraud_rows", "amount_rows", "error_rows"]
# Batches that may wait before their counts are merged into one set.
MOST_BATCHES = 30


def daily_counts(rows: DataFrame) -> DataFrame:
    """Counts of stored rows (with ``store``) per day and report key.

    ``key`` names the key column and ``value`` holds its text; key 'day' counts
    all rows of a day. Rows that no report uses are left out.
    """
    label, ok = F.col("is_fraud"), F.col("errors").isNull()
    is_nf = (F.col("store") == STORE_DATA) & (label == LABEL_NON_FRAUD)
    is_fraud = (F.col("store") == STORE_FRAUD) & (label == LABEL_FRAUD)
    used = rows.where((is_nf | is_fraud) & F.col("transaction_date").isNotNull()).select(
        "transaction_date", hour_of_day("time").cast("string").alias("hour"), *KEYS[1:], is_nf.alias("nf"), (is_nf & ok).alias("ok"), vnd_amount().alias("amount")
    )
    sets = [["transaction_date"], *(["transaction_date", key] for key in KEYS)]
    nf, ok, amount = F.col("nf"), F.col("ok"), F.col("amount")
    exact = F.when(ok, amount).try_cast(SUM_DECIMAL)
    grouped = used.groupingSets([[F.col(c) for c in s] for s in sets], "transaction_date", *KEYS).agg(
        F.grouping_id().alias("gid"),
        F.count_if(ok).alias("ok_rows"),
        F.count_if(ok & (amount > BIG_AMOUNT_VND)).alias("big_rows"),
        F.count_if(~nf).alias("fraud_rows"),
        F.count_if(nf & amount.isNotNull()).alias("amount_rows"),
        F.count_if(nf & ~ok).alias("error_rows"),
        F.coalesce(F.sum(exact), F.lit(0)).cast("decimal(34,4)").alias("sum_exact"),
        F.coalesce(F.sum(F.when(ok & exact.isNull(), amount)), F.lit(0.0)).alias("sum_huge"),
    )
    name = F.lit("day")
    for i, key in enumerate(reversed(KEYS)):  # the bit of the one key that a row is grouped by is 0
        name = F.when(F.col("gid").bitwiseAND(F.lit(1 << i)) == 0, key).otherwise(name)
    return grouped.select(name.alias("key"), F.coalesce(*KEYS).alias("value"), "transaction_date", *COUNTS, "sum_exact", "sum_huge").where("key = 'day' or value is not null")


def merge_counts(counts: DataFrame) -> DataFrame:
    """One row per key, value and day."""
    sums = [F.sum(c).alias(c) for c in COUNTS]
    return counts.groupBy("key", "value", "transaction_date").agg(*sums, F.sum("sum_exact").cast("decimal(34,4)").alias("sum_exact"), F.sum("sum_huge").alias("sum_huge"))


def _batch(path: str) -> int:
    return int(re.search(r"/(?:batch|merged)=(\d+)/", path).group(1))


def _counted(spark: SparkSession, root: str) -> tuple[str | None, dict[int, str]]:
    """The newest merged set of counts, and the counts of each later batch; of repeated writes the last one."""
    merged = max(finished_runs(spark, f"{root}/merged=*"), key=_batch, default=None)
    last = _batch(merged) if merged else -1
    return merged, {_batch(p): p for p in finished_runs(spark, f"{root}/batch=*") if _batch(p) > last}


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """All counts stored so far."""
    merged, batches = _counted(spark, root)
    schema = daily_counts(spark.createDataFrame([], STORE_SCHEMA).withColumn("store", F.lit(""))).schema
    paths = [*([merged] if merged else []), *batches.values()]
    # The folder names say when counts were written; they are no columns.
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths) if paths else spark.createDataFrame([], schema)


def update_counts(spark: SparkSession, data: str, fraud: str, base: str) -> None:
    """Count the rows of files that reached the store folders since the last run. Running again counts nothing twice."""
    root = f"{base.rstrip('/')}/counts"

    def arriving(path: str, store: str) -> DataFrame:
        return spark.readStream.schema(STORE_SCHEMA).parquet(path).withColumn("store", F.lit(store))

    def count(rows: DataFrame, batch: int) -> None:
        daily_counts(rows).sortWithinPartitions("key").write.parquet(f"{root}/batch={batch}/{run_id()}")

    rows = arriving(data, STORE_DATA).unionByName(arriving(fraud, STORE_FRAUD))
    writer = rows.writeStream.foreachBatch(count).option("checkpointLocation", f"{base.rstrip('/')}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    batches = _counted(spark, root)[1]
    if len(batches) > MOST_BATCHES:
        merge_counts(read_counts(spark, root)).sortWithinPartitions("key").write.parquet(f"{root}/merged={max(batches)}/{run_id()}")


def _amount() -> Column:
    return (F.sum("sum_exact").cast("double") + F.sum("sum_huge")).alias("sum_amount")


def reports_from_counts(counts: DataFrame, rng: DateRange) -> dict[str, DataFrame]:
    """The six reports by table name, over the days of ``rng``."""
    counts = counts.where(rng.contains())
    daily = counts.where("key = 'user'").groupBy(F.col("value").alias("user"), "transaction_date").agg(*[F.sum(c).alias(c) for c in ("amount_rows", "error_rows", "fraud_rows")])
    built = {"df_user": users.user_report(materialize(users.metrics_from_daily(daily)))}
    rate = fraud_rate(F.col("fraud"), F.col("transaction_count")).alias("fraud_rate")
    for key, table in DIMENSION_TABLES.items():
        value = F.col("value").cast("int") if key == "hour" else F.col("value")
        totals = counts.where(F.col("key") == key).groupBy(value.alias(key)).agg(
            F.sum("ok_rows").alias("transaction_count"), _amount(), F.sum("fraud_rows").alias("fraud"), F.sum("big_rows").alias("count_big_amount")
        )
        shown = [key, "transaction_count", *(["sum_amount"] if key != "hour" else []), rate, "count_big_amount"]
        built[table] = totals.where("transaction_count > 0").select(*shown)
    days = counts.where("key = 'day'").groupBy(day_name("transaction_date").alias("day_of_week"))
    built["df_day_of_week"] = days.agg(F.sum("ok_rows").alias("transaction_count"), _amount()).where("transaction_count > 0")
    return built
