"""Monthly figures of both stores: their health, and the table behind the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.datetime import assemble_date
from cardflow.operators.populations import DateRange, fraud_rows, ok_rows, vnd_amount
from cardflow.operators.reports import exact_sum, fraud_rate
from cardflow.plans.compact import distinct_transactions
from cardflow.schema import LABEL_FRAUD, LABEL_NON_FRAUD, RATE_FALLBACK, RATE_NO_USD_ROW, STORE_DATA

RATE_ERROR = 1e-9

LEVELS = {"all": [], "state": ["merchant_state"], "city": ["merchant_state", "merchant_city"]}


def store_health(stores: DataFrame) -> DataFrame:
    """Per store and month, rows with a wrong label or date, with one amount only, valued at a stand-in rate, or repeated.

    ``stores`` are labelled store rows. Undated rows form a month of their own.
    """
    right = F.when(F.col("store") == STORE_DATA, LABEL_NON_FRAUD).otherwise(LABEL_FRAUD)
    usd, vnd = F.col("amount"), F.col("amount_vnd")
    stand_in = F.lit(False)
    for rate in (RATE_NO_USD_ROW, RATE_FALLBACK):
        stand_in |= F.abs(vnd - usd * rate) <= F.abs(usd * rate) * RATE_ERROR
    checks = {
        "wrong_label": ~F.col("is_fraud").eqNullSafe(right),
        "wrong_date": ~F.col("transaction_date").eqNullSafe(assemble_date("year", "month", "day")),
        "lone_amount": usd.isNull() != vnd.isNull(),
        "default_rate": F.coalesce((usd != 0) & stand_in, F.lit(False)),
    }
    # The rows' own month is part of the checks, so the day it starts on has another name until then.
    rows = distinct_transactions(stores).withColumn("first_day", F.trunc("transaction_date", "month"))
    counts = [F.coalesce(F.sum(F.when(check, F.col("copies"))), F.lit(0)).alias(name) for name, check in checks.items()]
    return rows.groupBy("store", F.col("first_day").alias("month")).agg(F.sum("copies").alias("row_count"), *counts, (F.sum("copies") - F.count("*")).alias("repeated_rows"))


def monthly_dashboard(store: DataFrame, fraud_store: DataFrame, rng: DateRange) -> DataFrame:
    """Volume, value, fraud and active card holders per month, in total, per state and per city.

    Rows are first reduced to one per month, place and user, so that the users
    of a level are counted exactly without a row for each transaction.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    ok = ok_rows(store, rng).select(month, "merchant_state", "merchant_city", "user", F.lit(1).alias("ok"), vnd_amount().alias("vnd"))
    fr = fraud_rows(fraud_store, rng).select(month, "merchant_state", "merchant_city", "user", F.lit(0).alias("ok"), F.lit(None).cast("double").alias("vnd"))
    places = ["month", "merchant_state", "merchant_city", "user"]
    users = ok.unionByName(fr).groupBy(*places).agg(F.sum("ok").alias("ok"), (F.count("*") - F.sum("ok")).alias("fraud"), exact_sum("vnd").alias("vnd"))
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in places[1:3]]) for level, kept in LEVELS.items()]))
    key = ["level", "month", "merchant_state", "merchant_city"]
    spread = users.select("month", "user", "ok", "fraud", "vnd", levels.alias("l")).select("month", "user", "ok", "fraud", "vnd", "l.*")
    per_user = spread.groupBy(*key, "user").agg(F.sum("ok").alias("ok"), F.sum("fraud").alias("fraud"), exact_sum("vnd").alias("vnd"))
    totals = per_user.groupBy(*key).agg(F.sum("ok").alias("transaction_count"), exact_sum("vnd").alias("sum_amount"), F.sum("fraud").alias("fraud_count"), F.count("user").alias("user_count"))
    rate = fraud_rate(F.col("fraud_count"), F.col("transaction_count")).alias("fraud_rate")
    return totals.select(*key, "transaction_count", "sum_amount", "fraud_count", rate, "user_count")
