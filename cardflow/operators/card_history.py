"""What happened to a card over time: bursts of activity, purchases before a fraud, and trial payments.

A card is a user and one of that user's card numbers. Each job first cuts a
card's history into stretches of fixed length, so that no task holds all rows
of a busy card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.populations import vnd_amount
from cardflow.operators.reports import SUM_DECIMAL, exact_sum
from cardflow.plans.compact import distinct_transactions
from cardflow.schema import BIG_AMOUNT_VND, LABEL_FRAUD, LABEL_NON_FRAUD, STORE_FRAUD

CARD = ["user", "card"]
BURST_MINUTES = 60
TEST_AMOUNT_VND = 50_000
TEST_DAYS = 7
TEST_PAYMENTS = 2

_TIME = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?\z"


def moment() -> Column:
    """Seconds from 1970 to a row's date and time; null if either is missing or no time of day. Missing seconds are 0."""
    hours, minutes, seconds = (F.regexp_extract("time", _TIME, i) for i in (1, 2, 3))
    of_day = hours.cast("int") * 3600 + minutes.cast("int") * 60 + F.coalesce(F.nullif(seconds, F.lit("")), F.lit("0")).cast("int")
    return F.when(F.col("time").rlike(_TIME), F.unix_date("transaction_date").cast("long") * 86400 + of_day)


def with_moments(rows: DataFrame) -> DataFrame:
    """Rows that have a card and a moment, with the latter as ``at``."""
    return rows.withColumn("at", moment()).where(F.col("at").isNotNull() & F.col("user").isNotNull() & F.col("card").isNotNull())


def _clock(at: Column) -> Column:
    parts = [F.lpad((at % 86400 / unit % 60 if unit < 3600 else at % 86400 / unit).cast("int").cast("string"), 2, "0") for unit in (3600, 60, 1)]
    return F.concat_ws(":", *parts)


def card_sessions(stores: DataFrame, minutes: int = BURST_MINUTES) -> DataFrame:
    """Bursts of each card: longest runs of transactions at most ``minutes`` apart. ``stores`` are labelled store rows.

    Copies count once. Transactions within one stretch of ``minutes`` on the
    clock always belong together, so they are added up before the runs are
    formed, and a card has at most one row per stretch there.
    """
    span = minutes * 60
    rows = with_moments(distinct_transactions(stores))
    stretches = rows.groupBy(*CARD, F.floor(F.col("at") / span).alias("stretch")).agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.count("*").alias("transactions"),
        F.count_if(F.col("store") == STORE_FRAUD).alias("frauds"),
        exact_sum(F.when(F.col("errors").isNull(), vnd_amount())).alias("amount"),
    )
    in_order = Window.partitionBy(*CARD).orderBy("stretch")
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_order) > span, F.lit(True))
    burst = F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    runs = stretches.withColumn("begins", begins.cast("int")).withColumn("burst", burst).groupBy(*CARD, "burst").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("transactions").alias("transaction_count"), F.sum("frauds").alias("fraud_count"), exact_sum("amount").alias("sum_amount")
    )
    dates = {n: F.date_from_unix_date(F.floor(F.col(n) / 86400).cast("int")) for n in ("start", "end")}
    return runs.select(
        *CARD, dates["start"].alias("start_date"), _clock(F.col("start")).alias("start_time"), dates["end"].alias("end_date"), _clock(F.col("end")).alias("end_time"),
        "transaction_count", "fraud_count", "sum_amount",
    )


def fraud_last_purchase(store: DataFrame, fraud_store: DataFrame) -> DataFrame:
    """Each fraudulent transaction with the card's latest good purchase before it, if any.

    Purchases and frauds are put in one order and the last purchase is carried
    forward, first within each hour of a card, then from hour to hour. Of
    several purchases at one moment the first merchant and city by name count.
    """
    shown = [*CARD, "transaction_date", "time", "merchant_name", "merchant_city"]
    good = with_moments(store.where((F.col("is_fraud") == LABEL_NON_FRAUD) & F.col("errors").isNull()))
    place = F.struct(F.col("merchant_name").isNull(), F.col("merchant_name").alias("name"), F.col("merchant_city").isNull(), F.col("merchant_city").alias("city"))
    good = good.groupBy(*CARD, "at").agg(F.min(place).alias("place")).select(*CARD, "at", F.struct("at", "place.name", "place.city").alias("bought"))
    frauds = fraud_store.where(F.col("is_fraud") == LABEL_FRAUD).select(*CARD, moment().alias("at"), F.struct(*shown).alias("fraud"))
    known = F.col("at").isNotNull() & F.col("user").isNotNull() & F.col("card").isNotNull()
    events = good.unionByName(frauds.where(known), allowMissingColumns=True).withColumn("hour", F.floor(F.col("at") / 3600))
    within = Window.partitionBy(*CARD, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # The latest purchase has the largest moment, which comes first in the struct.
    events = events.withColumn("last", F.max("bought").over(within))
    hours = good.groupBy(*CARD, F.floor(F.col("at") / 3600).alias("hour")).agg(F.max("bought").alias("bought"))
    asked = frauds.where(known).select(*CARD, F.floor(F.col("at") / 3600).alias("hour")).distinct()
    before = Window.partitionBy(*CARD).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    carried = hours.unionByName(asked, allowMissingColumns=True).withColumn("earlier", F.max("bought").over(before)).where("bought is null").select(*CARD, "hour", "earlier")
    found = events.where("fraud is not null").join(carried, [*CARD, "hour"], "left").select("at", "fraud", F.coalesce("last", "earlier").alias("last"))
    rows = found.unionByName(frauds.where(~known).select("at", "fraud"), allowMissingColumns=True)
    return rows.select(
        "fraud.*",
        F.col("last.name").alias("last_merchant_name"),
        F.col("last.city").alias("last_merchant_city"),
        F.date_from_unix_date(F.floor(F.col("last.at") / 86400).cast("int")).alias("last_date"),
        F.floor((F.col("at") - F.col("last.at")) / 60).alias("minutes_since"),
    )


def card_testing(stores: DataFrame, days: int = TEST_DAYS, payments: int = TEST_PAYMENTS) -> DataFrame:
    """Tiny payments that at least ``payments`` large ones at other merchants followed within ``days``.

    Copies count once. A card's history is cut into stretches of ``days``; large
    payments also join the stretch before theirs, so each tiny payment meets all
    that can follow it. Those at its own merchant are counted apart and taken off.
    """
    span = days * 86400
    rows = with_moments(distinct_transactions(stores)).where(F.col("errors").isNull() & F.col("merchant_name").isNotNull()).withColumn("vnd", vnd_amount())
    tiny, large = (F.col("vnd") > 0) & (F.col("vnd") <= TEST_AMOUNT_VND), F.col("vnd") > BIG_AMOUNT_VND
    stretch = F.floor(F.col("at") / span)
    events = rows.where(tiny | large).select(
        *CARD, "transaction_date", "time", "merchant_name", "at", tiny.alias("tiny"), F.when(large, F.col("vnd").cast(SUM_DECIMAL)).alias("large"),
        F.explode(F.when(tiny, F.array(stretch)).otherwise(F.array(stretch, stretch - 1))).alias("stretch"),
    )
    follow = Window.partitionBy(*CARD, "stretch").orderBy("at").rangeBetween(1, span)
    same = Window.partitionBy(*CARD, "stretch", "merchant_name").orderBy("at").rangeBetween(1, span)
    none = F.lit(0).cast(SUM_DECIMAL)
    count = F.count("large").over(follow) - F.count("large").over(same)
    amount = F.coalesce(F.sum("large").over(follow), none) - F.coalesce(F.sum("large").over(same), none)
    found = events.withColumn("large_count", count).withColumn("large_amount", amount.cast("double"))
    return found.where(F.col("tiny") & (F.col("large_count") >= payments)).select(*CARD, "transaction_date", "time", "merchant_name", "large_count", "large_amount")
