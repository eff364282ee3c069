"""Joins over whole histories: where cards were stolen, what the topic lost, and values at the rate of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.schema import LABEL_FRAUD, LABEL_NON_FRAUD, MESSAGE_COLUMNS, RATE_FALLBACK
from cardflow.session import materialize

# Rates, by day, that are sent to every task; about 100 MB.
MOST_RATES = 1_000_000


def common_purchase_points(store: DataFrame, fraud_store: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, the cards used there and those with their first fraud 1 to ``days`` days after a purchase there.

    A card is a user and one of that user's card numbers. Only merchants with
    such a card are listed. Purchases are reduced to one row per merchant, card
    and day before they meet the fraud dates.
    """
    card = ["user", "card"]
    first = fraud_store.where(F.col("is_fraud") == LABEL_FRAUD).groupBy(*card).agg(F.min("transaction_date").alias("fraud_date"))
    bought = store.where(F.col("is_fraud") == LABEL_NON_FRAUD).select("merchant_name", *card, "transaction_date").dropna().distinct()
    gap = F.datediff("fraud_date", "transaction_date")
    cards = bought.join(first, card, "left").groupBy("merchant_name", *card).agg(F.coalesce(F.bool_or(gap.between(1, days)), F.lit(False)).alias("hit"))
    found = cards.groupBy("merchant_name").agg(F.count("*").alias("card_count"), F.count_if("hit").alias("compromised_cards"))
    share = F.col("compromised_cards") / F.col("card_count") * 100
    return found.where("compromised_cards > 0").withColumn("compromised_share", share)


def reconcile_replay(typed: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per user, raw rows and topic messages, and how many rows are missing from the topic or surplus there.

    Records are the same when all 15 fields are equal, null to null. Both sides
    are counted by record in one aggregation, so no rows are paired.
    """
    sides = [df.select(*MESSAGE_COLUMNS, F.lit(c).alias("c"), F.lit(t).alias("t")) for df, c, t in ((typed, 1, 0), (decoded, 0, 1))]
    records = sides[0].unionByName(sides[1]).groupBy(*MESSAGE_COLUMNS).agg(F.sum("c").alias("c"), F.sum("t").alias("t"))
    return records.groupBy("user").agg(
        F.sum("c").alias("csv_rows"),
        F.sum("t").alias("topic_rows"),
        F.sum(F.greatest(F.col("c") - F.col("t"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("t") - F.col("c"), F.lit(0))).alias("surplus_rows"),
    )


def value_at_arrival(decoded: DataFrame, rates: DataFrame) -> DataFrame:
    """Routed messages with their VND value at the latest rate captured when they arrived.

    ``decoded`` has kafka_partition, kafka_offset, kafka_ts, is_fraud and
    amount; ``rates`` has snapshot_id, captured_at and rate. A rate holds until
    the next capture. It is listed for each day it holds, so a message meets
    only the rates of its own day. Before the first capture the fixed default
    applies.
    """
    routed = decoded.where(F.col("is_fraud").isin(LABEL_NON_FRAUD, LABEL_FRAUD))
    routed = materialize(routed.select("kafka_partition", "kafka_offset", "kafka_ts", "is_fraud", "amount"))
    last_day = routed.agg(F.to_date(F.max("kafka_ts"))).first()[0]
    held = rates.groupBy("captured_at").agg(F.max(F.struct("snapshot_id", "rate")).alias("s"))
    until = F.lead("captured_at").over(Window.orderBy("captured_at"))
    held = held.select("captured_at", "s.*", until.alias("until"))
    end = F.least(F.to_date("until"), F.lit(last_day))
    start = F.to_date("captured_at")
    held = held.where(start <= end).withColumn("day", F.explode(F.sequence(start, end)))
    # Captures are few, so messages usually stay where they are; a day of them need not meet in one task.
    held = materialize(held)
    if held.count() <= MOST_RATES:
        held = F.broadcast(held)
    now = (F.col("kafka_ts") >= F.col("captured_at")) & (F.col("until").isNull() | (F.col("kafka_ts") < F.col("until")))
    valued = routed.withColumn("arrival", F.to_date("kafka_ts")).join(held, (F.col("arrival") == F.col("day")) & now, "left")
    rate = F.coalesce("rate", F.lit(float(RATE_FALLBACK)))
    return valued.select("kafka_partition", "kafka_offset", "is_fraud", "snapshot_id", rate.alias("rate"), "amount", (F.col("amount") * rate).alias("amount_vnd"))
