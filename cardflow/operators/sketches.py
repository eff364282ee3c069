"""Approximate answers about merchants from small summaries that add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schema import LABEL_NON_FRAUD
from cardflow.session import run_id
from cardflow.sources.tables import read_latest_run

# Days up to the run date that the reach is told for.
REACH_DAYS = (7, 30, 365)
# log2 of the sketches' size. The standard error is 1.04 / sqrt(2**12), 1.6 %; small sketches are exact.
SKETCH_BITS = 12

# A merchant with at least this share of a state's transactions is frequent.
FREQUENT_SHARE = 0.01
# Merchants that are counted at once in a state. Counts are off by at most 3.5 / 2**14 of its transactions, 0.02 %.
TRACKED = 12_000
# Between the share that must be listed, 1 %, and the one that must not, 0.9 %, with room for that error.
LISTED_SHARE = 0.0095


def daily_cards(store: DataFrame) -> DataFrame:
    """Per merchant and day, a sketch of the cards used there. Sketches of any days can be merged."""
    bought = store.where(F.col("is_fraud") == LABEL_NON_FRAUD).select("merchant_name", "transaction_date", "user", "card").dropna()
    # The length of the user keeps ('1', '23') and ('12', '3') apart.
    card = F.concat_ws(":", F.length("user"), "user", "card")
    return bought.groupBy("merchant_name", "transaction_date").agg(F.hll_sketch_agg(card, SKETCH_BITS).alias("cards"))


def store_daily_cards(store: DataFrame, path: str) -> None:
    """Write the sketches of all days as the newest run below ``path``, sorted by day so that a date range reads few files."""
    daily_cards(store).repartitionByRange("transaction_date").sortWithinPartitions("transaction_date").write.parquet(f"{path.rstrip('/')}/{run_id()}")


def merchant_card_reach(spark: SparkSession, path: str, run_date: dt.date, days: tuple[int, ...] = REACH_DAYS) -> DataFrame:
    """About how many cards each merchant saw in the last ``days`` up to the run date, from stored sketches alone."""
    start = {n: run_date - dt.timedelta(days=n - 1) for n in days}
    sketches = read_latest_run(spark, path).where(F.col("transaction_date").between(F.lit(start[max(days)]), F.lit(run_date)))
    merged = [F.hll_union_agg(F.when(F.col("transaction_date") >= F.lit(start[n]), F.col("cards"))).alias(f"s{n}") for n in days]
    counts = [F.coalesce(F.hll_sketch_estimate(f"s{n}"), F.lit(0)).cast("long").alias(f"cards_{n}d") for n in days]
    return sketches.groupBy("merchant_name").agg(*merged).select("merchant_name", *counts)


def frequent_merchants(store: DataFrame) -> DataFrame:
    """Merchants with at least 1 % of the card payments of a state (null is one), none with less than 0.9 %.

    One pass keeps a bounded number of merchants per state, however many there are.
    """
    rows = store.where((F.col("is_fraud") == LABEL_NON_FRAUD) & F.col("merchant_name").isNotNull())
    most = int(1 / LISTED_SHARE) + 1
    top = F.expr(f"approx_top_k(merchant_name, {most}, {TRACKED})").alias("top")
    states = rows.groupBy("merchant_state").agg(top, F.count("*").alias("state_count"))
    found = states.select("merchant_state", "state_count", F.explode("top").alias("t"))
    listed = found.select("merchant_state", F.col("t.item").alias("merchant_name"), F.col("t.count").alias("transaction_count"), "state_count")
    return listed.where(F.col("transaction_count") >= F.col("state_count") * LISTED_SHARE)
