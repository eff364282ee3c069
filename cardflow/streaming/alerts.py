"""Alerts for cards that are declined several times and then make a large payment."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardflow.operators.messages import decode_values
from cardflow.schema import BIG_AMOUNT_VND

# Declines before a large payment, and the hours they may lie before it.
MIN_DECLINES = 2
HOURS = 24
# How far the topic's partitions may lag behind each other.
LATENESS = "1 hour"
# Cards are watched in this many groups, dealt by hash: calling Python for each
# card would take far longer than looking at its messages. The number is fixed
# once a stream has started.
CARD_GROUPS = 1024

ALERTS = "kafka_partition int, kafka_offset long, user string, card string, merchant_name string, amount_vnd double, decline_count long"


def card_group() -> Column:
    """The group that a row's card is watched in."""
    return F.pmod(F.xxhash64("user", "card"), F.lit(CARD_GROUPS)).alias("group")


def timed(records: DataFrame, lateness: str) -> DataFrame:
    """Topic records with a watermark on their arrival time. Captured times come without a time zone, as Kafka's don't."""
    return records.withColumn("timestamp", F.col("timestamp").cast("timestamp")).withWatermark("timestamp", lateness)


def card_alerts(records: DataFrame, rate: float, declines: int = MIN_DECLINES, hours: int = HOURS, lateness: str = LATENESS) -> DataFrame:
    """One row per alert of a topic stream (partition, offset, timestamp, value).

    A large payment without error raises an alert if at least ``declines``
    different messages of its card were declined before it, at most ``hours``
    earlier and after the card's previous alert. Each card's messages wait until
    the watermark has passed them, so that they are judged in order of arrival,
    whichever partition they came by. Declines are kept for ``hours``.
    """
    span = hours * 3_600_000_000
    keep = ("partition", "offset", "timestamp", "copy")
    decoded = decode_values(timed(records, lateness).withColumn("copy", F.md5("value")), "value", keep)
    vnd = F.col("amount") * F.lit(float(rate))
    declined = F.col("errors").isNotNull()
    # Only declines and large payments matter, a small part of the stream.
    events = decoded.where(F.col("user").isNotNull() & F.col("card").isNotNull() & (declined | (vnd > BIG_AMOUNT_VND))).select(
        "timestamp", card_group(), F.unix_micros("timestamp").alias("at"), "partition", "offset", "user", "card", "copy", declined.alias("declined"), "merchant_name", vnd.alias("vnd")
    )
    fields = ["at", "partition", "offset", "user", "card", "declined", "copy", "merchant_name", "vnd"]

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, kept = json.loads(state.get[0]) if state.exists else ([], [])
        if not state.hasTimedOut:
            for batch in batches:
                waiting += batch[fields].astype(object).where(batch[fields].notna(), None).values.tolist()
        recent = {(user, card): declines for user, card, declines in kept}
        watermark, found = state.getCurrentWatermarkMs(), []
        waiting.sort(key=lambda e: e[:3])
        ready = sum(e[0] < watermark * 1000 for e in waiting)
        for at, partition, offset, user, card, was_declined, copy, merchant, amount in waiting[:ready]:
            before = [r for r in recent.get((user, card), []) if r[0] >= at - span]
            different = len({c for _, c in before})
            if was_declined:
                before.append([at, copy])
            elif different >= declines:
                found.append((partition, offset, user, card, merchant, amount, different))
                before = []
            recent[user, card] = before
        waiting = waiting[ready:]
        # Messages still to come are no older than the watermark.
        kept = [(*who, before) for who, before in recent.items() if before and before[-1][0] >= watermark * 1000 - span]
        if waiting or kept:
            due = waiting[0][0] if waiting else max(before[-1][0] for *_, before in kept) + span
            state.update((json.dumps([waiting, kept]),))
            state.setTimeoutTimestamp(max(due // 1000, watermark) + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(found, columns=["kafka_partition", "kafka_offset", "user", "card", "merchant_name", "amount_vnd", "decline_count"])

    return events.groupBy("group").applyInPandasWithState(judge, ALERTS, "events string", "append", GroupStateTimeout.EventTimeTimeout)


def start_appending(rows: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append the rows of a stream to a Parquet folder, each exactly once across restarts."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
