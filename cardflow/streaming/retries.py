"""What became of declined payments: the same card's next success, or a lost sale."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardflow.operators.messages import decode_values
from cardflow.streaming.alerts import LATENESS, card_group, timed

MINUTES = 60

RETRIES = "kafka_partition int, kafka_offset long, user string, card string, errors string, success_partition int, success_offset long"


def declined_retries(records: DataFrame, minutes: int = MINUTES, lateness: str = LATENESS) -> DataFrame:
    """One row per declined payment of a topic stream, with the card's first success within ``minutes`` after it, if any.

    A decline is reported once the watermark has passed its time by
    ``minutes``; no message is kept for longer.
    """
    span = minutes * 60_000_000
    decoded = decode_values(timed(records, lateness), "value", ("partition", "offset", "timestamp"))
    cards = decoded.where(F.col("user").isNotNull() & F.col("card").isNotNull())
    messages = cards.select("timestamp", card_group(), F.unix_micros("timestamp").alias("at"), "partition", "offset", "user", "card", "errors")
    fields = ["at", "partition", "offset", "user", "card", "errors"]

    def with_next_success(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["user", "card", "at", "partition", "offset"], ignore_index=True)
        success = found[["at", "partition", "offset"]].astype("Int64").where(found["errors"].isna())
        following = success.groupby([found["user"], found["card"]]).bfill()
        following = following.where((following["at"] - found["at"] <= span).fillna(False))
        return found.assign(success_partition=following["partition"], success_offset=following["offset"])

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [pd.read_feather(io.BytesIO(state.get[0]))] if state.exists else []
        if not state.hasTimedOut:
            parts += [batch[fields] for batch in batches]
        known = with_next_success(pd.concat(parts, ignore_index=True))
        # Messages still to come are no older than the watermark.
        watermark = state.getCurrentWatermarkMs()
        over = known["at"] + span < watermark * 1000
        kept = known.loc[~over, fields].reset_index(drop=True)
        if len(kept):
            stored = io.BytesIO()
            kept.to_feather(stored, compression="zstd")
            state.update((stored.getvalue(),))
            state.setTimeoutTimestamp(max((int(kept["at"].min()) + span) // 1000, watermark) + 1)
        elif state.exists:
            state.remove()
        done = known[over & known["errors"].notna()]
        yield done.rename(columns={"partition": "kafka_partition", "offset": "kafka_offset"})[[c.split()[0] for c in RETRIES.split(", ")]]

    return messages.groupBy("group").applyInPandasWithState(follow, RETRIES, "messages binary", "append", GroupStateTimeout.EventTimeTimeout)
