"""The transaction stream written to both stores with each transaction stored once.

A topic delivers some messages again. The time of the last delivery is kept
per message, so that later copies are left out, until the stream's watermark
shows that no copy can follow in time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardflow.functions.messages import encode_message
from cardflow.operators.messages import decode_values
from cardflow.operators.routing import route_and_enrich, store_of_label
from cardflow.schema import MESSAGE_SCHEMA, STORE_COLUMNS, STORE_DATA, STORE_FRAUD
from cardflow.streaming.alerts import start_appending
from cardflow.streaming.route import StoreLayout

# Equal messages are copies as long as each arrives at most this long after the one before it.
COPY_DAYS = 7
# Messages are remembered in this many groups, dealt by hash. Take more for a
# stream with over some millions of messages in COPY_DAYS: a micro-batch writes
# each group it touches anew. The number is fixed once a stream has started.
GROUPS = 1024


def first_deliveries(messages: DataFrame, days: int = COPY_DAYS, groups: int = GROUPS) -> DataFrame:
    """The rows of a stream (``timestamp``, 16-byte ``digest``, ``body``) that are no copies of earlier ones; only ``body`` is kept."""
    gap = days * 86_400_000_000
    group = F.pmod(F.xxhash64("digest"), F.lit(groups)).alias("group")
    rows = messages.withWatermark("timestamp", f"{days} days").select("timestamp", group, F.unix_micros("timestamp").alias("at"), "digest", "body")

    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = state.get[0] if state.exists else b""
        last = {bytes(kept[i : i + 16]): int.from_bytes(kept[i + 16 : i + 24], "big") for i in range(0, len(kept), 24)}
        arrived = [] if state.hasTimedOut else [row for b in batches for row in zip(b["at"], b["digest"], b["body"])]
        arrived.sort(key=lambda row: row[0])
        first = []
        for at, digest, body in arrived:
            digest = bytes(digest)
            if at - last.get(digest, at - gap - 1) > gap:
                first.append(body)
            last[digest] = at
        # No message older than the watermark is still to come, so these have had all their copies.
        watermark = state.getCurrentWatermarkMs()
        last = {d: at for d, at in last.items() if at + gap >= watermark * 1000}
        if last:
            state.update((b"".join(d + at.to_bytes(8, "big") for d, at in last.items()),))
            state.setTimeoutTimestamp(max(max(last.values()) + gap, watermark * 1000) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"body": first}, dtype=object)

    return rows.groupBy("group").applyInPandasWithState(keep, "body string", "seen binary", "append", GroupStateTimeout.EventTimeTimeout)


def start_once_streams(records: DataFrame, rate: float, layout: StoreLayout, available_now: bool = False, days: int = COPY_DAYS) -> list[StreamingQuery]:
    """Start one query per store that appends each transaction of a topic stream when it first arrives.

    Both resume from their checkpoints. A message that arrives more than
    ``days`` behind the newest one is taken for a copy and left out.
    """
    decoded = decode_values(records.select(F.col("timestamp").cast("timestamp"), "value", F.unhex(F.md5("value")).alias("digest")), "value", ("timestamp", "digest"))
    queries = []
    for store, path, checkpoint in ((STORE_DATA, layout.data, layout.checkpoint_data), (STORE_FRAUD, layout.fraud, layout.checkpoint_fraud)):
        routed = decoded.where(store_of_label("is_fraud") == store).select("timestamp", "digest", encode_message().alias("body"))
        first = first_deliveries(routed, days).select(F.from_json("body", MESSAGE_SCHEMA).alias("m")).select("m.*")
        queries.append(start_appending(route_and_enrich(first, rate).select(*STORE_COLUMNS), path, checkpoint, available_now))
    return queries
