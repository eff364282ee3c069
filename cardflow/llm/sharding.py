"""Dealing documents into shards of near-equal size, with equal texts kept together."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.session import materialize

SHARDS = 40
ROW_BYTES = 16
# Groups smaller than this fraction of a shard are packed in bundles of about that size.
GRAINS = 256
# Rows of a shard that are numbered in one task.
SLOT_ROWS = 100_000


class FreeSpace:
    """Bins ordered by free space in a balanced tree (a treap): put a bin in, take out the tightest that fits."""

    def __init__(self) -> None:
        self.root = None

    def put(self, free: int, shard: int) -> None:
        node = [(free, shard), xxhash.xxh32_intdigest(f"{free} {shard}"), None, None]
        below, above = self._split(self.root, node[0])
        self.root = self._merge(self._merge(below, node), above)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space of at least ``need``, or None."""
        below, above = self._split(self.root, (need, -1))
        found, above = self._pop_first(above)
        self.root = self._merge(below, above)
        return found

    def take_emptiest(self) -> tuple[int, int] | None:
        node = self.root
        while node and node[3]:
            node = node[3]
        return self.take(node[0][0]) if node else None

    def _split(self, node, key):
        if not node:
            return None, None
        if node[0] < key:
            below, above = self._split(node[3], key)
            return [*node[:3], below], above
        below, above = self._split(node[2], key)
        return below, [*node[:2], above, node[3]]

    def _merge(self, a, b):
        if not a or not b:
            return a or b
        if a[1] > b[1]:
            return [*a[:3], self._merge(a[3], b)]
        return [*b[:2], self._merge(a, b[2]), b[3]]

    def _pop_first(self, node):
        if not node:
            return None, None
        if not node[2]:
            return node[0], node[3]
        found, rest = self._pop_first(node[2])
        return found, [*node[:2], rest, node[3]]


def pack(sizes: list[int], capacity: int, shards: int | None = None) -> list[int]:
    """Shard of each item: largest first, into the fullest shard that still has room.

    Without ``shards`` a new shard is opened whenever nothing has room, which
    keeps their number low. With it there are exactly so many, and an item that
    fits nowhere enters the emptiest one.
    """
    free, used, placed = FreeSpace(), 0, [0] * len(sizes)
    for used in range(1, (shards or 0) + 1):
        free.put(capacity, used - 1)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room = free.take(sizes[i])
        if not room:
            if shards:
                room = free.take_emptiest()
            else:
                room, used = (capacity, used), used + 1
        placed[i] = room[1]
        free.put(room[0] - sizes[i], room[1])
    return placed


def assign_shards(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """(document, size, shard, slot) for each row of ``docs`` (doc_id, text, any others).

    ``document`` holds the row, or only its columns ``keep``: rows are moved
    to number them, so leave ``text`` out where only the places are wanted.

    A row's size is its text's UTF-8 bytes plus 16. Either ``shards`` is given
    and shards get near-equal sizes, or ``shards`` is None and ``capacity``
    bytes bound each shard. Rows with equal texts (or null ones) share a shard,
    unless they outgrow one: then they are cut into parts by doc_id. ``slot``
    numbers the rows of a shard from 0 without gaps, in an order that depends
    only on the rows. An empty table gives no rows.

    Packing looks at a bounded number of items: groups of at least 1/256 of a
    shard one by one, all smaller groups in bundles formed by a hash.
    """
    rows = docs.select(
        F.struct(*(keep or docs.columns)).alias("document"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64("doc_id").alias("id_hash"),
    )
    groups = materialize(rows.groupBy("text_hash").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    total, n_rows = groups.agg(F.sum("size"), F.sum("n")).first()
    total, n_rows = total or 0, n_rows or 0
    room = -(-total // shards) if shards else capacity
    room = max(room, 1)
    bundles = GRAINS * max(1, math.ceil(total / room))
    grain = max(1, room // GRAINS)

    large = groups.where(F.col("size") >= grain).select("text_hash", "size", F.ceil(F.col("size") / room).alias("parts"))
    large = large.select("text_hash", "parts", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))).alias("part"), F.ceil(F.col("size") / F.col("parts")).alias("size"))
    small = groups.where(F.col("size") < grain).groupBy(F.pmod("text_hash", F.lit(bundles)).alias("text_hash")).agg(F.sum("size").alias("size"))
    small = small.select("text_hash", F.lit(0).cast("long").alias("parts"), F.lit(0).alias("part"), "size")
    items = large.unionByName(small).orderBy("parts", "text_hash", "part").toPandas()  # at most twice ``bundles`` rows and a few parts
    items["shard"] = pack(items["size"].astype(int).tolist(), room, shards)

    spark = docs.sparkSession
    places = spark.createDataFrame(items[["text_hash", "parts", "part", "shard"]].astype("int64"), "text_hash long, parts long, part long, shard long") if len(items) else spark.createDataFrame([], "text_hash long, parts long, part long, shard long")
    whole = F.broadcast(places.where("parts > 0").groupBy("text_hash").agg(F.transform(F.array_sort(F.collect_list(F.struct("part", "shard"))), lambda x: x["shard"]).alias("own")))
    bundled = F.broadcast(places.where("parts = 0").select(F.col("text_hash").alias("bundle"), F.col("shard").alias("shared")))
    own = F.get("own", F.pmod("id_hash", F.size("own")).cast("int"))
    placed = (
        rows.join(whole, "text_hash", "left")
        .join(bundled, F.pmod(F.col("text_hash"), F.lit(bundles)) == F.col("bundle"), "left")
        .select("document", "size", F.coalesce(own, "shared").cast("int").alias("shard"), "text_hash", "id_hash")
    )

    runs = max(1, math.ceil(n_rows / max(1, items["shard"].nunique()) / SLOT_ROWS))
    placed = placed.withColumn("run", F.pmod(F.xxhash64("id_hash"), F.lit(runs)))
    counts = placed.groupBy("shard", "run").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(materialize(counts.select("shard", "run", F.coalesce(before, F.lit(0)).alias("start"))))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id_hash", "text_hash", "size"))
    return placed.withColumn("number", number).join(starts, ["shard", "run"]).select("document", "size", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
