"""Near-duplicate documents by SimHash fingerprints and an index in Gray order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.components import connected_components, union_links
from cardflow.llm.lookup import look_up
from cardflow.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLE_SEED = 42

# Fingerprints held by one task while it searches its buckets, and the size above
# which a bucket is divided further.
TASK_ROWS = 500_000
BUCKET_ROWS = 100_000

FANOUT = 8
PAIRS_AT_ONCE = 20_000


def text_fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles: a bit is 1 if over half the shingle hashes set it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than ``width`` is one shingle; one without words is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    total = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, 65_536):
        part = hashes[start : start + 65_536].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def _signed_fingerprints(texts: pd.Series, width: int) -> np.ndarray:
    return np.fromiter((text_fingerprint(t, width) for t in texts), np.uint64, len(texts)).view(np.int64)


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long), one row per row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": _signed_fingerprints(batch["text"], width)})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_codes(codes: np.ndarray, bucket: np.ndarray, distance: int) -> np.ndarray:
    """Smallest position linked to each code, through codes of its own bucket ``distance`` bits apart or less.

    ``codes`` are sorted by bucket and Gray rank. Runs of eight neighbours
    share a node that holds the bits common to all of them; nodes are grouped
    the same way up to one top node per bucket. The search walks down from the
    top nodes in pairs and drops a pair once their common bits alone differ too
    often, or once all codes below it are already linked to each other.
    """
    n = len(codes)
    labels = np.arange(n)
    levels = [(codes, codes, np.arange(n), np.ones(n, np.int64))]  # and, or, first child, children
    owner = bucket
    while True:
        new = np.r_[True, owner[1:] != owner[:-1]]
        inside = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        if not inside.any():
            break
        starts = np.flatnonzero(inside % FANOUT == 0)
        low, high = levels[-1][:2]
        sizes = np.diff(np.r_[starts, len(owner)])
        levels.append((np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts), starts, sizes))
        owner = owner[starts]
    if len(levels) == 1:
        return labels
    first_code = [np.arange(n)]
    for _, _, starts, _ in levels[1:]:
        first_code.append(first_code[-1][starts])

    def settled() -> list[np.ndarray]:
        """Per level and node: the label all its codes share, or -1."""
        return [np.where((lo := np.minimum.reduceat(labels, f)) == np.maximum.reduceat(labels, f), lo, -1) for f in first_code]

    shared = settled()
    tops = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, tops[i : i + PAIRS_AT_ONCE], tops[i : i + PAIRS_AT_ONCE]) for i in range(0, len(tops), PAIRS_AT_ONCE)]
    while stack:
        level, a, b = stack.pop()
        open_ = (shared[level][a] < 0) | (shared[level][a] != shared[level][b])
        a, b = a[open_], b[open_]
        if not len(a):
            continue
        _, _, first, sizes = levels[level]
        many = sizes[a] * sizes[b]
        pair = np.repeat(np.arange(len(a)), many)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
        x, y = first[a][pair] + at // sizes[b][pair], first[b][pair] + at % sizes[b][pair]
        keep = (x < y) if level == 1 else (x <= y)
        x, y = x[keep], y[keep]
        low, high = levels[level - 1][:2]
        common = ~(low[x] ^ high[x]) & ~(low[y] ^ high[y])
        keep = np.bitwise_count((low[x] ^ low[y]) & common) <= distance
        x, y = x[keep], y[keep]
        if level == 1:
            if len(x):
                union_links(labels, x, y)
                if len(x) > PAIRS_AT_ONCE:
                    shared = settled()
            continue
        order = np.argsort(x != y, kind="stable")[::-1]  # nodes paired with themselves are searched first
        x, y = x[order], y[order]
        stack += [(level - 1, x[i : i + PAIRS_AT_ONCE], y[i : i + PAIRS_AT_ONCE]) for i in range(0, len(x), PAIRS_AT_ONCE)]
    return labels


def _split(mask: int, distance: int) -> list[int]:
    """Masks that each fix two more of distance + 2 equal parts of the bits ``mask`` leaves free.

    Codes that agree on ``mask`` and differ in at most ``distance`` bits agree
    on at least one of the results.
    """
    free = [i for i in range(64) if not mask >> i & 1]
    parts = [sum(1 << int(i) for i in part) for part in np.array_split(free, distance + 2)]
    return [mask | a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(codes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values at most ``distance`` bits apart.

    Codes that near each other agree on two of distance + 2 parts of their
    bits, so they meet in a bucket keyed by those bits. A bucket with very many
    codes is divided again by its other bits in the same way, so no bucket
    outgrows a task. In every bucket the codes form an index in Gray order
    (``link_codes``). Each bucket gives at most one link per code: enough to
    connect everything near, without listing all pairs.
    """
    codes = codes.select("fingerprint").where("fingerprint is not null").distinct()
    pending, done, masks = codes.withColumn("mask", F.lit(0).cast("long")), [], [0]
    while masks:
        finer = {m: _split(m, distance) for m in masks}
        table = F.create_map(*[x for m, fs in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in fs]))])
        keyed = pending.select("fingerprint", F.explode(table[F.col("mask")]).alias("mask"))
        keyed = keyed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = materialize(keyed.groupBy("mask", "key").count().where(F.col("count") > BUCKET_ROWS))
        masks = [r[0] % (1 << 64) for r in large.select("mask").distinct().collect()]
        if masks:
            pending = materialize(keyed.join(large, ["mask", "key"], "left_semi"))
            keyed = keyed.join(large, ["mask", "key"], "left_anti")
        done.append(keyed.select("mask", "key", "fingerprint"))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch.to_numpy() for batch in batches if len(batch)]
        if not parts:
            return
        table = np.concatenate(parts)
        found = np.ascontiguousarray(table[:, 2]).view(np.uint64)
        order = np.lexsort((gray_rank(found), table[:, 1], table[:, 0]))
        table, found = table[order], found[order]
        bucket = np.cumsum(np.r_[True, (table[1:, :2] != table[:-1, :2]).any(axis=1)])
        labels = link_codes(found, bucket, distance)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        yield pd.DataFrame({"a": table[linked, 2], "b": table[labels[linked], 2]})

    fan = math.comb(distance + 2, 2)
    tasks = max(int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")), codes.count() * fan // TASK_ROWS + 1)
    return rows.repartition(tasks, "mask", "key").mapInPandas(search, "a long, b long")


def _first_of_group(docs: DataFrame, width: int, distance: int) -> DataFrame:
    """(doc_id, fingerprint, first), one row per row of ``docs``.

    ``first`` (doc_id, fingerprint) is the smallest such pair with a doc_id in
    the row's group. Groups never share it, even if a doc_id occurs in several.
    """
    prints = materialize(fingerprints(docs, width))
    codes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    own = F.when(F.col("first_id").isNotNull(), F.struct(F.col("first_id").alias("doc_id"), "fingerprint"))
    groups = connected_components(near_links(codes, distance))
    members = codes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    named = members.groupBy("component").agg(F.min(own).alias("first"))
    named = members.join(named, "component").select("fingerprint", "first")
    firsts = codes.join(named, "fingerprint", "left").select("fingerprint", "n", F.coalesce("first", own).alias("first"))
    return look_up(prints, materialize(firsts), "fingerprint").select("doc_id", "fingerprint", "first")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs`` (doc_id, text, any others).

    component_id is the smallest doc_id reached over links between fingerprints
    at most ``distance`` bits apart. Null and wordless texts have fingerprint 0
    and link like any other; equal texts always share a component; rows without
    a doc_id take part and get their component's id, or null when no row of it
    has one. An empty table gives no rows.
    """
    return _first_of_group(docs, width, distance).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    A doc_id may occur with several texts: each group still leaves exactly one
    row. Rows without a doc_id stay.
    """
    found = _first_of_group(docs, width, distance).where("doc_id is not null")
    found = materialize(found.select("doc_id", "fingerprint", F.col("first").eqNullSafe(F.struct("doc_id", "fingerprint")).alias("stays")))
    ids = materialize(found.groupBy("doc_id").agg(F.max("stays").alias("stays"), F.count("*").alias("n")))
    kept = docs.join(ids.where("not stays"), "doc_id", "left_anti")
    repeated = ids.where("stays and n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept

    @F.pandas_udf("long")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series(_signed_fingerprints(text, width))

    # Only the text tells which rows of a repeated doc_id are the first of their group.
    rows = kept.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), "doc_id", fingerprint("text").alias("fingerprint"))
    once = rows.join(found.where("stays").select("doc_id", "fingerprint").distinct(), ["doc_id", "fingerprint"], "left_semi")
    once = once.dropDuplicates(["doc_id", "fingerprint"]).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
