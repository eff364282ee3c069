"""Repeated lines: removed from every document but the first that holds them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import materialize

MIN_LINE_CHARS = 10
# Distinct repeated lines in one shard of the index, and lines looked up in it at once.
SHARD_LINES = 20_000
PROBES = 100_000
# Spread of the bits in each level of the hash function; larger needs fewer levels and more bits.
SPREAD = 2
LEVELS = 40


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: the line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip().lower()


def _counts(key: bytes, least: int) -> bool:
    """Whether a key has at least ``least`` code points."""
    return len(key) >= least and (key.isascii() or len(key.decode("utf-8", "replace")) >= least)


def _level_hash(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Place of each key in a level of ``bits`` bits."""
    mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
    return ((mixed ^ (mixed >> np.uint64(33))) % np.uint64(bits)).astype(np.int64)


class LineIndex:
    """A minimal perfect hash over distinct 64-bit keys, with arrays in its order.

    Each key has its own bit in the first level where no other remaining key
    falls on the same place; the number of set bits before it is its position.
    A second 64-bit fingerprint at that position tells lines of the index from
    others.
    """

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, first: np.ndarray, counts: np.ndarray) -> None:
        self.levels, self.prints, self.first, self.counts = levels, prints, first, counts
        self.before = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level) - level for level in levels]

    @classmethod
    def build(cls, keys: np.ndarray, prints: np.ndarray, first: np.ndarray, counts: np.ndarray) -> LineIndex:
        """Index distinct ``keys`` with their fingerprints, first documents and document counts."""
        levels, left = [], np.arange(len(keys))
        while len(left):
            if len(levels) == LEVELS:
                raise ValueError("line keys are not distinct")
            place = _level_hash(keys[left], len(levels), SPREAD * len(left))
            alone = np.bincount(place, minlength=SPREAD * len(left)) == 1
            levels.append(alone)
            left = left[~alone[place]]
        index = cls(levels, prints, first, counts)
        order = np.argsort(index.positions(keys))
        index.prints, index.first, index.counts = prints[order], first[order], counts[order]
        return index

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1 if no bit is set for it. Other keys may get any position."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for number, level in enumerate(self.levels):
            place = _level_hash(keys[left], number, len(level))
            here = level[place]
            found[left[here]] = self.before[number] + self.ranks[number][place[here]]
            left = left[~here]
        return found

    def look_up(self, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Position of each line of the index, -1 for all others."""
        at = self.positions(keys)
        return np.where((at >= 0) & (self.prints[at] == prints), at, -1) if len(self.prints) else at

    def to_row(self) -> dict[str, object]:
        return {
            "bits": b"".join(np.packbits(x).tobytes() for x in self.levels),
            "sizes": [len(x) for x in self.levels],
            "prints": self.prints.tobytes(),
            "first": self.first.tobytes(),
            "counts": self.counts.astype(np.int32).tobytes(),
        }

    @classmethod
    def from_row(cls, row) -> LineIndex:
        levels, at = [], 0
        for size in row.sizes:
            packed = np.frombuffer(row.bits, np.uint8, -(-size // 8), at)
            levels.append(np.unpackbits(packed)[:size].astype(bool))
            at += len(packed)
        return cls(levels, np.frombuffer(row.prints, np.int64), np.frombuffer(row.first, np.int64), np.frombuffer(row.counts, np.int32))


def line_hashes(docs: DataFrame, least: int = MIN_LINE_CHARS) -> DataFrame:
    """(key, print, doc_id): two independent 64-bit hashes of each distinct long enough line of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, ids = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                keys = {line_key(x) for x in (text or "").encode("utf-8", "replace").split(b"\n")}
                own = [xxhash.xxh3_128_digest(k) for k in keys if _counts(k, least)]
                hashes += own
                ids += [doc_id] * len(own)
            pair = np.frombuffer(b"".join(hashes), ">i8").astype(np.int64).reshape(-1, 2)
            yield pd.DataFrame({"key": pair[:, 0], "print": pair[:, 1], "doc_id": np.array(ids, np.int64)})

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(run, "key long, print long, doc_id long")


def _repeats(line: str, repeated: set[int], least: int) -> bool:
    """Whether a line's key is among the repeated ones."""
    key = line_key(line.encode("utf-8", "replace"))
    return _counts(key, least) and int.from_bytes(xxhash.xxh3_128_digest(key)[:8], "big", signed=True) in repeated


INDEX_SCHEMA = "shard long, bits binary, sizes array<int>, prints binary, first binary, counts binary"


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard of the index over ``lines`` (key, print, first_id, n_docs)."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("key")  # two lines with the same 64-bit key: the second is not indexed
        arrays = (group[c].to_numpy() for c in ("key", "print", "first_id", "n_docs"))
        keys, prints, first, counts = arrays
        return pd.DataFrame([{"shard": keys[0] % shards, **LineIndex.build(keys.view(np.uint64), prints, first, counts).to_row()}])

    return lines.groupBy(F.pmod("key", F.lit(shards))).applyInPandas(build, INDEX_SCHEMA)


def repeated_lines(docs: DataFrame, least: int = MIN_LINE_CHARS) -> DataFrame:
    """(doc_id, repeated): the keys of each document's lines that an earlier document, by doc_id, holds too.

    Lines are counted by hash. Those found in two or more documents form a
    sharded minimal perfect hash with compact arrays of fingerprints, first
    documents and counts. Documents send their line hashes in packs to the
    shards and probe the arrays, so no line text is shuffled or joined.
    """
    hashes = materialize(line_hashes(docs, least))
    counted = hashes.groupBy("key", "print").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("n_docs"))
    shared = materialize(counted.where("first_id < last_id").drop("last_id"))
    shards = shared.count() // SHARD_LINES + 1
    index = index_lines(shared, shards)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """This task's hashes by shard, packed into a few rows."""
        held: dict[int, list[np.ndarray]] = {}

        def pack(shard: int) -> dict[str, object]:
            return {"shard": shard, "probes": np.concatenate(held.pop(shard)).tobytes()}

        for batch in batches:
            table = batch[["key", "print", "doc_id"]].to_numpy()
            home = table[:, 0] % shards
            table = table[np.argsort(home, kind="stable")]
            home = np.sort(home)
            for part in np.split(table, np.flatnonzero(np.diff(home)) + 1) if len(table) else []:
                held.setdefault(int(part[0, 0] % shards), []).append(part)
            full = [s for s, parts in held.items() if sum(map(len, parts)) >= PROBES]
            yield pd.DataFrame([pack(s) for s in full], columns=["shard", "probes"])
        for s in list(held):
            yield pd.DataFrame([pack(s)])

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                table = np.frombuffer(row.probes, np.int64).reshape(-1, 3)
                index = LineIndex.from_row(row)
                at = index.look_up(np.ascontiguousarray(table[:, 0]).view(np.uint64), table[:, 1])
                later = table[(at >= 0) & (index.first[at] != table[:, 2])]
                yield pd.DataFrame({"doc_id": later[:, 2], "key": later[:, 0]})

    packs = hashes.mapInPandas(send, "shard long, probes binary")
    found = packs.join(index, "shard").mapInPandas(probe, "doc_id long, key long")
    return found.groupBy("doc_id").agg(F.collect_set("key").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, least: int = MIN_LINE_CHARS) -> DataFrame:
    """(document, n_lines, n_dropped, kept) for each row of ``docs`` (doc_id, text, any others).

    ``document`` holds the whole row and ``kept`` its text without the dropped
    lines. Lines end at a line feed; two lines are equal if they are so without
    white space at the ends and regardless of the case of A-Z. Lines of at
    least ``least`` characters found in two or more documents stay only in the
    one with the smallest doc_id, there with all their repeats. A null or empty
    text is one empty line. Rows without a doc_id keep all their lines and
    count for no other; rows that repeat a doc_id are one document.
    """
    found = repeated_lines(docs, least).withColumnRenamed("doc_id", "of")

    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")
    rows = rows.join(found, F.col("doc_id") == F.col("of"), "left")

    @F.pandas_udf("n_lines long, n_dropped long, kept string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, repeated):
            lines = (text or "").split("\n")
            keys = set(keys) if keys is not None else None
            kept = [x for x in lines if not _repeats(x, keys, least)] if keys is not None else lines
            out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept"])

    return rows.select("document", cut("text", "repeated").alias("cut")).select("document", "cut.*")
