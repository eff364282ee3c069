"""Mixing sources to target weights: how often each document enters a training mix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.session import materialize

MAX_COPIES = 3
WEIGHTS = (5, 2, 1)
# Documents of one source and about one size are dealt into so many groups, each taken as a whole.
GROUPS = 256
# Leading bits in which sizes agree to count as about one.
SIZE_BITS = 7
NEWTON_STEPS = 50

# Largest table of copies that is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def size_class(size: Column) -> Column:
    """A size with all but its leading bits cleared. Fewer than 2,000 classes hold all texts there can be."""
    spare = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, spare), spare)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): words wanted of each source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the words of all sources by them. A target stops at ``most`` times its
    source's words; what is left over goes to the others by weight.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(listed) - 1) % len(weights)
    cap = F.col("source_size") * most
    table = sizes.withColumn("weight", F.array(*map(F.lit, weights))[place]).withColumn("cap", cap)
    # Filling all sources at one level per weight, the sources with the lowest cap per weight are full first.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - full) / rest)
    level = F.max("level").over(Window.partitionBy())
    return table.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * level).alias("target"))


def document_rates(size: np.ndarray, docs: np.ndarray, target: float, most: int) -> np.ndarray:
    """Copies, as fractions, of documents of each size such that their words add up to ``target``.

    Of all rates from 0 to ``most`` that reach the words wanted, and a number
    of documents in proportion (so that neither short nor long ones are
    preferred), these have the least relative entropy against one copy each:
    exp(a + b * size), cut at ``most``. a and b minimise the convex dual by
    damped Newton steps.
    """
    words = float(size @ docs)
    scaled = np.stack([np.ones(len(size)), size * (docs.sum() / words)])
    wanted = scaled @ docs * (target / words)

    def rates(at: np.ndarray) -> np.ndarray:
        return np.minimum(most, np.exp(np.minimum(at @ scaled, 50)))

    def dual(at: np.ndarray) -> float:
        tilt, r = at @ scaled, rates(at)
        return float(docs @ np.where(r < most, r, most * (1 + tilt - np.log(most))) - at @ wanted)

    at = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        r = rates(at)
        slope = scaled @ (docs * r) - wanted
        if np.abs(slope).max() <= 1e-9 * docs.sum():
            break
        free = docs * r * (r < most)
        bend = (scaled * free) @ scaled.T + np.eye(2) * 1e-9 * docs.sum()
        step, length, now = np.linalg.solve(bend, slope), 1.0, dual(at)
        while dual(at - length * step) > now - 1e-4 * length * (slope @ step) and length > 1e-9:
            length /= 2
        at = at - length * step
    return rates(at)


def round_to_copies(words: np.ndarray, rate: np.ndarray, most: int) -> np.ndarray:
    """Whole copies for groups of documents, given those of most words first, so that the words wanted are met.

    Every group gets the copies nearest its rate, and nearest on average over
    the groups, among those that later groups can still make up for with 0 to
    ``most`` copies each. What a group takes too much or too little is spread
    evenly over all later ones. If no number can be made up for, as with one
    document longer than all others together, the one that misses least counts.
    """
    wanted, later = float(words @ rate), int(words.sum())
    copies, owed, planned = np.zeros(len(words), np.int64), 0.0, wanted
    for i, (size, r) in enumerate(zip(words.tolist(), rate.tolist())):
        due = min(max(r + (wanted - planned) / later, 0), most) + owed
        later -= size
        planned -= r * size
        c = min(round(due), most)
        # Sums of fractions are off by a little: less than half a word is none.
        if not -0.5 < wanted - c * size < most * later + 0.5:
            c = min(range(most + 1), key=lambda c: (max(0.5, wanted - c * size - most * later, c * size - wanted), abs(c - due)))
        copies[i] = c
        wanted -= c * size
        owed = min(max(due - c, -0.5), 0.5)
    return copies


def plan_copies(cells: DataFrame, targets: DataFrame, most: int = MAX_COPIES) -> DataFrame:
    """(source, size_class, copies) for groups of documents (source, size_class, part, words, n) and their sources' targets.

    ``copies`` lists the copies of each part. Each source has its own dual, so
    all are solved side by side. A task holds one source's groups, of which
    there are at most 2,000 times ``GROUPS``, however large the source is.
    """

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(size=group["words"] / group["n"])
        group = group.sort_values(["words", "size_class", "part"], ascending=[False, True, True], ignore_index=True)
        size, n = group["size"].to_numpy(), group["n"].to_numpy()
        rate = document_rates(size, n, float(group["target"].iloc[0]), most)
        classes, row = np.unique(group["size_class"].to_numpy(), return_inverse=True)
        copies = np.zeros((len(classes), GROUPS), np.int32)
        copies[row, group["part"]] = round_to_copies(group["words"].to_numpy(), rate, most)
        return pd.DataFrame({"source": [group["source"].iloc[0]] * len(classes), "size_class": classes, "copies": list(copies)})

    wanted = targets.select(F.col("source").alias("of"), "target")
    cells = cells.where("words > 0").join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return cells.groupBy("source").applyInPandas(solve, "source string, size_class long, copies array<int>")


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcasting if its counted rows allow it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """(document, size, source_size, target, copies) for each row of ``docs`` (doc_id, text, source, any others).

    ``document`` holds the whole row. ``copies`` (0 to ``most``) is how often
    it enters the mix; the words of each source's copies add up to its target
    to within a few short documents, or half a percent if all its documents are
    of one size. Only a document too long for the others to make up for can
    leave a source further off; it is then taken as often as misses least. Reruns give the same copies. Rows without words stay once and
    count nothing. A null source is a source of its own.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("document"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).cast("int").alias("part"),
    ).withColumn("size_class", size_class(F.col("size")))
    cells = materialize(rows.groupBy("source", "size_class", "part").agg(F.sum("size").alias("words"), F.count("*").alias("n")))
    targets = materialize(source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most))
    plan = materialize(plan_copies(cells, targets, most))
    plan = _small(plan.select(F.col("source").alias("p_source"), F.col("size_class").alias("p_class"), F.col("copies").alias("by_part")))
    planned = F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size_class") == F.col("p_class"))
    copies = F.coalesce(F.get("by_part", "part"), F.lit(1)).alias("copies")
    return (
        rows.join(plan, planned, "left")
        .join(_small(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
        .select("document", "size", "source_size", "target", copies)
    )


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_documents`` says, with its own columns."""
    mixed = mix_documents(docs, weights, most).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("document.*")
