"""Near-duplicate vectors by exact cosine, compared tile by tile along their principal axes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.components import connected_components, union_links
from cardflow.llm.lookup import look_up
from cardflow.session import materialize

MIN_COSINE = 0.95
# Vectors in one block; a task compares two blocks.
BLOCK_ROWS = 8192
TILE_ROWS = 1024
# Leading axes summed before the first test, and how many more before each later one.
FIRST_AXES = 16
MORE_AXES = 16
PAIRS_AT_ONCE = 50_000
ROUNDING = 1e-12


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes of unit vectors, strongest first, from sums over all rows; each task sends one matrix."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["unit"].to_numpy())
                total += x.T @ x
        yield pd.DataFrame({"i": np.arange(width * width), "v": total.ravel()})

    rows = vectors.select("unit").mapInPandas(run, "i int, v double").groupBy("i").agg(F.sum("v")).collect()
    moments = np.zeros(width * width)
    for i, v in rows:
        moments[i] = v
    return np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1].copy()


def near_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with a[i] . b[j] >= ``least``, for unit vectors along their principal axes.

    The leading axes are multiplied first. What the others can add is at most
    the product of the two remaining lengths, so pairs that cannot reach
    ``least`` any more are dropped after every few axes.
    """
    width = a.shape[1]
    rest = lambda x: np.sqrt(np.maximum(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1], 0))
    rest_a, rest_b = (np.hstack([rest(x), np.zeros((len(x), 1))]) for x in (a, b))
    first = min(FIRST_AXES, width)
    for i0 in range(0, len(a), TILE_ROWS):
        left = np.hstack([a[i0 : i0 + TILE_ROWS, :first], rest_a[i0 : i0 + TILE_ROWS, first : first + 1]])
        for j0 in range(0, len(b), TILE_ROWS):
            right = np.hstack([b[j0 : j0 + TILE_ROWS, :first], rest_b[j0 : j0 + TILE_ROWS, first : first + 1]])
            all_i, all_j = np.nonzero(left @ right.T >= least - ROUNDING)
            for at in range(0, len(all_i), PAIRS_AT_ONCE):
                i, j = all_i[at : at + PAIRS_AT_ONCE] + i0, all_j[at : at + PAIRS_AT_ONCE] + j0
                dot = np.einsum("ij,ij->i", a[i, :first], b[j, :first])
                for k in range(first, width, MORE_AXES):
                    dot += np.einsum("ij,ij->i", a[i, k : k + MORE_AXES], b[j, k : k + MORE_AXES])
                    end = min(k + MORE_AXES, width)
                    keep = dot + rest_a[i, end] * rest_b[j, end] >= least - ROUNDING
                    i, j, dot = i[keep], j[keep], dot[keep]
                keep = dot >= least
                yield i[keep], j[keep]


def link_vectors(vectors: DataFrame, width: int, least: float) -> tuple[DataFrame, DataFrame]:
    """Links among distinct unit vectors (node, copies, unit) of one width.

    Returns the number of linked vectors by node, copies included, and links
    (a, b) that connect all linked nodes. Vectors are cut into blocks along the
    first axis; two blocks further apart on it than any near pair can be are
    never compared. Each row goes to the tasks of its block's pairs.
    """
    axes = principal_axes(vectors, width)

    @F.pandas_udf("array<double>")
    def turn(units: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(units.to_numpy()) @ axes) if len(units) else [], dtype=object)

    turned = materialize(vectors.select("node", "copies", turn("unit").alias("x")).withColumn("lead", F.col("x")[0]))
    wanted = turned.count() // BLOCK_ROWS + 1
    edges = sorted(set(turned.approxQuantile("lead", [i / wanted for i in range(1, wanted)], 0.1 / wanted))) if wanted > 1 else []

    @F.pandas_udf("int")
    def strip(lead: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, lead.to_numpy(), side="right"))

    turned = turned.withColumn("strip", strip("lead"))
    strips = turned.groupBy("strip").agg(F.count("*").alias("n"), F.min("lead").alias("low"), F.max("lead").alias("high")).orderBy("strip").collect()
    # Many equal leading values can overfill a strip; it is then dealt into several blocks.
    blocks = [(s["strip"], part, s.low, s.high) for s in strips for part in range(math.ceil(s.n / BLOCK_ROWS / 1.5))]
    reach = math.sqrt(2 - 2 * least) + ROUNDING
    # Blocks are in order of the first axis, so those within reach of one follow each other.
    lows, highs = np.array([b[2] for b in blocks]), np.array([b[3] for b in blocks])
    first, last = np.searchsorted(highs, lows - reach), np.searchsorted(lows, highs + reach, side="right") - 1
    table = [(s, part, i, int(first[i]), int(last[i])) for i, (s, part, *_) in enumerate(blocks)]
    spark = vectors.sparkSession
    table = spark.createDataFrame(table, "of_strip int, of_part int, block int, first int, last int")
    parts = spark.createDataFrame([(s["strip"], math.ceil(s.n / BLOCK_ROWS / 1.5)) for s in strips], "strip int, parts int")
    dealt = turned.join(F.broadcast(parts), "strip").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    own = (F.col("strip") == F.col("of_strip")) & (F.col("part") == F.col("of_part"))
    sent = dealt.join(F.broadcast(table), own).select("node", "copies", "x", "block", F.explode(F.sequence("first", "last")).alias("other"))
    sent = sent.select("node", "copies", "x", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        left, right = np.flatnonzero(rows["block"] == key[0]), np.flatnonzero(rows["block"] == key[1])
        x, copies = np.stack(rows["x"].to_numpy()), rows["copies"].to_numpy()
        linked, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i, j in near_pairs(x[left], x[right], least) if len(left) and len(right) else ():
            i, j = left[i], right[j]
            if key[0] == key[1]:
                i, j = i[i < j], j[i < j]
            linked += np.bincount(i, copies[j], len(rows)).astype(np.int64) + np.bincount(j, copies[i], len(rows)).astype(np.int64)
            union_links(labels, i, j)
        some, node = linked > 0, rows["node"].to_numpy()
        return pd.DataFrame({"a": node[some], "b": node[labels[some]], "linked": linked[some]})

    found = materialize(sent.groupBy("i", "j").applyInPandas(compare, "a long, b long, linked long"))
    return found.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked")), found.select("a", "b")


def near_duplicate_vectors(table: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``table`` (vec_id, embedding, any others).

    Two vectors are linked when their cosine in double precision is at least
    ``least``. component_id is the smallest vec_id reachable over links, and
    kept marks the vector with that id. Null, empty and zero vectors, and those
    with null or non-finite numbers, link with nothing; nor do vectors of
    different lengths, or rows without a vec_id (their component is null).
    """
    e = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(e, F.lit(0.0), lambda s, v: s + v * v))
    usable = F.coalesce((norm > 0) & (norm < float("inf")) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = table.select("vec_id", e.alias("e"), norm.alias("norm"), usable.alias("usable"))
    rows = rows.withColumn("key", F.when(F.col("usable"), F.struct(F.xxhash64("e").alias("h"), F.hash("e").alias("g"), F.size("e").alias("width"))))
    groups = rows.where("usable").groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("e").alias("e"), F.first("norm").alias("norm"))
    groups = materialize(groups.select("key", "node", "copies", F.transform("e", lambda v: v / F.col("norm")).alias("unit")))
    spark = table.sparkSession
    linked, links = spark.createDataFrame([], "node long, linked long"), spark.createDataFrame([], "a long, b long")
    for (width,) in groups.select("key.width").distinct().collect():  # one width, unless vectors of several models are mixed
        more, more_links = link_vectors(groups.where(F.col("key.width") == width), width, least)
        linked, links = linked.unionByName(more), links.unionByName(more_links)
    found = groups.select("key", "node", "copies").join(linked, "node", "left")
    found = found.join(connected_components(links), "node", "left")
    found = found.select("key", F.col("copies").alias("n"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    keys = materialize(rows.select("vec_id", "key"))
    result = look_up(keys, materialize(found), "key").unionByName(keys.where("key is null"), allowMissingColumns=True)
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
