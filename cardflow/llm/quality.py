"""Text quality learned from trusted good documents and unlabelled web text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import materialize

NEWTON_STEPS = 12
# Strength of the pull towards zero weights.
RIDGE = 1e-4
# Share of the positives that a score must keep for the class prior to be read off there.
PRIOR_TAIL = 0.05
BINS = 2000

_KINDS = [string.ascii_uppercase, string.ascii_lowercase, string.digits, string.punctuation, " ", "\n", ".", ",", "|!", "#$%&*@^~"]
_KINDS = [k.encode() for k in _KINDS]


def text_features(text: str | None) -> np.ndarray:
    """What a text looks like as a whole: shares of kinds of characters, repetition, and lengths of words and lines."""
    text = text or ""
    raw, words, lines = text.encode("utf-8", "replace"), text.split(), text.split("\n")
    n, n_words = max(len(raw), 1), max(len(words), 1)
    kinds = [1 - len(raw.translate(None, k)) / n for k in _KINDS]
    shares = [
        *kinds,
        1 - len(text) / n,
        sum(map(eq, words, words[1:])) / n_words,
        1 - len({*words}) / n_words,
        1 - len({*lines}) / len(lines),
        min(1.0, n_words / n),
        1 / n_words,
        len(lines) / (n_words + len(lines)),
    ]
    x = np.array(shares)
    # The same shares on a finer scale near zero let a linear score react to small amounts.
    return np.concatenate([[1.0, np.log1p(n) / 10], x, np.minimum(x / 0.02, 1), np.minimum(x / 0.15, 1), x * x]).astype(np.float32)


WIDTH = len(text_features(None))


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the share of good documents in the unlabelled text."""

    weights: np.ndarray
    prior: float


def features(text: Column) -> Column:
    """``text_features`` of a text column, as an array of floats."""

    @F.pandas_udf("array<float>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return compute(text)


def _sigmoid(g: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(g, -40, 40)))


def _sums(table: DataFrame, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over all rows that the risk, its slope and its curvature need; each task sends one row."""
    d = len(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + d + d * d + 3 + d)
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy()).astype(float)
            g, trusted = x @ weights, batch["trusted"].to_numpy(bool)
            p, loss = _sigmoid(g), np.logaddexp(0, g)
            total[:2] += len(x), loss.sum()
            total[2 : 2 + d] += p @ x
            total[2 + d : 2 + d + d * d] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
            total[2 + d + d * d :] += np.concatenate([[trusted.sum(), loss[trusted].sum(), g[trusted].sum()], x[trusted].sum(axis=0)])
        yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

    rows = table.select("x", "trusted").mapInPandas(run, "i int, v double").groupBy("i").agg(F.sum("v")).collect()
    total = np.zeros(2 + d + d * d + 3 + d)
    for i, v in rows:
        total[i] = v
    cut = np.split(total, [1, 2, 2 + d, 2 + d + d * d, 3 + d + d * d, 4 + d + d * d, 5 + d + d * d])
    return dict(zip(("n", "loss", "slope", "bend", "n_good", "good_loss", "good_g", "good_x"), cut))


def _minimise(table: DataFrame, prior: float) -> np.ndarray:
    """Weights with the least non-negative unbiased risk for a given class prior.

    Unlabelled text is a mixture: its loss as bad text, less ``prior`` times
    that of the trusted documents, estimates the loss on bad text without any
    bad label. With the logistic loss the whole risk is convex, so Newton steps
    apply. An estimate below zero is overfitting, since no loss is negative;
    a step that leads there is shortened, and the search ends when none is left.
    """
    weights = np.zeros(WIDTH)
    pull = np.eye(WIDTH) * RIDGE

    def risk(s: dict[str, np.ndarray], w: np.ndarray) -> tuple[float, float]:
        bad = float(s["loss"][0] / s["n"][0] - prior * s["good_loss"][0] / s["n_good"][0])
        good = float(prior * (s["good_loss"][0] - s["good_g"][0]) / s["n_good"][0])
        return good + bad + float(w @ pull @ w) / 2, bad

    now = _sums(table, weights)
    for _ in range(NEWTON_STEPS):
        slope = now["slope"] / now["n"] - prior * now["good_x"] / now["n_good"] + pull @ weights
        step = np.linalg.solve(now["bend"].reshape(WIDTH, WIDTH) / now["n"] + pull, slope)
        value, length = risk(now, weights)[0], 1.0
        while length > 0.05:
            tried = weights - length * step
            then = _sums(table, tried)
            next_value, bad = risk(then, tried)
            if bad >= 0 and next_value <= value:
                break
            length /= 3
        else:
            break
        weights, now = tried, then
        if value - next_value < 1e-5:
            break
    return weights


def estimate_prior(table: DataFrame, weights: np.ndarray) -> float:
    """Share of good documents among all, from where the trusted ones score highest.

    Bad documents hardly reach the top scores. There the share of all rows
    divided by that of the trusted rows is the prior; elsewhere it is larger.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"].to_numpy()).astype(float) if len(batch) else np.zeros((0, WIDTH))
            yield pd.DataFrame({"bin": (_sigmoid(x @ weights / 4) * BINS).astype(int), "trusted": batch["trusted"].astype(int)})

    found = table.select("x", "trusted").mapInPandas(run, "bin int, trusted int").groupBy("bin").agg(F.count("*").alias("n"), F.sum("trusted").alias("t"))
    found = found.toPandas().sort_values("bin", ascending=False)
    n, t = found["n"].to_numpy(float).cumsum(), found["t"].to_numpy(float).cumsum()
    enough = t >= PRIOR_TAIL * t[-1]
    # An upper bound on each ratio: small tails are uncertain.
    ratio = (n / n[-1] + 1 / np.sqrt(n[-1])) / np.maximum(t / t[-1] - 1 / np.sqrt(t[-1]), 1e-9)
    return float(np.clip(ratio[enough].min(), 0.01, 0.99))


def learn_quality(table: DataFrame) -> QualityModel:
    """Fit a model on ``table`` (x, trusted): features of all text, of which some rows are trusted to be good.

    The prior is estimated from a first fit, then the final one uses it. Without
    trusted rows every text scores 0.5.
    """
    if table.where("trusted").isEmpty():
        return QualityModel(np.zeros(WIDTH), 0.5)
    prior = estimate_prior(table, _minimise(table, 0.5))
    return QualityModel(_minimise(table, prior), prior)


def quality(x: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a column of features; 0.5 or more means good."""

    @F.pandas_udf("double")
    def score(xs: pd.Series) -> pd.Series:
        return pd.Series(_sigmoid(np.stack(xs.to_numpy()).astype(float) @ model.weights) if len(xs) else [], dtype=float)

    return score(x)


def score_quality(docs: DataFrame, trusted: Column) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text, any others); ``trusted`` marks the known good ones.

    Null and empty texts are scored like any other.
    """
    flag = F.coalesce(trusted, F.lit(False)).alias("trusted")
    table = materialize(docs.select("doc_id", features(F.col("text")).alias("x"), flag))
    return table.select("doc_id", quality(F.col("x"), learn_quality(table)).alias("score"))
