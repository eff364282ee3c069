"""Exact quantiles against numpy, through the narrowing rounds; approximate ones within their bound."""

import numpy as np
import pytest

from cardflow.operators import quantiles


def _values(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "v double")


def _linear(xs, q):
    return float(np.quantile(np.asarray(xs, dtype=float), q, method="linear"))


@pytest.mark.parametrize("q", [0.0, 0.1, 0.5, 0.95, 0.999, 1.0])
def test_exact_small(spark, q):
    xs = [5.0, -2.5, 7.25, 7.25, 100.0, 0.0, 3.5]
    assert quantiles.exact_quantile(_values(spark, xs), q) == pytest.approx(_linear(xs, q), rel=1e-12)


def test_exact_empty_is_none(spark):
    assert quantiles.exact_quantile(spark.createDataFrame([], "v double"), 0.5) is None


@pytest.mark.parametrize("q", [0.05, 0.37, 0.5, 0.95])
def test_exact_narrows_with_ties_and_skew(spark, monkeypatch, q):
    # Force several narrowing rounds on a small input: a third of the values are one amount.
    monkeypatch.setattr(quantiles, "PIVOT_ACCURACY", 200)
    rng = np.random.default_rng(3)
    xs = np.concatenate([np.full(2000, 125000.0), rng.normal(2e5, 5e4, 4000).round(2)])
    values = _values(spark, xs.tolist()).repartition(5)
    assert quantiles.exact_quantile(values, q) == pytest.approx(_linear(xs, q), rel=1e-12)


def test_approx_within_rank_error(spark):
    rng = np.random.default_rng(11)
    xs = rng.lognormal(12, 1.0, 20000).round(2)
    values = _values(spark, xs.tolist())
    n, e = len(xs), 0.001
    for q in (0.1, 0.5, 0.95):
        t = quantiles.approx_quantile(values, q, e).first()["threshold"]
        assert t in set(xs.tolist())
        below = int((xs < t).sum())
        at_or_below = int((xs <= t).sum())
        assert below <= q * n + e * n
        assert at_or_below >= q * n - e * n
