"""Sums of VND amounts of any size."""

import pytest

from cardflow.operators.reports import exact_sum


def test_sum_takes_amounts_of_any_size(spark):
    def total(*values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0]

    assert total(0.1, 0.2, None) == 0.3
    assert total(2.6e34, 5.0, -1e33) == pytest.approx(2.5e34)
    assert total(None) == total() == 0.0
