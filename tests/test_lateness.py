"""Late arrivals against a plain running maximum, with blocks small enough to cross."""

import datetime as dt

import pytest

from cardflow.operators import lateness
from cardflow.operators.messages import decode_captured
from cardflow.sources.tables import read_table

from .conftest import table_dir
from .helpers import assert_same_rows, rows


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_arrivals_match_running_max(spark, folder):
    captured = read_table(spark, table_dir(folder), "txn_messages")
    decoded = {
        (r.kafka_partition, r.kafka_offset): _date(r.year, r.month, r.day)
        for r in decode_captured(captured).collect()
    }
    arrivals = sorted(
        (r.kafka_partition, r.kafka_offset, r.kafka_ts.date())
        for r in captured.select("kafka_partition", "kafka_offset", "kafka_ts").collect()
    )
    seen, per_day = {}, {}
    for p, o, arrival in arrivals:
        d = decoded[(p, o)]
        if d is None:
            continue
        mark = seen.get(p)
        stats = per_day.setdefault((p, arrival), [0, 0, 0])
        stats[0] += 1
        if mark is not None and d < mark:
            stats[1] += 1
            stats[2] = max(stats[2], (mark - d).days)
        seen[p] = d if mark is None else max(mark, d)
    want = [(p, a, *s) for (p, a), s in per_day.items()]
    assert any(s[1] for s in per_day.values()), "the tables hold late messages"
    for block_size in (37, lateness.BLOCK_SIZE):
        assert_same_rows(rows(lateness.late_arrivals(captured, block_size)), want)
