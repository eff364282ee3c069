"""The one-scan report set equals the six reports computed one by one."""

import datetime as dt

import pytest

from cardflow.operators import combined, reports, users
from cardflow.operators.populations import DateRange
from cardflow.sources.tables import read_table

from .conftest import table_dir
from .helpers import assert_same_rows, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("rng", [DateRange(dt.date(2002, 9, 1), dt.date(2004, 6, 30)), DateRange.single_day("2003-03-15")])
def test_one_scan_equals_separate_reports(spark, folder, rng):
    d = table_dir(folder)
    store, fraud = read_table(spark, d, "txn_store"), read_table(spark, d, "fraud_store")
    built = combined.all_reports(store, fraud, rng)
    separate = {"df_user": users.user_report(users.user_risk_metrics(store, fraud, rng))}
    for key, table in reports.DIMENSION_TABLES.items():
        separate[table] = reports.dimension_report(store, fraud, key, rng)
    separate["df_day_of_week"] = reports.day_of_week_report(store, rng)
    assert set(built) == set(separate)
    for table, df in built.items():
        assert df.columns == separate[table].columns, table
        assert_same_rows(rows(df), rows(separate[table]))
