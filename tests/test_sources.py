"""Raw CSV files read in batch, with header names mapped to fields."""

import pytest
from pyspark.errors import PySparkException

from cardflow.operators.cleaning import type_raw_rows
from cardflow.sources.tables import read_raw_csv

# Made-up raw CSV rows: quoted multi-error value, thousands separator, one-digit hour, junk amount.
CSV = """User,Card,Year,Month,Day,Time,Amount,Use Chip,Merchant Name,Merchant City,Merchant State,Zip,MCC,Errors?,Is Fraud?
7,1,2002,9,1,09:15,$200.00,Swipe,1000000000000000001,Austin,TX,73301.0,5411,,No
7,1,2002,9,3,13:00,$-20.00,Chip,-2000000000000000002,Dallas,TX,75201.0,5812,"Bad PIN,Technical Glitch",No
8,0,2002,10,10,03:00,"$1,234.50",Online,3000000000000000003,ONLINE,,,5732,,Yes
8,0,2002,10,11,9:05,abc,Swipe,1000000000000000001,Austin,TX,73301.0,5411,,No
"""


def test_raw_csv_is_typed(spark, scratch_dir):
    path = f"{scratch_dir}/raw.csv"
    with open(path, "w") as f:
        f.write(CSV)
    typed = type_raw_rows(read_raw_csv(spark, path)).collect()
    assert [r.amount for r in typed] == [200.0, -20.0, 1234.5, None]
    assert [r.time for r in typed] == ["09:15", "13:00", "03:00", "9:05"]
    assert typed[1].errors == "Bad PIN,Technical Glitch"
    assert typed[2].merchant_state is None and typed[2].zip is None
    assert typed[1].merchant_name == "-2000000000000000002"


def _write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_raw_csv_columns_are_found_by_name(spark, scratch_dir):
    # A made-up row with doubled quotes, a comma and a line break in one value.
    city = 'Joe "The" Town,\nX'
    header = CSV.splitlines()[0].split(",")
    values = dict(zip(header, "7 1 2002 9 1 09:15 $1.00 Swipe 12 city TX 73301.0 5411 - No".split())) | {"Merchant City": '"Joe ""The"" Town,\nX"'}
    _write(f"{scratch_dir}/turned.csv", [",".join(reversed(header)), ",".join(values[h] for h in reversed(header))])
    (row,) = read_raw_csv(spark, f"{scratch_dir}/turned.csv").collect()
    assert (row.user, row.merchant_city, row.is_fraud) == ("7", city, "No")


def test_raw_csv_without_a_column_fails(spark, scratch_dir):
    _write(f"{scratch_dir}/bad.csv", [line.replace("User,", "Person,") for line in CSV.splitlines()])
    with pytest.raises(PySparkException):
        read_raw_csv(spark, f"{scratch_dir}/bad.csv").collect()
