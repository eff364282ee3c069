"""The row sets the reports are computed from.

* non-fraud (NF): non-fraud store rows labelled exactly 'No' dated in the range,
  errored rows included;
* successful (OK): NF rows without an error;
* fraud (FR): fraud store rows labelled exactly 'Yes' dated in the range,
  errored rows included.

Null dates fall outside every range. The range filter compares the stored date
column with date literals, so Parquet row groups outside the range are skipped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.schema import LABEL_FRAUD, LABEL_NON_FRAUD, RANGE_START


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date or a 'YYYY-MM-DD' text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of transaction dates a report covers."""

    start: dt.date
    end: dt.date

    @classmethod
    def cumulative(cls, run_date: dt.date | str, start: dt.date | str = RANGE_START) -> "DateRange":
        """From the fixed start of reporting to the run date: the daily job's default."""
        return cls(as_date(start), as_date(run_date))

    @classmethod
    def single_day(cls, day: dt.date | str) -> "DateRange":
        """One day only: the daily variant of the reports."""
        d = as_date(day)
        return cls(d, d)

    def contains(self, column: str = "transaction_date"):
        return F.col(column).between(F.lit(self.start), F.lit(self.end))


def vnd_amount() -> Column:
    """The stored VND amount, with NaN read as missing like null."""
    return F.nanvl(F.col("amount_vnd"), F.lit(None).cast("double"))


def non_fraud_rows(store: DataFrame, rng: DateRange) -> DataFrame:
    """NF: rows labelled exactly 'No' in the range, errored rows included."""
    return store.where((F.col("is_fraud") == LABEL_NON_FRAUD) & rng.contains())


def ok_rows(store: DataFrame, rng: DateRange) -> DataFrame:
    """OK: NF rows whose errors is null."""
    return non_fraud_rows(store, rng).where(F.col("errors").isNull())


def fraud_rows(fraud_store: DataFrame, rng: DateRange) -> DataFrame:
    """FR: fraud store rows labelled exactly 'Yes' in the range, errored rows included."""
    return fraud_store.where((F.col("is_fraud") == LABEL_FRAUD) & rng.contains())


def input_check(store: DataFrame, fraud_store: DataFrame, rng: DateRange) -> DataFrame:
    """One row: |NF|, |OK|, |FR| for the range, and whether the reports publish anything."""
    nf = non_fraud_rows(store, rng).select(
        F.lit(True).alias("nf"), F.col("errors").isNull().alias("ok")
    )
    fr = fraud_rows(fraud_store, rng).select(F.lit(False).alias("nf"), F.lit(False).alias("ok"))
    counts = nf.unionByName(fr).agg(
        F.count_if(F.col("nf")).alias("non_fraud_rows"),
        F.count_if(F.col("ok")).alias("ok_rows"),
        F.count_if(~F.col("nf")).alias("fraud_rows"),
    )
    return counts.select(
        "non_fraud_rows",
        "ok_rows",
        "fraud_rows",
        ((F.col("non_fraud_rows") + F.col("fraud_rows")) > 0).alias("publish"),
    )


def has_rows(store: DataFrame, fraud_store: DataFrame, rng: DateRange) -> bool:
    """True when either store has a row dated in the range (stops at the first one found)."""
    probe = store.select("transaction_date").unionByName(fraud_store.select("transaction_date"))
    return not probe.where(rng.contains()).isEmpty()
