"""One USD->VND rate per captured snapshot of the rate API response and the bank page.

The rate is the API's ``rates.VND`` when usable, else the USD selling rate in
the bank's rate table, else a fixed default: 24000 when the table has rows but
no usable USD row, 26000 when nothing usable was captured or the USD cell is
not a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.rates import api_rate, rate_table_rows, sell_rate, usd_row
from cardflow.schema import RATE_FALLBACK, RATE_NO_USD_ROW

# Outcomes of reading the bank page.
FOUND = "found"
BAD_CELL = "bad_cell"
NO_USD_ROW = "no_usd_row"
NO_TABLE = "no_table"


def rate_from_json(snapshots: DataFrame) -> DataFrame:
    """snapshot_id and the API rate, null when the response holds no usable rate."""
    return snapshots.select("snapshot_id", api_rate("api_json").alias("api_rate"))


def html_rate_rows(snapshots: DataFrame) -> DataFrame:
    """One row per body row of the page's rate tables: snapshot_id, 1-based row_no, cell texts."""
    rows = snapshots.select("snapshot_id", F.posexplode(rate_table_rows("html")).alias("pos", "cells"))
    return rows.select("snapshot_id", (F.col("pos") + 1).cast("int").alias("row_no"), "cells")


def _page_outcome(rows_col: str) -> tuple:
    rows = F.col(rows_col)
    usd = usd_row(rows)
    value = sell_rate(usd)
    outcome = (
        F.when(F.coalesce(F.size(rows), F.lit(-1)) <= 0, F.lit(NO_TABLE))
        .when(usd.isNull(), F.lit(NO_USD_ROW))
        .when(value.isNull(), F.lit(BAD_CELL))
        .otherwise(F.lit(FOUND))
    )
    rate = (
        F.when(outcome == FOUND, value)
        .when(outcome == NO_USD_ROW, F.lit(RATE_NO_USD_ROW))
    )
    return outcome, rate


def rate_from_html(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, the outcome of reading the bank page, and the rate it gives.

    'found' with the USD selling rate; 'bad_cell' (null) when that cell is not a
    number; 'no_usd_row' (24000) when rows exist but none is a USD row of five or
    more cells; 'no_table' (null) when the page has no rate-table body rows.
    """
    staged = snapshots.select("snapshot_id", rate_table_rows("html").alias("_rows"))
    outcome, rate = _page_outcome("_rows")
    return staged.select("snapshot_id", outcome.alias("outcome"), rate.alias("html_rate"))


def resolve_rates(snapshots: DataFrame) -> DataFrame:
    """snapshot_id and the rate: API first, else the bank page, else the fixed default."""
    staged = snapshots.select(
        "snapshot_id",
        api_rate("api_json").alias("_api"),
        rate_table_rows("html").alias("_rows"),
    )
    outcome, page_rate = _page_outcome("_rows")
    rate = F.coalesce(F.col("_api"), page_rate, F.lit(RATE_FALLBACK))
    return staged.select("snapshot_id", rate.alias("rate"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The snapshot with the latest capture time (ties: the larger snapshot_id)."""
    return snapshots.orderBy(F.desc("captured_at"), F.desc("snapshot_id")).limit(1)


def rate_of(snapshots: DataFrame, snapshot_id: int | None = None) -> float:
    """The resolved rate of one snapshot, by default the latest; fixed for a whole run."""
    chosen = (
        latest_snapshot(snapshots)
        if snapshot_id is None
        else snapshots.where(F.col("snapshot_id") == F.lit(snapshot_id))
    )
    api = chosen.select(api_rate("api_json").alias("rate")).first()
    if api is None:
        raise ValueError(f"no rate snapshot {snapshot_id!r}")
    if api["rate"] is not None:
        return float(api["rate"])
    return float(resolve_rates(chosen).first()["rate"])
