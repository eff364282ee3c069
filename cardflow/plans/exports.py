"""Exports of the stores for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardflow.sinks import csv_writer


def export_store_csv(store: DataFrame, path: str) -> None:
    """Write every row of the store as CSV part files with header to the new folder ``path``.

    Each task writes its own part, so the export grows with the cluster. Dates
    are written yyyy-MM-dd, nulls as empty cells, and text with commas or quotes
    is quoted. The daily job gives each run its own folder, so the newest folder
    is the current export.
    """
    csv_writer(store).mode("errorifexists").csv(path)
