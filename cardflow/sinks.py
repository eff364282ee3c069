"""Writers shared by the jobs: CSV that reads back unchanged, and counted writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make text round-trip: quotes are doubled rather than
# backslash-escaped, and white space at the edges of values is kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**CSV_OPTIONS)


def csv_reader(reader: DataFrameReader, schema: T.StructType) -> DataFrameReader:
    """A reader for CSV written by ``csv_writer``, with the columns' types."""
    return reader.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema)


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter filled in by the action that writes it (no extra pass)."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("row_count")), obs


def observed_count(obs: Observation) -> int:
    return int(obs.get["row_count"])
