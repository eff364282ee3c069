"""Data-quality views of the raw rows and of the topic.

All are single aggregations or filters: per-text counts use partial
aggregation, so a text carried by a large share of the rows is counted on the
map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.datetime import assemble_date
from cardflow.functions.parsing import parse_amount
from cardflow.operators.cleaning import typed_column
from cardflow.operators.routing import store_of_label
from cardflow.schema import LABEL_FRAUD, LABEL_NON_FRAUD, MESSAGE_COLUMNS


def label_audit(raw: DataFrame) -> DataFrame:
    """Rows per exact label text (null is its own group) and the store each label reaches."""
    counts = raw.groupBy(F.col("is_fraud").alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("label", "row_count", store_of_label("label").alias("store"))


def amount_audit(raw: DataFrame) -> DataFrame:
    """Each distinct raw amount text, its parsed USD value and how many rows carry it."""
    counts = raw.groupBy(F.col("amount").alias("amount_text")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts.select("amount_text", parse_amount("amount_text").alias("amount"), "row_count")


def with_problems(raw: DataFrame) -> DataFrame:
    """Raw rows with what makes their amount, date or label unusable; an empty list for clean rows.

    Problems, in order: 'amount' (no parsable amount), 'date' (date parts missing
    or not a calendar date), 'label' (not exactly 'Yes' or 'No').
    """
    parts = ("year", "month", "day")
    typed = raw.select(
        *MESSAGE_COLUMNS,
        typed_column("amount").alias("_amount_value"),
        *[typed_column(p).alias(f"_{p}_value") for p in parts],
    )
    date = assemble_date(*[F.col(f"_{p}_value") for p in parts])
    label_ok = F.coalesce(F.col("is_fraud").isin(LABEL_NON_FRAUD, LABEL_FRAUD), F.lit(False))
    flags = typed.select(
        *MESSAGE_COLUMNS,
        F.col("_amount_value").isNull().alias("_amount"),
        date.isNull().alias("_date"),
        (~label_ok).alias("_label"),
    )
    none = F.array().cast("array<string>")
    problems = F.concat(
        *[F.when(F.col(f"_{p}"), F.array(F.lit(p))).otherwise(none) for p in ("amount", "date", "label")]
    )
    return flags.select(*MESSAGE_COLUMNS, problems.alias("problems"))


def unrouted_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages whose label is not exactly 'No' or 'Yes' (null included)."""
    routed = F.coalesce(store_of_label("is_fraud").isNotNull(), F.lit(False))
    return decoded.where(~routed).select("kafka_partition", "kafka_offset", "decodable", "is_fraud")


def redelivered_messages(captured: DataFrame) -> DataFrame:
    """Later copies of a message: the same bytes again at a higher offset of the same partition.

    One row per later copy with its partition and offset and the offset of the
    first delivery. Messages are told apart by their SHA-256 digest, and only
    digests found more than once are joined back. Null messages have no bytes
    and never count as copies.
    """
    keyed = captured.where(F.col("msg_value").isNotNull()).select(
        "kafka_partition", "kafka_offset", F.sha2("msg_value", 256).alias("_digest")
    )
    first = keyed.groupBy("kafka_partition", "_digest").agg(
        F.min("kafka_offset").alias("first_offset"), F.count("*").alias("_n")
    )
    copies = keyed.join(first.where("_n > 1"), ["kafka_partition", "_digest"])
    return copies.where(F.col("kafka_offset") > F.col("first_offset")).select(
        "kafka_partition", "kafka_offset", "first_offset"
    )
