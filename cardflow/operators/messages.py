"""Topic messages: encoding typed rows, decoding captured or streamed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.messages import (
    encode_message,
    message_fields,
    message_text,
    parse_message,
)
from cardflow.schema import MESSAGE_COLUMNS


def encode_messages(typed: DataFrame) -> DataFrame:
    """One JSON message per typed row, all 15 fields present, nulls written as null."""
    return typed.select(encode_message(*MESSAGE_COLUMNS).alias("msg_value"))


def decode_values(records: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the message column of topic records into the 15 fields.

    ``keep`` names record columns carried in front (such as partition and offset).
    ``decodable`` tells whether the message was a JSON object at all.
    """
    texts = records.select(*keep, message_text(value).alias("_text"))
    parsed = texts.select(*keep, "_text", F.explode(parse_message("_text")).alias("_record"))
    fields = message_fields(F.col("_record"), F.col("_text"))
    return parsed.select(*keep, F.col("_record").isNotNull().alias("decodable"), *fields)


def decode_captured(captured: DataFrame) -> DataFrame:
    """Decode captured topic records, keyed by kafka_partition and kafka_offset."""
    return decode_values(captured, "msg_value", keep=("kafka_partition", "kafka_offset"))
