"""The merchant table that dashboards join to the reports, which show only merchant ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardflow.functions.parsing import null_if_empty


@F.pandas_udf(StringType())
def compose(text: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC), so that one spelling has one encoding."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _by_rows(*values: str) -> Column:
    """A value whose minimum is the combination with the most rows; ties go by code point, nulls last."""
    ranked = [x for v in values for x in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))]
    return F.struct((-F.col("n")).alias("rank"), *ranked)


def merchant_directory(raw: DataFrame) -> DataFrame:
    """Each merchant's usual place (city, state and zip together), category and number of rows.

    Cities that differ only in case, surrounding spaces or Unicode form are one
    city, shown in its most frequent spelling. Rows are counted by distinct
    combination first, so only those are cleaned, and then dealt once by
    merchant; all later steps stay within a merchant.
    """
    names = ["merchant_name", "merchant_city", "merchant_state", "zip", "mcc"]
    counted = raw.select(*[null_if_empty(c).alias(c) for c in names]).where("merchant_name is not null").groupBy(*names).agg(F.count("*").alias("n"))
    city = null_if_empty(F.trim(compose("merchant_city")))
    rows = counted.withColumn("merchant_city", city).withColumn("city_key", F.lower("merchant_city")).repartition("merchant_name")

    place = ["merchant_name", "city_key", "merchant_state", "zip"]
    spellings = rows.groupBy(*place, "merchant_city").agg(F.sum("n").alias("n"))
    places = spellings.groupBy(*place).agg(F.min(_by_rows("merchant_city")).alias("shown"), F.sum("n").alias("n"))
    usual = places.groupBy("merchant_name").agg(
        F.min_by(F.struct("shown.merchant_city", "merchant_state", "zip"), _by_rows("city_key", "merchant_state", "zip")).alias("place"),
        F.sum("n").alias("transaction_count"),
    )
    kinds = rows.groupBy("merchant_name", "mcc").agg(F.sum("n").alias("n"))
    kinds = kinds.groupBy("merchant_name").agg(F.min(F.when(F.col("mcc").isNotNull(), _by_rows("mcc"))).alias("kind"))
    return usual.join(kinds, "merchant_name").select("merchant_name", "place.*", F.col("kind.mcc").alias("mcc"), "transaction_count")
