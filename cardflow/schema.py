"""Record layouts, names and the constants the reports are defined with."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The 15 fields of a transaction message, in message order.
MESSAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("user", T.StringType()),
    ("card", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("time", T.StringType()),
    ("amount", T.DoubleType()),
    ("use_chip", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_city", T.StringType()),
    ("merchant_state", T.StringType()),
    ("zip", T.StringType()),
    ("mcc", T.StringType()),
    ("errors", T.StringType()),
    ("is_fraud", T.StringType()),
]
MESSAGE_COLUMNS = [name for name, _ in MESSAGE_FIELDS]
MESSAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MESSAGE_FIELDS])

# A stored transaction: the message plus the two derived columns.
STORE_FIELDS = MESSAGE_FIELDS + [
    ("transaction_date", T.DateType()),
    ("amount_vnd", T.DoubleType()),
]
STORE_COLUMNS = [name for name, _ in STORE_FIELDS]
STORE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STORE_FIELDS])

# Raw CSV header names and the field each one maps to, in file order.
CSV_HEADER_TO_FIELD = {
    "User": "user",
    "Card": "card",
    "Year": "year",
    "Month": "month",
    "Day": "day",
    "Time": "time",
    "Amount": "amount",
    "Use Chip": "use_chip",
    "Merchant Name": "merchant_name",
    "Merchant City": "merchant_city",
    "Merchant State": "merchant_state",
    "Zip": "zip",
    "MCC": "mcc",
    "Errors?": "errors",
    "Is Fraud?": "is_fraud",
}
CSV_HEADER = list(CSV_HEADER_TO_FIELD)
# Raw rows as read from the CSV: every field is text.
RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in MESSAGE_COLUMNS])

# Fraud labels, compared exactly, and the store each one is routed to.
LABEL_NON_FRAUD = "No"
LABEL_FRAUD = "Yes"
STORE_DATA = "data"
STORE_FRAUD = "fraud"

# Reports are cumulative from this day up to the run date.
RANGE_START = _dt.date(2002, 9, 1)
# A successful payment above this many VND counts as large (strictly greater).
BIG_AMOUNT_VND = 5_000_000
# A user whose busiest 7 days hold at least this many payments is high volume.
HIGH_VOLUME_7D = 5
# Length of the rolling activity window, in calendar days.
ROLLING_DAYS = 7

# USD->VND rates used when captured responses give none: 24000 when the bank's
# table has rows but no usable USD row, 26000 when nothing usable was captured.
RATE_NO_USD_ROW = 24000.0
RATE_FALLBACK = 26000.0

# Catalog names of the published reports: table -> view.
DATABASE = "credit_card_analytics"
REPORT_VIEWS = {
    "df_user": "v_user",
    "df_hour": "v_hour",
    "df_merchant": "v_merchant",
    "df_city": "v_city",
    "df_state": "v_state",
    "df_day_of_week": "v_day_of_week",
}
# The monthly dashboard is published beside them.
DASHBOARD_VIEWS = {"df_monthly": "v_monthly"}
# Figures of the six reports, for listing all reports in one table.
REPORT_COLUMNS = {
    "transaction_count": "bigint",
    "sum_amount": "double",
    "fraud_rate": "double",
    "count_big_amount": "bigint",
    "current_transactions_7d": "bigint",
    "is_high_volume_7d": "boolean",
    "error_beyond_avg": "boolean",
    "fraud_beyond_avg": "boolean",
}
# CSV folder written for each report by the summary export.
SUMMARY_FOLDERS = {
    "df_user": "df_user_summary",
    "df_hour": "df_hour_summary",
    "df_merchant": "df_merchant_summary",
    "df_city": "df_city_summary",
    "df_state": "df_state_summary",
    "df_day_of_week": "df_dayOfWeek_summary",
}
