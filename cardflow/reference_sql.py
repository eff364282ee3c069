"""Reference SQL for the jobs, in DuckDB's dialect, used to test the Spark results.

Each statement reads tables registered under their own names (``txn_store``,
``fraud_store``, ...) and states what a job returns in a different shape from
the Spark code: joins and correlated counts where the jobs use conditional
aggregation and windows. Statements are ``.sql`` files beside the modules that
implement the jobs, with ``{name}`` parameters filled in here.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from cardflow.schema import BIG_AMOUNT_VND, RANGE_START

_ROOT = Path(__file__).resolve().parent
_HOUR_KEY = (
    "CASE WHEN regexp_matches(\"time\", '^([01]?[0-9]|2[0-3]):') "
    "THEN CAST(regexp_extract(\"time\", '^([01]?[0-9]|2[0-3]):', 1) AS INT) END"
)
# Report key -> its DuckDB expression over a stored row.
KEY_EXPRESSIONS = {
    "hour": _HOUR_KEY,
    "merchant_name": "merchant_name",
    "merchant_city": "merchant_city",
    "merchant_state": "merchant_state",
}


def _read(name: str) -> str:
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise FileNotFoundError(f"no reference SQL named {name}")
    return matches[0].read_text()


def render(name: str, **params) -> str:
    """The statement ``name`` with its parameters filled in."""
    values = {"start": RANGE_START, "threshold": BIG_AMOUNT_VND}
    values.update(params)
    for k, v in list(values.items()):
        if isinstance(v, dt.date):
            values[k] = v.isoformat()
    return _read(name).format(**values)


def ok_amounts_sql(start: dt.date | str, end: dt.date | str) -> str:
    """Successful non-fraud VND amounts in the range, nulls left out."""
    return render("ok_amounts", start=start, end=end)


def quantile_sql(start, end, q: float) -> str:
    """Linear-interpolation quantile of the successful VND amounts, as a scalar subquery."""
    return f"(SELECT quantile_cont(amount_vnd, {q!r}) FROM ({ok_amounts_sql(start, end)}))"


def dimension_report_sql(key: str, start, end, threshold: str | float = BIG_AMOUNT_VND) -> str:
    """One dimension report (hour, merchant, city or state) over the range."""
    sum_column = "" if key == "hour" else ", s AS sum_amount"
    return render(
        "dimension_report",
        key=key,
        key_expr=KEY_EXPRESSIONS[key],
        start=start,
        end=end,
        threshold=threshold,
        sum_column=sum_column,
    )


def user_metrics_sql(start, end) -> str:
    return render("user_risk_metrics", start=start, end=end)


def user_report_sql(start, end) -> str:
    return render("user_report", metrics=user_metrics_sql(start, end))


def user_metric_means_sql(start, end) -> str:
    return render("user_metric_means", metrics=user_metrics_sql(start, end))


def top_fraud_rate_sql(start, end, k: int) -> str:
    return render("top_fraud_rate_merchants", report=dimension_report_sql("merchant_name", start, end), k=k)


def report_sqls(start, end) -> dict[str, str]:
    """The six reports by table name."""
    return {
        "df_user": user_report_sql(start, end),
        "df_hour": dimension_report_sql("hour", start, end),
        "df_merchant": dimension_report_sql("merchant_name", start, end),
        "df_city": dimension_report_sql("merchant_city", start, end),
        "df_state": dimension_report_sql("merchant_state", start, end),
        "df_day_of_week": render("day_of_week_report", start=start, end=end),
    }


def published_sql(start, end) -> str:
    """Tables, views and row counts the report job publishes; empty when the range has no rows."""
    from cardflow.schema import REPORT_VIEWS

    parts = [
        f"SELECT '{t}' AS table_name, '{REPORT_VIEWS[t]}' AS view_name, "
        f"CAST((SELECT count(*) FROM ({q})) AS BIGINT) AS row_count"
        for t, q in report_sqls(start, end).items()
    ]
    guard = (
        f"(SELECT count(*) FROM txn_store WHERE transaction_date BETWEEN DATE '{start}' AND DATE '{end}') + "
        f"(SELECT count(*) FROM fraud_store WHERE transaction_date BETWEEN DATE '{start}' AND DATE '{end}') > 0"
    )
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE {guard}"


def all_reports_sql(start, end) -> str:
    """The rows of the six reports in one table."""
    from cardflow.schema import REPORT_COLUMNS

    keys = {"df_user": '"user"', "df_hour": "hour", "df_merchant": "merchant_name", "df_city": "merchant_city", "df_state": "merchant_state", "df_day_of_week": "day_of_week"}
    counted = ["transaction_count", "sum_amount", "fraud_rate", "count_big_amount"]
    shown = {t: counted for t in keys} | {"df_user": list(REPORT_COLUMNS)[4:], "df_hour": [counted[0], *counted[2:]], "df_day_of_week": counted[:2]}
    parts = []
    for t, q in report_sqls(start, end).items():
        columns = ", ".join(c if c in shown[t] else f"CAST(NULL AS {kind})" for c, kind in REPORT_COLUMNS.items())
        parts.append(f"SELECT '{t}' AS report_name, CAST({keys[t]} AS VARCHAR) AS report_key, {columns} FROM ({q})")
    return " UNION ALL ".join(parts)


def summaries_sql(start, end) -> str:
    """Summary CSV folders and the rows written to each."""
    from cardflow.schema import SUMMARY_FOLDERS

    parts = [
        f"SELECT '{SUMMARY_FOLDERS[t]}' AS folder_name, CAST((SELECT count(*) FROM ({q})) AS BIGINT) AS row_count"
        for t, q in report_sqls(start, end).items()
    ]
    return " UNION ALL ".join(parts)


def rate_table_rows_sql() -> str:
    return render("rate_table_rows")


def html_rate_rows_sql() -> str:
    return render("html_rate_rows", rows=rate_table_rows_sql())


def rate_from_html_sql() -> str:
    return render("rate_from_html", rows=rate_table_rows_sql())


def resolve_rates_sql() -> str:
    return render("resolve_rates", api=render("rate_from_json"), page=rate_from_html_sql())


def latest_rate_sql() -> str:
    """The resolved rate of the latest captured snapshot, as a one-row table."""
    return render("latest_rate", resolve=resolve_rates_sql())


def restate_sql() -> str:
    return render("restate_amount_vnd", rate=latest_rate_sql())


def routed_sql(typed: str) -> str:
    """Typed rows routed to their store and enriched at the latest captured rate."""
    return render("routed_rows", typed=typed, rate=latest_rate_sql())


def backfill_sql() -> str:
    return routed_sql(render("typed_raw_rows"))


def stream_stores_sql() -> str:
    return routed_sql(decode_messages_sql())


def console_preview_sql() -> str:
    return f"SELECT * EXCLUDE (store) FROM ({stream_stores_sql()}) WHERE store = 'data'"


def decoded_messages_sql() -> str:
    """Every captured message decoded, with whether it was a JSON object."""
    return render("decoded_messages")


def decode_messages_sql() -> str:
    return f"SELECT * EXCLUDE (decodable) FROM ({decoded_messages_sql()})"


def unrouted_messages_sql() -> str:
    return (
        "SELECT kafka_partition, kafka_offset, decodable, is_fraud "
        f"FROM ({decoded_messages_sql()}) WHERE is_fraud IS NULL OR is_fraud NOT IN ('No', 'Yes')"
    )


def late_arrivals_sql() -> str:
    return render("late_arrivals", decoded=decoded_messages_sql())


def hourly_arrivals_sql() -> str:
    return render("hourly_arrivals", decoded=decoded_messages_sql(), rate=latest_rate_sql())


def encoded_messages_sql() -> str:
    return render("encoded_messages", typed=render("typed_raw_rows"))


def stored_once_sql() -> str:
    """Both stores with copies of a message left out that arrive at most seven days after the one before."""
    from cardflow.schema import MESSAGE_COLUMNS

    keys = "kafka_partition, kafka_offset"
    fields = ", ".join(f'd."{c}"' for c in MESSAGE_COLUMNS)
    firsts = (
        "SELECT * FROM txn_messages QUALIFY coalesce(kafka_ts - lag(kafka_ts) OVER "
        f"(PARTITION BY msg_value ORDER BY kafka_ts, {keys}) > INTERVAL 7 DAY, true)"
    )
    typed = f"SELECT {fields} FROM ({decode_messages_sql()}) d JOIN ({firsts}) f USING ({keys})"
    return routed_sql(typed)


def declined_retries_sql(minutes: int = 60) -> str:
    return render("declined_retries", decoded=decoded_messages_sql(), minutes=minutes)


def card_alerts_sql() -> str:
    """Alerts after two declines within 24 hours, found payment by payment."""
    return render("card_alerts", decoded=decoded_messages_sql(), rate=latest_rate_sql())
