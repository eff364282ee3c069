"""Command line: run the daily jobs.

    python -m cardflow publish --tables DIR --out DIR [--date YYYY-MM-DD] [--single-day]
    python -m cardflow summaries --tables DIR --out DIR [--date YYYY-MM-DD]
    python -m cardflow export-store --tables DIR --out DIR [--files N]
    python -m cardflow backfill --csv DIR --tables DIR --out DIR [--rate R]
    python -m cardflow stream --kafka SERVERS --tables DIR --out DIR [--topic T]
    python -m cardflow ingest-csv --landing DIR --checkpoint DIR --kafka SERVERS [--topic T]

``--tables`` is a folder of Parquet tables (txn_store, fraud_store,
rate_snapshots). The session comes from spark-submit or the local defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cardflow import jobs
from cardflow.operators import rates
from cardflow.plans import backfill, exports
from cardflow.session import apply_recommended_conf, run_id
from cardflow.sources.tables import read_raw_csv, read_table
from cardflow.sources.topic import TOPIC, kafka_stream
from cardflow.streaming import csv_ingest, route


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cardflow", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="publish the six reports as tables, views and CSV")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--out", required=True)
    pub.add_argument("--date", type=dt.date.fromisoformat, required=True)
    pub.add_argument("--single-day", action="store_true", help="report on the date alone")
    summ = sub.add_parser("summaries", help="write each report as a <table>_summary CSV folder")
    summ.add_argument("--tables", required=True)
    summ.add_argument("--out", required=True)
    summ.add_argument("--date", type=dt.date.fromisoformat, required=True)
    exp = sub.add_parser("export-store", help="export the non-fraud store as CSV for BI tools")
    exp.add_argument("--tables", required=True)
    exp.add_argument("--out", required=True)
    bf = sub.add_parser("backfill", help="load raw CSV files into the stores' backfill folders")
    bf.add_argument("--csv", required=True)
    bf.add_argument("--tables", required=True, help="folder holding rate_snapshots")
    bf.add_argument("--out", required=True)
    bf.add_argument("--rate", type=float)
    st = sub.add_parser("stream", help="route the topic into the two stores until stopped")
    st.add_argument("--kafka", required=True)
    st.add_argument("--topic", default=TOPIC)
    st.add_argument("--tables", required=True, help="folder holding rate_snapshots")
    st.add_argument("--out", required=True, help="base folder of the stores and checkpoints")
    st.add_argument("--min-partitions", type=int, help="split the topic over at least this many tasks")
    st.add_argument("--max-offsets", type=int, help="most messages one micro-batch takes")
    ing = sub.add_parser("ingest-csv", help="publish landing CSV files to the topic, resuming")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--kafka", required=True)
    ing.add_argument("--topic", default=TOPIC)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cardflow {args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "publish":
        job = jobs.publish_single_day_reports if args.single_day else jobs.publish_daily_reports
        job(spark, args.tables, args.date, out_dir=args.out).show(truncate=False)
    elif args.command == "summaries":
        jobs.report_summary_csv_export(spark, args.tables, args.date, out_dir=args.out).show(truncate=False)
    elif args.command == "export-store":
        store = read_table(spark, args.tables, "txn_store")
        exports.export_store_csv(store, f"{args.out}/powerbi_export/{run_id()}")
    elif args.command == "backfill":
        rate = args.rate if args.rate is not None else rates.rate_of(read_table(spark, args.tables, "rate_snapshots"))
        routed = backfill.backfill_rows(read_raw_csv(spark, args.csv), rate)
        backfill.write_backfill(routed, f"{args.out}/backfill/{run_id()}")
    elif args.command == "stream":
        rate = rates.rate_of(read_table(spark, args.tables, "rate_snapshots"))
        source = kafka_stream(
            spark,
            args.kafka,
            args.topic,
            min_partitions=args.min_partitions,
            max_offsets_per_trigger=args.max_offsets,
        )
        queries = route.start_store_streams(source, rate, route.StoreLayout.under(args.out))
        route.run_until_any_stops(spark, queries)
    elif args.command == "ingest-csv":
        sink = csv_ingest.topic_sink(args.kafka, args.topic)
        csv_ingest.start_csv_ingest(spark, args.landing, args.checkpoint, sink, available_now=False).awaitTermination()


if __name__ == "__main__":
    main()
