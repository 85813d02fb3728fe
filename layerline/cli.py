"""Command line: list the jobs or run one over a landing folder.

    python -m layerline list
    python -m layerline run daily_end_to_end /data/landing --show 20
    python -m layerline run fact_transactions /data/landing --output /data/out/fact_transactions
    python -m layerline run daily_end_to_end /data/landing --topic bank.transactions --broker broker:9092

Under ``spark-submit`` the session comes from the submit settings; otherwise a
session with the recommended settings is built (``--master`` to choose where).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from layerline.plans import (
    analytics,
    backfill,
    daily,
    gold,
    households,
    interest_base,
    loan_feed,
    loan_history,
    loan_model,
    marts,
    merges,
    quality,
    silver,
    statements,
)
from layerline.session import build_session
from layerline.sources.messages import Topic
from layerline.streaming import alerts, drift
from layerline.streaming import jobs as stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "silver_load_all": silver.silver_load_all,
    "silver_clients": silver.silver_clients,
    "silver_districts": silver.silver_districts,
    "silver_districts_null_markers": silver.silver_districts_null_markers,
    "silver_accounts": silver.silver_accounts,
    "silver_disps": silver.silver_disps,
    "silver_cards": silver.silver_cards,
    "silver_loans": silver.silver_loans,
    "silver_orders": silver.silver_orders,
    "silver_transactions": silver.silver_transactions,
    "gold_dim_clients": gold.gold_dim_clients,
    "gold_dim_clients_incremental": gold.gold_dim_clients_incremental,
    "daily_end_to_end": daily.daily_end_to_end,
    "accounts_upsert": merges.accounts_upsert,
    "accounts_upsert_updated": merges.accounts_upsert_updated,
    "accounts_upsert_inserted": merges.accounts_upsert_inserted,
    "accounts_upsert_retained": merges.accounts_upsert_retained,
    "loans_upsert": merges.loans_upsert,
    "loans_upsert_latest_wins": merges.loans_upsert_latest_wins,
    "loans_upsert_composite_key": merges.loans_upsert_composite_key,
    "silver_upsert_all": merges.silver_upsert_all,
    "dim_clients_after_account_updates": merges.dim_clients_after_account_updates,
    "dim_accounts": marts.dim_accounts_job,
    "dim_cards": marts.dim_cards_job,
    "fact_transactions": marts.fact_transactions_job,
    "fact_loans": marts.fact_loans_job,
    "fact_payment_orders": marts.fact_payment_orders_job,
    "client_product_summary": marts.client_product_summary_job,
    "account_daily_closing_balance": analytics.account_daily_closing_balance_job,
    "account_monthly_turnover": analytics.account_monthly_turnover_job,
    "region_monthly_volume": analytics.region_monthly_volume_job,
    "loan_portfolio_by_region": analytics.loan_portfolio_by_region_job,
    "approx_distinct_accounts_daily": analytics.approx_distinct_accounts_daily_job,
    "approx_amount_quantiles": analytics.approx_amount_quantiles_job,
    "client_households": households.client_households_job,
    "loan_default_model": loan_model.loan_default_model,
    "duplicate_keys_report": quality.duplicate_keys_report,
    "dangling_references_report": quality.dangling_references_report,
    "loan_amount_check": quality.loan_amount_check,
    "mapping_validation": quality.mapping_validation,
    "landing_scan": quality.landing_scan_job,
    "account_statements": statements.account_statements_job,
    "account_average_balance": interest_base.account_average_balance_job,
    "loan_status_history": loan_history.loan_status_history_job,
    "loan_change_feed": loan_feed.loan_change_feed,
    "stream_ingest_transactions": stream.stream_ingest_transactions,
    "stream_corrupt_quarantine": stream.stream_corrupt_quarantine,
    "stream_dedup_transactions": stream.stream_dedup_transactions,
    "stream_dedup_transactions_bounded": stream.stream_dedup_transactions_bounded,
    "legacy_transactions_backfill": backfill.legacy_transactions_backfill,
    "stream_upsert_silver_transactions": stream.stream_upsert_silver_transactions,
    "stream_hourly_volume": stream.stream_hourly_volume,
    "stream_account_latest_balance": stream.stream_account_latest_balance,
    "stream_overdraft_alerts": alerts.stream_overdraft_alerts,
    "stream_schema_drift": drift.stream_schema_drift,
    "publish_transactions": stream.publish_transactions,
    "head_transactions": stream.head_transactions,
    "transactions_file_to_landing": stream.transactions_file_to_landing,
}


def _topic(parser: argparse.ArgumentParser, args: argparse.Namespace) -> Topic | None:
    """The topic that the options name, if any."""
    if not args.topic:
        if args.broker or args.topic_files:
            parser.error("--broker and --topic-files say where a --topic is")
        return None
    if args.job != "daily_end_to_end":
        parser.error(f"{args.job} takes no --topic")
    if bool(args.broker) == bool(args.topic_files):
        parser.error("a --topic needs either --broker or --topic-files")
    return Topic.broker(args.topic, args.broker) if args.broker else Topic.files(args.topic_files, name=args.topic)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="layerline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a landing folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("source_dir", help="folder with one <name>.parquet entry per landing dataset")
    run.add_argument("--output", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--topic", help="with daily_end_to_end: the topic to drain; the landing folder is then scanned for datasets")
    run.add_argument("--broker", help="bootstrap servers of the topic")
    run.add_argument("--topic-files", help="folder or glob of message files that holds the topic instead of a broker")
    run.add_argument("--master", help="Spark master when not under spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0

    topic = _topic(run, args)
    active = SparkSession.getActiveSession()
    spark = active or build_session(f"layerline-{args.job}", master=args.master)
    result = daily.run_daily(spark, args.source_dir, topic).gold if topic else JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
