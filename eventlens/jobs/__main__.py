"""Command-line entry point for the batch and streaming jobs.

    spark-submit --py-files eventlens.zip eventlens/jobs/__main__.py hot_items_job \\
        --input /data/shop --output /out/hot_items --param n=3 --param slide="5 seconds"

    python -m eventlens.jobs --list

Every job reads its tables from ``--input``, writes below ``--output`` and
prints the row count of its main result. ``--param name=value`` passes a job
parameter; integers are converted, anything else stays text.
"""

from __future__ import annotations

import argparse
import sys

from eventlens.jobs import batch, reports
from eventlens.streaming import first_rankings, landing
from eventlens.streaming import jobs as streams

JOBS = {
    "hot_items_job": batch.hot_items_job,
    "hot_urls_job": batch.hot_urls_job,
    "page_view_job": batch.page_view_job,
    "unique_visitor_job": batch.unique_visitor_job,
    "hashed_visitor_job": batch.hashed_visitor_job,
    "ad_geo_job": batch.ad_geo_job,
    "login_fail_job": batch.login_fail_job,
    "login_fail_pattern_job": batch.login_fail_pattern_job,
    "order_timeout_pattern_job": batch.order_timeout_pattern_job,
    "order_status_job": batch.order_status_job,
    "tx_match_job": batch.tx_match_job,
    "tx_match_join_job": batch.tx_match_join_job,
    "behavior_replay_publish_job": batch.behavior_replay_publish_job,
    "alert_feed_job": batch.alert_feed_job,
    "account_takeover_job": reports.account_takeover_job,
    "linked_accounts_job": reports.linked_accounts_job,
    "install_attribution_job": reports.install_attribution_job,
    "item_page_audit_job": reports.item_page_audit_job,
    "next_item_job": reports.next_item_job,
    "traffic_restatement_job": reports.traffic_restatement_job,
    "marketing_channel_job": streams.marketing_channel_job,
    "marketing_total_job": streams.marketing_total_job,
    "hot_items_stream": streams.hot_items_stream,
    "hot_urls_stream": streams.hot_urls_stream,
    "page_views_stream": streams.page_views_stream,
    "unique_visitors_stream": streams.unique_visitors_stream,
    "running_visitors_stream": streams.running_visitors_stream,
    "ad_geo_stream": streams.ad_geo_stream,
    "login_failures_stream": streams.login_failures_stream,
    "login_failure_bursts_stream": streams.login_failure_bursts_stream,
    "order_status_stream": streams.order_status_stream,
    "order_deadline_stream": streams.order_deadline_stream,
    "order_pay_within_timeout_stream": streams.order_pay_within_timeout_stream,
    "reconcile_stream": streams.reconcile_stream,
    "pay_receipt_pairs_stream": streams.pay_receipt_pairs_stream,
    "feed_landing_job": landing.feed_landing_job,
    "hot_urls_stream_early_rankings": first_rankings.hot_urls_stream_early_rankings,
}


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="eventlens.jobs", description="Run one eventlens job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), help="job to run")
    parser.add_argument("--input", help="folder holding the input tables")
    parser.add_argument("--output", help="folder for the job's outputs (default: below spark.checkpoint.dir)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if not args.list and (args.job is None or args.input is None):
        parser.error("a job and --input are required")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"eventlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.input, args.output, **params)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
