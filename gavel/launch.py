"""Command lines for ``spark-submit``: publish a ranking, or advise listings as they arrive.

    spark-submit gavel/launch.py rank --bids DIR --traders DIR --history DIR --staging DIR [--top 20] [--run-time ISO]
    spark-submit gavel/launch.py advise --history DIR --checkpoint DIR (--kafka SERVERS | --messages DIR --sink DIR)
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from gavel.plans.publishing import publish_rankings
from gavel.session import build_session
from gavel.sources.history_store import read_history
from gavel.sources.json_lines import read_bid_files, read_trader_files
from gavel.sources.vehicle_stream import file_vehicle_stream, kafka_vehicle_stream
from gavel.streaming.advice_stream import start_advice_stream
from gavel.streaming.sinks import kafka_batch_writer, parquet_batch_writer


def rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the traders of raw JSON-lines files and append their lists to the history."""
    bids, traders = read_bid_files(spark, args.bids, args.format), read_trader_files(spark, args.traders, args.format)
    publish_rankings(spark, bids, traders, args.history, args.staging, args.run_time, args.top)


def advise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer listing messages until stopped, or with ``--once`` until all present ones are answered."""
    messages = kafka_vehicle_stream(spark, args.kafka) if args.kafka else file_vehicle_stream(spark, args.messages)
    writer = kafka_batch_writer(args.kafka) if args.kafka else parquet_batch_writer(args.sink)
    trigger = {"availableNow": True} if args.once else None
    start_advice_stream(
        messages, lambda: read_history(spark, args.history), writer, args.checkpoint, trigger
    ).awaitTermination()


def given(value: str) -> str:
    """An argument that is not blank."""
    if not value.strip():
        raise argparse.ArgumentTypeError("must not be blank")
    return value


def main(arguments: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in ``spark`` if given; a missing or blank argument ends it with a message."""
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(required=True)
    ranking = jobs.add_parser("rank", help=rank.__doc__)
    for name in ("bids", "traders", "history", "staging"):
        ranking.add_argument(f"--{name}", type=given, required=True)
    ranking.add_argument("--format", choices=("text", "parquet"), default="text", help="text files, or tables with a column line")
    ranking.add_argument("--top", type=int, default=20)
    ranking.add_argument("--run-time", type=datetime.fromisoformat, default=datetime.now(timezone.utc))
    ranking.set_defaults(job=rank)
    advising = jobs.add_parser("advise", help=advise.__doc__)
    advising.add_argument("--history", type=given, required=True)
    advising.add_argument("--checkpoint", type=given, required=True)
    source = advising.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", type=given)
    source.add_argument("--messages", type=given)
    advising.add_argument("--sink", type=given)
    advising.add_argument("--once", action="store_true")
    advising.set_defaults(job=advise)
    args = parser.parse_args(arguments)
    if getattr(args, "messages", None) and not args.sink:
        parser.error("--messages needs --sink")
    args.job(spark or build_session(), args)


if __name__ == "__main__":
    main()
