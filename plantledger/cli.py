"""The command line: load the ledger, follow the feed, and run audits and reports."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from types import NoneType

from plantledger.catalog import QUERIES, STREAM_JOBS
from plantledger.plans.config import RunConfig
from plantledger.plans.ledger import Ledger
from plantledger.plans.load import LedgerLoad
from plantledger.session import build_session
from plantledger.sources.staging_area import StagingArea
from plantledger.sources.tables import Sources
from plantledger.streaming.job import read_feed


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _filter_kwargs(func: object, **kwargs: object) -> dict[str, object]:
    parameters = inspect.signature(func).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _parse_query_params(query: object, assignments: Sequence[str]) -> dict[str, object]:
    """Parse NAME=VALUE query parameters, inferring each type from the parameter's default."""
    parsers = {
        datetime: _parse_timestamp,
        date: date.fromisoformat,
        int: int,
        float: float,
        NoneType: str,
    }
    parameters = inspect.signature(query).parameters.values()
    param_parsers = {
        p.name: parsers[type(p.default)]
        for p in parameters
        if type(p.default) in parsers
    }
    overrides = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            overrides[name] = param_parsers[name](raw_value)
        except (KeyError, ValueError):
            raise SystemExit(
                f"cannot set {assignment}; the query has {sorted(param_parsers)}"
            ) from None
    return overrides


def _run_load(options: argparse.Namespace) -> None:
    config = RunConfig(
        options.run_time,
        loaded_since=options.loaded_since,
        full_reload_on=options.full_reload_on,
        fail_on_unreadable=options.strict,
    )
    result = LedgerLoad(
        build_session(), options.source, options.target, options.name
    ).run(config)
    print(json.dumps(asdict(result)))


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session()
    job_class = STREAM_JOBS[options.job]
    job = job_class(
        spark, options.target, **_filter_kwargs(job_class, source=options.source)
    )
    feed_df = read_feed(spark, options.feed)
    if options.every:
        job.run(feed_df, processingTime=options.every)
    else:
        job.catch_up(feed_df)


def _run_query(options: argparse.Namespace) -> None:
    spark = build_session()
    query = QUERIES[options.name]
    sources = Sources(spark, options.source)
    if options.ledger:
        sources = sources.replacing(txn_ledger=Ledger(spark, options.ledger).read())
    extra_kwargs = _filter_kwargs(
        query, target=options.target, run_time=options.run_time
    )
    result_df = query(
        spark, sources, **extra_kwargs | _parse_query_params(query, options.set)
    )
    if options.output:
        result_df.write.format(options.format).option("header", True).save(
            options.output
        )
    else:
        result_df.show(truncate=False)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in sorted(QUERIES.items()):
        print(f"{name:35}{inspect.getdoc(query).splitlines()[0]}")


def _list_expired_paths(options: argparse.Namespace) -> None:
    spark = build_session()
    expired_tables = StagingArea(spark, f"{options.target}/staging").expired(
        options.run_time
    )
    superseded_paths = Ledger(spark, f"{options.target}/ledger").table.superseded(
        options.keep_versions
    )
    for path in [*(table.folder for table in expired_tables), *superseded_paths]:
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--target", required=True, help="folder of the job's tables and progress"
    )
    run_time_parser = argparse.ArgumentParser(add_help=False)
    run_time_parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="default: now",
    )

    parser = argparse.ArgumentParser(prog="plantledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load",
        parents=[source_parser, target_parser, run_time_parser],
        help="run the load once",
    )
    load_parser.add_argument(
        "--loaded-since", type=_parse_timestamp, help="skip what earlier runs have seen"
    )
    load_parser.add_argument(
        "--full-reload-on",
        type=date.fromisoformat,
        default=RunConfig.full_reload_on,
        help="rebuild the ledger if the run falls on this day",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="stop at unreadable values"
    )
    load_parser.add_argument(
        "--name", help="a view in the catalog that shows the current ledger"
    )
    load_parser.set_defaults(command=_run_load)

    stream_parser = subparsers.add_parser(
        "stream", parents=[source_parser, target_parser], help="follow the feed"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--feed", required=True, help="folder in which message files land"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; default: catch up, then stop"
    )
    stream_parser.set_defaults(command=_run_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[source_parser, run_time_parser], help="run one query by name"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--ledger", help="a published ledger to read instead of the source's"
    )
    query_parser.add_argument(
        "--target", help="folder for the tables that the query publishes"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    query_parser.add_argument(
        "--format", default="parquet", help="format of the output"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as as_of=2026-01-31",
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="describe the queries").set_defaults(
        command=_list_queries
    )

    expired_parser = subparsers.add_parser(
        "expired",
        parents=[target_parser, run_time_parser],
        help="name the paths that are no longer needed",
    )
    expired_parser.add_argument(
        "--keep-versions", type=int, default=7, help="ledger versions to keep"
    )
    expired_parser.set_defaults(command=_list_expired_paths)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    options.command(options)
