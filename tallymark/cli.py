"""Command-line interface for running the standard jobs on CSV files and workbooks, or a built-in query by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymark.model import (
    ACCOUNT_DETAIL_COLUMNS,
    DELIVERY_HEADERS,
    EXPORT_HEADERS,
    FEEDS,
    MAPPING_HEADERS,
)
from tallymark.operators.ageing import AGE_BUCKETS, AgeBucket
from tallymark.operators.cascade import DEFAULT_RULES, MatchRule
from tallymark.plans.loading import stage_deliveries
from tallymark.plans.reconcile import (
    publish_named_tables,
    publish_to_database,
    run_any_rule,
    run_cascade,
)
from tallymark.plans.reports import write_currency_listing, write_detail_listing
from tallymark.plans.workbooks import age_workbooks, summarize_workbooks
from tallymark.queries.catalog import QUERIES
from tallymark.queries.defaults import CURRENCY
from tallymark.session import build_session
from tallymark.sources.csv_files import read_csv
from tallymark.sources.database import Database
from tallymark.sources.deliveries import read_deliveries, read_whole_files
from tallymark.sources.tables import SCHEMAS
from tallymark.storage import run_concurrently, replace_table, working_tables


def _read_feeds(
    spark: SparkSession, args: argparse.Namespace, by_position: bool = False
) -> list[DataFrame]:
    read = partial(read_csv, spark, by_position=by_position)
    detail_renames = {MAPPING_HEADERS[name]: name for name in ACCOUNT_DETAIL_COLUMNS}
    feed_paths = zip((args.gl, args.swift), FEEDS)
    *feed_dfs, mapping = run_concurrently(
        spark,
        *(
            partial(read, path, feed.headers, feed.id, [feed.account_key, feed.amount])
            for path, feed in feed_paths
        ),
        partial(
            read,
            args.mapping,
            MAPPING_HEADERS,
            "mapping_id",
            ["entity_id", *ACCOUNT_DETAIL_COLUMNS],
        ),
    )
    return [*(df.withColumnsRenamed(detail_renames) for df in feed_dfs), mapping]


def _read_exports(
    spark: SparkSession, args: argparse.Namespace, export_type: str
) -> list[DataFrame]:
    exports = []
    for path, feed in zip((args.gl, args.swift), FEEDS):
        headers = {
            name: EXPORT_HEADERS[name]
            for name in SCHEMAS[f"{feed.name}_{export_type}"]
            if name != "item_id"
        }
        exports.append(read_csv(spark, path, headers, "item_id"))
    return exports


def _load_rules(path: str) -> list[MatchRule]:
    return [MatchRule(**rule) for rule in json.loads(Path(path).read_text("utf-8"))]


def _bucket(text: str) -> AgeBucket:
    return AgeBucket(*map(int, text.removesuffix("+").split("-")))


def _count_by_side(df: DataFrame, label_col: str) -> DataFrame:
    return df.groupBy("side", label_col).count().orderBy("side", label_col)


def _run_cascade(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label both feeds with the first rule that matches, and write them as CSV under an output prefix."""
    return _count_by_side(
        run_cascade(*_read_feeds(spark, args), args.output, args.rules, args.strict),
        "matching_rule",
    )


def _run_any_rule(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage the feeds in an output folder and mark one currency's rows as matched or unmatched."""
    return _count_by_side(
        run_any_rule(
            *_read_feeds(spark, args, by_position=True), args.currency, args.output
        ),
        "match_status",
    )


def _run_named_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Like any-rule, but write to catalog tables that use the source file headers as column names."""
    return publish_named_tables(
        *_read_feeds(spark, args, by_position=True),
        args.currency,
        args.namespace,
        args.output,
    )[0]


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Like any-rule, but write to a database and save a snapshot of the published data to <output>/published."""
    database = Database(**json.loads(Path(args.connection).read_text("utf-8")))
    published = publish_to_database(
        *_read_feeds(spark, args, by_position=True), args.currency, database
    )
    return replace_table(published, args.output, "published")


def _run_summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the account summary of consolidated workbooks."""
    return summarize_workbooks(
        read_whole_files(spark, args.workbooks, "workbook_id"), args.output
    )


def _run_ageing(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the ageing report of consolidated workbooks."""
    return age_workbooks(
        read_whole_files(spark, args.workbooks, "workbook_id"),
        args.output,
        args.buckets,
    )


def _run_currency_listing(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List one currency's open items by account, from two extracts with signed amounts."""
    return write_currency_listing(
        *_read_exports(spark, args, "extract"), args.currency, args.output
    )


def _run_detail_listing(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List all open items by account, from two exports with debit/credit indicators."""
    return write_detail_listing(*_read_exports(spark, args, "open_items"), args.output)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage folders of delivered CSV files, loading each file atomically."""
    return stage_deliveries(
        read_deliveries(spark, {feed: vars(args)[feed] for feed in DELIVERY_HEADERS}),
        args.output,
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a folder of Parquet tables and write the result to <output>/result."""
    query = QUERIES[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.output)
        if accepts_output
        else query(spark, args.data)
    )
    return replace_table(result, args.output, "result")


_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "a query, as shown by the list command",
    },
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--gl": {
        "required": True,
        "help": "CSV file, folder or pattern of the ledger side",
    },
    "--swift": {
        "required": True,
        "help": "CSV file, folder or pattern of the statement side",
    },
    "--mapping": {
        "required": True,
        "help": "CSV file, folder or pattern of the account mapping",
    },
    "--workbooks": {"required": True, "help": "XLSX file, folder or pattern"},
    "--connection": {
        "required": True,
        "help": "JSON file with a JDBC url and, if needed, options such as user",
    },
    "--currency": {"default": CURRENCY},
    "--rules": {
        "type": _load_rules,
        "default": DEFAULT_RULES,
        "help": "JSON list of name, gl_columns and swift_columns",
    },
    "--buckets": {
        "type": _bucket,
        "nargs": "+",
        "default": AGE_BUCKETS,
        "help": "ages in days, such as 0-5 6-27 28+",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a posting's bad amount instead of setting the posting aside",
    },
    "--namespace": {
        "required": True,
        "help": "database or namespace of the session's catalog",
    },
    "--output": {"required": True},
}
_CSV_FEED_OPTIONS = ("--gl", "--swift")
_COMMANDS = {
    "cascade": (_run_cascade, *_CSV_FEED_OPTIONS, "--mapping", "--rules", "--strict"),
    "any-rule": (_run_any_rule, *_CSV_FEED_OPTIONS, "--mapping", "--currency"),
    "named-tables": (
        _run_named_tables,
        *_CSV_FEED_OPTIONS,
        "--mapping",
        "--currency",
        "--namespace",
    ),
    "publish": (
        _run_publish,
        *_CSV_FEED_OPTIONS,
        "--mapping",
        "--currency",
        "--connection",
    ),
    "summary": (_run_summary, "--workbooks"),
    "ageing": (_run_ageing, "--workbooks", "--buckets"),
    "currency-listing": (_run_currency_listing, *_CSV_FEED_OPTIONS, "--currency"),
    "detail-listing": (_run_detail_listing, *_CSV_FEED_OPTIONS),
    "load": (_run_load, "--gl", "--swift", "--mapping"),
    "query": (_run_query, "name", "--data"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymark", description="Reconcile ledger postings with bank statements."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with working_tables():
        args.run(SparkSession.getActiveSession() or build_session(), args).show()
