"""Build, check and maintain a lakehouse of CSV folders, merge changes into a table, or query a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from spokehouse.catalogue import QUERIES
from spokehouse.entities import ENTITIES, PROCESSED_AT
from spokehouse.functions.names import lowercase_columns
from spokehouse.ingest import audit
from spokehouse.ingest.load import BronzeLoader, LoadOptions
from spokehouse.lakehouse import LAYERS, MERGE_LAYOUTS, Lakehouse
from spokehouse.maintenance.compaction import DEFAULT_FILE_BYTES, compact
from spokehouse.maintenance.erasure import erase_customers, find_inactive_customers
from spokehouse.maintenance.withdrawal import withdraw_files
from spokehouse.operators.merge import MergeRule
from spokehouse.plans.layers import build_gold, build_silver
from spokehouse.plans.merging import merge_silver, update_gold
from spokehouse.plans.reconciliation import reconcile
from spokehouse.session import build_session
from spokehouse.sources.landing import LandingArea
from spokehouse.storage.discovery import resolve_target
from spokehouse.storage.scratch import workspace
from spokehouse.storage.upsert import upsert

_LANDING_HELP = "the folder that holds one folder of CSV files per entity"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "build":
        if arguments.only in (None, "bronze") and not (
            arguments.landing and arguments.checkpoints
        ):
            parser.error("loading the bronze layer needs --landing and --checkpoints")
        if arguments.only == "silver" and arguments.merge and not arguments.checkpoints:
            parser.error("merging into the silver layer needs --checkpoints")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    with workspace():
        arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    build_cmd = subparsers.add_parser(
        "build",
        help="load new files into bronze, then bring silver and gold up to date",
    )
    build_cmd.add_argument("--landing", help=_LANDING_HELP)
    build_cmd.add_argument(
        "--checkpoints",
        help="the folder in which the loads remember the files they have seen",
    )
    build_cmd.add_argument("--only", choices=LAYERS, help="build just this layer")
    build_cmd.add_argument(
        "--file-times",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="date each row by its file",
    )
    build_cmd.add_argument(
        "--rewritable",
        action="store_true",
        help="keep bronze tables that can be maintained later",
    )
    build_cmd.add_argument(
        "--infer-schemas",
        action="store_true",
        help="infer the schemas of declared entities too",
    )
    build_cmd.add_argument(
        "--sample", type=float, help="infer schemas from this fraction of the records"
    )
    _add_lakehouse_options(build_cmd)
    build_cmd.set_defaults(run=_build)

    check_cmd = subparsers.add_parser(
        "check", help="fail unless every silver and gold table agrees with its sources"
    )
    _add_lakehouse_options(check_cmd)
    check_cmd.set_defaults(run=_check)

    audit_cmd = subparsers.add_parser(
        "audit",
        help="show the backlog, unexpected headers and files that were sent twice",
    )
    audit_cmd.add_argument("landing", help=_LANDING_HELP)
    audit_cmd.add_argument(
        "--rows",
        type=int,
        default=100,
        help="the number of rows to show of each report",
    )
    audit_cmd.set_defaults(run=_audit)

    upsert_cmd = subparsers.add_parser(
        "upsert",
        help="merge Parquet files into a table or folder, creating it if missing",
    )
    upsert_cmd.add_argument("source", help="the file or folder that holds the changes")
    upsert_cmd.add_argument("target", help="a table name, or the path of a folder")
    upsert_cmd.add_argument(
        "--key", nargs="+", required=True, help="the columns that identify a row"
    )
    upsert_cmd.add_argument(
        "--version",
        default=PROCESSED_AT,
        help="the column that tells which row is later",
    )
    upsert_cmd.add_argument(
        "--identity",
        nargs="+",
        default=(),
        help="columns never to take from the source",
    )
    upsert_cmd.add_argument(
        "--format",
        default="parquet",
        help="the format of a new target; an existing one keeps its own",
    )
    upsert_cmd.set_defaults(run=_upsert)

    _add_maintenance_commands(subparsers)

    query_cmd = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_cmd.add_argument(
        "data_dir", help="the folder that holds raw_orders.parquet and the other tables"
    )
    query_cmd.add_argument(
        "--output",
        help="a new folder to write the whole result to (default: show its first rows)",
    )
    query_cmd.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(run=_list)
    return parser


def _add_maintenance_commands(subparsers) -> None:
    compact_cmd = subparsers.add_parser(
        "compact", help="rewrite the small files of the bronze tables into few"
    )
    compact_cmd.add_argument(
        "--file-bytes",
        type=int,
        default=DEFAULT_FILE_BYTES,
        help="the size that a file should have",
    )
    withdraw_cmd = subparsers.add_parser(
        "withdraw", help="take loaded files out of bronze, and rebuild silver and gold"
    )
    withdraw_cmd.add_argument(
        "files", nargs="+", metavar="ENTITY/FILE", help="paths below the landing folder"
    )
    erase_cmd = subparsers.add_parser(
        "erase", help="erase the personal data of inactive customers from all layers"
    )
    erase_cmd.add_argument(
        "since",
        type=date.fromisoformat,
        help="customers with a load or an order from this day on stay",
    )
    for command, handler in (
        (compact_cmd, _compact),
        (withdraw_cmd, _withdraw),
        (erase_cmd, _erase),
    ):
        _add_lakehouse_options(command)
        command.set_defaults(run=handler)


def _add_lakehouse_options(command: argparse.ArgumentParser) -> None:
    options = command.add_argument_group(
        "lakehouse", "give the same values in every run"
    )
    options.add_argument(
        "--location", help="the folder for the tables (default: the catalog's own)"
    )
    for layer in LAYERS:
        options.add_argument(
            f"--{layer}",
            default=layer,
            metavar="SCHEMA",
            help=f"the schema of the {layer} tables",
        )
    options.add_argument(
        "--format", default="parquet", help="the table format (default: parquet)"
    )
    options.add_argument(
        "--merge",
        action="store_true",
        help="keep the tables current by merges instead of rebuilds",
    )


def _open_lakehouse(arguments: argparse.Namespace) -> Lakehouse:
    return Lakehouse.open(
        build_session(),
        bronze=arguments.bronze,
        silver=arguments.silver,
        gold=arguments.gold,
        location=arguments.location,
        format=arguments.format,
        layouts=MERGE_LAYOUTS if arguments.merge else None,
    )


def _build(arguments: argparse.Namespace) -> None:
    lakehouse = _open_lakehouse(arguments)

    def load_bronze() -> dict:
        landing = LandingArea(lakehouse.bronze.spark, arguments.landing)
        options = LoadOptions(
            infer_declared=arguments.infer_schemas,
            inference_sample=arguments.sample,
            arrivals=landing.arrivals() if arguments.file_times else None,
            rewritable=arguments.rewritable,
        )
        return BronzeLoader(landing, lakehouse.bronze, arguments.checkpoints).load_all(
            options
        )

    steps = {
        "bronze": load_bronze,
        "silver": lambda: (
            merge_silver(lakehouse, arguments.checkpoints)
            if arguments.merge
            else build_silver(lakehouse)
        ),
        "gold": lambda: (
            update_gold(lakehouse) if arguments.merge else build_gold(lakehouse)
        ),
    }
    for layer in [arguments.only] if arguments.only else LAYERS:
        print(f"{layer} tables up to date: {', '.join(sorted(steps[layer]()))}")


def _check(arguments: argparse.Namespace) -> None:
    results = sorted(reconcile(_open_lakehouse(arguments)).collect())
    for layer, name, expected_rows, stored_rows, agrees in results:
        print(
            f"{layer}.{name}: {'agrees' if agrees else 'DIFFERS'} ({stored_rows} rows, {expected_rows} expected)"
        )
    if not all(result.agrees for result in results):
        raise SystemExit(1)


def _audit(arguments: argparse.Namespace) -> None:
    landing = LandingArea(build_session(), arguments.landing)
    lines = landing.lines()
    reports = {
        "Backlog": audit.summarise_backlog(lines),
        "Unexpected headers": audit.find_header_mismatches(lines),
        "Files sent twice": audit.find_duplicate_files(lines, landing.arrivals()),
    }
    for title, report in reports.items():
        print(title)
        report.show(arguments.rows, truncate=False)


def _upsert(arguments: argparse.Namespace) -> None:
    rule = MergeRule(arguments.key, arguments.version, identity=arguments.identity)
    source = lowercase_columns(build_session().read.parquet(arguments.source))
    upsert(
        source,
        resolve_target(arguments.target, source, rule.keys[0], arguments.format),
        rule,
    )


def _compact(arguments: argparse.Namespace) -> None:
    bronze = _open_lakehouse(arguments).bronze.create()
    for table in filter(lambda table: table.exists(), map(bronze.table, ENTITIES)):
        print(
            f"{table.name}: {compact(table, arguments.file_bytes)} partitions compacted"
        )


def _withdraw(arguments: argparse.Namespace) -> None:
    if arguments.merge:
        raise SystemExit(
            "a merge never removes rows, so files can only be withdrawn from a lakehouse that is rebuilt"
        )
    lakehouse = _open_lakehouse(arguments)
    files = [path.partition("/")[::2] for path in arguments.files]
    withdraw_files(
        lakehouse,
        lakehouse.bronze.spark.createDataFrame(
            files, "entity string, file_name string"
        ),
    )


def _erase(arguments: argparse.Namespace) -> None:
    lakehouse = _open_lakehouse(arguments)
    raw_customers = lakehouse.bronze.create().read("customers")
    orders = lakehouse.silver.create().read("orders")
    erase_customers(
        lakehouse, find_inactive_customers(raw_customers, orders, arguments.since)
    )


def _query(arguments: argparse.Namespace) -> None:
    result = QUERIES[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    for name, function in QUERIES.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
