"""The command line: ``python -m tripledger <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from functools import partial

from pandas import Timedelta
from pyspark.sql import DataFrame, SparkSession

from tripledger import queries
from tripledger.plans import layers, publish, raw_care
from tripledger.plans.declared import refresh_declared
from tripledger.plans.extract import LoadOptions, extract, file_outcomes
from tripledger.plans.full_run import run_full_pipeline
from tripledger.plans.gold import GOLD_TABLES, build_gold, gold_report, read_gold_table
from tripledger.plans.maintenance import backfill_year
from tripledger.plans.quality import count_violations
from tripledger.plans.silver import control_totals, refresh_silver
from tripledger.plans.views import create_views
from tripledger.runtime import build_session, find_idle_scratch_folders, materialize
from tripledger.schema import DECLARED_HEADERS, FEEDS, TRIPS
from tripledger.sources.dataset import read_raw_layer
from tripledger.sources.jdbc import Database
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.ingest import ingest_available_exports

_CREDENTIAL_ENV_VARS = {
    "user": "TRIPLEDGER_DB_USER",
    "password": "TRIPLEDGER_DB_PASSWORD",
}


def _print_rows(rows: DataFrame) -> None:
    """Print every row. They are fetched a partition at a time, so there may be any number."""
    print("", *rows.columns, "", sep=" | ")
    for row in rows.toLocalIterator():
        print("", *("NULL" if cell is None else cell for cell in row), "", sep=" | ")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    """The chosen namespace, in a catalog that outlives the command."""
    spark = SparkSession.getActiveSession() or build_session(
        {"spark.sql.catalogImplementation": "hive"}
    )
    return Warehouse(spark, args.namespace, args.location)


def _create_database_client(
    spark: SparkSession, url: str, connections: int
) -> Database:
    login = {
        key: os.environ[v] for key, v in _CREDENTIAL_ENV_VARS.items() if v in os.environ
    }
    return Database(spark, url, login, connections)


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    headers = dict(mapping.split("=", 1) for mapping in args.header)
    more = {**DECLARED_HEADERS, **headers} if args.declared_headers else headers
    return LoadOptions(args.retry_failed, args.strict, more)


def _get_correction_options(args: argparse.Namespace) -> dict[str, object]:
    """Those of the correcting options that the command has."""
    names = ("thousands", "subtract_refunds", "per_trip")
    return {name: getattr(args, name) for name in names if name in args}


def _create(args: argparse.Namespace) -> None:
    """Create the raw and silver tables."""
    warehouse = _open_warehouse(args)
    layers.create_layers(warehouse, args.reset)
    if args.import_from:
        layers.import_raw(warehouse, read_raw_layer(warehouse.spark, args.import_from))
    if args.import_database:
        database = _create_database_client(
            warehouse.spark, args.import_database, args.connections
        )
        publish.import_raw_from_database(warehouse, database)
    _print_rows(layers.table_inventory(warehouse))


def _extract(args: argparse.Namespace) -> int:
    """Load new CSV exports into the raw tables."""
    warehouse = _open_warehouse(args)
    outcomes = materialize(
        extract(warehouse, args.folder, args.year, _build_load_options(args))
    )
    _print_rows(outcomes.orderBy("delivery_id", "feed"))
    refused = file_outcomes(warehouse).where("status != 'loaded'").orderBy("path")
    _print_rows(
        refused.select(
            "path", "status", "bad_record_no", "record_cells", "header_cells"
        )
    )
    return int(args.strict and not outcomes.where("status != 'loaded'").isEmpty())


def _watch(args: argparse.Namespace) -> None:
    """Load CSV exports as they arrive."""
    warehouse = _open_warehouse(args)
    ingest_available_exports(warehouse, args.folder, args.year)
    while args.every:
        time.sleep(args.every.total_seconds())
        ingest_available_exports(warehouse, args.folder, args.year)


def _check(args: argparse.Namespace) -> None:
    """Count the raw rows that break the declared constraints, and list loads that broke off."""
    warehouse = _open_warehouse(args)
    raw = {feed: warehouse.read(feed.raw_table) for feed in FEEDS}
    _print_rows(count_violations(raw).orderBy("constraint", "feed"))
    _print_rows(
        raw_care.find_incomplete_loads(raw)
        .where("finding != 'ok'")
        .orderBy("load_id", "feed")
    )


def _silver(args: argparse.Namespace) -> None:
    """Rebuild the silver tables from raw."""
    warehouse = _open_warehouse(args)
    if refreshed := refresh_silver(warehouse, **_get_correction_options(args)):
        _print_rows(control_totals(warehouse, refreshed))


def _declared(args: argparse.Namespace) -> None:
    """Rebuild the wide legs, payments and tickets tables from raw."""
    refresh_declared(_open_warehouse(args))


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild one year of the silver trips, understanding thousands separators."""
    warehouse = _open_warehouse(args)
    backfill_year(warehouse, warehouse.read(TRIPS.raw_table), args.year)


def _gold(args: argparse.Namespace) -> None:
    """Rebuild the gold tables from silver."""
    warehouse = _open_warehouse(args)
    build_gold(
        warehouse,
        fold_text=args.fold_names,
        skip_null=args.skip_null,
        **_get_correction_options(args),
    )
    _print_rows(gold_report(warehouse))


def _run(args: argparse.Namespace) -> None:
    """Extract, then rebuild silver and gold."""
    _print_rows(
        run_full_pipeline(
            _open_warehouse(args),
            args.folder,
            args.year,
            _build_load_options(args),
            **_get_correction_options(args),
        )
    )


def _withdraw(args: argparse.Namespace) -> None:
    """Take loads back out of raw, silver and gold."""
    _print_rows(
        raw_care.roll_back_loads(
            _open_warehouse(args), args.load_ids, **_get_correction_options(args)
        )
    )


def _compact(args: argparse.Namespace) -> None:
    """Merge the small files of the raw tables, and list those no longer needed."""
    print(*raw_care.compact_raw_layer(_open_warehouse(args), args.file_bytes), sep="\n")


def _expirable(args: argparse.Namespace) -> None:
    """List the folders of old table versions and of finished intermediate results."""
    warehouse = _open_warehouse(args)
    idle = find_idle_scratch_folders(warehouse.spark, args.idle_for)
    print(*warehouse.superseded_folders(), *idle, sep="\n")


def _report(args: argparse.Namespace) -> None:
    """Print the seven gold tables."""
    warehouse = _open_warehouse(args)
    for answer in GOLD_TABLES:
        print(answer.table)
        _print_rows(read_gold_table(warehouse, answer))


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on the tables, by their English or Portuguese names."""
    warehouse = _open_warehouse(args)
    create_views(warehouse)
    warehouse.spark.catalog.setCurrentDatabase(args.namespace)
    rows = warehouse.spark.sql(args.statement)
    _print_rows(warehouse.replace(args.store_as, rows) if args.store_as else rows)


def _publish(args: argparse.Namespace) -> None:
    """Replace tables of a relational database; by default the seven that reports read."""
    warehouse = _open_warehouse(args)
    database = _create_database_client(warehouse.spark, args.url, args.connections)
    create_views(warehouse)
    for table in args.tables:
        database.replace(table, warehouse.read(table))
    if not args.tables:
        publish.publish_reports(warehouse, database)


def _queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in queries.catalog().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    spark = SparkSession.getActiveSession() or build_session()
    rows = queries.catalog()[args.name](spark, args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _print_rows(rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripledger")
    parser.add_argument("--namespace", default="travel", help="default: %(default)s")
    parser.add_argument(
        "--location", help="absolute folder for the files of a new namespace"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[argparse.Namespace], int | None],
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(action=action)
        return sub

    def on_exports(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("folder", help="landing folder with the CSV exports")
        sub.add_argument(
            "--year", type=int, required=True, help="the year in their file names"
        )
        return sub

    def loading(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        flag = partial(sub.add_argument, action="store_true")
        flag("--strict", help="reject files with an over-long record")
        flag("--retry-failed", help="read failed and rejected files again")
        flag("--declared-headers", help="also fill the columns of the declared model")
        sub.add_argument(
            "--header", action="append", default=[], metavar="COLUMN=HEADER"
        )
        return on_exports(sub)

    def silver_rules(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--thousands", metavar="MARK", help="separator to drop from amounts"
        )
        sub.add_argument(
            "--subtract-refunds", action="store_true", help="instead of adding them"
        )
        return sub

    def gold_rules(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--per-trip", action="store_true", help="a trip counts once per city"
        )
        return sub

    sub = command(_create)
    sub.add_argument(
        "--reset", action="store_true", help="drop the namespace's tables first"
    )
    sub.add_argument(
        "--import-from", metavar="DATA_DIR", help="copy these raw Parquet tables in"
    )
    sub.add_argument(
        "--import-database", metavar="JDBC_URL", help="copy its raw tables in"
    )
    sub.add_argument("--connections", type=int, default=8)
    loading(command(_extract))
    sub = on_exports(command(_watch))
    sub.add_argument(
        "--every", type=Timedelta, help='keep watching, such as every "5 minutes"'
    )
    command(_check)
    silver_rules(command(_silver))
    command(_declared)
    command(_backfill).add_argument("year", type=int)
    sub = gold_rules(command(_gold))
    sub.add_argument(
        "--fold-names", action="store_true", help="ignore case and accents"
    )
    sub.add_argument(
        "--skip-null", action="store_true", help="do not rank missing names"
    )
    gold_rules(silver_rules(loading(command(_run))))
    gold_rules(silver_rules(command(_withdraw))).add_argument(
        "load_ids", type=int, nargs="+"
    )
    command(_compact).add_argument(
        "--file-bytes", type=int, default=raw_care.TARGET_FILE_BYTES
    )
    command(_expirable).add_argument("--idle-for", type=Timedelta, default="2 days")
    command(_report)
    sub = command(_sql)
    sub.add_argument("statement")
    sub.add_argument(
        "--store-as", metavar="TABLE", help="replace this table with the result"
    )
    sub = command(_publish)
    sub.add_argument("url", help="JDBC address")
    sub.add_argument("tables", nargs="*", help="by their English or Portuguese names")
    sub.add_argument("--connections", type=int, default=8)
    command(_queries)
    sub = command(_query)
    sub.add_argument("name", choices=queries.catalog(), metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripledger").setLevel(logging.INFO)
    return args.action(args) or 0
