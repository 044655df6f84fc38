"""The command line: import stands, run a night, or run a ready-made query."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, time, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from ridedemand import queries
from ridedemand.config import LOCAL_ZONE, SERVICE_DAY_START_HOUR
from ridedemand.jobs.ingest import download_exports
from ridedemand.jobs.nightly import run_nightly_pipeline
from ridedemand.jobs.upserts import upsert_stands
from ridedemand.schemas import STANDS
from ridedemand.session import build_session
from ridedemand.sources.http import API_KEY_HEADER
from ridedemand.sources.landing import ExportService
from ridedemand.sources.receiver import Receiver, create_folder_receiver
from ridedemand.sources.store import Store


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions that require only ``spark`` and ``folder``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            if (
                required == ["spark", "folder"]
                and signature.return_annotation is DataFrame
            ):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def current_service_day_start(now: datetime) -> datetime:
    """Return the start of the service day containing ``now``, so same-day retries share a run."""
    day = (now - timedelta(hours=SERVICE_DAY_START_HOUR)).date()
    return datetime.combine(day, time(SERVICE_DAY_START_HOUR), now.tzinfo)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        docstrings = {name: query.__doc__ for name, query in discover_queries().items()}
        print(
            "\n".join(
                f"{name}: {doc.splitlines()[0]}" for name, doc in docstrings.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridedemand").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    return options.run(build_session(settings=spark_conf), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    result_df = discover_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _import_stands(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.store)
    store.create()
    imports_df = spark.read.schema(STANDS.schema).parquet(options.stands)
    upsert_stands(store, imports_df).groupBy("action").count().show()
    return 0


def _night(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.store)
    as_of = options.as_of or current_service_day_start(
        datetime.now(ZoneInfo(options.tz))
    )
    headers = {}
    if options.api_key_file:
        headers[options.api_key_header] = options.api_key_file.read_text().strip()
    if options.receiver_url:
        receiver = Receiver(options.receiver_url, headers)
    else:
        receiver = create_folder_receiver(spark, options.receiver_folder)

    urls = {"requests": options.requests_url, "dispatches": options.dispatches_url}
    exports = download_exports(store, urls, as_of, ExportService(headers))
    report = run_nightly_pipeline(
        store, exports, receiver, as_of, options.tz, source_tz=options.source_tz
    )
    report.show()
    return 0 if report.filter("cause IS NOT NULL").isEmpty() else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridedemand", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("tables", help="the folder with the Parquet tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    query_parser.set_defaults(run=_query)

    stands_parser = subparsers.add_parser(
        "import-stands", help="add or change stands in a store"
    )
    stands_parser.add_argument("store", help="the store's folder, created if absent")
    stands_parser.add_argument(
        "stands", help="a Parquet table with the columns of taxi_stands"
    )
    stands_parser.set_defaults(run=_import_stands)

    nightly_parser = subparsers.add_parser(
        "night", help="download, load, count, train and publish"
    )
    nightly_parser.add_argument("store", help="the store's folder, created if absent")
    for kind in ("requests", "dispatches"):
        nightly_parser.add_argument(
            f"--{kind}-url", action="append", default=[], help="may be repeated"
        )
    receiver_group = nightly_parser.add_mutually_exclusive_group(required=True)
    receiver_group.add_argument("--receiver-url", help="where the weights are posted")
    receiver_group.add_argument(
        "--receiver-folder", help="a folder that gets the document instead"
    )
    nightly_parser.add_argument(
        "--api-key-file", type=Path, help="a file that holds the API key"
    )
    nightly_parser.add_argument("--api-key-header", default=API_KEY_HEADER)
    nightly_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="with an offset; by default the last 02:00",
    )
    nightly_parser.add_argument("--tz", default=LOCAL_ZONE, help="the city's time zone")
    nightly_parser.add_argument(
        "--source-tz", default="UTC", help="the zone of times without an offset"
    )
    nightly_parser.set_defaults(run=_night)
    return parser
