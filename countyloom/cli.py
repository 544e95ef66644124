"""County masters and business records from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from countyloom.catalog import get_all_jobs
from countyloom.plans.archives.downloads import capture_pages, live_download_source
from countyloom.plans.archives.links import EXPORT_MARKER
from countyloom.plans.county.lookup import InvalidCountyListError, read_county_list
from countyloom.plans.county.publishing import RefreshAbortedError, refresh_master
from countyloom.plans.places.matches import NOT_IN_BEST_MATCH, export_matches
from countyloom.plans.places.search import TOP_HITS, create_text_queries
from countyloom.plans.places.service import PlaceService
from countyloom.session import get_or_create_session
from countyloom.sinks.store import Store
from countyloom.sources.http import HttpClient

API_KEY_VARIABLE = "PLACES_API_KEY"


class UsageError(Exception):
    """Raised when the options are invalid for the command."""


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_client(args: argparse.Namespace, api_key: str | None = None) -> HttpClient:
    return HttpClient(api_key, args.rate, headers=dict(args.header))


def _build_live_service(args: argparse.Namespace) -> PlaceService:
    api_key = os.environ.get(API_KEY_VARIABLE)
    if not (api_key and args.search_url and args.details_url):
        raise UsageError(
            f"live calls need --search-url, --details-url and ${API_KEY_VARIABLE}"
        )
    service = PlaceService.live(
        _build_client(args, api_key), args.search_url, args.details_url
    )
    return replace(service, retry_failed=args.retry_failed)


def _build_job_options(args: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(get_all_jobs()[args.job]).parameters
    options = {"output_dir": args.output} if "output_dir" in parameters else {}
    if args.live and "client" in parameters:
        options["client"] = _build_client(args)
    elif args.live and "service" in parameters:
        options["service"] = _build_live_service(args)
    elif args.live:
        raise UsageError(f"{args.job} calls no service")

    option_types = {
        name: type(parameter.default)
        for name, parameter in parameters.items()
        if isinstance(parameter.default, (int, float, str))
    }
    for name, value in args.set:
        if name not in option_types:
            valid_options = ", ".join(option_types) or "none"
            raise UsageError(
                f"{args.job} has no option {name}; it has: {valid_options}"
            )
        options[name] = option_types[name](value)
    return options


def _report_result(result: DataFrame, args: argparse.Namespace) -> None:
    result.show(args.show)
    if args.output:
        store = Store(result.sparkSession, args.output)
        for name in store:
            print(f"{name}:", *store.folders(name).values())


def _list_jobs(args: argparse.Namespace) -> None:
    """list the jobs"""
    for name, job in get_all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """run a job over a folder of input tables"""
    options = _build_job_options(args)
    spark = get_or_create_session(args.master)
    result = get_all_jobs()[args.job](spark, args.data, **options)
    if args.output and "output_dir" not in options:
        result = Store(spark, args.output).replace(args.job, result)
    _report_result(result, args)


def _refresh_workbook(args: argparse.Namespace) -> None:
    """build the county workbook from a download page and a county list"""
    spark = get_or_create_session(args.master)
    client = _build_client(args)
    pages = capture_pages(spark, args.page, client)
    lookup = read_county_list(spark, args.counties)
    store = Store(spark, args.output)
    _report_result(
        refresh_master(store, pages, lookup, live_download_source(client), args.marker),
        args,
    )


def _search_businesses(args: argparse.Namespace) -> None:
    """export the businesses that some search texts find"""
    service = _build_live_service(args)
    spark = get_or_create_session(args.master)
    queries = create_text_queries(spark, args.texts, dict(args.param))
    max_hits, excluded_columns = (1, NOT_IN_BEST_MATCH) if args.best else (TOP_HITS, ())
    _report_result(
        export_matches(
            Store(spark, args.output), queries, service, max_hits, excluded_columns
        ),
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countyloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    handlers = {
        "list": _list_jobs,
        "run": _run_job,
        "refresh": _refresh_workbook,
        "search": _search_businesses,
    }
    for name, handler in handlers.items():
        subparsers.add_parser(name, help=handler.__doc__).set_defaults(handler=handler)
    run, refresh, search = (
        subparsers.choices[name] for name in ("run", "refresh", "search")
    )
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }

    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument("--set", **key_value_kwargs, help="an option of the job")
    run.add_argument(
        "--live", action="store_true", help="call services instead of recordings"
    )

    refresh.add_argument(
        "--page", required=True, help="a download page's address or saved HTML"
    )
    refresh.add_argument(
        "--counties", required=True, help="a county-list CSV file or folder"
    )
    refresh.add_argument(
        "--marker", default=EXPORT_MARKER, help="what export links contain"
    )

    search.add_argument("texts", nargs="+", metavar="TEXT")
    search.add_argument(
        "--best", action="store_true", help="only each text's first hit"
    )
    search.add_argument(
        "--param", **key_value_kwargs, help="a search parameter, such as radius=500"
    )

    for command in (run, search):
        command.add_argument(
            "--search-url", help="the place service's text search endpoint"
        )
        command.add_argument(
            "--details-url", help="the place service's details endpoint"
        )
        command.add_argument(
            "--retry-failed", action="store_true", help="repeat failed calls"
        )
    for command in (run, refresh, search):
        command.add_argument(
            "--output", required=command is not run, help="where to publish"
        )
        command.add_argument(
            "--rate", type=float, default=10.0, help="live requests per second"
        )
        command.add_argument(
            "--header", **key_value_kwargs, help="a header of live requests"
        )
        command.add_argument(
            "--show", type=int, default=10, help="the number of rows to show"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("countyloom").setLevel(logging.INFO)
    try:
        args.handler(args)
    except UsageError as error:
        parser.error(str(error))
    except (RefreshAbortedError, InvalidCountyListError) as refresh_error:
        parser.exit(1, f"the refresh stopped: {refresh_error}\n")
