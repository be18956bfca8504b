"""Command-line interface. Run ``python -m tripgrid --help`` to list the commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripgrid.plans.refresh import refresh_from_downloads, refresh_from_files
from tripgrid.plans.warehouse import Warehouse
from tripgrid.queries import (
    estimates,
    imports,
    live,
    map_page,
    places,
    roads,
    routes,
    tiles,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (imports, routes, roads, places, map_page, tiles, live, estimates)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from ``spark-submit`` or Spark's defaults."""
    queries = available_queries()
    parser = _build_parser(queries)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return

    output_kwargs = {"output": args.output} if args.output else {}
    if args.command == "run" and output_kwargs:
        if "output" not in inspect.signature(queries[args.query]).parameters:
            parser.error(
                f"{args.query} stores no tables; use --result to keep its rows"
            )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripgrid").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tripgrid").getOrCreate()
    if args.command == "unused-folders":
        for folder in Warehouse(spark, args.output).unused_folders():
            print(folder)
        return
    if args.command == "run":
        result_df = queries[args.query](spark, args.data_dir, **output_kwargs)
    elif args.command == "refresh-from-downloads":
        result_df = refresh_from_downloads(
            spark, args.csv_folder, args.download_folder, args.menu, args.output
        )
    else:
        result_df = refresh_from_files(
            spark, args.csv_folder, args.extract_folder, args.output, args.data_dir
        )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _build_parser(queries: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripgrid", description="GPS trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    run_parser = subparsers.add_parser(
        "run", help="run one query over a folder of input tables"
    )
    run_parser.add_argument("query", choices=queries, metavar="query")
    run_parser.add_argument("--output", help="where the query keeps its tables")

    files_parser = subparsers.add_parser(
        "refresh-from-files", help="rebuild all tables from CSV exports"
    )
    files_parser.add_argument(
        "--extract-folder", required=True, help="where city extracts are kept"
    )

    downloads_parser = subparsers.add_parser(
        "refresh-from-downloads",
        help="rebuild all tables from CSV exports and city downloads",
    )
    downloads_parser.add_argument(
        "--download-folder", required=True, help="the <city>.json street maps"
    )
    downloads_parser.add_argument(
        "--menu", required=True, help="the JSON file that lists the cities"
    )

    unused_parser = subparsers.add_parser(
        "unused-folders", help="list old versions and cut-off writes"
    )

    for subparser in (files_parser, downloads_parser):
        subparser.add_argument("--csv-folder", required=True, help="the trip exports")
    for subparser in (files_parser, downloads_parser, unused_parser):
        subparser.add_argument(
            "--output", required=True, help="where the tables are kept"
        )
    for subparser in (run_parser, files_parser):
        subparser.add_argument("data_dir", help="the folder of <table>.parquet inputs")
    for subparser in (run_parser, files_parser, downloads_parser):
        subparser.add_argument(
            "--result", help="a new folder for the rows, instead of a preview"
        )
    return parser
