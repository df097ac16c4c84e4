"""CLI with one subcommand per study and one for queries. Options are generated from the function signatures."""

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom import catalogue
from fitloom.errors import InputError, TooLargeError
from fitloom.session import build_session, build_local_session
from fitloom.sources.csv_files import translate_missing_path_error
from fitloom.sources.reports import OUTPUT_DIR_CONFIG_KEY, ReportWriter

OPTION_HELP = {
    "approximate": "find similar users in linear passes, to a measured recall, instead of exactly",
    "backbone": "the frozen network: a Parquet table of filters, or an .onnx file",
    "batch_size": "rows that the network multiplies at once",
    "csv": "a headed CSV file, or a folder of them",
    "data_dir": "a folder with one sub-folder per class",
    "date_format": "a Spark datetime pattern such as dd-MM-yyyy, if dates are not ISO",
    "date_formats": "the date formats that a file may use, separated by commas, the likeliest first",
    "epochs": "the most passes over the training rows",
    "eps": "the radius of a neighbourhood, in standard deviations",
    "estimate": "estimate the silhouettes in linear time",
    "fast": "draw fewer settings and use two folds",
    "files": "a Parquet table of file_path and file_bytes",
    "k": "the length of a recommendation list",
    "light": "search few settings of small models, for a first look",
    "max_per_class": "use only the first files of each class",
    "max_per_genre": "use only the first files of each genre",
    "min_samples": "the rows within the radius that make a row a core, itself included",
    "movies": "a titles file: pipe-separated Latin-1 or headed CSV",
    "name": "the query to run",
    "no_flips": "never mirror pictures, since that can change a sign's meaning",
    "output": "the folder for reports",
    "positive": "the spelling of the positive class, if it is not a usual word for yes",
    "ratings": "a ratings file: headed CSV or headerless TSV",
    "sample_fraction": "use a stratified fraction of the rows",
    "series": "the columns that tell series apart, separated by commas; without any, all rows are one series",
    "tables": "a folder of Parquet tables",
    "text_order": "number two unknown class names in text order, instead of setting their rows aside",
    "uploads_dir": "a folder of uploaded CSV files, each with its own header",
    "user_id": "whose recommendations to list, if not the smallest id's",
    "users": "a headed CSV with the ids of the users to serve",
}


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    """Run one query on a folder of Parquet tables, and write its result beside its reports."""
    queries = catalogue.queries()
    if name not in queries:
        raise InputError(f"There is no query {name}; choose from {', '.join(queries)}.")
    spark.conf.set(OUTPUT_DIR_CONFIG_KEY, output)
    with translate_missing_path_error(tables):
        return ReportWriter(spark, name).table("result", queries[name](spark, tables))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that stores the selected function in `run` and its arguments under their parameter names."""
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Run a modelling job on Spark."
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings sized for it",
    )
    subparsers = parser.add_subparsers(required=True)
    for command, handler in {
        **catalogue.studies(),
        **catalogue.jobs(),
        "query": run_query,
    }.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name, parameter in list(inspect.signature(handler).parameters.items())[1:]:
            arg_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            kwargs = (
                {"action": "store_true"}
                if arg_type is bool
                else {"type": arg_type, "default": parameter.default}
            )
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                required=required,
                help=OPTION_HELP[name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its main result table."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    spark = (
        build_local_session(os.cpu_count()) if options.pop("local") else build_session()
    )
    try:
        options.pop("run")(spark, **options).show(truncate=False)
    except (InputError, TooLargeError) as error:
        parser.exit(1, f"error: {error}\n")
