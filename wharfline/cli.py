"""The command line: look up the jobs, import files, run a job, or query the tables in SQL."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wharfline.jobs import Job, discover_jobs
from wharfline.session import build_session
from wharfline.sources import files
from wharfline.sources.tables import RECORD_TABLES, register_views, table_path

# Maps each importable table to its file reader and its required CLI option, if any.
TABLE_IMPORTERS = {
    "csv_lines": (files.text_lines, None),
    "delimited_lines": (files.text_lines, None),
    "json_files": (files.json_files, None),
    "zip_archives": (files.zip_files, "feed"),
    "web_files": (files.mirrored_files, "site"),
    "index_pages": (files.mirrored_listings, "site"),
    **{
        table: (partial(files.record_files, table=table), None)
        for table in RECORD_TABLES
    },
}


class UsageError(Exception):
    """Raised when command-line arguments are missing or invalid."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. `argv` defaults to the process arguments."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wharfline").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result as Parquet"
    )

    parser = argparse.ArgumentParser(prog="wharfline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser(
        "list", help="list the jobs and their parameters"
    )
    list_parser.set_defaults(command=_list_jobs)

    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and give its defaults"
    )
    describe_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    describe_parser.set_defaults(command=_describe_job)

    import_parser = subparsers.add_parser(
        "import", parents=[session_parser], help="add files to a raw table"
    )
    import_parser.add_argument("table", choices=TABLE_IMPORTERS)
    import_parser.add_argument("folder", help="where the files are")
    import_parser.add_argument("data_dir", help="the folder of the raw tables")
    import_parser.add_argument("--feed", help="the feed that zip files belong to")
    import_parser.add_argument("--site", help="the URL that the folder is a copy of")
    import_parser.set_defaults(command=_import_files)

    run_parser = subparsers.add_parser("run", parents=[output_parser], help="run a job")
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the raw tables")
    run_parser.add_argument(
        "--output-dir", help="where the job gets a folder for what it writes"
    )
    run_parser.add_argument(
        "--set", help="a job parameter; JSON unless it is text", **key_value_kwargs
    )
    run_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the raw tables by name"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("data_dir", help="the folder of the raw tables")
    sql_parser.set_defaults(command=_run_sql)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        summary = inspect.getdoc(job).partition("\n")[0]
        print(f"{name}({', '.join(_get_job_parameters(job))})\n    {summary}")


def _describe_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    print(inspect.getdoc(job), end="\n\n")
    for name, parameter in _get_job_parameters(job).items():
        print(f"{name} = {parameter.default!r}")


def _import_files(options: argparse.Namespace) -> None:
    reader, required_option = TABLE_IMPORTERS[options.table]
    reader_kwargs = (
        {required_option: getattr(options, required_option)} if required_option else {}
    )
    if None in reader_kwargs.values():
        raise UsageError(f"importing {options.table} needs --{required_option}")
    df = reader(_create_session(options), options.folder, **reader_kwargs)
    df.write.mode("append").parquet(table_path(options.data_dir, options.table))


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: _parse_parameter_value(job, name, text) for name, text in options.set
    }
    if "output_dir" in _get_job_parameters(job):
        if not options.output_dir:
            raise UsageError(f"{options.job} writes files and needs --output-dir")
        job_kwargs["output_dir"] = options.output_dir
    _output_result(
        job(_create_session(options), options.data_dir, **job_kwargs), options
    )


def _run_sql(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    register_views(spark, options.data_dir)
    _output_result(spark.sql(options.statement), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
        result_df = result_df.sparkSession.read.parquet(options.save)
    if options.show:
        result_df.show(options.show, truncate=60)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(dict(options.conf))


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_parameter_value(job: Job, name: str, text: str) -> Any:
    parameter = _get_job_parameters(job).get(name)
    if parameter is None:
        raise UsageError(f"{job.__name__} has no parameter {name!r}")
    if parameter.annotation in (str, str | None):
        return text
    try:
        return json.loads(text)
    except ValueError as error:
        raise UsageError(f"{name} must be given as JSON: {error}") from error


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
