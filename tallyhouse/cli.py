"""Run warehouse loads, reports, streams and SQL on Spark."""

import argparse
import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import Job, describe, jobs, render_markdown_index, parameters
from tallyhouse.functions.for_sql import register_functions
from tallyhouse.plans.warehouse.gold import FACT_SALES, read_star_schema
from tallyhouse.session import build_session
from tallyhouse.sources.delimited import write_export
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.arrivals import run_available_now, read_landing_stream
from tallyhouse.streaming.audit import audit_writer
from tallyhouse.streaming.warehouse import customer_writer, monthly_sales_writer
from tallyhouse.views import register_views

# Source tables that support streaming ingestion, mapped to their stream writers.
STREAM_WRITERS = {
    "employees": audit_writer,
    "crm_cust_info": customer_writer,
    "crm_sales_details": monthly_sales_writer,
}
PARAMETER_TYPES = {
    int: int,
    dt.date: lambda text: (
        dt.date.today() if text == "today" else dt.date.fromisoformat(text)
    ),
    tuple: lambda text: tuple(text.split(",")),
}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the CLI with the jobs in `offered`, defaulting to the warehouse jobs."""
    offered = offered or jobs()
    parser = _build_parser(offered)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    if args.command == "list":
        job_functions = offered.values()
        print(
            render_markdown_index(job_functions)
            if args.markdown
            else "\n".join(map(describe, job_functions))
        )
    elif args.command == "describe":
        print(describe(offered[args.job], in_full=True))
    elif args.command == "run":
        job = offered[args.job]
        try:
            job_params = _parse_parameters(job, args.set)
        except ValueError as error:
            parser.error(str(error))
        _output_result(job(build_session(args.master), args.data, **job_params), args)
    elif args.command == "sql":
        _output_result(_run_query(build_session(args.master), args), args)
    elif args.command == "stale":
        print(
            *_find_stale_folders(TableStore(build_session(args.master), args.store)),
            sep="\n",
        )
    else:
        _run_stream(build_session(args.master), args)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    list_parser = subparsers.add_parser(
        "list", help="name every job with its parameters and purpose"
    )
    list_parser.add_argument(
        "--markdown", action="store_true", help="write the list as a Markdown document"
    )
    describe_parser = subparsers.add_parser("describe", help="explain one job in full")
    describe_parser.add_argument("job", choices=offered, metavar="JOB")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )
    output_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=offered, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter; dates take today",
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="run a Spark SQL query"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--data",
        default=[],
        action="append",
        help="a folder of input or stored tables; repeatable",
    )
    sql_parser.add_argument(
        "--attach",
        default=[],
        action="append",
        nargs=2,
        metavar=("NAME", "FOLDER"),
        help="a further folder, whose tables are called NAME_<table>; repeatable",
    )

    follow_parser = subparsers.add_parser(
        "follow", help="keep a stored table current as files of an input table arrive"
    )
    follow_parser.add_argument("table", choices=STREAM_WRITERS)
    follow_parser.add_argument(
        "--landing", required=True, help="the folder in which Parquet files arrive"
    )
    follow_parser.add_argument(
        "--store", required=True, help="the folder of stored tables"
    )
    follow_parser.add_argument(
        "--once",
        action="store_true",
        help="stop after the files that have arrived so far",
    )

    stale_parser = subparsers.add_parser(
        "stale", help="list the folders of a store whose data is no longer read"
    )
    stale_parser.add_argument(
        "--store", required=True, help="the folder of stored tables"
    )
    return parser


def _parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse NAME=VALUE strings, converting each value to the type of the parameter's default."""
    defaults, job_params = parameters(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        job_params[name] = PARAMETER_TYPES.get(type(defaults[name]), str)(raw_value)
    return job_params


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    register_functions(spark)
    for folder in args.data:
        register_views(spark, folder)
    for name, folder in args.attach:
        register_views(spark, folder, prefix=f"{name}_")
    return spark.sql(args.query)


def _find_stale_folders(store: TableStore) -> list[str]:
    star_tables = read_star_schema(store).values() if store.exists(FACT_SALES) else []
    active_suffixes = tuple(
        {
            "/".join(file.split("/")[-3:-1])
            for table in star_tables
            for file in table.inputFiles()
        }
    )
    stale_folders = (
        folder
        for name in store.folder.matching("*")
        for folder in store.stale_folders(name)
    )
    return sorted(
        folder for folder in stale_folders if not folder.endswith(active_suffixes)
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if not args.output:
        result_df.show(truncate=False)
    elif args.format == "csv":
        write_export(result_df, args.output)
    else:
        result_df.write.parquet(args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_landing_stream(spark, args.table, args.landing)
    writer = STREAM_WRITERS[args.table](TableStore(spark, args.store), stream_df)
    if args.once:
        run_available_now(writer)
    else:
        writer.start().awaitTermination()
