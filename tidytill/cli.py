"""Clean, analyse and incrementally update retail orders on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidytill.catalog import discover_queries
from tidytill.plans.analysis.job import run_analysis
from tidytill.plans.cleaning import job as cleaning
from tidytill.plans.cleaning.recleaning import run_recleaning
from tidytill.plans.customers.job import run_customer_analysis
from tidytill.plans.dashboard.job import run_dashboard
from tidytill.plans.incremental import job as incremental
from tidytill.plans.quality.job import run_audit
from tidytill.plans.workflow.job import run_all
from tidytill.runtime.filesystem import InputError
from tidytill.runtime.session import build_session
from tidytill.streaming.job import STREAM_JOBS, run_stream


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a named query against a data directory."""
    return discover_queries()[query](spark, data_dir)


_COMMANDS = {
    "run": run_all,
    "clean": cleaning.run_cleaning,
    "reclean": run_recleaning,
    "check-exports": cleaning.run_export_check,
    "clean-exports": cleaning.run_export_cleaning,
    "read-exports": cleaning.run_export_reading,
    "audit": run_audit,
    "analyse": run_analysis,
    "dashboard": run_dashboard,
    "customers": run_customer_analysis,
    "load-months": incremental.run_monthly_loads,
    "merge": incremental.run_merge,
    "publish": incremental.run_publish,
    "cancel": incremental.run_cancellations,
    "append": incremental.run_append,
    "refresh-revenue": incremental.run_revenue_refresh,
    "stream": run_stream,
    "query": run_query,
}

# argparse options for each parameter of the commands above.
_ARGUMENTS = {
    "raw_path": {
        "help": "raw orders: a .parquet table, a CSV file or a folder of CSV files"
    },
    "raw_table": {"help": "a .parquet table of raw orders with their time of receipt"},
    "exports_path": {
        "help": "CSV files with their own headers, or a .parquet table of lines"
    },
    "orders_path": {
        "help": "cleaned orders: a .parquet table, a CSV file or a CSV folder"
    },
    "history_path": {
        "help": "the history of cleaned orders, as a .parquet table or CSV"
    },
    "feed_path": {"help": "a .parquet table of order versions"},
    "source_path": {"help": "the folder in which Parquet files arrive"},
    "data_dir": {"help": "a folder of <table>.parquet inputs"},
    "output_dir": {"help": "the folder for this job's outputs"},
    "table_dir": {"help": "the folder of the stored table"},
    "lookups_dir": {
        "help": "a folder with label_aliases.parquet and city_states.parquet"
    },
    "resume": {
        "help": "do nothing if the job has finished on this input",
        "action": "store_true",
    },
    "force": {
        "help": "redo all jobs, even those that are up to date",
        "action": "store_true",
    },
    "strict": {"help": "fail if any file is refused", "action": "store_true"},
    "date_layouts": {
        "help": "further date layouts, such as 'd/M/yyyy H:mm'",
        "nargs": "+",
    },
    "shared_accounts": {
        "help": "customer ids that stand for many people",
        "nargs": "*",
    },
    "interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "stream": {"help": "the streaming job to run", "choices": STREAM_JOBS},
    "query": {
        "help": "one of: %(choices)s",
        "choices": list(discover_queries()),
        "metavar": "query",
    },
}


def _add_command(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=parameter.default, **_ARGUMENTS[parameter.name]
            )
    subparser.add_argument(
        "--export", help="write the whole result to this new Parquet folder"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or export it to Parquet."""
    parser = argparse.ArgumentParser(prog="tidytill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in _COMMANDS.items():
        _add_command(subparsers, name, job)

    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    export_path = arguments.pop("export")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidytill").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **arguments)
    except (FileNotFoundError, InputError) as error:
        parser.exit(1, f"tidytill: {error}\n")
    if export_path:
        result_df.write.parquet(export_path)
    else:
        result_df.show()
