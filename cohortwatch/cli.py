"""Command-line interface: ``python -m cohortwatch <command> --data <folder> --out <folder>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.errors import InputError
from cohortwatch.plans import (
    end_to_end,
    evaluation,
    exchange,
    exports,
    features,
    inbox,
    ingestion,
    modelling,
    panel,
    quality,
    questions,
    story,
    triage,
)
from cohortwatch.session import build_session
from cohortwatch.sources.layers import Layers
from cohortwatch.streaming import deliveries, risk, tallies

JOBS = {
    "ingest": ingestion.ingest_bronze_to_gold,
    "ingest-inbox": inbox.ingest_inbox_to_silver,
    "ingest-folder": inbox.ingest_folder_to_silver,
    "upsert": panel.upsert_panel,
    "publish": panel.publish_panel_layer,
    "report": story.cohort_story_report,
    "train": modelling.train_and_score_cohorts,
    "triage": triage.triage_board,
    "ingest-triage": triage.ingest_then_triage,
    "rescore": modelling.rescore_after_delivery,
    "export-csv": exchange.export_layers,
    "import-csv": exchange.import_layers,
    "exchange-csv": exchange.exchange_layers_csv,
    "run-all": end_to_end.raw_to_priority_list,
}
STREAMING_JOBS = {
    "watch-sheets": deliveries.SheetsToSilver,
    "watch-workbooks": deliveries.WorkbookInbox,
    "watch-quality": tallies.DeliveryQuality,
    "watch-attendance": tallies.AttendanceFeatures,
    "watch-labels": risk.RiskLabels,
    "watch-scores": risk.ModelScoring,
    "watch-priorities": risk.PriorityList,
}

# Any public function in these modules whose first parameters are (spark, data_dir) can be run by name.
_QUERY_MODULES = (
    ingestion,
    inbox,
    exports,
    panel,
    quality,
    questions,
    features,
    modelling,
    evaluation,
    triage,
)
QUERIES = {
    name: func
    for module in _QUERY_MODULES
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
}

MAX_DISPLAY_ROWS = 20

# CLI options by parameter name. A command exposes an option if its function accepts that parameter.
_OPTIONS = {
    "year": {"type": int, "help": "the year to give key figures and priorities for"},
    "list_length": {"type": int, "help": "the students on a priority list"},
    "by_student": {
        "action": "store_true",
        "help": "hold out whole students instead of single years",
    },
    "trained_threshold": {
        "action": "store_true",
        "help": "flag from the threshold that training picked",
    },
    "state_partitions": {
        "type": int,
        "help": "the partitions of the stream's state; fixed at the first start",
    },
    "large_sites": {
        "nargs": "+",
        "help": "sites whose CSV files are split over the cluster",
    },
    "layers": {
        "nargs": "+",
        "choices": list(exchange.LAYER_SCHEMAS),
        "help": "the layers to import",
    },
    "ida_falls": {"nargs": "+", "type": float, "help": "the falls in ida to try"},
    "ian_rises": {"nargs": "+", "type": float, "help": "the rises in ian to try"},
}
# These parameters are named tuples, exposed as one CLI option per field.
_RECORD_OPTIONS = {
    "rule": {
        "ida_fall": {
            "type": float,
            "help": "the least fall in ida that counts as risk",
        },
        "ian_rise": {
            "type": float,
            "help": "the least rise in ian that counts as risk",
        },
        "max_gap": {
            "type": int,
            "help": "the most years from a row to the one that labels it",
        },
    },
    "forest": {
        "trees": {"type": int, "help": "the trees of the forest"},
        "max_depth": {"type": int, "help": "the levels of a tree, at most 30"},
        "bins": {"type": int, "help": "the ranges that a feature is cut into"},
        "min_rows_per_leaf": {"type": int, "help": "the fewest rows in a leaf"},
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per batch or streaming job, plus ``query`` for named queries."""
    parser = argparse.ArgumentParser(
        prog="cohortwatch", description="Early warning for student cohorts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        _add_options(subparsers.add_parser(name, **_get_help_texts(job)), job)
    for name, job_class in STREAMING_JOBS.items():
        subparser = subparsers.add_parser(name, **_get_help_texts(job_class))
        _add_options(subparser, job_class.create)
        subparser.add_argument(
            "--every", help="keep watching at this interval, such as '5 minutes'"
        )
        subparser.add_argument(
            "--tables", help="where the job's other tables lie; --out by default"
        )

    query_parser = subparsers.add_parser(
        "query", help="Run one query by its name and store its result as a report."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, func in QUERIES.items():
        _add_options(query_subparsers.add_parser(name, **_get_help_texts(func)), func)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the parsed command and return its main output table."""
    if options.command in STREAMING_JOBS:
        job = _call_with_options(
            STREAMING_JOBS[options.command].create,
            spark,
            options.tables or options.out_dir,
            options,
        )
        job.start(options.data, interval=options.every).awaitTermination()
        return job.result()
    if options.command == "query":
        result_df = _call_with_options(
            QUERIES[options.name], spark, options.data, options
        )
        return Layers(spark, options.out_dir).report(options.name).replace(result_df)
    return _call_with_options(JOBS[options.command], spark, options.data, options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result. Exit with a one-line message on ``InputError``."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortwatch").setLevel(logging.INFO)
    try:
        run(build_session(), options).show(MAX_DISPLAY_ROWS)
    except InputError as error:
        parser.exit(1, f"cohortwatch: {error}\n")


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    parser.add_argument("--data", required=True, help="the folder to read")
    parser.add_argument(
        "--out", dest="out_dir", required=True, help="the folder to keep the results in"
    )
    for name, parameter in inspect.signature(func).parameters.items():
        if name == "resume":
            parser.add_argument(
                "--rebuild",
                dest=name,
                action="store_false",
                help="redo finished stages too",
            )
        elif name in _OPTIONS:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                **_OPTIONS[name],
            )
        for field, option in _RECORD_OPTIONS.get(name, {}).items():
            parser.add_argument(
                f"--{field.replace('_', '-')}",
                default=getattr(parameter.default, field),
                **option,
            )


def _call_with_options(
    func: Callable, spark: SparkSession, data_dir: str, options: argparse.Namespace
) -> Any:
    """Call ``func`` with the parsed options that match its signature."""
    option_values, kwargs = vars(options), {}
    for name, parameter in inspect.signature(func).parameters.items():
        if name in _RECORD_OPTIONS:
            kwargs[name] = parameter.default._replace(
                **{field: option_values[field] for field in _RECORD_OPTIONS[name]}
            )
        elif name in option_values:
            kwargs[name] = option_values[name]
    return func(spark, data_dir, **kwargs)


def _get_help_texts(target: Callable) -> dict[str, str]:
    """Build a subcommand's help and description from the docstring of ``target``."""
    docstring = inspect.getdoc(target).replace("``", "'")
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }
