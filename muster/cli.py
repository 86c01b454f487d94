"""Run a job from the command line: ``python -m muster <job> <arguments>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from muster.jobs import (
    baseline,
    experiment,
    export,
    family_rule,
    features,
    ingest,
    saved_model,
    selection,
    tuning,
    upkeep,
)
from muster.jobs.common import JobResult
from muster.plans.features import FEATURE_SETS
from muster.plans.submissions import BOARDS
from muster.queries.catalog import QUERIES, run_query
from muster.runtime.session import build_session
from muster.sources.tables import MULTI_LINE_KEY
from muster.streaming import labels, passengers
from muster.streaming.arrivals import StreamJob

COMMANDS: dict[str, Callable] = {
    "baseline": baseline.run_baseline,
    "baseline-from-raw": baseline.run_baseline_from_raw,
    "retrain": baseline.run_retraining,
    "ensemble": selection.run_ensemble,
    "tuned-boosting": selection.run_tuned_boosting,
    "family-rule": family_rule.run_family_rule,
    "experiment": experiment.run_experiment,
    "features": features.run_features,
    "search": tuning.run_grid_search,
    "nested-search": tuning.run_nested_search,
    "curve": tuning.run_training_curve,
    "fit": saved_model.run_fit,
    "score": saved_model.run_scoring,
    "ingest": ingest.run_ingest,
    "load-untyped": ingest.run_inferred_load,
    "export": export.run_export,
    "merge-labels": upkeep.run_label_merge,
    "refresh-features": upkeep.run_feature_refresh,
    "stream-passengers": passengers.current_passengers,
    "stream-features": passengers.arriving_features,
    "stream-predictions": passengers.arriving_predictions,
    "stream-tickets": passengers.ticket_parties,
    "stream-family-rates": labels.family_rates,
    "stream-accuracy": labels.holdout_accuracy,
    "query": run_query,
}
CHOICES = {"board": BOARDS, "query": QUERIES}
OPTIONS = {
    "single_file": {
        "action": "store_true",
        "help": "write each prediction file as one part",
    },
    "is_train": {
        "action": "store_true",
        "help": "the arrivals are training passengers",
    },
    "text_files": {
        "action": "store_true",
        "help": "CSV files arrive, not tables of their lines",
    },
    "files_per_batch": {"type": int, "help": "read at most this many files per batch"},
    "feature_set": {
        "choices": FEATURE_SETS,
        "help": "which features (default: %(default)s)",
    },
    "grid": {
        "choices": tuning.SEARCHES,
        "help": "which booster to tune (default: %(default)s)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="muster", description="Run one job on Spark.")
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted fields of CSV inputs may hold line breaks",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, inspect.signature(job))
    return parser


def _add_job_arguments(
    subparser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    for name, parameter in list(signature.parameters.items())[1:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(name, metavar=name, choices=CHOICES.get(name))
        elif name in OPTIONS:
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(flag, default=parameter.default, **OPTIONS[name])
    if signature.return_annotation is StreamJob:
        subparser.add_argument(
            "--every", help='keep running at an interval such as "1 minute"'
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).split("\n")[0]


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {_get_docstring_summary(query)}"
        for name, query in QUERIES.items()
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args.pop("command")]
    master = args.pop("master")
    interval = args.pop("every", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("muster").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(
        master, {"spark.log.level": "WARN"}
    )
    if args.pop("multi_line"):
        spark.conf.set(MULTI_LINE_KEY, "true")
    result = job(spark, **args)
    if isinstance(result, StreamJob):
        result = (
            result.follow(interval).awaitTermination()
            if interval
            else result.catch_up()
        )
    if isinstance(result, JobResult):
        print(json.dumps(result.report, indent=2))
    elif isinstance(result, DataFrame):
        result.show()
