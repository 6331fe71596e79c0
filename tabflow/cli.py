"""Command-line interface: ``python -m tabflow JOB INPUT OUTPUT``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabflow.operators.vectors import ALL_NUMERIC
from tabflow.plans import find_query
from tabflow.plans.deliveries.loading import FEEDS_BY_SUBJECT, run_ingest
from tabflow.plans.firms.baseline import run_baseline
from tabflow.plans.firms.risk import run_risk_scoring, start_firm_scoring
from tabflow.plans.general.training import run_training
from tabflow.plans.passengers.features import run_features
from tabflow.plans.passengers.stored import run_stack_scoring, run_stack_training
from tabflow.plans.passengers.survival import run_stacking
from tabflow.plans.passengers.tables import run_export
from tabflow.plans.screenings.validation import run_validation
from tabflow.plans.shop.churn import run_churn_scoring
from tabflow.plans.shop.live import start_copurchase_counting, start_recommending
from tabflow.plans.shop.prospects import run_targeting
from tabflow.runtime.session import build_session
from tabflow.runtime.storage import scratch_scope
from tabflow.sources.tables import table_path, write_table


def run_query(spark: SparkSession, folder: str, output: str, query: str) -> dict:
    """Write the result of any query, such as shop.also_viewed, as a Parquet table."""
    subject, _, name = query.partition(".")
    write_table(find_query(subject, name)(spark, folder), output, name)
    return {"table": table_path(output, name)}


def _parse_feature_list(text: str) -> str | list[str]:
    return text if text == ALL_NUMERIC else text.split(",")


JOBS = {
    "ingest": run_ingest,
    "firm-risk": run_risk_scoring,
    "firm-baseline": run_baseline,
    "passenger-features": run_features,
    "passenger-survival": run_stacking,
    "passenger-train": run_stack_training,
    "passenger-score": run_stack_scoring,
    "passenger-export": run_export,
    "screening-cv": run_validation,
    "train": run_training,
    "prospects": run_targeting,
    "churn": run_churn_scoring,
    "stream-firms": start_firm_scoring,
    "stream-recommend": start_recommending,
    "stream-copurchases": start_copurchase_counting,
    "table": run_query,
}

# Each job exposes the options that match its function's parameter names.
OPTIONS = {
    "subject": {
        "required": True,
        "choices": list(FEEDS_BY_SUBJECT),
        "help": "whose files to load",
    },
    "query": {"required": True, "metavar": "SUBJECT.NAME", "help": "the query to run"},
    "table": {"required": True, "help": "the labelled table in the input folder"},
    "key": {"required": True, "help": "the column that identifies a row"},
    "label": {"required": True, "help": "the column of 0 and 1 to predict"},
    "unlabelled": {
        "metavar": "TABLE",
        "help": "also score this table of the input folder",
    },
    "features": {
        "type": _parse_feature_list,
        "metavar": "A,B|all",
        "help": "the numeric columns to learn from",
    },
    "positive_weight": {
        "type": float,
        "default": 1.0,
        "help": "how much more a positive row counts",
    },
    "l1": {"type": float, "default": 0.0, "help": "the L1 penalty on leaf values"},
    "stack": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the output folder of passenger-train",
    },
    "single_file": {
        "action": "store_true",
        "help": "deliver one CSV file instead of several",
    },
    "strict": {
        "action": "store_true",
        "help": "stop at the first value without a code",
    },
    "polynomial": {"action": "store_true", "help": "expand the features to degree two"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'; else stop once caught up",
    },
    "files_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "take at most N new files per batch",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabflow", description="Run a job from one folder into another."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        subparser.add_argument(
            "folder", metavar="INPUT", help="the folder with the input tables or files"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="the folder to write to"
        )
        subparser.add_argument(
            "--master", help="a Spark master URL; not needed under spark-submit"
        )
        for option in inspect.signature(job).parameters:
            if option in OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a batch job and print its report, or run a streaming query until it terminates."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    spark = build_session(args.pop("master"))
    with scratch_scope(spark):
        result = job(spark, **args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        else:
            print(json.dumps(result, indent=2))
