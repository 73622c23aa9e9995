"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plimsoll.models.persistence import ModelError, load_model
from plimsoll.models.task import Task, survival_task
from plimsoll.models.validation import Folding
from plimsoll.plans import (
    comparison,
    exploration,
    ingestion,
    scoring,
    training,
    workflow,
)
from plimsoll.schema import BOOKING_SCHEMA, MANIFEST_LINE_SCHEMA, OUTCOME_SCHEMA
from plimsoll.session import get_session
from plimsoll.sources.csv_files import read_passengers_csv
from plimsoll.sources.tables import stream_table
from plimsoll.streaming import bookings, manifests

log = logging.getLogger("plimsoll")

_DEFAULT_BUDGET = training.Budget()
_TRAINING_OPTIONS = "candidates folds repeats family-rates robust-scaling"

_OPTIONS = {
    "train": {"default": "train.csv", "help": "labelled CSV file or folder"},
    "input": {"default": "test.csv", "help": "CSV file or folder to score or profile"},
    "model": {"default": "output/model", "help": "saved model"},
    "output": {"default": "output", "help": "folder for everything the job writes"},
    "lines": {"required": True, "help": "Parquet table of delivered manifest lines"},
    "bookings": {"required": True, "help": "folder in which booking files arrive"},
    "outcomes": {"required": True, "help": "folder in which outcome files arrive"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "candidates": {
        "type": int,
        "default": _DEFAULT_BUDGET.space.draws,
        "help": "ensembles that the search tries",
    },
    "folds": {
        "type": int,
        "default": _DEFAULT_BUDGET.folding.folds,
        "help": "folds of the cross-validation",
    },
    "repeats": {
        "type": int,
        "default": _DEFAULT_BUDGET.folding.repeats,
        "help": "how often folds are dealt",
    },
    "family-rates": {
        "action": "store_true",
        "help": "learn each family's survival rate as an input",
    },
    "robust-scaling": {
        "action": "store_true",
        "help": "scale every batch by its own quartiles",
    },
    "fallback": {
        "help": "labelled CSV of which a fifth is scored if there is no input"
    },
    "label": {"help": "column that the others are correlated with"},
}

# A command returns either a DataFrame to display or a success flag.
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | bool]


def _run(spark, args):
    """Check the input, train, explore and score."""
    run = workflow.run_workflow(
        spark,
        args.train,
        args.input,
        args.output,
        _build_budget(args),
        _build_task(args),
    )
    return run.succeeded


def _train(spark, args):
    """Tune, evaluate and save the voting ensemble."""
    return training.train(
        spark, args.train, args.output, _build_budget(args), _build_task(args)
    ).report["metrics"]


def _compare(spark, args):
    """Tune a tree, a forest and AdaBoost, and save the best."""
    return comparison.compare(spark, args.train, args.output)["leaderboard"]


def _explore(spark, args):
    """Write the tables behind the charts of who survived."""
    output_dir = f"{args.output}/exploration"
    return exploration.explore(spark, args.train, output_dir, args.model)["cohorts"]


def _heat_map(spark, args):
    """Write the survival rate by fare bin and age bin."""
    return exploration.heat_map(spark, args.train, f"{args.output}/exploration")


def _score(spark, args):
    """Score rows with a saved model."""
    scoring.score(
        spark, args.input, args.model, args.output, fallback_path=args.fallback
    )
    return True


def _profile(spark, args):
    """Infer the column types of any CSV table, and profile and correlate its columns."""
    return exploration.profile_csv(
        spark, args.input, f"{args.output}/profile", args.label
    )["columns"]


def _evaluate(spark, args):
    """Check a saved model against every delivered file."""
    lines_df = spark.read.parquet(args.lines)
    return scoring.evaluate_deliveries(
        lines_df, args.model, f"{args.output}/evaluation"
    )


def _ingest(spark, args):
    """Write valid manifest records as a table and quarantine the rest."""
    quarantine_df = ingestion.ingest(
        spark.read.parquet(args.lines), args.output
    ).quarantine
    return quarantine_df.groupBy("status").count()


def _merge(spark, args):
    """Merge manifest records into the stored training table."""
    ingestion.merge(
        read_passengers_csv(spark, args.train),
        spark.read.parquet(args.lines),
        args.output,
    )
    return True


def _live_predictions(spark, args):
    """Keep the current prediction for every booked passenger."""
    return bookings.current_predictions(
        _score_booking_stream(spark, args), _get_state_path(args), args.every
    ).result()


def _live_summary(spark, args):
    """Keep the scoring statistics per booking day."""
    return bookings.daily_summary(
        _score_booking_stream(spark, args), _get_state_path(args), args.every
    ).result()


def _live_drift(spark, args):
    """Watch the bookings for a shift from the training rows."""
    booking_stream = stream_table(spark, args.bookings, BOOKING_SCHEMA)
    passengers_df = read_passengers_csv(spark, args.train)
    return bookings.drift_monitor(
        booking_stream, passengers_df, _get_state_path(args), args.every
    ).result()


def _live_accuracy(spark, args):
    """Keep the accuracy per booking day as outcomes arrive."""
    outcome_stream = stream_table(spark, args.outcomes, OUTCOME_SCHEMA)
    return bookings.live_accuracy(
        _score_booking_stream(spark, args),
        outcome_stream,
        _get_state_path(args),
        args.every,
    ).result()


def _live_cohorts(spark, args):
    """Keep survival by sex and class as manifest lines arrive."""
    manifest_stream = stream_table(spark, args.lines, MANIFEST_LINE_SCHEMA)
    return manifests.live_cohort_rates(
        manifest_stream, _get_state_path(args), args.every
    ).result()


_COMMANDS: dict[str, tuple[Command, str]] = {
    "run": (_run, f"train input {_TRAINING_OPTIONS}"),
    "train": (_train, f"train {_TRAINING_OPTIONS}"),
    "compare": (_compare, "train"),
    "explore": (_explore, "train model"),
    "heat-map": (_heat_map, "train"),
    "score": (_score, "input model fallback"),
    "profile": (_profile, "input label"),
    "evaluate": (_evaluate, "lines model"),
    "ingest": (_ingest, "lines"),
    "merge": (_merge, "train lines"),
    "live-predictions": (_live_predictions, "bookings model every"),
    "live-summary": (_live_summary, "bookings model every"),
    "live-drift": (_live_drift, "bookings train every"),
    "live-accuracy": (_live_accuracy, "bookings outcomes model every"),
    "live-cohorts": (_live_cohorts, "lines every"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = _COMMANDS[args.command][0](
            get_session(f"plimsoll {args.command}"), args
        )
    except (FileNotFoundError, ModelError, ValueError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(50, truncate=False)
        return 0
    return 0 if result else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plimsoll")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for option in (*options.split(), "output"):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _build_budget(args: argparse.Namespace) -> training.Budget:
    return training.Budget(
        replace(_DEFAULT_BUDGET.space, draws=args.candidates),
        Folding(args.folds, args.repeats),
    )


def _build_task(args: argparse.Namespace) -> Task:
    return survival_task(args.family_rates, args.robust_scaling)


def _score_booking_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_model(spark, args.model).transform(
        stream_table(spark, args.bookings, BOOKING_SCHEMA)
    )


def _get_state_path(args: argparse.Namespace) -> str:
    return f"{args.output}/{args.command}"
