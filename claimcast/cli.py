"""Command-line interface. Run ``python -m claimcast <command> --help`` for a command's options."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from claimcast import schema
from claimcast.operators.features import prepare_claims
from claimcast.plans import (
    actuarial,
    ensembles,
    ingestion,
    linear_models,
    maintenance,
    preparation,
    scoring,
    training,
    tree_models,
)
from claimcast.plans.families import BOOSTED, FAMILIES, FOREST
from claimcast.sources.models import (
    load_model,
    pipeline_path,
    save_model,
    load_saved_settings,
)
from claimcast.sources.tables import read_input, stream_parquet, write_predictions
from claimcast.sources.versions import Versions
from claimcast.streaming.monitoring import (
    AccuracyMonitor,
    DailyPredictedLoss,
    InputQualityMonitor,
)
from claimcast.streaming.refit import LinearRefit
from claimcast.streaming.scoring import CurrentPredictions, FileScoring, MessageScoring

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_INPUT_HELP = "headed CSV, a path that ends in .parquet, or table:<name>"
_OPTIONS = {
    "family": {"choices": list(FAMILIES)},
    "tree_family": {"choices": [FOREST.name, BOOSTED.name]},
    "query": {"help": "module and function, such as plans.evaluation.ranking_gini"},
    "--labelled": {"required": True, "help": f"claims with their loss: {_INPUT_HELP}"},
    "--scoring": {"required": True, "help": f"claims to score: {_INPUT_HELP}"},
    "--feed": {"required": True, "help": "Parquet files of claim messages"},
    "--settlements": {"required": True, "help": "Parquet files of ledger entries"},
    "--files": {"required": True, "help": "a folder of delivered CSV files"},
    "--data": {"required": True, "help": "a folder of <table>.parquet"},
    "--model": {
        "required": True,
        "help": "a model folder, or a Parquet table of weights or nodes",
    },
    "--model-name": {"help": "which model to take from a table that holds several"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--save-as": {
        "help": "write the result there as Parquet instead of showing its first rows"
    },
    "--unscored": {"help": "where to set aside the claims that get no prediction"},
    "--single-file": {
        "action": "store_true",
        "help": "write the predictions as one CSV file",
    },
    "--months": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "a day of each month to close",
    },
    "--interval": {
        "help": "keep running at this pace, such as '1 minute', instead of stopping"
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command("--labelled", "--scoring", "--output")
def prepare(spark: SparkSession, args: Arguments) -> None:
    """Write training, validation and scoring rows with their feature arrays."""
    prepared_df = preparation.run_preparation_job(spark, args.labelled, args.scoring)
    Versions(spark, args.output).publish_tables(rows=prepared_df)


@_register_command("family", "--labelled", "--scoring", "--output", "--single-file")
def train(spark: SparkSession, args: Arguments) -> None:
    """Tune one model family; write the model, a report and predictions."""
    family = FAMILIES[args.family]
    training.run_training_job(
        spark, family, args.labelled, args.scoring, args.output, args.single_file
    )


@_register_command("tree_family", "--labelled", "--output")
def search(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate a model family's hyperparameters; rerun to resume an interrupted search."""
    labelled_df = read_input(spark, args.labelled)
    family = FAMILIES[args.tree_family]
    scores_df = tree_models.search_on_id_folds(
        labelled_df, family, f"{args.output}/progress"
    )
    Versions(spark, args.output).publish_tables(scores=scores_df)


@_register_command("--labelled", "--scoring", "--output")
def search_penalties(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate twelve linear model penalties and save the best model to a model directory."""
    input_dfs = read_input(spark, args.labelled), read_input(spark, args.scoring)
    linear_models.search_penalties(*input_dfs, args.output).show()


@_register_command("--labelled", "--scoring", "--output", "--single-file")
def stack(spark: SparkSession, args: Arguments) -> None:
    """Tune and stack all three model families; write the ensemble and its predictions."""
    input_dfs = read_input(spark, args.labelled), read_input(spark, args.scoring)
    predictions_df = ensembles.stack_families(*input_dfs, args.output)
    write_predictions(predictions_df, f"{args.output}/predictions", args.single_file)


@_register_command("--labelled", "--scoring", "--output")
def export_trees(spark: SparkSession, args: Arguments) -> None:
    """Tune both tree families and print the Spark ML pipeline path of each best model."""
    training.run_export_job(spark, args.labelled, args.scoring, args.output)
    for family in (FOREST, BOOSTED):
        print(pipeline_path(spark, f"{args.output}/{family.name}/model"))


@_register_command("--model")
def settings(spark: SparkSession, args: Arguments) -> None:
    """Show the candidate and selected hyperparameters of a saved, tuned model."""
    settings_df = load_saved_settings(spark, args.model)
    settings_df.show(settings_df.count(), truncate=False)


@_register_command("--labelled", "--output")
def tariff(spark: SparkSession, args: Arguments) -> None:
    """Fit a base amount and multiplicative rating factors, and save them to a model directory."""
    actuarial.publish_tariff(read_input(spark, args.labelled), args.output)


@_register_command(
    "--feed", "--settlements", "--model", "--model-name", "--output", "--months"
)
def close_months(spark: SparkSession, args: Arguments) -> None:
    """Write month-end snapshots of open claims and their reserves (all months by default)."""
    ledger_dfs = spark.read.parquet(args.feed), spark.read.parquet(args.settlements)
    actuarial.ReserveLedger(spark, args.output).close(
        *ledger_dfs, _load_model_from_args(spark, args), args.months
    )


@_register_command(
    "--model", "--model-name", "--scoring", "--output", "--unscored", "--single-file"
)
def score(spark: SparkSession, args: Arguments) -> None:
    """Export a saved model's predictions as CSV."""
    scoring.run_scoring_job(
        spark,
        args.model,
        args.scoring,
        args.output,
        model_name=args.model_name,
        unscored_path=args.unscored,
        single_file=args.single_file,
    )


@_register_command("--files", "--output")
def load_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest new CSV lines from files or a table into claim tables, quarantining invalid rows."""
    ingestion.run_load_job(spark, args.files, args.output)


@_register_command("--labelled", "--feed", "--settlements", "--output")
def merge_settlements(spark: SparkSession, args: Arguments) -> None:
    """Merge ledger revisions, withdrawals and new claims into the labelled table and publish it."""
    maintenance.SettledClaims(spark, args.output).merge(
        *_read_ledger_tables(spark, args)
    )


@_register_command("--labelled", "--scoring", "--feed", "--output")
def extend_vocabulary(spark: SparkSession, args: Arguments) -> None:
    """Merge the feed's levels into a stored vocabulary, initialised from claims on first run."""
    vocabulary = maintenance.StoredVocabulary(spark, args.output)
    vocabulary.start(read_input(spark, args.labelled), read_input(spark, args.scoring))
    vocabulary.merge(spark.read.parquet(args.feed))


@_register_command("--model", "--model-name", "--output")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a model as the current version in a model directory."""
    save_model(_load_model_from_args(spark, args), args.output)


@_register_command("--labelled", "--feed", "--settlements", "--model")
def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a boosted-tree challenger and publish it if it outperforms the current champion."""
    maintenance.run_champion_challenger(
        *_read_ledger_tables(spark, args), args.model
    ).show()


_STREAM_OPTIONS = ("--output", "--interval")
_SCORING_STREAM_OPTIONS = ("--model", "--model-name", *_STREAM_OPTIONS)


@_register_command("--feed", *_SCORING_STREAM_OPTIONS)
def stream_messages(spark: SparkSession, args: Arguments) -> None:
    """Score each feed message exactly once."""
    MessageScoring(spark, args.output, args.interval).run(
        _read_feed_stream(spark, args), _load_model_from_args(spark, args)
    )


@_register_command("--files", *_SCORING_STREAM_OPTIONS)
def stream_files(spark: SparkSession, args: Arguments) -> None:
    """Score each new test* file in a directory exactly once."""
    FileScoring(spark, args.output, args.interval).watch_folder(
        args.files, _load_model_from_args(spark, args)
    )


@_register_command("--scoring", "--feed", *_SCORING_STREAM_OPTIONS)
def stream_predictions(spark: SparkSession, args: Arguments) -> None:
    """Maintain the latest prediction for each claim."""
    job = CurrentPredictions(spark, args.output, args.interval)
    job.run(
        read_input(spark, args.scoring),
        _read_feed_stream(spark, args),
        _load_model_from_args(spark, args),
    )


@_register_command("--feed", *_SCORING_STREAM_OPTIONS)
def stream_totals(spark: SparkSession, args: Arguments) -> None:
    """Maintain predicted loss totals by day and segment."""
    job = DailyPredictedLoss(spark, args.output, args.interval)
    job.run(_read_feed_stream(spark, args), _load_model_from_args(spark, args))


@_register_command("--feed", "--settlements", *_SCORING_STREAM_OPTIONS)
def stream_accuracy(spark: SparkSession, args: Arguments) -> None:
    """Track a model's weekly error against the settlements."""
    settlements_df = stream_parquet(spark, args.settlements, schema.SETTLEMENT_SCHEMA)
    job = AccuracyMonitor(spark, args.output, args.interval)
    job.run(
        _read_feed_stream(spark, args),
        settlements_df,
        _load_model_from_args(spark, args),
    )


@_register_command("--labelled", "--feed", *_STREAM_OPTIONS)
def stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Track daily counts of messages that are incomplete, have unseen levels or arrive late."""
    vocabulary = prepare_claims(read_input(spark, args.labelled)).features.vocabulary
    InputQualityMonitor(spark, args.output, args.interval).run(
        _read_feed_stream(spark, args), vocabulary
    )


@_register_command("--labelled", "--scoring", *_STREAM_OPTIONS)
def stream_refit(spark: SparkSession, args: Arguments) -> None:
    """Refit the linear model as Parquet files of labelled claims arrive."""
    labelled_df = stream_parquet(spark, args.labelled, schema.LABELLED_SCHEMA)
    LinearRefit(spark, args.output, args.interval).run(
        labelled_df, read_input(spark, args.scoring)
    )


@_register_command("query", "--data", "--save-as")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against a directory of claim tables."""
    module_name, _, function_name = f"claimcast.{args.query}".rpartition(".")
    result_df = getattr(importlib.import_module(module_name), function_name)(
        spark, args.data
    )
    if args.save_as:
        result_df.write.parquet(args.save_as)
    else:
        result_df.show(truncate=40)


def _load_model_from_args(spark: SparkSession, args: Arguments):
    return load_model(spark, args.model, args.model_name)


def _read_feed_stream(spark: SparkSession, args: Arguments):
    return stream_parquet(spark, args.feed, schema.FEED_SCHEMA)


def _read_ledger_tables(spark: SparkSession, args: Arguments):
    labelled_df = read_input(spark, args.labelled)
    return (
        labelled_df,
        spark.read.parquet(args.feed),
        spark.read.parquet(args.settlements),
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "claimcast", description="Predict claim costs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the SparkSession configured by ``spark-submit`` or the caller."""
    args = _parser().parse_args(argv)
    args.run(SparkSession.builder.appName("claimcast").getOrCreate(), args)
