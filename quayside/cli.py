"""Run the port-call jobs. Folders may be on any file system that the cluster can reach."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.embedding.encoder import Encoder
from quayside.embedding.sentence_model import onnx_sentence_model, sentence_transformer
from quayside.embedding.word_vectors import WordVectorEncoder
from quayside.errors import (
    MalformedTextError,
    MissingColumnError,
    MissingInputError,
    MixedEncodersError,
)
from quayside.jobs import cargo, ingest, training
from quayside.jobs.datasets import PORT_CALL_FILES
from quayside.jobs.end_to_end import STAGES, EndToEnd
from quayside.jobs.yearly import YearlyStages
from quayside.models.backtest import backtest, backtest_metrics
from quayside.models.boosting import MAX_ROUNDS
from quayside.models.experiment import SEEDS, summarize
from quayside.models.metrics import regression_metrics
from quayside.models.tuning import N_TRIALS, trial_table
from quayside.session import start_session
from quayside.sources.delimited import export_decimal_comma
from quayside.sources.deliveries import Deliveries
from quayside.sources.parquet import read_table, read_year_files, write_table

log = logging.getLogger("quayside")

_MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            args.command(SparkSession.getActiveSession() or start_session(), args) or 0
        )
    except (
        MissingInputError,
        MissingColumnError,
        MalformedTextError,
        MixedEncodersError,
    ) as error:
        log.error("%s", error)
        return 1


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all stages from raw text files to predicted stays, resuming an earlier run."""
    job = EndToEnd(
        spark, args.raw, args.output, _build_encoder(spark, args), args.max_rounds
    )
    _show_report(job.run(args.last_stage, args.redo))


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry newly delivered years to their port-call files, leaving the finished years untouched."""
    _show_report(
        YearlyStages(spark, args.raw, args.output, _build_encoder(spark, args)).run()
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the raw text files as Parquet tables."""
    ingest.ingest_code_lists(spark, args.raw, args.output)
    ingest.ingest_years(
        spark, args.raw, args.output, args.years or Deliveries(spark, args.raw).years()
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild years of the cargo fact from raw text files."""
    report = cargo.refresh_years(
        spark, args.raw, args.output, args.years or Deliveries(spark, args.raw).years()
    )
    _show_report(cargo.with_stored_sizes(report, args.output))
    return 0 if report.filter(report.status != cargo.BUILT).isEmpty() else 1


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search tree parameters for each duration and store the best."""
    studies = training.tune(
        spark, args.features, args.params, args.targets, args.trials, args.max_rounds
    )
    _show_report(trial_table(spark, studies).filter("is_best"))


def _experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the feature scenarios over several seeds and save each duration's best model."""
    folders = args.features, args.params, args.output
    results = training.run_experiment(
        spark, *folders, args.targets, args.seeds, args.max_rounds
    )
    _show_report(summarize(results).orderBy("target", "scenario"))


def _refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit final models on training plus validation calls and test them."""
    scored = training.refit_models(
        spark, args.features, args.output, args.params, args.targets, args.max_rounds
    )
    _show_report(regression_metrics(scored, ["target"]))


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict each year's stays in a folder of port-call files from the earlier years alone."""
    predictions = backtest(
        read_year_files(spark, args.calls, PORT_CALL_FILES), args.max_rounds
    )
    _show_report(backtest_metrics(write_table(predictions, args.output)).orderBy(1, 2))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a stored port-call table with a saved model."""
    training.score_calls(read_table(spark, args.calls), args.model, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on ingested tables and store its result."""
    store = export_decimal_comma if args.spreadsheet else write_table
    store(args.name(spark, args.tables, **args.arguments), args.output)


def _show_report(report: DataFrame) -> None:
    report.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder:
    if args.word_vectors:
        return WordVectorEncoder.load(spark, args.word_vectors, args.width)
    if args.onnx_model:
        return onnx_sentence_model(spark, args.onnx_model, args.width)
    return sentence_transformer(spark, args.sentence_model, args.width)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"quayside.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"quayside.queries has no {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(folder)
        return options

    run = add(_run, "raw", "output")
    for options in (run, add(_update, "raw", "output")):
        encoders = options.add_mutually_exclusive_group(required=True)
        encoders.add_argument(
            "--word-vectors", help="Parquet table of token_text and token_vector"
        )
        encoders.add_argument(
            "--onnx-model", help="folder with model.onnx and tokenizer.json"
        )
        encoders.add_argument(
            "--sentence-model", help="name or folder of a sentence-transformers model"
        )
        options.add_argument(
            "--width", type=int, required=True, help="length of the encoder's vectors"
        )
    run.add_argument("--last-stage", choices=STAGES, default="predict_stay")
    run.add_argument(
        "--redo",
        choices=STAGES,
        help="compute this stage anew, and all that depend on it",
    )

    for command in (_ingest, _refresh):
        add(command, "raw", "output").add_argument(
            "--years", type=int, nargs="+", help="default: all delivered"
        )

    tune = add(_tune, "features", "params")
    tune.add_argument("--trials", type=int, default=N_TRIALS)
    experiment = add(_experiment, "features", "params", "output")
    experiment.add_argument("--seeds", type=int, nargs="+", default=SEEDS)
    refit = add(_refit, "features", "params", "output")
    for options in (tune, experiment, refit):
        options.add_argument(
            "--targets", nargs="+", default=(), help="default: all six durations"
        )
    for options in (run, tune, experiment, refit, add(_backtest, "calls", "output")):
        options.add_argument("--max-rounds", type=int, default=MAX_ROUNDS)

    add(_score, "calls", "model", "output")
    query = add(_query)
    query.add_argument(
        "name",
        type=_find_query,
        help="module and function, such as reports.leading_trade_lanes",
    )
    query.add_argument("tables")
    query.add_argument("output")
    query.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        help='as JSON, such as {"max_rounds": 500}',
    )
    query.add_argument(
        "--spreadsheet",
        action="store_true",
        help="write text with decimal commas, not Parquet",
    )
    return parser
