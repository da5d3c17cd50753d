"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.learners import BOOSTING_ROWS
from creditloom.models.model import MODEL_TYPES
from creditloom.models.selection import CHAMPION
from creditloom.months import as_date, as_month_start, month_starts
from creditloom.operators.labels import STANDARD_LABEL, LabelDefinition
from creditloom.plans import datamart, serving, training
from creditloom.plans.cycle import run_cycle
from creditloom.queries.catalog import all_queries
from creditloom.runtime.session import build_session
from creditloom.schemas import SOURCES
from creditloom.sources.extracts import SOURCES_WITHOUT_FREE_TEXT, Extracts
from creditloom.sources.formats import CSV, PARQUET

_FORMATS = {"csv": CSV, "parquet": PARQUET}
_MAX_DISPLAY_ROWS = 300

_OPTIONS = {
    "--sources": dict(required=True, help="folder with one extract per source table"),
    "--format": dict(choices=_FORMATS, default="csv", help="format of the extracts"),
    "--single-line": dict(
        choices=SOURCES,
        nargs="*",
        default=SOURCES_WITHOUT_FREE_TEXT,
        help="CSV sources without line breaks inside fields",
    ),
    "--mart": dict(required=True, help="root folder of the data mart"),
    "--dpd": dict(
        type=int, default=STANDARD_LABEL.dpd, help="days past due that make a default"
    ),
    "--mob": dict(
        type=int,
        default=STANDARD_LABEL.mob,
        help="month on book at which a loan is labelled",
    ),
    "--start": dict(type=as_date, required=True, help="first month, as yyyy-MM-dd"),
    "--end": dict(type=as_date, help="last month; without it only the first is run"),
    "--date": dict(
        type=as_month_start, required=True, help="snapshot date, as yyyy-MM-01"
    ),
    "--train-date": dict(
        type=as_month_start, required=True, help="month in which models are trained"
    ),
    "--run-id": dict(
        help="repeat the id of a stopped run to skip the tables that it finished"
    ),
    "--table": dict(choices=SOURCES, required=True),
    "--model-type": dict(choices=MODEL_TYPES, nargs="+", required=True),
    "--boosting-rows": dict(
        type=int,
        default=BOOSTING_ROWS,
        help="most rows that boosted trees learn from; 0 for all, through MLlib",
    ),
    "--model": dict(
        nargs="+", default=[CHAMPION], help=f"stored model names, or {CHAMPION}"
    ),
    "--promote": dict(
        action="store_true", help="approve the winner, which makes it the champion"
    ),
    "--approved-on": dict(
        type=as_date, help="day from which the approval holds; today if omitted"
    ),
    "--tables": dict(required=True, help="folder of Parquet tables"),
    "--output": dict(
        help="new Parquet folder for the whole result; without it the first rows are shown"
    ),
    "name": dict(choices=all_queries(), metavar="NAME", help="one of: %(choices)s"),
}
_MART_OPTIONS = ["--mart", "--dpd", "--mob"]
_BUILD_OPTIONS = ["--sources", "--format", "--single-line", *_MART_OPTIONS]
_DATE_RANGE_OPTIONS = ["--start", "--end"]


def _open_sources(spark: SparkSession, args: Namespace) -> Extracts:
    return Extracts(spark, args.sources, _FORMATS[args.format], args.single_line)


def _open_mart(spark: SparkSession, args: Namespace) -> datamart.DataMart:
    return datamart.DataMart(spark, args.mart, LabelDefinition(args.dpd, args.mob))


def _show(df: DataFrame, *sort_cols: str) -> None:
    (df.orderBy(*sort_cols) if sort_cols else df).show(_MAX_DISPLAY_ROWS, truncate=40)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Land one source in the bronze layer."""
    datamart.ingest(
        _open_sources(spark, args),
        _open_mart(spark, args),
        args.table,
        args.start,
        args.end,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Land and clean all sources, and reconcile bronze with silver."""
    report = datamart.load_and_reconcile(
        _open_sources(spark, args), _open_mart(spark, args), args.start, args.end
    )
    _show(report, "table_name", "snapshot_date", "column_name")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Build bronze, silver and gold for a range of months."""
    counts = datamart.backfill(
        _open_sources(spark, args),
        _open_mart(spark, args),
        args.start,
        args.end,
        args.run_id,
    )
    _show(counts, "layer", "table_name", "snapshot_date")


def labels(spark: SparkSession, args: Namespace) -> None:
    """Build only the label store for a range of months."""
    sources = _open_sources(spark, args)
    mart = _open_mart(spark, args)
    _show(
        datamart.backfill_labels(sources, mart, args.start, args.end, args.run_id),
        "snapshot_date",
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add one month to the mart."""
    datamart.refresh_month(
        _open_sources(spark, args), _open_mart(spark, args), args.date
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune, train and store models."""
    mart = _open_mart(spark, args)
    boosting_rows = args.boosting_rows or None
    training.train_models(
        mart, args.train_date, args.model_type, boosting_rows=boosting_rows
    )


def select(spark: SparkSession, args: Namespace) -> None:
    """Put forward the best model of a train date."""
    mart = _open_mart(spark, args)
    registry = training.registry_of(mart)
    models = training.bank_of(mart).tables().models
    registry.select(
        models, args.train_date, promote=args.promote, approved_on=args.approved_on
    )
    _show(registry.history(), "step")


def score(spark: SparkSession, args: Namespace) -> None:
    """Publish default probabilities for the applicants of some months."""
    mart = _open_mart(spark, args)
    model_tables = training.bank_of(mart).tables()
    history = training.registry_of(mart).history()
    requested_models = {name: name for name in args.model}
    roster = serving.Roster.resolve(
        model_tables, history, requested_models, month_starts(args.start, args.end)
    )
    serving.publish_predictions(mart.features.read(), roster, mart.predictions)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Store the accuracy, drift and verdict of models for some months."""
    mart = _open_mart(spark, args)
    months = month_starts(args.start, args.end)
    serving.monitor_models(mart, training.bank_of(mart).tables(), args.model, months)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV summary of all verdicts."""
    _show(serving.write_summary(_open_mart(spark, args)))


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train and propose a challenger for each month in which the champion's verdict is retrain."""
    mart = _open_mart(spark, args)
    _show(
        training.retrain_on_alert(mart, training.bank_of(mart).tables()), "train_date"
    )


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Run the whole monthly schedule from the first unfinished month on."""
    verdicts = run_cycle(
        _open_sources(spark, args),
        _open_mart(spark, args),
        args.start,
        args.end,
        args.train_date,
    )
    _show(verdicts, "model_id", "snapshot_date")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


_COMMANDS = {
    ingest: [*_BUILD_OPTIONS, "--table", *_DATE_RANGE_OPTIONS],
    load: [*_BUILD_OPTIONS, *_DATE_RANGE_OPTIONS],
    backfill: [*_BUILD_OPTIONS, *_DATE_RANGE_OPTIONS, "--run-id"],
    labels: [*_BUILD_OPTIONS, *_DATE_RANGE_OPTIONS, "--run-id"],
    refresh: [*_BUILD_OPTIONS, "--date"],
    train: [*_MART_OPTIONS, "--train-date", "--model-type", "--boosting-rows"],
    select: [*_MART_OPTIONS, "--train-date", "--promote", "--approved-on"],
    score: [*_MART_OPTIONS, *_DATE_RANGE_OPTIONS, "--model"],
    monitor: [*_MART_OPTIONS, *_DATE_RANGE_OPTIONS, "--model"],
    report: _MART_OPTIONS,
    retrain: _MART_OPTIONS,
    cycle: [*_BUILD_OPTIONS, *_DATE_RANGE_OPTIONS, "--train-date"],
    query: ["name", "--tables", "--output"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(build_session(), args)
