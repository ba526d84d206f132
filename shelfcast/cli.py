"""Command-line interface with one subcommand per job. Cluster configuration is left to ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.plans import forecasting, ingest, orders, reports
from shelfcast.plans.monthly_run import MonthlyRun
from shelfcast.settings import (
    QUICK_MODELS,
    FeatureSettings,
    ModelSettings,
    StockSettings,
)
from shelfcast.sources.csv_files import SALES_LAYOUT, CsvLines
from shelfcast.sources.storage import replace_table
from shelfcast.streaming.demand import MonthlySalesStream, PairHistoryStream
from shelfcast.streaming.feeds import FileStreamSource
from shelfcast.streaming.forecasts import ForecastTrackingStream, RequestStream
from shelfcast.streaming.ingest import LoadQualityStream, SalesCsvStream

PATHS = {
    "sales": "daily sales: a table whose name ends in .parquet, or else CSV files",
    "requests": "forecast requests: a table whose name ends in .parquet, or else CSV files",
    "sales_csv": "a headed sales CSV file, or a folder of them",
    "requests_csv": "a headed request CSV file, or a folder of them",
    "scores": "a Parquet table of stage scores per month and pair",
    "features": "the folder of feature tables",
    "model": "the folder of the model",
    "landing": "the folder in which input files land",
    "output": "where to write the result",
}


@dataclass(frozen=True)
class Options:
    """A group of optional CLI flags, each with a type and help text, and a factory that builds settings from them."""

    title: str
    flags: dict[str, tuple[type, str]]
    build: Callable[..., Any]

    def declare(self, parser: ArgumentParser) -> None:
        """Add the flags to a subcommand's parser."""
        group = parser.add_argument_group(self.title)
        for name, (arg_type, help_text) in self.flags.items():
            kwargs = (
                {"action": "store_true", "default": None}
                if arg_type is bool
                else {"type": arg_type}
            )
            group.add_argument(_to_cli_flag(name), help=help_text, **kwargs)

    def settings(self, arguments: Namespace) -> Any:
        """Build settings from the flags that were explicitly passed."""
        return self.build(
            **{
                name: value
                for name in self.flags
                if (value := getattr(arguments, name)) is not None
            }
        )


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. ``job`` receives the Spark session, the paths, then one settings object per option group."""

    summary: str
    job: Callable[..., Any]
    paths: tuple[str, ...]
    options: tuple[Options, ...] = ()


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_model_settings(quick: bool = False, **changes: float) -> ModelSettings:
    return (QUICK_MODELS if quick else ModelSettings()).override(**changes)


FEATURES = Options(
    "features",
    {
        "price_cap": (float, "cap prices here instead of at their 99.9th percentile"),
        "estimate_price_cap": (bool, "take the price cap from a one-pass sketch"),
        "count_selling_months": (
            bool,
            "let nz_6 count selling months instead of flagging any sale",
        ),
    },
    FeatureSettings,
)
BOOSTING = Options(
    "boosting",
    {
        "quick": (bool, "start from few, small trees instead of the full budget"),
        "rate": (float, "learning rate"),
        "leaves": (int, "most leaves per tree"),
        "max_rounds": (int, "most trees per model"),
        "patience": (int, "stop after this many trees without a lower validation loss"),
        "seed": (int, "seed for sampling features"),
    },
    _build_model_settings,
)
STOCK = Options(
    "stock",
    {
        "service_level": (float, "planned service level: 0.90, 0.95, 0.97 or 0.99"),
        "z": (float, "safety factor, instead of a service level"),
        "holding_cost": (float, "cost of one unit left over"),
        "stockout_cost": (float, "cost of one unit of lost demand"),
    },
    StockSettings,
)
FEED = Options(
    "feed",
    {
        "files_per_batch": (int, "most files per micro-batch"),
        "interval": (
            str,
            "keep polling at this interval, such as '5 minutes', instead of draining and ending",
        ),
    },
    dict,
)


def _run_monthly_pipeline(*arguments: Any) -> None:
    MonthlyRun(*arguments).run()


def _run_audit(spark: SparkSession, sales_csv: str, output: str) -> None:
    counts = ingest.audit_sales_load(
        CsvLines.read(spark, sales_csv, SALES_LAYOUT), f"{output}/quarantine"
    )
    replace_table(counts, f"{output}/counts")


def _build_stream_command(summary: str, job_type: type, *extra_paths: str) -> Command:
    def run_stream(spark: SparkSession, landing_dir: str, *args: Any) -> None:
        *paths, source_options = args
        job_type(*paths).start(
            FileStreamSource(spark, landing_dir, **source_options)
        ).awaitTermination()

    return Command(summary, run_stream, ("landing", "output", *extra_paths), (FEED,))


COMMANDS = {
    "run": Command(
        "prepare, train and forecast, resuming after a stop",
        _run_monthly_pipeline,
        ("sales", "requests", "output"),
        (FEATURES, BOOSTING),
    ),
    "prepare": Command(
        "build the feature tables",
        forecasting.prepare_features,
        ("sales", "requests", "features"),
        (FEATURES,),
    ),
    "prepare-month": Command(
        "build only the coming month's features",
        forecasting.prepare_forecast_month,
        ("sales", "requests", "features"),
        (FEATURES,),
    ),
    "train": Command(
        "fit the two-stage model",
        forecasting.train_hurdle,
        ("features", "model"),
        (BOOSTING,),
    ),
    "train-baseline": Command(
        "fit the one-stage model",
        forecasting.train_baseline,
        ("features", "model"),
        (BOOSTING,),
    ),
    "forecast": Command(
        "write one forecast per request",
        forecasting.batch_forecast,
        ("model", "features", "requests", "output"),
    ),
    "orders": Command(
        "write the coming month's orders",
        orders.plan_orders_from_model,
        ("features", "model", "output"),
        (STOCK,),
    ),
    "evaluate": Command(
        "compare the model with a baseline",
        reports.evaluate_model,
        ("features", "model", "output"),
        (BOOSTING,),
    ),
    "stock-report": Command(
        "compare stock policies",
        reports.compare_stock_policies,
        ("features", "model", "output"),
        (STOCK,),
    ),
    "profile": Command(
        "profile raw files",
        reports.profile_sales,
        ("sales_csv", "requests_csv", "output"),
    ),
    "ingest-sales": Command(
        "load sales files into a table",
        ingest.ingest_sales_csv,
        ("sales_csv", "output"),
    ),
    "ingest-requests": Command(
        "load request files into a table",
        ingest.ingest_requests_csv,
        ("requests_csv", "output"),
    ),
    "audit": Command(
        "count and quarantine the records that loading drops",
        _run_audit,
        ("sales_csv", "output"),
    ),
    "stream-ingest": _build_stream_command(
        "load sales CSV files as they land", SalesCsvStream
    ),
    "stream-quality": _build_stream_command(
        "watch the quality of arriving sales", LoadQualityStream
    ),
    "stream-monthly": _build_stream_command(
        "keep monthly demand current", MonthlySalesStream
    ),
    "stream-pairs": _build_stream_command(
        "keep each pair's history current", PairHistoryStream
    ),
    "stream-requests": _build_stream_command(
        "answer requests as they arrive", RequestStream, "scores"
    ),
    "stream-tracking": _build_stream_command(
        "track demand against issued forecasts", ForecastTrackingStream, "scores"
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="shelfcast",
        description="Retail demand forecasting and stock planning on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        for path in command.paths:
            subparser.add_argument(
                _to_cli_flag(path), required=True, metavar="PATH", help=PATHS[path]
            )
        for options in command.options:
            options.declare(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = build_parser().parse_args(argv)
    command = COMMANDS[arguments.command]
    settings = [options.settings(arguments) for options in command.options]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"shelfcast {arguments.command}").getOrCreate()
    command.job(spark, *(getattr(arguments, path) for path in command.paths), *settings)
