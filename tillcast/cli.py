"""Command-line interface with one subcommand per batch job and one for the built-in queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import FEATURES
from tillcast.models.comparison import LEARNED_MODELS, Experiment
from tillcast.models.trees import STANDARD_FOREST, ForestSettings
from tillcast.operators.holdout import VALIDATION_WEEKS
from tillcast.operators.pricing import DEFAULT_POLICY, PricingPolicy
from tillcast.operators.profile import dataset_profile
from tillcast.operators.summaries import top_recommendations
from tillcast.plans.analysis import build_analysis
from tillcast.plans.exploration import run_exploration
from tillcast.plans.forecasting import run_forecasting
from tillcast.plans.full import run_all
from tillcast.plans.ingest import read_enriched, run_ingest
from tillcast.plans.next_day import forecast_next_day, train_next_day_model
from tillcast.plans.outputs import PROMOTION_ANALYSIS, output_path
from tillcast.plans.promotions import run_elasticity, run_pricing
from tillcast.plans.report import build_report
from tillcast.queries.catalog import all_queries, describe_queries, run_query
from tillcast.session import build_session
from tillcast.sources.csv_inputs import read_holidays
from tillcast.sources.storage import write_table

MAX_DISPLAY_ROWS = 100


def _build_experiment(options: argparse.Namespace) -> Experiment:
    forest_settings = ForestSettings(
        trees=options.trees, max_rows=options.forest_rows, max_bins=options.bins
    )
    return Experiment(options.models, forest_settings, options.features)


def _build_pricing_policy(options: argparse.Namespace) -> PricingPolicy:
    return PricingPolicy(options.discounts, options.promo_change, options.min_lift)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run every stage, from raw CSV files to the five stored outputs."""
    return run_all(
        spark,
        options.input_dir,
        options.output_dir,
        refresh=options.refresh,
        sample_rows=options.sample_rows,
        validation_weeks=options.validation_weeks,
        experiment=_build_experiment(options),
        policy=_build_pricing_policy(options),
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean and enrich the raw CSV files, and store the enriched table."""
    return dataset_profile(
        run_ingest(spark, options.input_dir, options.output_dir, options.sample_rows)
    )


def _explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the distribution, trend, seasonality and promotion tables of the enriched sales."""
    return run_exploration(
        read_enriched(spark, options.output_dir), options.output_dir
    )["dataset_profile"]


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and score the forecasters on the enriched table."""
    enriched = read_enriched(spark, options.output_dir)
    return run_forecasting(
        enriched,
        options.output_dir,
        options.validation_weeks,
        _build_experiment(options),
    ).results


def _price(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Estimate elasticities from the enriched table and recommend discounts."""
    policy = _build_pricing_policy(options)
    elasticities = run_elasticity(
        read_enriched(spark, options.output_dir), options.output_dir
    )
    return top_recommendations(run_pricing(elasticities, options.output_dir, policy))


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report on the results stored in an output folder."""
    return build_report(spark, options.output_dir)


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the elasticity and discount distributions of a finished run, without reading the sales."""
    analysis = build_analysis(spark, options.output_dir)
    return write_table(
        analysis, output_path(options.output_dir, PROMOTION_ANALYSIS)
    ).orderBy("section", "position")


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit the next-day model on the whole enriched table, and store it."""
    return train_next_day_model(
        read_enriched(spark, options.output_dir), options.output_dir
    )


def _forecast_next_day(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Forecast and store tomorrow's demand with the stored next-day model."""
    holidays = read_holidays(spark, options.holidays)
    return forecast_next_day(
        read_enriched(spark, options.output_dir), holidays, options.output_dir
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made analyses on a folder of raw Parquet tables."""
    return run_query(spark, options.name, options.data_dir, options.output_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    inputs, outputs, models, pricing = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    inputs.add_argument("input_dir", help="folder of the raw CSV files")
    inputs.add_argument(
        "--sample-rows", type=int, help="ingest a random sample of this many sales"
    )
    outputs.add_argument("output_dir", help="folder of the stored Parquet tables")
    models.add_argument(
        "--models", nargs="+", choices=LEARNED_MODELS, default=LEARNED_MODELS
    )
    models.add_argument(
        "--features",
        nargs="+",
        default=FEATURES,
        metavar="COLUMN",
        help="what the models learn from",
    )
    models.add_argument(
        "--bins",
        type=int,
        default=STANDARD_FOREST.max_bins,
        help="split candidates per feature",
    )
    models.add_argument(
        "--validation-weeks",
        type=int,
        default=VALIDATION_WEEKS,
        help="weeks to hold out",
    )
    models.add_argument(
        "--trees", type=int, default=STANDARD_FOREST.trees, help="size of the forest"
    )
    models.add_argument(
        "--forest-rows",
        type=int,
        help="train the forest on a random sample of this many rows",
    )
    pricing.add_argument(
        "--discounts",
        nargs="+",
        type=float,
        default=DEFAULT_POLICY.discounts,
        help="as fractions",
    )
    pricing.add_argument(
        "--promo-change",
        type=float,
        default=DEFAULT_POLICY.promo_change,
        help="in promoted share",
    )
    pricing.add_argument(
        "--min-lift",
        type=float,
        default=DEFAULT_POLICY.min_lift,
        help="as a factor on demand",
    )

    parser = argparse.ArgumentParser(
        prog="tillcast",
        description="Demand forecasting and promotion pricing on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job, parents in [
        ("run", _run, [inputs, outputs, models, pricing]),
        ("ingest", _ingest, [inputs, outputs]),
        ("explore", _explore, [outputs]),
        ("forecast", _forecast, [outputs, models]),
        ("price", _price, [outputs, pricing]),
        ("report", _report, [outputs]),
        ("analyse", _analyse, [outputs]),
        ("train", _train, [outputs]),
        ("tomorrow", _forecast_next_day, [outputs]),
    ]:
        subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        ).set_defaults(job=job)
    subparsers.choices["run"].add_argument(
        "--refresh", action="store_true", help="rebuild a stored enriched table"
    )
    subparsers.choices["tomorrow"].add_argument(
        "holidays", help="the CSV file of calendar events"
    )

    query = subparsers.add_parser(
        "query",
        help=_query.__doc__,
        epilog=describe_queries(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the analyses listed below",
    )
    query.add_argument("data_dir", help="folder of the raw Parquet tables")
    query.add_argument(
        "--output-dir",
        help="store the whole result in this folder, under the name of the analysis",
    )
    query.set_defaults(job=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print its summary."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        summary = options.job(build_session(), options)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    summary.show(MAX_DISPLAY_ROWS, truncate=False)
