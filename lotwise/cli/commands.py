"""CLI command handlers. A returned DataFrame is displayed, or written to ``--output``."""

import json
from argparse import Namespace
from dataclasses import fields, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lotwise import schema
from lotwise.cleaning.values import filter_priced_sales, with_sale_date
from lotwise.features.lookups import FeatureLookups
from lotwise.jobs import clean as cleaning_jobs
from lotwise.jobs import diagnosis, modelling, raw, scripts
from lotwise.jobs.stages import StageRunner
from lotwise.model.estimates import Property, estimate_property
from lotwise.model.importance import input_importance
from lotwise.model.price_model import PriceModel
from lotwise.model.tuning import build_param_grid
from lotwise.plans.catalogue import discover_queries
from lotwise.reports import dashboard, inventory, market
from lotwise.settings import (
    QUICK_BOOSTING,
    BoostingSettings,
    CleaningRules,
    TrimRule,
    ZoneSettings,
)
from lotwise.sources.stored_table import StoredTable
from lotwise.sources.yearly_files import NoYearLoadedError, YearlyFiles
from lotwise.streaming import figures, lots, requests
from lotwise.streaming.runner import read_parquet_stream
from lotwise.warehouse import Warehouse

Settings = TypeVar("Settings")

VIEWS = {
    "choices": dashboard.choices,
    "totals": dashboard.totals,
    "top-departments": dashboard.top_departments,
    "quarterly-trend": dashboard.quarterly_trend,
    "price-histogram": dashboard.price_histogram,
    "departments": market.prices_by_department_and_type,
    "communes": market.dearest_communes,
    "months": market.monthly_prices,
    "surface-bands": market.prices_by_surface_band,
    "seasons": market.seasonality,
}

# Input file schema for each stream.
STREAM_SCHEMAS = {
    "lines": schema.LINE_SCHEMA,
    "lots": schema.LOT_SCHEMA,
    "revisions": schema.REVISION_SCHEMA,
    "market": schema.SALE_SCHEMA,
    "encodings": schema.SALE_SCHEMA,
    "errors": schema.ESTIMATE_LOG_SCHEMA,
    "request-features": schema.REQUEST_SCHEMA,
    "answers": schema.REQUEST_SCHEMA,
}


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    return _stages(spark, args).run(args.stage, args.force)


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    return _stages(spark, args).study()


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    load_results = raw.catch_up(_build_file_source(spark, args), warehouse, args.years)
    return inventory.lots_by_year(warehouse.raw, load_results).orderBy("annee_source")


def ingest(spark: SparkSession, args: Namespace) -> None:
    raw.ingest(
        _build_file_source(spark, args), Warehouse(spark, args.warehouse), args.years
    )


def reload(spark: SparkSession, args: Namespace) -> None:
    if not raw.reload_year(
        _build_file_source(spark, args), Warehouse(spark, args.warehouse), args.year
    ):
        raise NoYearLoadedError(f"{args.year} has not been reloaded")


def merge(spark: SparkSession, args: Namespace) -> None:
    raw.merge_revisions(
        spark.read.parquet(args.revisions), Warehouse(spark, args.warehouse)
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    raw_lots = _read_input(warehouse.raw, args)
    cleaning_jobs.clean(raw_lots, warehouse, _rules(args), exact=not args.approximate)
    if args.keep_rejected:
        cleaning_jobs.store_rejected_lots(raw_lots, warehouse, _rules(args))


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    return cleaning_jobs.refresh(
        _read_input(warehouse.raw, args), warehouse, _rules(args)
    )


def features(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    modelling.build_features(
        _read_input(warehouse.clean, args), warehouse, _get_zone_settings(args)
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    sales = _read_input(warehouse.clean, args)
    modelling.train(
        sales,
        warehouse,
        _get_boosting_settings(warehouse, args),
        args.folds,
        _get_zone_settings(args),
    )
    return input_importance(warehouse.model)


def cross_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    sales = _read_input(warehouse.clean, args)
    settings = _get_boosting_settings(warehouse, args)
    return modelling.cross_validate(
        sales, warehouse, settings, args.folds, _get_zone_settings(args)
    )


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    param_grid = build_param_grid(
        _get_boosting_settings(warehouse, args), depth=args.depths, rate=args.rates
    )
    sales = _read_input(warehouse.clean, args)
    return modelling.tune(
        sales, warehouse, param_grid, args.folds, _get_zone_settings(args)
    )


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    sales = _read_input(warehouse.clean, args)
    errors = modelling.evaluate(
        sales,
        warehouse,
        _get_boosting_settings(warehouse, args),
        _get_zone_settings(args),
    )
    return errors.orderBy("n", ascending=False)


def estimate(spark: SparkSession, args: Namespace) -> DataFrame:
    return modelling.estimate(
        spark.read.parquet(args.requests), Warehouse(spark, args.warehouse)
    )


def price(spark: SparkSession, args: Namespace) -> DataFrame:
    subject_property = Property(
        **{field.name: getattr(args, field.name) for field in fields(Property)}
    )
    return estimate_property(
        subject_property, PriceModel.load(Warehouse(spark, args.warehouse).model)
    )


def diagnose(spark: SparkSession, args: Namespace) -> DataFrame:
    return diagnosis.diagnose(Warehouse(spark, args.warehouse))


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    sales = filter_priced_sales(
        with_sale_date(_read_input(Warehouse(spark, args.warehouse).clean, args))
    )
    return VIEWS[args.view](
        dashboard.DashboardFilter(args.types, args.years).apply(sales)
    )


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    main_tables = warehouse.stages() | {"screened": warehouse.screened}
    return main_tables.get(args.table, warehouse.table(args.table)).read()


def report(spark: SparkSession, args: Namespace) -> None:
    document = Warehouse(spark, args.warehouse).report(args.name)
    print(json.dumps(document.read(), indent=2, ensure_ascii=False))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    return Warehouse(spark, args.warehouse).sql(args.statement)


def script(spark: SparkSession, args: Namespace) -> None:
    results = scripts.run_script_file(args.file, Warehouse(spark, args.warehouse))
    for number, df in enumerate(results, start=1):
        if args.output:
            df.write.parquet(f"{args.output}/statement-{number}")
        else:
            df.show(args.rows, truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    stream_df = read_parquet_stream(
        spark, args.folder, STREAM_SCHEMAS[args.name], args.max_files
    )
    if args.name == "lines":
        if not args.headers:
            raise ValueError("The stream of lines needs --headers")
        headers = spark.read.parquet(args.headers)
        query = lots.ingest_lines(stream_df, headers, warehouse, every=args.every)
    elif args.name == "request-features":
        lookups = FeatureLookups.load(warehouse.feature_lookups)
        query = requests.enrich_requests(
            stream_df,
            warehouse,
            lookups.zones,
            lookups.income.communes,
            lookups.encodings,
            args.every,
        )
    else:
        stream_handlers = {
            "lots": lots.screen_lots,
            "revisions": lots.merge_revisions,
            "market": figures.track_market,
            "encodings": figures.track_encodings,
            "errors": figures.track_errors,
            "answers": requests.answer_requests,
        }
        query = stream_handlers[args.name](stream_df, warehouse, every=args.every)
    query.awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    return discover_queries()[args.name](spark, args.data)


def _build_file_source(spark: SparkSession, args: Namespace) -> YearlyFiles:
    return YearlyFiles(
        spark, args.files, args.pattern, (*args.columns, *args.extra_columns)
    )


def _read_input(default_table: StoredTable, args: Namespace) -> DataFrame:
    return (
        default_table.spark.read.parquet(args.input)
        if args.input
        else default_table.read()
    )


def _get_boosting_settings(warehouse: Warehouse, args: Namespace) -> BoostingSettings:
    if args.preset == "tuned":
        preset = modelling.tuned_settings(warehouse)
    else:
        preset = QUICK_BOOSTING if args.preset == "quick" else BoostingSettings()
    return _apply_overrides(preset, args)


def _rules(args: Namespace) -> CleaningRules:
    return _apply_overrides(
        CleaningRules(trim=_apply_overrides(TrimRule(), args)), args
    )


def _get_zone_settings(args: Namespace) -> ZoneSettings:
    return _apply_overrides(ZoneSettings(), args)


def _stages(spark: SparkSession, args: Namespace) -> StageRunner:
    warehouse = Warehouse(spark, args.warehouse)
    settings = (
        _rules(args),
        _get_boosting_settings(warehouse, args),
        args.folds,
        _get_zone_settings(args),
    )
    return StageRunner(
        _build_file_source(spark, args), warehouse, args.years, *settings
    )


def _apply_overrides(settings: Settings, args: Namespace) -> Settings:
    """Return a copy of ``settings`` with fields overridden by CLI options of the same name."""
    options = {
        field.name: getattr(args, field.name, None) for field in fields(settings)
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    tuple_overrides = {
        name: tuple(value)
        for name, value in overrides.items()
        if isinstance(value, list)
    }
    return replace(settings, **overrides | tuple_overrides)
