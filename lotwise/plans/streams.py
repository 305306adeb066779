"""Queries that stream a source table to completion and return the results from the sink."""

from pyspark.sql import DataFrame, SparkSession

from lotwise import schema
from lotwise.features.encodings import ENCODINGS, TargetEncodings
from lotwise.features.income import INCOME, commune_incomes
from lotwise.features.rows import with_row_features
from lotwise.jobs.raw import load_lots
from lotwise.operators.lookup import Lookup
from lotwise.plans import tables
from lotwise.plans.modelling import create_trained_warehouse
from lotwise.reports import inventory
from lotwise.runtime.session import run_concurrently
from lotwise.streaming import figures, lots, requests
from lotwise.streaming.runner import read_parquet_stream
from lotwise.warehouse import Warehouse


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines and summarise the lots by source year and department."""
    warehouse = Warehouse.scratch(spark)
    line_stream = _read_stream(spark, data_dir, "source_lines", schema.LINE_SCHEMA)
    headers = tables.read(spark, data_dir, "source_files")
    lots.ingest_lines(line_stream, headers, warehouse).awaitTermination()
    return inventory.lots_by_source(warehouse.raw.read()).drop("n_sales")


def stream_screen_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate a stream of lots, keeping the first valid lot of each sale."""
    warehouse = Warehouse.scratch(spark)
    lot_stream = _read_stream(spark, data_dir, "mutation_lots", schema.LOT_SCHEMA)
    lots.screen_lots(lot_stream, warehouse).awaitTermination()
    return warehouse.screened.read().select(
        "line_id",
        "id_mutation",
        "date_mutation",
        "code_departement",
        "type_local",
        "valeur_fonciere",
        "surface_reelle_bati",
        "prix_m2",
    )


def stream_merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of revisions into the raw table and return the status of each sale."""
    warehouse = Warehouse.scratch(spark)
    original_lots = tables.lots(spark, data_dir)
    load_lots(original_lots, warehouse)
    revision_stream = _read_stream(
        spark, data_dir, "lot_revisions", schema.REVISION_SCHEMA
    )
    lots.merge_revisions(revision_stream, warehouse).awaitTermination()
    return inventory.release_status(warehouse.raw.read(), original_lots)


def stream_monthly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate monthly sales volume and prices by department and property type."""
    warehouse = Warehouse.scratch(spark)
    sales_stream = _read_stream(spark, data_dir, "home_sales", schema.SALE_SCHEMA)
    figures.track_market(sales_stream, warehouse).awaitTermination()
    return warehouse.table(figures.MONTHLY_MARKET_TABLE).read()


def stream_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the department and commune target encodings from a stream of sales."""
    warehouse = Warehouse.scratch(spark)
    sales_stream = _read_stream(spark, data_dir, "home_sales", schema.SALE_SCHEMA)
    figures.track_encodings(sales_stream, warehouse).awaitTermination()
    return warehouse.table(figures.LIVE_ENCODINGS_TABLE).read().drop("global_mean")


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly error metrics and bias from a stream of scored sales."""
    warehouse = Warehouse.scratch(spark)
    estimate_stream = _read_stream(
        spark, data_dir, "past_estimates", schema.ESTIMATE_LOG_SCHEMA
    )
    figures.track_errors(estimate_stream, warehouse).awaitTermination()
    return warehouse.table(figures.MONTHLY_ERRORS_TABLE).read()


def stream_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid streamed request with its zone, income proxy and location encodings."""
    warehouse = Warehouse.scratch(spark)
    sales = with_row_features(tables.priced(spark, data_dir))
    zones = tables.supplied_zones(spark, data_dir)
    incomes, encodings = run_concurrently(
        spark,
        lambda: Lookup.of(commune_incomes(sales)),
        lambda: TargetEncodings.fit(zones.assign(sales)),
    )
    request_stream = _read_stream(
        spark, data_dir, "estimate_requests", schema.REQUEST_SCHEMA
    )
    requests.enrich_requests(
        request_stream, warehouse, zones, incomes, encodings
    ).awaitTermination()
    enriched = warehouse.table(requests.ENRICHED_REQUESTS_TABLE).read()
    encoded_cols = [encoding.output for encoding in ENCODINGS]
    return enriched.select("request_id", "geo_cluster", INCOME, *encoded_cols)


def stream_estimate_properties(
    spark: SparkSession, data_dir: str, **model: float
) -> DataFrame:
    """Score a stream of requests with the saved model and return the responses."""
    warehouse = create_trained_warehouse(spark, data_dir, **model)
    request_stream = _read_stream(
        spark, data_dir, "estimate_requests", schema.REQUEST_SCHEMA
    )
    requests.answer_requests(request_stream, warehouse).awaitTermination()
    return warehouse.table(requests.RESPONSES_TABLE).read()


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, declared: str
) -> DataFrame:
    return read_parquet_stream(spark, tables.path(data_dir, name), declared)
