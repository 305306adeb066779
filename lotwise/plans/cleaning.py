"""Queries that audit, correct and clean the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from lotwise.cleaning.chain import Cleaning, get_first_lot_per_sale
from lotwise.cleaning.releases import apply_releases, as_first_release
from lotwise.cleaning.screening import filter_valid_lots, with_verdict
from lotwise.cleaning.trimming import compute_trim_bounds, build_trim_report
from lotwise.cleaning.values import with_finite_numbers
from lotwise.functions.dates import utc_date
from lotwise.jobs import clean, raw
from lotwise.plans import tables
from lotwise.reports.market import prices_by_department_and_type
from lotwise.runtime.scratch import stage
from lotwise.sources.csv_lines import FileLayouts
from lotwise.warehouse import Warehouse

_LOT_FIGURES = (
    "annee_source",
    "code_departement",
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
)


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each yearly file for missing columns and missing or invalid values before loading."""
    layouts = FileLayouts.from_headers(tables.read(spark, data_dir, "source_files"))
    return layouts.audit(tables.read(spark, data_dir, "source_lines"))


def merge_republished_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert republished sales into the raw table and return the merged lots."""
    warehouse = Warehouse.scratch(spark)
    raw.load_lots(tables.lots(spark, data_dir), warehouse)
    raw.merge_revisions(tables.revisions(spark, data_dir), warehouse)
    return with_finite_numbers(warehouse.raw.read()).select(
        isnotnull("published_at").alias("revised"),
        "line_id",
        "id_mutation",
        utc_date("published_at").alias("release_date"),
        *_LOT_FIGURES,
    )


def screen_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw lot with the first cleaning rule it fails, and save the rejected lots."""
    lots = tables.lots(spark, data_dir)
    clean.store_rejected_lots(lots, Warehouse.scratch(spark))
    return with_verdict(lots).select("line_id", "id_mutation", "verdict")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, output and removed row counts for each cleaning step."""
    return Cleaning(tables.lots(spark, data_dir)).funnel()


def department_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's price dispersion, exact trim bounds and outlier count."""
    valid_lots = filter_valid_lots(tables.lots(spark, data_dir))
    return build_trim_report(valid_lots, compute_trim_bounds(valid_lots)).drop("n_kept")


def approx_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trim bounds from approximate quantiles and count the sales within them."""
    sales = tables.priced(spark, data_dir)
    return build_trim_report(sales, compute_trim_bounds(sales, exact=False)).drop(
        "cv", "n_trimmed"
    )


def first_lot_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw lot of each sale, with the sale's lot count."""
    lots = tables.lots(spark, data_dir).select("line_id", "id_mutation", *_LOT_FIGURES)
    return with_finite_numbers(get_first_lot_per_sale(lots, count_as="n_lots"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table: one valid flat or house sale per ID."""
    warehouse = Warehouse.scratch(spark)
    clean.clean(tables.lots(spark, data_dir), warehouse)
    return warehouse.clean.read()


def refresh_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply later releases to the clean table and return the inserts, updates and deletes."""
    warehouse = Warehouse.scratch(spark)
    lots = tables.lots(spark, data_dir)
    warehouse.clean.replace(Cleaning(lots).sales())
    revised_lots = apply_releases(
        as_first_release(lots), tables.revisions(spark, data_dir)
    )
    return clean.refresh(revised_lots, warehouse)


def raw_to_department_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lots and aggregate prices by department and property type."""
    address_columns = ("adresse_nom_voie", "code_postal", "code_commune", "nom_commune")
    sales = Cleaning(tables.lots(spark, data_dir).drop(*address_columns)).sales()
    # Medians need multiple passes, so materialise the input to avoid recomputing the cleaning.
    prices = stage(sales.select("code_departement", "type_local", "prix_m2"))
    return prices_by_department_and_type(prices)
