"""Lookups fitted on training sales and used to build the model's features."""

from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lotwise.cleaning.values import with_finite_numbers
from lotwise.features.clustering import fit_zones
from lotwise.features.coordinates import MedianPoint
from lotwise.features.encodings import Encoding, TargetEncodings
from lotwise.features.income import IncomeProxy
from lotwise.features.property_types import TypeClasses
from lotwise.features.rows import with_row_features
from lotwise.features.zones import Zones
from lotwise.operators.lookup import Lookup
from lotwise.runtime.session import run_concurrently
from lotwise.schema import require_columns
from lotwise.settings import ZoneSettings
from lotwise.sources.bundle import Bundle, require_part

# Input columns required to build a property's features.
PROPERTY_COLUMNS = (
    "date_mutation",
    "code_commune",
    "code_departement",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "longitude",
    "latitude",
)


@dataclass(frozen=True)
class FeatureLookups:
    """Fitted lookups. Fitting does not save them, so backtests cannot affect the served lookups."""

    types: TypeClasses
    zones: Zones
    encodings: TargetEncodings
    income: IncomeProxy
    median_point: MedianPoint

    @classmethod
    def fit(
        cls,
        sales: DataFrame,
        zones: Zones | ZoneSettings = ZoneSettings(),
        fill_gaps_from: DataFrame | None = None,
    ) -> "FeatureLookups":
        """Fit the lookups on priced sales. ``zones`` takes fitted zones or settings to fit them.

        Missing incomes and coordinates are imputed with medians over the training sales, so a
        property's features never depend on the rest of the scoring batch. To use a fixed table's
        own medians instead, pass it as ``fill_gaps_from``; its prices are not read.
        """
        return cls.fit_transform(sales, zones, fill_gaps_from)[0]

    @classmethod
    def fit_transform(
        cls,
        sales: DataFrame,
        zones: Zones | ZoneSettings = ZoneSettings(),
        fill_gaps_from: DataFrame | None = None,
    ) -> tuple["FeatureLookups", DataFrame]:
        """Like :meth:`fit`, but also return the sales' features. Zones are assigned only once."""
        require_columns(
            sales, (*PROPERTY_COLUMNS, "valeur_fonciere"), "fitting features"
        )
        train_df = with_row_features(sales)
        reference_df = train_df if fill_gaps_from is None else fill_gaps_from

        def fit_zones_and_encodings() -> tuple[DataFrame, Zones, TargetEncodings]:
            fitted_zones = (
                zones if isinstance(zones, Zones) else fit_zones(train_df, zones)
            )
            # Recomputing row features is faster than materialising them and reading them back.
            staged_df = fitted_zones.assign_once(with_finite_numbers(sales))
            columns = dict.fromkeys([*train_df.columns, "geo_cluster"])
            df = with_row_features(staged_df)
            df = df.select(*[df[f"`{name}`"] for name in columns]).drop("sq_distance")
            return df, fitted_zones, TargetEncodings.fit(df)

        (zoned_df, *zones_and_encodings), types, income, median_point = (
            run_concurrently(
                sales.sparkSession,
                fit_zones_and_encodings,
                lambda: TypeClasses.fit(train_df),
                lambda: IncomeProxy.fit(train_df, reference_df),
                lambda: MedianPoint.fit(reference_df),
            )
        )
        lookups = cls(types, *zones_and_encodings, income, median_point)
        return lookups, lookups._look_up(zoned_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add all model features to sales or to unpriced properties."""
        require_columns(df, PROPERTY_COLUMNS, "building model inputs")
        return self._look_up(self.zones.assign(with_row_features(df)))

    def _look_up(self, zoned_df: DataFrame) -> DataFrame:
        return (
            zoned_df.transform(self.types.encode)
            .transform(self.income.attach)
            .transform(self.encodings.apply)
            .transform(self.median_point.fill)
        )

    def save(self, bundle: Bundle) -> None:
        bundle.publish(self.write)

    @classmethod
    def load(cls, bundle: Bundle) -> "FeatureLookups":
        """Load the latest saved lookups. Raises if any part of them is missing."""
        return cls.read(bundle.spark, *bundle.current())

    def write(self, folder: str) -> dict[str, Any]:
        """Write the tables as Parquet under ``folder`` and return the metadata for :meth:`read`."""
        lookups = {
            "type_classes": self.types.classes,
            "target_encodings": self.encodings.values,
            "commune_incomes": self.income.communes,
            "department_incomes": self.income.departments,
        }
        tables = {name: lookup.table for name, lookup in lookups.items()}
        tables["zone_centres"] = self.zones.table()
        run_concurrently(
            self.zones.spark,
            *[
                partial(table.write.parquet, f"{folder}/{name}")
                for name, table in tables.items()
            ],
        )
        return {
            "schemas": {name: table.schema.toDDL() for name, table in tables.items()},
            "sizes": {name: lookup.size for name, lookup in lookups.items()},
            "encodings": [asdict(encoding) for encoding in self.encodings.encodings],
            "global_mean": self.encodings.global_mean,
            "overall_income": self.income.overall,
            "median_point": asdict(self.median_point),
        }

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, meta: dict[str, Any]
    ) -> "FeatureLookups":
        """Read the lookups that :meth:`write` saved under ``folder``."""
        tables = {
            name: spark.read.schema(schema).parquet(require_part(spark, folder, name))
            for name, schema in meta["schemas"].items()
        }
        lookups = {
            name: Lookup(tables[name], size) for name, size in meta["sizes"].items()
        }
        encodings = tuple(Encoding(**fields) for fields in meta["encodings"])
        return cls(
            TypeClasses(lookups["type_classes"]),
            Zones.from_table(tables["zone_centres"], allow_empty=True),
            TargetEncodings(
                lookups["target_encodings"], meta["global_mean"], encodings
            ),
            IncomeProxy(
                lookups["commune_incomes"],
                lookups["department_incomes"],
                meta["overall_income"],
            ),
            MedianPoint(**meta["median_point"]),
        )
