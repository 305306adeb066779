"""Imputation of missing coordinates, since the tree models cannot handle missing values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotwise.functions.numbers import finite, finite_or
from lotwise.operators.histograms import stack_series
from lotwise.operators.quantiles import summarise


@dataclass(frozen=True)
class MedianPoint:
    """Median latitude and longitude, computed independently over finite values."""

    latitude: float | None = None
    longitude: float | None = None

    @classmethod
    def fit(cls, sales: DataFrame) -> "MedianPoint":
        coordinates = stack_series(
            sales, {name: finite(name) for name in ("latitude", "longitude")}
        )
        medians = summarise(coordinates, ["series"], "value", {"median": 0.5})
        return cls(**dict(medians.select("series", "median").collect()))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null and non-finite coordinates with the medians.

        Assign zones first, because the median point is not a real location.
        """
        return df.withColumns(
            {
                "latitude": finite_or("latitude", self.latitude),
                "longitude": finite_or("longitude", self.longitude),
            }
        )
