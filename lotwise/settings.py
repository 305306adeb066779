"""Business thresholds and model parameters. Pass a modified copy to a job to override them."""

from dataclasses import dataclass

DEFAULT_YEARS = (2020, 2021, 2022, 2023, 2024)
SEED = 42

Range = tuple[float, float]


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    latitude: Range
    longitude: Range


@dataclass(frozen=True)
class TrimRule:
    """Quantile bounds on price per m² for trimming outlier lots within each department.

    A department whose coefficient of variation exceeds ``mixed_above_cv`` percent has heavier
    tails, and is trimmed at ``mixed_quantiles`` instead.
    """

    quantiles: Range = (0.01, 0.99)
    mixed_quantiles: Range = (0.025, 0.975)
    mixed_above_cv: float = 65.0


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for residential sales. All bounds are inclusive."""

    natures: tuple[str, ...] = ("Vente",)
    types: tuple[str, ...] = ("Appartement", "Maison")
    surface: Range = (9, 800)
    price: Range = (10_000, 10_000_000)
    price_m2: Range = (500, 20_000)
    max_rooms: float = 15
    max_land_ratio: float = 100
    # Mainland France, and one wide bounding box covering all overseas departments.
    territories: tuple[BoundingBox, ...] = (
        BoundingBox(latitude=(41.0, 51.5), longitude=(-5.5, 10.0)),
        BoundingBox(latitude=(-22.0, 16.0), longitude=(-63.0, 56.0)),
    )
    trim: TrimRule = TrimRule()


@dataclass(frozen=True)
class ZoneSettings:
    """Parameters for clustering coordinates into micro-zones.

    Fitting converges before ``max_iterations`` once no centroid moves by more than ``tolerance``
    degrees and an iteration's relative cost reduction is below ``settled_gain``.
    """

    zones: int = 500
    max_iterations: int = 200
    tolerance: float = 0.02
    settled_gain: float = 0.01
    seed: int = SEED


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of the gradient-boosted trees. The defaults are the production settings.

    Early stopping keeps the best round after ``patience`` rounds without improvement. A split
    must reduce the mean squared residual of its rows by at least ``min_gain``.
    """

    max_rounds: int = 1500
    depth: int = 10
    rate: float = 0.03
    row_share: float = 0.8
    column_share: float = 0.75
    min_leaf_rows: int = 10
    min_gain: float = 0.0
    patience: int = 50
    bins: int = 256
    seed: int = SEED

    def __post_init__(self):
        # Fail fast: Spark ML would only reject these values after the features have been built.
        if (
            min(self.max_rounds, self.patience, self.min_leaf_rows) < 1
            or not 1 <= self.depth <= 30
        ):
            raise ValueError(
                f"Counts must be positive and the depth at most 30: {self}"
            )
        if not all(
            0 < value <= 1 for value in (self.rate, self.row_share, self.column_share)
        ):
            raise ValueError(
                f"The rate and the shares must be above 0 and at most 1: {self}"
            )
        if not self.min_gain >= 0:
            raise ValueError(f"The minimum gain must be 0 or more: {self}")


# A small model that trains in seconds, for experiments and as the default for built-in queries.
QUICK_BOOSTING = BoostingSettings(max_rounds=12, depth=4, rate=0.4)
