"""Constants of the property-valuation analysis.

These values define the population, the outlier rule, the coastal grid and
the zones used throughout the housing jobs.  Operators take them as
parameters; the jobs in ``errorlens.plans`` pass these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sales window of the working extract, inclusive on both ends.
SALE_START = "2017-01-01"
SALE_END = "2017-12-31"

# Land-use code of single-family residences, and its description.
SINGLE_FAMILY_CODE = 261
SINGLE_FAMILY_DESC = "Single Family Residential"

# County codes (FIPS) and the names they decode to; other codes decode to null.
COUNTY_NAMES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}

# The broader population filter: land-use or architectural-style descriptions.
ANY_OF_LAND_USE = ("Single Family Residential", "Mobile Home", "Manufactured Home")
ANY_OF_STYLE = ("Bungalow", "Ranch")

# Outlier rule: strict bounds q1 - k*IQR < x < q3 + k*IQR, applied column by
# column in this order, each pass on the survivors of the previous one.
OUTLIER_K = 1.5
OUTLIER_COLUMNS = ("home_value", "baths", "beds", "finished_area")

# Threshold that marks a large over- or under-prediction.
TAIL_THRESHOLD = 0.3


@dataclass(frozen=True)
class Grid:
    """A snapping grid: cell = rint(x / (multiplier * 1e6) * 10**digits).

    Coordinates are integer microdegrees.  The division comes first and the
    multiplication second, in double arithmetic, and the result is rounded
    half to even; this order reproduces the cells of the original analysis
    exactly, including points that fall on a cell boundary.
    """

    multiplier: float
    digits: int

    @property
    def divisor(self) -> float:
        return self.multiplier * 1_000_000.0

    @property
    def scale(self) -> float:
        return float(10 ** self.digits)

    def cells_in_degrees(self, degrees: float) -> float:
        """Number of cells that span ``degrees`` of arc."""
        return degrees * self.scale / self.multiplier


# Final coastal grid: 0.0002 degree cells.  A row is on the coastal edge when
# it is westmost in its latitude band with the band at most 33.9 degrees, and
# southmost in its longitude band with the band at least -118.40 degrees.
COAST_GRID = Grid(2.0, 4)
COAST_LAT_CELL_MAX = 169500
COAST_LON_CELL_MIN = -592000

# First-draft coastal grid: 0.0025 degree cells, band at most 34.374 degrees,
# no longitude bound.
DRAFT_GRID = Grid(2.5, 3)
DRAFT_LAT_CELL_MAX = 13749

# Grid-size sweep: multipliers 1..9 at four digits; the bounds apply to
# multiplier * cell: at most 339000 for latitude, at least -1184000 for longitude.
SWEEP_MULTIPLIERS = tuple(range(1, 10))
SWEEP_DIGITS = 4
SWEEP_LAT_LIMIT = 339000
SWEEP_LON_LIMIT = -1184000

# Preset zones in microdegrees: (name, lat_low, lat_high, lon_low, lon_high),
# all bounds exclusive.  The first two overlap, as do the next two.
ZONES = (
    ("square", 33850000, 34000000, -118200000, -118000000),
    ("rectangle", 33950000, 34070000, -118150000, -117650000),
    ("diagonal_0", 34150000, 34200000, -118650000, -118560000),
    ("diagonal_1", 34190000, 34210000, -118650000, -118480000),
    ("diagonal_2", 34220000, 34350000, -118650000, -118340000),
)

# Split: 20% test, then 25% of the rest validate, leaving 60% train.
SPLIT_SEED = 123
TEST_SHARE = 0.2
VALIDATE_SHARE_OF_REST = 0.25

# Model features in order, and the target.
FEATURES = ("home_value", "baths", "beds", "finished_area", "is_coastal", "in_zone")
SCALED_FEATURES = tuple(f"{c}_scaled" for c in FEATURES)
TARGET = "prediction_error"

# Penalties of the lasso and Tweedie sweeps, polynomial degrees, Tweedie powers.
ALPHAS = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
POLY_DEGREES = (2, 3, 4, 5, 6)
TWEEDIE_POWERS = (0, 1, 2, 3)

# k-means on scaled value, baths, beds, area and the coastal flag.
KMEANS_K = 5
KMEANS_SEED = 123
KMEANS_STARTS = 10

# Quantile accuracy for approximate variants: rank error at most 1/accuracy.
APPROX_ACCURACY = 10000
