"""Location jobs: two further coastlines, hot spots of error, and predictions from nearby sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.operators.coast import land_cells, sea_cells, shore_flags, westmost_members
from errorlens.operators.neighbours import hot_spots, nearest_mean
from errorlens.plans import preparation as prep
from errorlens.plans.workspace import Workspace, workspace

#: So many properties of a latitude band count as coastal.
WESTMOST = 5
#: Cells of the land map and of the hot-spot map, in microdegrees.
SEA_CELL = 20_000
SPOT_CELL = 10_000
#: Sales that predict another one, and the length of a degree of latitude against one of longitude there.
NEAREST = 10
LAT_LENGTH, LON_LENGTH = 100, 83

PLACE = ("transaction_id", "parcel_id", "latitude", "longitude", presets.TARGET)


def five_westmost_coast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of the five westmost properties of each 0.0025 degree latitude band count as coastal."""
    rows = prep.outlier_passes(workspace(spark, base_dir))[0].select(*PLACE)
    return westmost_members(rows, "parcel_id", presets.DRAFT_GRID, WESTMOST, presets.DRAFT_LAT_CELL_MAX)


def coast_on_every_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales next to open water, whichever side of the home it lies on."""
    ws = workspace(spark, base_dir)
    sea = ws.stage("sea_cells", lambda: ws.keep(sea_cells(land_cells(ws.table("properties_2017"), SEA_CELL))))
    return shore_flags(prep.prepared(ws).select(*PLACE), sea, SEA_CELL)


def error_hot_spots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map cells where prediction errors are significantly higher or lower than elsewhere."""
    return hot_spots(prep.prepared(workspace(spark, base_dir)), SPOT_CELL, presets.TARGET)


def nearby_predictions(ws: Workspace) -> DataFrame:
    rows = prep.dataset(ws)
    asked = rows.where("split = 'validate'").select(*PLACE)
    found = nearest_mean(asked, rows.where("split = 'train'"), "parcel_id", presets.TARGET, NEAREST, LAT_LENGTH, LON_LENGTH)
    return asked.join(found, ["parcel_id", "latitude", "longitude"]).select(
        "transaction_id", "parcel_id", "neighbours", F.col("mean_value").alias("predicted_error"), presets.TARGET)


def predict_from_nearby_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every validation sale's error as the mean error of the ten nearest train sales of other homes."""
    ws = workspace(spark, base_dir)
    return ws.persisted("nearby", lambda: nearby_predictions(ws))


def nearby_sales_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root mean square error of predictions from nearby sales, beside that of the validation sales' mean."""
    rows = predict_from_nearby_sales(spark, base_dir)
    error = F.col(presets.TARGET) - F.col("predicted_error")
    return rows.agg(F.count("predicted_error").alias("sales"), F.sqrt(F.avg(error * error)).alias("rmse"),
                    F.stddev_pop(presets.TARGET).alias("baseline_rmse"))


FIVE_WESTMOST_COAST_SQL = f"""
WITH f AS (SELECT *, CAST(round_even(latitude / 2.5e6 * 1e3, 0) AS BIGINT) AS lat_cell
           FROM ({prep.OUTLIER_FILTERED_EXTRACT_SQL}) x)
SELECT transaction_id, parcel_id, latitude, longitude, prediction_error, lat_cell,
       lat_cell <= 13749 AND (SELECT count(DISTINCT g.parcel_id) FROM f g
                              WHERE g.lat_cell = f.lat_cell AND g.longitude < f.longitude
                                AND g.parcel_id <> f.parcel_id) < 5 AS is_coastal
FROM f
"""

COAST_ON_EVERY_SIDE_SQL = f"""
WITH RECURSIVE land AS (
  SELECT DISTINCT CAST(floor(latitude / 20000) AS BIGINT) AS y, CAST(floor(longitude / 20000) AS BIGINT) AS x
  FROM properties_2017 WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
box AS (SELECT min(y) AS y0, max(y) AS y1, min(x) AS x0, max(x) AS x1 FROM land),
sea AS (
  SELECT y0 AS y, x0 AS x FROM box WHERE (y0, x0) NOT IN (SELECT (y, x) FROM land)
  UNION
  SELECT s.y + d.dy, s.x + d.dx FROM sea s, box, (VALUES (0, 1), (0, -1), (1, 0), (-1, 0)) d(dy, dx)
  WHERE s.y + d.dy BETWEEN y0 AND y1 AND s.x + d.dx BETWEEN x0 AND x1
    AND (s.y + d.dy, s.x + d.dx) NOT IN (SELECT (y, x) FROM land)),
p AS (SELECT *, CAST(floor(latitude / 20000) AS BIGINT) AS y, CAST(floor(longitude / 20000) AS BIGINT) AS x
      FROM ({prep.PREPARED_TABLE_SQL}) t),
f AS (SELECT *, (y, x - 1) IN (SELECT (y, x) FROM sea) AS sea_west, (y - 1, x) IN (SELECT (y, x) FROM sea) AS sea_south,
             (y, x + 1) IN (SELECT (y, x) FROM sea) AS sea_east, (y + 1, x) IN (SELECT (y, x) FROM sea) AS sea_north FROM p)
SELECT transaction_id, parcel_id, latitude, longitude, prediction_error, sea_west, sea_south, sea_east, sea_north,
       sea_west OR sea_south OR sea_east OR sea_north AS by_the_sea
FROM f
"""
