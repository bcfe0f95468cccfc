"""Apply what the 2017 sales taught to later sales.

Outlier bounds, coast minima, scaling and coefficients are fitted once for each
stored extract and kept as a versioned table.  Later sessions read that table and
no sales of 2017.  A later sale changes none of the figures and no other sale's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.operators.geo import band_minima, edge_flags, zone_flag
from errorlens.operators.outliers import OutlierPass
from errorlens.operators.regression import LinearFit, linear_prediction
from errorlens.operators.scaling import Standardizer
from errorlens.plans import modeling
from errorlens.plans import preparation as prep
from errorlens.plans.workspace import Workspace, workspace
from errorlens.sources import extract
from errorlens.sources.store import materialize_once, store_path

FIRST_NEW_SALE = "2018-01-01"
LAST_NEW_SALE = "9999-12-31"

#: part says what a value is; cell is the map band of a coast minimum or the number of an outlier pass.
FIGURES_SCHEMA = "part string, name string, cell long, value double"


def _fitted(ws: Workspace) -> DataFrame:
    """Everything that scoring needs to know about the 2017 sales, as one long table."""
    known, passes = prep.outlier_passes(ws)
    scaler, model = prep.scaler(ws), modeling.main_suite(ws).ols
    rows = [(part, step.column, step.pass_no, value) for step in passes
            for part, value in (("lower", step.lower), ("upper", step.upper))]
    rows += [(part, name, None, values[name]) for part, values in (("mean", scaler.mean), ("deviation", scaler.std))
             for name in scaler.columns]
    rows += [("coefficient", name, None, float(w))
             for name, w in zip(("intercept", *modeling.FEATURES), (model.intercept, *model.coef))]
    bands = [minima.select(F.lit(part).alias("part"), F.lit(None).cast("string").alias("name"),
                           F.col(minima.columns[0]).alias("cell"), F.col(minima.columns[1]).cast("double").alias("value"))
             for part, minima in zip(("west", "south"), band_minima(known, presets.COAST_GRID))]
    return ws.spark.createDataFrame(rows, FIGURES_SCHEMA).unionByName(bands[0]).unionByName(bands[1])


def stored_figures(ws: Workspace) -> DataFrame:
    """The figures fitted on the newest stored extract; fitted and stored where they are missing."""
    prep.stored_extract(ws)
    folder = store_path(ws.spark, "fitted_figures", ws.version(prep.extract_folder(ws)), FIGURES_SCHEMA)

    def load() -> DataFrame:
        materialize_once(ws.spark, folder, lambda: _fitted(ws))
        return ws.leased(folder)

    return ws.stage("fitted_figures", load)


def fitted_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier bounds, coast minima, scaling and coefficients that score later sales."""
    return stored_figures(workspace(spark, base_dir))


def score_new_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales after 2017 within the fitted outlier bounds, with their predicted error.

    prediction_error is the recorded error, null where none is known yet.
    """
    ws = workspace(spark, base_dir)
    figures = stored_figures(ws)
    bands = {part: figures.where(F.col("part") == part) for part in ("west", "south")}
    value = {(r["part"], r["name"]): r for r in figures.where("name is not null").collect()}
    part = lambda name: {key[1]: r["value"] for key, r in value.items() if key[0] == name}

    found = extract.narrow_extract(ws.table("properties_2017"), ws.table("predictions_2017"),
                                   start=FIRST_NEW_SALE, end=LAST_NEW_SALE)
    sales = prep.clean_columns(found, [c for c in prep.REQUIRED_COLUMNS if c != "logerror"])
    upper = part("upper")
    for column, lower in part("lower").items():
        number = value["lower", column]["cell"]
        sales = sales.where(OutlierPass(number, column, None, None, lower, upper[column]).keep())
    minima = (bands["west"].select(F.col("cell").alias("lat_cell"), F.col("value").alias("_band_min_lon")),
              bands["south"].select(F.col("cell").alias("lon_cell"), F.col("value").alias("_band_min_lat")))
    flagged = zone_flag(edge_flags(sales, presets.COAST_GRID, presets.COAST_LAT_CELL_MAX,
                                   presets.COAST_LON_CELL_MIN, minima=minima), presets.ZONES)
    scaler = Standardizer(presets.FEATURES, 0, part("mean"), part("deviation"))
    scaled = scaler.apply(prep.encoded_flags(flagged), sources=prep.FLAG_SOURCES)
    weights = part("coefficient")
    model = LinearFit(weights["intercept"], [weights[c] for c in modeling.FEATURES], len(modeling.FEATURES))
    return scaled.select("transaction_id", "transactiondate", "parcel_id", "is_coastal", "in_zone",
                         linear_prediction(model, modeling.FEATURES).alias("predicted_error"), F.col("prediction_error"))
