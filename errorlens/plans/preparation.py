"""The preparation job: extract, clean, remove outliers, flag locations, split, scale.

Stages, each a job of its own:

* ``narrow_extract``: located single-family 2017 sales with nine analysis
  columns, stored once in the shared store and read back afterwards.
* ``clean_extract``: complete rows only, cast, renamed and decoded.
* ``outlier_filtered_extract``: sequential strict IQR filters on value, baths,
  beds and area (``iqr_bounds`` reports each pass).
* ``outlier_rows``: the removed sales, each with the pass that removed it.
* ``prepared_table``: coastal-edge flag on the 0.0002 degree grid and the
  coastal-or-zone flag.
* ``prepare_dataset``: hashed 60/20/20 split, flags encoded true as 0, and
  standardization fitted on train rows.
* ``exploration_table``: the train rows with plain boolean flags beside
  their scaled columns.

The ``*_SQL`` constants state the same stages in plain SQL over the source
tables (DuckDB dialect); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.functions.columns import decode_codes, inverted_flag, truncate_to_long
from errorlens.operators.clean import drop_incomplete
from errorlens.operators.geo import edge_flags, zone_flag
from errorlens.operators.outliers import iqr_filter, pass_report, removed_rows
from errorlens.operators.scaling import fit_standardizer
from errorlens.operators.split import hash_split
from errorlens.plans.workspace import Workspace, workspace
from errorlens.sources import extract
from errorlens.sources.store import materialize_once, store_path

REQUIRED_COLUMNS = (
    "parcelid", "fips", "latitude", "longitude", "taxvaluedollarcnt", "logerror",
    "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet",
)

PREPARED_COLUMNS = (
    "transaction_id", "transactiondate", "parcel_id", "county", "latitude", "longitude",
    "home_value", "prediction_error", "baths", "beds", "finished_area",
    "is_coastal", "in_zone",
)


# --------------------------------------------------------------------------- stages

def extract_folder(ws: Workspace) -> str:
    return store_path(ws.spark, "narrow_extract", ws.source, extract.NARROW_DEFINITION)


def stored_extract(ws: Workspace, refresh: bool = False) -> DataFrame:
    """The narrow extract of ``ws``'s sources, stored once in the shared store."""
    def build() -> DataFrame:
        return extract.narrow_extract(ws.table("properties_2017"), ws.table("predictions_2017"))

    if refresh:
        ws.forget()
    folder = extract_folder(ws)

    def load() -> DataFrame:
        materialize_once(ws.spark, folder, build, refresh)
        return ws.leased(folder)

    return ws.stage("narrow", load)


def clean_columns(narrow: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Complete rows, cast to the analysis schema with renamed, decoded columns."""
    complete = drop_incomplete(narrow, required)
    return complete.select(
        "transaction_id", "transactiondate",
        F.col("parcelid").cast("string").alias("parcel_id"),
        decode_codes("fips", presets.COUNTY_NAMES).alias("county"),
        truncate_to_long("latitude").alias("latitude"),
        truncate_to_long("longitude").alias("longitude"),
        truncate_to_long("taxvaluedollarcnt").alias("home_value"),
        F.col("logerror").alias("prediction_error"),
        F.col("bathroomcnt").alias("baths"),
        F.col("bedroomcnt").alias("beds"),
        truncate_to_long("calculatedfinishedsquarefeet").alias("finished_area"),
    )


def clean(ws: Workspace) -> DataFrame:
    return ws.persisted("clean", lambda: clean_columns(stored_extract(ws)))


def outlier_passes(ws: Workspace, approximate: bool = False):
    name = "outliers_approx" if approximate else "outliers"

    def build():
        kept, passes = iqr_filter(clean(ws), presets.OUTLIER_COLUMNS, presets.OUTLIER_K,
                                  approximate=approximate, accuracy=presets.APPROX_ACCURACY)
        return ws.keep(kept), passes

    return ws.stage(name, build)


def add_location_flags(df: DataFrame) -> DataFrame:
    """Coastal-edge flag on the 0.0002 degree grid, then the coastal-or-zone flag."""
    coastal = edge_flags(df, presets.COAST_GRID, presets.COAST_LAT_CELL_MAX,
                         presets.COAST_LON_CELL_MIN)
    return zone_flag(coastal, presets.ZONES)


def prepared(ws: Workspace) -> DataFrame:
    return ws.persisted("prepared", lambda: add_location_flags(outlier_passes(ws)[0]))


def encoded_flags(df: DataFrame) -> DataFrame:
    """Encode the two flags as 0 for true and 1 for false."""
    return df.withColumns({"_is_coastal_code": inverted_flag("is_coastal"),
                           "_in_zone_code": inverted_flag("in_zone")})


FLAG_SOURCES = {"is_coastal": "_is_coastal_code", "in_zone": "_in_zone_code"}


def split_rows(df: DataFrame) -> DataFrame:
    return hash_split(df, ["transaction_id"], presets.SPLIT_SEED, presets.TEST_SHARE,
                      presets.VALIDATE_SHARE_OF_REST)


def fit_scaler(rows: DataFrame):
    """Statistics of the train rows among split rows with encoded flags."""
    return fit_standardizer(rows.where(F.col("split") == "train"), presets.FEATURES, FLAG_SOURCES)


def scaler(ws: Workspace):
    return ws.stage("scaler", lambda: fit_scaler(encoded_flags(split_rows(prepared(ws)))))


def scaled_columns(rows: DataFrame, fitted) -> DataFrame:
    scaled = fitted.apply(rows, sources=FLAG_SOURCES)
    return scaled.select(*PREPARED_COLUMNS, "split", *presets.SCALED_FEATURES)


def dataset(ws: Workspace) -> DataFrame:
    return ws.persisted("dataset", lambda: scaled_columns(
        encoded_flags(split_rows(prepared(ws))), scaler(ws)))


# --------------------------------------------------------------------------- jobs

def narrow_extract(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """Located single-family 2017 sales with the nine analysis columns, stored once.

    Every (sale, property record) pair on the parcel gives a row; nothing is
    deduplicated.  The first call stores the extract in the shared store; later
    calls read the stored copy until ``refresh=True`` stores a new one.
    """
    return stored_extract(workspace(spark, base_dir), refresh)


def clean_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete extract rows in the typed analysis schema; unknown counties are null."""
    return clean(workspace(spark, base_dir))


def outlier_filtered_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows that survive the strict IQR filters on value, baths, beds and area."""
    return outlier_passes(workspace(spark, base_dir))[0]


def approx_outlier_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The IQR filter with approximate quartiles (rank error at most 0.0001 n)."""
    return outlier_passes(workspace(spark, base_dir), approximate=True)[0]


def iqr_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outlier pass: column, rows in, quartiles, bounds and rows out."""
    ws = workspace(spark, base_dir)
    return ws.stage("iqr_bounds", lambda: pass_report(clean(ws), outlier_passes(ws)[1]))


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales removed by the outlier filter, with the pass, column, side and value."""
    ws = workspace(spark, base_dir)
    return removed_rows(clean(ws), outlier_passes(ws)[1],
                        ["transaction_id", "parcel_id", "county", "prediction_error"])


def prepared_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier-filtered sales with the coastal-edge and coastal-or-zone flags."""
    return prepared(workspace(spark, base_dir))


def prepare_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared sales with a 60/20/20 split and train-fitted scaled features."""
    return dataset(workspace(spark, base_dir))


def prepare_with_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared data set with outliers kept: every complete sale flagged, split and scaled.

    Coast bands and scaling statistics come from these rows, not from the filtered ones.
    """
    rows = encoded_flags(split_rows(add_location_flags(clean(workspace(spark, base_dir)))))
    return scaled_columns(rows, fit_scaler(rows))


def exploration_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train rows with boolean flags beside their six scaled columns."""
    rows = dataset(workspace(spark, base_dir))
    return rows.where(F.col("split") == "train").drop("split")


def scaler_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train mean, population deviation and divisor of every scaled feature."""
    return scaler(workspace(spark, base_dir)).table(spark)


# --------------------------------------------------------------------------- equivalent SQL

NARROW_EXTRACT_SQL = """
SELECT s.id AS transaction_id, s.transactiondate, s.parcelid, p.fips, p.latitude, p.longitude,
       p.taxvaluedollarcnt, s.logerror, p.bathroomcnt, p.bedroomcnt,
       p.calculatedfinishedsquarefeet
FROM predictions_2017 s JOIN properties_2017 p ON s.parcelid = p.parcelid
WHERE s.transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
  AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND p.propertylandusetypeid = 261
"""

CLEAN_EXTRACT_SQL = f"""
SELECT transaction_id, transactiondate, CAST(parcelid AS VARCHAR) AS parcel_id,
       CASE CAST(trunc(fips) AS BIGINT) WHEN 6037 THEN 'LA' WHEN 6059 THEN 'Orange'
            WHEN 6111 THEN 'Ventura' END AS county,
       CAST(trunc(latitude) AS BIGINT) AS latitude, CAST(trunc(longitude) AS BIGINT) AS longitude,
       CAST(trunc(taxvaluedollarcnt) AS BIGINT) AS home_value, logerror AS prediction_error,
       bathroomcnt AS baths, bedroomcnt AS beds,
       CAST(trunc(calculatedfinishedsquarefeet) AS BIGINT) AS finished_area
FROM ({NARROW_EXTRACT_SQL}) n
WHERE parcelid IS NOT NULL AND fips IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND taxvaluedollarcnt IS NOT NULL AND logerror IS NOT NULL
  AND bathroomcnt IS NOT NULL AND bedroomcnt IS NOT NULL
  AND calculatedfinishedsquarefeet IS NOT NULL
"""


def _iqr_pass(source: str, column: str) -> str:
    return f"""
SELECT x.* FROM {source} x,
  (SELECT quantile_cont(CAST({column} AS DOUBLE), 0.25) AS q1,
          quantile_cont(CAST({column} AS DOUBLE), 0.75) AS q3 FROM {source}) b
WHERE x.{column} > b.q1 - 1.5 * (b.q3 - b.q1) AND x.{column} < b.q3 + 1.5 * (b.q3 - b.q1)"""


OUTLIER_FILTERED_EXTRACT_SQL = f"""
WITH c AS ({CLEAN_EXTRACT_SQL}),
p1 AS ({_iqr_pass('c', 'home_value')}),
p2 AS ({_iqr_pass('p1', 'baths')}),
p3 AS ({_iqr_pass('p2', 'beds')}),
p4 AS ({_iqr_pass('p3', 'finished_area')})
SELECT * FROM p4
"""

PREPARED_TABLE_SQL = f"""
WITH f AS ({OUTLIER_FILTERED_EXTRACT_SQL}),
g AS (
  SELECT *, CAST(round_even(latitude / 2e6 * 1e4, 0) AS BIGINT) AS lat_cell,
            CAST(round_even(longitude / 2e6 * 1e4, 0) AS BIGINT) AS lon_cell
  FROM f),
m AS (
  SELECT *, min(longitude) OVER (PARTITION BY lat_cell) AS west,
            min(latitude) OVER (PARTITION BY lon_cell) AS south
  FROM g),
c AS (
  SELECT *, (lat_cell <= 169500 AND longitude = west)
            AND (lon_cell >= -592000 AND latitude = south) AS is_coastal
  FROM m)
SELECT transaction_id, transactiondate, parcel_id, county, latitude, longitude, home_value,
       prediction_error, baths, beds, finished_area, is_coastal,
       is_coastal
       OR (latitude > 33850000 AND latitude < 34000000 AND longitude > -118200000 AND longitude < -118000000)
       OR (latitude > 33950000 AND latitude < 34070000 AND longitude > -118150000 AND longitude < -117650000)
       OR (latitude > 34150000 AND latitude < 34200000 AND longitude > -118650000 AND longitude < -118560000)
       OR (latitude > 34190000 AND latitude < 34210000 AND longitude > -118650000 AND longitude < -118480000)
       OR (latitude > 34220000 AND latitude < 34350000 AND longitude > -118650000 AND longitude < -118340000)
       AS in_zone
FROM c
"""

_SHARE = ("CAST(('0x' || substr(md5('123:' || CAST(transaction_id AS VARCHAR)), 1, 8)) AS BIGINT)"
          " / CAST(4294967296 AS DOUBLE)")

_SCALED = ", ".join(
    f"(CAST({src} AS DOUBLE) - st.m_{name}) / CASE WHEN st.s_{name} = 0 THEN 1 ELSE st.s_{name} END"
    f" AS {name}_scaled"
    for name, src in (("home_value", "home_value"), ("baths", "baths"), ("beds", "beds"),
                      ("finished_area", "finished_area"), ("is_coastal", "coastal_code"),
                      ("in_zone", "zone_code")))

_STATS = ", ".join(
    f"avg(CAST({src} AS DOUBLE)) AS m_{name}, stddev_pop(CAST({src} AS DOUBLE)) AS s_{name}"
    for name, src in (("home_value", "home_value"), ("baths", "baths"), ("beds", "beds"),
                      ("finished_area", "finished_area"), ("is_coastal", "coastal_code"),
                      ("in_zone", "zone_code")))

_DATASET_CTES = f"""
WITH prep AS ({PREPARED_TABLE_SQL}),
s AS (SELECT *, CASE WHEN {_SHARE} < 0.2 THEN 'test' WHEN {_SHARE} < 0.4 THEN 'validate'
                     ELSE 'train' END AS split,
             CASE WHEN is_coastal THEN 0.0 ELSE 1.0 END AS coastal_code,
             CASE WHEN in_zone THEN 0.0 ELSE 1.0 END AS zone_code
      FROM prep),
st AS (SELECT count(*) AS n_train, {_STATS} FROM s WHERE split = 'train'),
ds AS (SELECT transaction_id, transactiondate, parcel_id, county, latitude, longitude,
              home_value, prediction_error, baths, beds, finished_area, is_coastal, in_zone,
              split, {_SCALED}
       FROM s, st)"""

PREPARE_DATASET_SQL = _DATASET_CTES + """
SELECT * FROM ds
"""

EXPLORATION_TABLE_SQL = _DATASET_CTES + """
SELECT * EXCLUDE (split) FROM ds WHERE split = 'train'
"""

SCALER_STATISTICS_SQL = _DATASET_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feature, n_train, m_{name} AS mean, s_{name} AS std, "
    f"CASE WHEN s_{name} = 0 THEN 1 ELSE s_{name} END AS divisor FROM st"
    for name in ("home_value", "baths", "beds", "finished_area", "is_coastal", "in_zone"))

OUTLIER_ROWS_SQL = f"""
WITH c AS ({CLEAN_EXTRACT_SQL}),
p1 AS ({_iqr_pass('c', 'home_value')}),
p2 AS ({_iqr_pass('p1', 'baths')}),
p3 AS ({_iqr_pass('p2', 'beds')}),
p4 AS ({_iqr_pass('p3', 'finished_area')}),
q AS (SELECT 1 AS pass, 'home_value' AS column_name, quantile_cont(CAST(home_value AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(home_value AS DOUBLE), 0.75) AS q3 FROM c
      UNION ALL SELECT 2, 'baths', quantile_cont(baths, 0.25), quantile_cont(baths, 0.75) FROM p1
      UNION ALL SELECT 3, 'beds', quantile_cont(beds, 0.25), quantile_cont(beds, 0.75) FROM p2
      UNION ALL SELECT 4, 'finished_area', quantile_cont(CAST(finished_area AS DOUBLE), 0.25),
                       quantile_cont(CAST(finished_area AS DOUBLE), 0.75) FROM p3),
r AS (SELECT 1 AS pass, CAST(home_value AS DOUBLE) AS value, * FROM (SELECT * FROM c EXCEPT ALL SELECT * FROM p1)
      UNION ALL SELECT 2, baths, * FROM (SELECT * FROM p1 EXCEPT ALL SELECT * FROM p2)
      UNION ALL SELECT 3, beds, * FROM (SELECT * FROM p2 EXCEPT ALL SELECT * FROM p3)
      UNION ALL SELECT 4, CAST(finished_area AS DOUBLE), * FROM (SELECT * FROM p3 EXCEPT ALL SELECT * FROM p4))
SELECT CAST(r.pass AS INTEGER) AS pass, q.column_name,
       CASE WHEN r.value <= q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side,
       r.value, r.transaction_id, r.parcel_id, r.county, r.prediction_error
FROM r JOIN q USING (pass)
"""

IQR_BOUNDS_SQL = f"""
WITH c AS ({CLEAN_EXTRACT_SQL}),
p1 AS ({_iqr_pass('c', 'home_value')}),
p2 AS ({_iqr_pass('p1', 'baths')}),
p3 AS ({_iqr_pass('p2', 'beds')}),
p4 AS ({_iqr_pass('p3', 'finished_area')}),
q AS (SELECT 1 AS pass, 'home_value' AS column_name, (SELECT count(*) FROM c) AS rows_in,
             quantile_cont(CAST(home_value AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(home_value AS DOUBLE), 0.75) AS q3, (SELECT count(*) FROM p1) AS rows_out
      FROM c
      UNION ALL SELECT 2, 'baths', (SELECT count(*) FROM p1), quantile_cont(baths, 0.25),
                       quantile_cont(baths, 0.75), (SELECT count(*) FROM p2) FROM p1
      UNION ALL SELECT 3, 'beds', (SELECT count(*) FROM p2), quantile_cont(beds, 0.25),
                       quantile_cont(beds, 0.75), (SELECT count(*) FROM p3) FROM p2
      UNION ALL SELECT 4, 'finished_area', (SELECT count(*) FROM p3),
                       quantile_cont(CAST(finished_area AS DOUBLE), 0.25),
                       quantile_cont(CAST(finished_area AS DOUBLE), 0.75), (SELECT count(*) FROM p4) FROM p3)
SELECT CAST(pass AS INTEGER) AS pass, column_name, rows_in, q1, q3, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper, rows_out
FROM q
"""
