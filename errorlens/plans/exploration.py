"""Exploration jobs: where prediction error concentrates on the map and in segments.

All jobs read the prepared sales (or an earlier stage) of one source folder
through the shared :class:`~errorlens.plans.workspace.Workspace`.  The
``*_SQL`` constants state the expected result in plain SQL (DuckDB dialect)
over the source tables, for the jobs that SQL can express directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.functions.columns import snap_to_grid
from errorlens.operators.geo import band_extremes as band_extreme_table
from errorlens.operators.geo import edge_flags, grid_counts, zone_flag, zone_profile
from errorlens.operators.geo import grid_sweep as sweep_grid
from errorlens.operators.ordering import extreme_row
from errorlens.operators.ordering import first_rows as first_n
from errorlens.operators.outliers import quantile_trim as trim_by_quantiles
from errorlens.operators.quantiles import exact_quantiles, widen
from errorlens.operators.stats import (
    approx_column_quantiles,
    approx_distinct,
    box_summary,
    correlation_matrix as pearson_matrix,
    exact_distinct,
    flag_shares,
    histogram,
    rank_sum_test,
    segment_means,
)
from errorlens.plans import preparation as prep
from errorlens.plans.workspace import workspace

TARGET = presets.TARGET
TRIMS = {"q25_q75": (0.25, 0.75), "q01_q99": (0.01, 0.99)}
CORRELATION_COLUMNS = ("latitude", "longitude", "home_value", "prediction_error", "baths",
                       "beds", "finished_area", "is_coastal", "in_zone")
QUANTILE_COLUMNS = ("home_value", "baths", "beds", "finished_area", "prediction_error")


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.prepared(workspace(spark, base_dir))


def tail_label(threshold: float = presets.TAIL_THRESHOLD):
    """'over' above +threshold, 'under' below -threshold, else 'neither'."""
    e = F.col(TARGET)
    return (F.when(e > F.lit(threshold), F.lit("over"))
             .when(e < F.lit(-threshold), F.lit("under"))
             .otherwise(F.lit("neither")))


# --------------------------------------------------------------------------- segment gaps

def coastal_error_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean prediction error of coastal and other prepared sales."""
    return segment_means(_prepared(spark, base_dir), ["is_coastal"], TARGET)


def zone_error_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean prediction error of sales on the coast or in a zone, and the rest."""
    return segment_means(_prepared(spark, base_dir), ["in_zone"], TARGET)


def coastal_rank_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-sided rank-sum test that coastal sales have greater prediction error."""
    return rank_sum_test(_prepared(spark, base_dir), "is_coastal", TARGET)


def zone_rank_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-sided rank-sum test that coastal-or-zone sales have greater prediction error."""
    return rank_sum_test(_prepared(spark, base_dir), "in_zone", TARGET)


def error_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with prediction error beyond +-0.3, labelled 'over' or 'under'."""
    rows = _prepared(spark, base_dir).withColumn("tail", tail_label())
    return rows.where(F.col("tail") != "neither").select(
        "transaction_id", "parcel_id", "latitude", "longitude", TARGET, "tail")


def tail_flag_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per error tail: rows, coastal share, zone share and mean error."""
    rows = _prepared(spark, base_dir).withColumn("tail", tail_label())
    return rows.groupBy("tail").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("is_coastal").cast("double")).alias("coastal_share"),
        F.avg(F.col("in_zone").cast("double")).alias("zone_share"),
        F.avg(TARGET).alias("mean_error"))


def error_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, mean and median prediction error per county (unknown codes as null)."""
    rows = _prepared(spark, base_dir)
    means = segment_means(rows, ["county"], TARGET, "rows", "mean_error")
    medians = widen(exact_quantiles(rows, [TARGET], [0.5], ["county"]), ["county"],
                    {0.5: "median_error"})
    return means.join(medians, means["county"].eqNullSafe(medians["county"]), "left").select(
        means["county"], "rows", "mean_error", "median_error")


def coastal_gap_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean prediction error per county and coastal flag."""
    return segment_means(_prepared(spark, base_dir), ["county", "is_coastal"], TARGET,
                         "rows", "mean_error")


def flag_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of prepared sales marked by each location flag."""
    return flag_shares(_prepared(spark, base_dir), ["is_coastal", "in_zone"])


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric and flag columns."""
    return pearson_matrix(_prepared(spark, base_dir), CORRELATION_COLUMNS)


def zone_error_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean error inside each preset zone, on the coast and outside all."""
    return zone_profile(_prepared(spark, base_dir), presets.ZONES, TARGET)


def train_flag_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coastal and zone flags recomputed on train rows only, with mean error per value."""
    ws = workspace(spark, base_dir)
    train = prep.dataset(ws).where(F.col("split") == "train").select(
        "transaction_id", "latitude", "longitude", TARGET)
    flagged = zone_flag(edge_flags(train, presets.COAST_GRID, presets.COAST_LAT_CELL_MAX,
                                   presets.COAST_LON_CELL_MIN), presets.ZONES)
    stacked = flagged.select(TARGET, F.explode(F.array(
        F.struct(F.lit("is_coastal").alias("flag"), F.col("is_coastal").alias("value")),
        F.struct(F.lit("in_zone").alias("flag"), F.col("in_zone").alias("value")),
    )).alias("_f")).select("_f.flag", "_f.value", TARGET)
    return segment_means(stacked, ["flag", "value"], TARGET, "rows", "mean_error")


# --------------------------------------------------------------------------- distributions

def quantile_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared sales strictly inside the 25-75% and the 1-99% error ranges."""
    return trim_by_quantiles(_prepared(spark, base_dir), TARGET, TRIMS)


def error_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of prediction error per trim, flag and flag value."""
    trimmed = quantile_trim(spark, base_dir)
    stacked = trimmed.select("trim", TARGET, F.explode(F.array(
        F.struct(F.lit("is_coastal").alias("flag"), F.col("is_coastal").alias("value")),
        F.struct(F.lit("in_zone").alias("flag"), F.col("in_zone").alias("value")),
    )).alias("_f")).select("trim", "_f.flag", "_f.value", TARGET)
    return box_summary(stacked, TARGET, ["trim", "flag", "value"])


def _every_column(spark: SparkSession, figures: DataFrame) -> DataFrame:
    """One row per model column, with null figures where a column has no values."""
    names = spark.createDataFrame([(c,) for c in QUANTILE_COLUMNS], "column_name string")
    return names.join(F.broadcast(figures), "column_name", "left")


def feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact minimum, quartiles, median and maximum of the model columns."""
    long = exact_quantiles(_prepared(spark, base_dir), QUANTILE_COLUMNS,
                           [0.0, 0.25, 0.5, 0.75, 1.0])
    return _every_column(spark, widen(
        long, ["column_name"], {0.0: "min", 0.25: "q25", 0.5: "median", 0.75: "q75", 1.0: "max"}))


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and median of the model columns (rank error 0.0001 n)."""
    return _every_column(spark, approx_column_quantiles(
        _prepared(spark, base_dir), QUANTILE_COLUMNS, presets.APPROX_ACCURACY))


def feature_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty equal-width bins of beds, baths, area and value over complete rows."""
    return histogram(prep.clean(workspace(spark, base_dir)),
                     ["beds", "baths", "finished_area", "home_value"], 20)


def county_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete extract rows per county, unknown codes as null."""
    return prep.clean(workspace(spark, base_dir)).groupBy("county").agg(
        F.count(F.lit(1)).alias("rows"))


def prediction_error_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of squares, mean square and root mean square around the mean error."""
    rows = _prepared(spark, base_dir)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("mean"),
                   F.var_pop(TARGET).alias("_var"))
    sse = F.col("_var") * F.col("n").cast("double")
    return agg.select("n", "mean", sse.alias("sse"), F.col("_var").alias("mse"),
                      F.sqrt("_var").alias("rmse"))


def cardinality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct values (plus one when nulls occur) of every prepared column."""
    rows = _prepared(spark, base_dir)
    return exact_distinct(rows, prep.PREPARED_COLUMNS, nulls_count=True)


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct values of every prepared column (exact when few)."""
    return approx_distinct(_prepared(spark, base_dir), prep.PREPARED_COLUMNS)


# --------------------------------------------------------------------------- map views

def point_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, flagged rows, tail rows and mean error per 0.01 degree cell."""
    return grid_counts(_prepared(spark, base_dir), 10000, {
        "coastal_rows": F.col("is_coastal"),
        "zone_rows": F.col("in_zone"),
        "over_rows": F.col(TARGET) > F.lit(presets.TAIL_THRESHOLD),
        "under_rows": F.col(TARGET) < F.lit(-presets.TAIL_THRESHOLD),
    }, target=TARGET)


def first_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` prepared sales ordered by every column, ascending, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in prep.PREPARED_COLUMNS]
    return first_n(_prepared(spark, base_dir), order, n)


def westmost_extreme_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Among sales at the westmost longitude, one in the northernmost draft band."""
    rows = prep.clean(workspace(spark, base_dir)).withColumn(
        "lat_cell", snap_to_grid("latitude", presets.DRAFT_GRID))
    best = extreme_row(rows.where(F.col("longitude").isNotNull()), [
        F.col("longitude").asc(), F.col("lat_cell").desc(), F.col("transaction_id").asc(),
        F.col("latitude").desc()])
    return best.select("transaction_id", "parcel_id", "latitude", "longitude", "lat_cell")


def band_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Westmost longitude per latitude band and southmost latitude per longitude band."""
    rows = prep.outlier_passes(workspace(spark, base_dir))[0]
    return band_extreme_table(rows, presets.COAST_GRID)


def coastal_flags_draft(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first draft's coastal flag: 0.0025 degree bands, bound 34.374 degrees."""
    rows = prep.outlier_passes(workspace(spark, base_dir))[0]
    flagged = edge_flags(rows, presets.DRAFT_GRID, presets.DRAFT_LAT_CELL_MAX, None,
                         keep_cells=True, keep_parts=True)
    return flagged.select("transaction_id", "parcel_id", "latitude", "longitude", "lat_cell",
                          "lon_cell", "is_coastal_horizontal", "is_coastal_vertical", "is_coastal")


def grid_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge-flag counts and mean errors for grid multipliers 1 to 9."""
    rows = prep.outlier_passes(workspace(spark, base_dir))[0]
    return sweep_grid(rows, presets.SWEEP_MULTIPLIERS, presets.SWEEP_DIGITS,
                      presets.SWEEP_LAT_LIMIT, presets.SWEEP_LON_LIMIT, TARGET)


# --------------------------------------------------------------------------- equivalent SQL

_PREP = f"WITH prep AS ({prep.PREPARED_TABLE_SQL})"
_CLEAN = f"WITH clean AS ({prep.CLEAN_EXTRACT_SQL})"

COASTAL_ERROR_GAP_SQL = _PREP + """
SELECT is_coastal, count(*) AS n, avg(prediction_error) AS mean_error FROM prep GROUP BY is_coastal
"""

ZONE_ERROR_GAP_SQL = _PREP + """
SELECT in_zone, count(*) AS n, avg(prediction_error) AS mean_error FROM prep GROUP BY in_zone
"""

ERROR_TAILS_SQL = _PREP + """
SELECT transaction_id, parcel_id, latitude, longitude, prediction_error,
       CASE WHEN prediction_error > 0.3 THEN 'over' ELSE 'under' END AS tail
FROM prep WHERE prediction_error > 0.3 OR prediction_error < -0.3
"""

TAIL_FLAG_PREVALENCE_SQL = _PREP + """
SELECT CASE WHEN prediction_error > 0.3 THEN 'over' WHEN prediction_error < -0.3 THEN 'under'
            ELSE 'neither' END AS tail,
       count(*) AS rows, avg(CASE WHEN is_coastal THEN 1.0 ELSE 0.0 END) AS coastal_share,
       avg(CASE WHEN in_zone THEN 1.0 ELSE 0.0 END) AS zone_share,
       avg(prediction_error) AS mean_error
FROM prep GROUP BY 1
"""

ERROR_BY_COUNTY_SQL = _PREP + """
SELECT county, count(*) AS rows, avg(prediction_error) AS mean_error,
       quantile_cont(prediction_error, 0.5) AS median_error
FROM prep GROUP BY county
"""

COASTAL_GAP_BY_COUNTY_SQL = _PREP + """
SELECT county, is_coastal, count(*) AS rows, avg(prediction_error) AS mean_error
FROM prep GROUP BY county, is_coastal
"""

FLAG_PREVALENCE_SQL = _PREP + """
SELECT 'is_coastal' AS flag, count(*) AS rows, count(*) FILTER (WHERE is_coastal) AS flagged,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_coastal)) / count(*) END AS share
FROM prep
UNION ALL
SELECT 'in_zone', count(*), count(*) FILTER (WHERE in_zone),
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE in_zone)) / count(*) END
FROM prep
"""

QUANTILE_TRIM_SQL = _PREP + """,
q AS (SELECT quantile_cont(prediction_error, 0.25) AS a, quantile_cont(prediction_error, 0.75) AS b,
             quantile_cont(prediction_error, 0.01) AS c, quantile_cont(prediction_error, 0.99) AS d
      FROM prep)
SELECT 'q25_q75' AS trim, prep.* FROM prep, q WHERE prediction_error > q.a AND prediction_error < q.b
UNION ALL
SELECT 'q01_q99' AS trim, prep.* FROM prep, q WHERE prediction_error > q.c AND prediction_error < q.d
"""

ERROR_BOX_SUMMARY_SQL = f"""
WITH t AS ({QUANTILE_TRIM_SQL}),
s AS (SELECT trim, 'is_coastal' AS flag, is_coastal AS value, prediction_error FROM t
      UNION ALL SELECT trim, 'in_zone', in_zone, prediction_error FROM t),
q AS (SELECT trim, flag, value, quantile_cont(prediction_error, 0.25) AS q1,
             quantile_cont(prediction_error, 0.5) AS median,
             quantile_cont(prediction_error, 0.75) AS q3
      FROM s GROUP BY trim, flag, value),
w AS (SELECT s.trim, s.flag, s.value, count(*) AS rows, any_value(q.q1) AS q1,
             any_value(q.median) AS median, any_value(q.q3) AS q3,
             min(prediction_error) FILTER (WHERE prediction_error >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             max(prediction_error) FILTER (WHERE prediction_error <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM s JOIN q USING (trim, flag, value) GROUP BY s.trim, s.flag, s.value)
SELECT w.trim, w.flag, w.value, w.rows, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM s WHERE s.trim = w.trim AND s.flag = w.flag AND s.value = w.value
          AND (s.prediction_error < w.lower_whisker OR s.prediction_error > w.upper_whisker)) AS outliers
FROM w
"""

FEATURE_QUANTILES_SQL = _PREP + """,
l AS (SELECT 'home_value' AS column_name, CAST(home_value AS DOUBLE) AS v FROM prep
      UNION ALL SELECT 'baths', baths FROM prep UNION ALL SELECT 'beds', beds FROM prep
      UNION ALL SELECT 'finished_area', CAST(finished_area AS DOUBLE) FROM prep
      UNION ALL SELECT 'prediction_error', prediction_error FROM prep)
SELECT column_name, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY column_name
"""

COUNTY_COUNTS_SQL = _CLEAN + """
SELECT county, count(*) AS rows FROM clean GROUP BY county
"""

PREDICTION_ERROR_SPREAD_SQL = _PREP + """
SELECT count(*) AS n, avg(prediction_error) AS mean,
       var_pop(prediction_error) * count(*) AS sse, var_pop(prediction_error) AS mse,
       sqrt(var_pop(prediction_error)) AS rmse
FROM prep
"""

POINT_DENSITY_SQL = _PREP + """
SELECT CAST(floor(latitude / 10000) AS BIGINT) AS lat_cell,
       CAST(floor(longitude / 10000) AS BIGINT) AS lon_cell,
       count(*) AS rows, count(*) FILTER (WHERE is_coastal) AS coastal_rows,
       count(*) FILTER (WHERE in_zone) AS zone_rows,
       count(*) FILTER (WHERE prediction_error > 0.3) AS over_rows,
       count(*) FILTER (WHERE prediction_error < -0.3) AS under_rows,
       avg(prediction_error) AS mean_error
FROM prep GROUP BY 1, 2
"""

FIRST_ROWS_SQL = _PREP + """
SELECT CAST(row_number() OVER (ORDER BY transaction_id, transactiondate, parcel_id NULLS FIRST,
            county NULLS FIRST, latitude, longitude, home_value, prediction_error, baths, beds,
            finished_area, is_coastal, in_zone) AS INTEGER) AS position, *
FROM prep
ORDER BY position LIMIT 10
"""

ZONE_ERROR_PROFILE_SQL = _PREP + """
SELECT 'square' AS zone, count(*) AS rows, avg(prediction_error) AS mean_error FROM prep
  WHERE latitude > 33850000 AND latitude < 34000000 AND longitude > -118200000 AND longitude < -118000000
UNION ALL SELECT 'rectangle', count(*), avg(prediction_error) FROM prep
  WHERE latitude > 33950000 AND latitude < 34070000 AND longitude > -118150000 AND longitude < -117650000
UNION ALL SELECT 'diagonal_0', count(*), avg(prediction_error) FROM prep
  WHERE latitude > 34150000 AND latitude < 34200000 AND longitude > -118650000 AND longitude < -118560000
UNION ALL SELECT 'diagonal_1', count(*), avg(prediction_error) FROM prep
  WHERE latitude > 34190000 AND latitude < 34210000 AND longitude > -118650000 AND longitude < -118480000
UNION ALL SELECT 'diagonal_2', count(*), avg(prediction_error) FROM prep
  WHERE latitude > 34220000 AND latitude < 34350000 AND longitude > -118650000 AND longitude < -118340000
UNION ALL SELECT 'coastal', count(*), avg(prediction_error) FROM prep WHERE is_coastal
UNION ALL SELECT 'outside', count(*), avg(prediction_error) FROM prep WHERE NOT in_zone
"""

BAND_EXTREMES_SQL = f"""
WITH f AS ({prep.OUTLIER_FILTERED_EXTRACT_SQL}),
g AS (SELECT *, CAST(round_even(latitude / 2e6 * 1e4, 0) AS BIGINT) AS lat_cell,
                CAST(round_even(longitude / 2e6 * 1e4, 0) AS BIGINT) AS lon_cell FROM f),
a AS (SELECT lat_cell AS cell, longitude AS v, min(longitude) OVER (PARTITION BY lat_cell) AS m FROM g),
b AS (SELECT lon_cell AS cell, latitude AS v, min(latitude) OVER (PARTITION BY lon_cell) AS m FROM g)
SELECT 'latitude' AS axis, cell, count(*) AS rows, min(v) AS extreme,
       count(*) FILTER (WHERE v = m) AS extreme_rows FROM a GROUP BY cell
UNION ALL
SELECT 'longitude', cell, count(*), min(v), count(*) FILTER (WHERE v = m) FROM b GROUP BY cell
"""

COASTAL_FLAGS_DRAFT_SQL = f"""
WITH f AS ({prep.OUTLIER_FILTERED_EXTRACT_SQL}),
g AS (SELECT *, CAST(round_even(latitude / 2.5e6 * 1e3, 0) AS BIGINT) AS lat_cell,
                CAST(round_even(longitude / 2.5e6 * 1e3, 0) AS BIGINT) AS lon_cell FROM f),
m AS (SELECT *, min(longitude) OVER (PARTITION BY lat_cell) AS west,
                min(latitude) OVER (PARTITION BY lon_cell) AS south FROM g)
SELECT transaction_id, parcel_id, latitude, longitude, lat_cell, lon_cell,
       (lat_cell <= 13749 AND longitude = west) AS is_coastal_horizontal,
       (latitude = south) AS is_coastal_vertical,
       (lat_cell <= 13749 AND longitude = west) AND (latitude = south) AS is_coastal
FROM m
"""

GRID_SWEEP_SQL = f"""
WITH f AS ({prep.OUTLIER_FILTERED_EXTRACT_SQL}),
ms AS (SELECT range AS m FROM range(1, 10)),
g AS (SELECT ms.m, f.latitude, f.longitude, f.prediction_error,
             CAST(round_even(f.latitude / (ms.m * 1e6) * 1e4, 0) AS BIGINT) AS lat_cell,
             CAST(round_even(f.longitude / (ms.m * 1e6) * 1e4, 0) AS BIGINT) AS lon_cell
      FROM f, ms),
h AS (SELECT *, (m * lat_cell <= 339000
                 AND longitude = min(longitude) OVER (PARTITION BY m, lat_cell)) AS horizontal,
                (m * lon_cell >= -1184000
                 AND latitude = min(latitude) OVER (PARTITION BY m, lon_cell)) AS vertical
      FROM g),
s AS (SELECT m, 'horizontal' AS flag, horizontal AS f, prediction_error FROM h
      UNION ALL SELECT m, 'vertical', vertical, prediction_error FROM h
      UNION ALL SELECT m, 'combined', horizontal AND vertical, prediction_error FROM h)
SELECT CAST(m AS INTEGER) AS multiplier, flag, count(*) FILTER (WHERE f) AS rows_flagged,
       (count(*) FILTER (WHERE f)) / count(*) AS share_flagged,
       avg(prediction_error) FILTER (WHERE f) AS mean_error_flagged,
       avg(prediction_error) FILTER (WHERE NOT f) AS mean_error_other
FROM s GROUP BY m, flag
"""

FEATURE_HISTOGRAMS_SQL = _CLEAN + """,
l AS (SELECT 'beds' AS column_name, beds AS v FROM clean UNION ALL SELECT 'baths', baths FROM clean
      UNION ALL SELECT 'finished_area', CAST(finished_area AS DOUBLE) FROM clean
      UNION ALL SELECT 'home_value', CAST(home_value AS DOUBLE) FROM clean),
r AS (SELECT column_name, min(v) AS mn, (max(v) - min(v)) / 20 AS w FROM l GROUP BY column_name),
b AS (SELECT r.column_name, CAST(i.range AS INTEGER) AS bin, r.mn + (i.range - 1) * r.w AS lower,
             r.mn + i.range * r.w AS upper FROM r, range(1, 21) i)
SELECT b.column_name, b.bin, b.lower, b.upper,
       (SELECT count(*) FROM l WHERE l.column_name = b.column_name
          AND ((b.bin = 1 AND r.w = 0)
               OR (r.w > 0 AND l.v >= b.lower AND (l.v < b.upper OR b.bin = 20)))) AS rows
FROM b JOIN r USING (column_name)
"""

TRAIN_FLAG_GAPS_SQL = prep._DATASET_CTES + """,
t AS (SELECT *, CAST(round_even(latitude / 2e6 * 1e4, 0) AS BIGINT) AS lat_cell,
                CAST(round_even(longitude / 2e6 * 1e4, 0) AS BIGINT) AS lon_cell
      FROM ds WHERE split = 'train'),
m AS (SELECT *, min(longitude) OVER (PARTITION BY lat_cell) AS west,
                min(latitude) OVER (PARTITION BY lon_cell) AS south FROM t),
f AS (SELECT prediction_error,
             (lat_cell <= 169500 AND longitude = west) AND (lon_cell >= -592000 AND latitude = south)
               AS c, latitude AS la, longitude AS lo FROM m),
g AS (SELECT prediction_error, c,
             c OR (la > 33850000 AND la < 34000000 AND lo > -118200000 AND lo < -118000000)
               OR (la > 33950000 AND la < 34070000 AND lo > -118150000 AND lo < -117650000)
               OR (la > 34150000 AND la < 34200000 AND lo > -118650000 AND lo < -118560000)
               OR (la > 34190000 AND la < 34210000 AND lo > -118650000 AND lo < -118480000)
               OR (la > 34220000 AND la < 34350000 AND lo > -118650000 AND lo < -118340000) AS z
      FROM f)
SELECT 'is_coastal' AS flag, c AS value, count(*) AS rows, avg(prediction_error) AS mean_error
FROM g GROUP BY c
UNION ALL
SELECT 'in_zone', z, count(*), avg(prediction_error) FROM g GROUP BY z
"""


def _as_number(column: str) -> str:
    if column in ("is_coastal", "in_zone"):
        return f"CASE WHEN {column} THEN 1.0 WHEN NOT {column} THEN 0.0 END"
    return f"CAST({column} AS DOUBLE)"


def _pair_sql(a: str, b: str) -> str:
    x, y = _as_number(a), _as_number(b)
    sxy, sxx, syy = (f"regr_sxy({y}, {x})", f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})")
    ok = f"regr_count({y}, {x}) >= 2 AND {sxx} > 0 AND {syy} > 0"
    value = "1.0" if a == b else f"greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy})))"
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {value} END AS r FROM prep"


CORRELATION_MATRIX_SQL = _PREP + "\n" + "\nUNION ALL\n".join(
    _pair_sql(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

CARDINALITY_PROFILE_SQL = _PREP + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    f"count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS distinct "
    f"FROM prep" for c in prep.PREPARED_COLUMNS)

WESTMOST_EXTREME_ROW_SQL = _CLEAN + """,
w AS (SELECT *, CAST(round_even(latitude / 2.5e6 * 1e3, 0) AS BIGINT) AS lat_cell FROM clean
      WHERE longitude = (SELECT min(longitude) FROM clean))
SELECT transaction_id, parcel_id, latitude, longitude, lat_cell FROM w
ORDER BY lat_cell DESC, transaction_id ASC, latitude DESC LIMIT 1
"""
