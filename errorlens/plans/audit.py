"""Source audits, row-grain jobs and the wide extract.

These jobs check the assumptions the analysis makes about its sources
(one record per parcel, every code explained by a lookup, one sale per
parcel) and build the alternative extracts: the latest sale per parcel,
the broader population filter and the wide attribute extract with its
missing-value profile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.operators.stats import coverage
from errorlens.operators.stats import null_profile as column_null_profile
from errorlens.plans import preparation as prep
from errorlens.plans.workspace import Workspace, workspace
from errorlens.sources import extract
from errorlens.sources.csv_io import read_csv, write_keyed_csv
from errorlens.sources.store import new_version, store_path
from errorlens.sources.tables import LOOKUPS, PROPERTY_COLUMNS

HIGH_MISSING = 0.50
MODERATE_MISSING = 0.05


# --------------------------------------------------------------------------- row grain

def latest_sale_per_parcel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows at each parcel's latest sale date; rows tied at that date all stay."""
    narrow = prep.narrow_extract(spark, base_dir)
    return extract.latest_per_key(narrow, "parcelid", "transactiondate")


def one_sale_per_parcel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly one extract row per parcel: latest date, then highest transaction id."""
    narrow = prep.narrow_extract(spark, base_dir)
    return extract.one_per_key(narrow, "parcelid", ["transactiondate", "transaction_id"])


def repeat_sale_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels sold more than once in the window (copies of a row count once)."""
    sales = extract.sales_in_window(workspace(spark, base_dir).table("predictions_2017"))
    distinct = sales.select("id", "parcelid", "logerror", "transactiondate").distinct()
    per = distinct.groupBy("parcelid").agg(
        F.count(F.lit(1)).alias("sales"),
        F.countDistinct("transactiondate").alias("sale_days"),
        F.min("transactiondate").alias("first_sale"),
        F.max("transactiondate").alias("last_sale"))
    return per.where(F.col("sales") >= 2)


def duplicate_parcel_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels with several property records and the spread of their assessed values."""
    props = workspace(spark, base_dir).table("properties_2017")
    per = props.groupBy("parcelid").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("ids"),
        F.min("taxvaluedollarcnt").alias("min_value"),
        F.max("taxvaluedollarcnt").alias("max_value"))
    return per.where(F.col("records") >= 2)


def unmatched_lookup_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property code values that no lookup row explains, with their record counts."""
    ws = workspace(spark, base_dir)
    codes = ws.table("properties_2017").select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("lookup"), F.col(key).alias("code"))
        for name, (key, _) in LOOKUPS.items()])).alias("_c")).select("_c.*")
    used = codes.where(F.col("code").isNotNull()).groupBy("lookup", "code").agg(
        F.count(F.lit(1)).alias("records"))
    known = reduce(DataFrame.unionByName, [
        ws.table(name).select(F.lit(name).alias("lookup"), F.col(key).alias("code"))
        for name, (key, _) in LOOKUPS.items()])
    return used.join(known, ["lookup", "code"], "left_anti")


# --------------------------------------------------------------------------- populations

def _candidates(ws: Workspace) -> DataFrame:
    return extract.candidate_sales(ws.table("properties_2017"), ws.table("predictions_2017"),
                                   ws.table("propertylandusetype"),
                                   ws.table("architecturalstyletype"))


def filter_any_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located 2017 sales of listed land uses or architectural styles."""
    return _candidates(workspace(spark, base_dir)).where(extract.matches_any_of())


def filter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many located 2017 sales each population filter keeps, in one scan."""
    rows = _candidates(workspace(spark, base_dir))
    return coverage(rows, {
        "all": F.lit(True),
        "single_family": F.col("propertylandusedesc") == F.lit(presets.SINGLE_FAMILY_DESC),
        "any_of": extract.matches_any_of(),
    })


# --------------------------------------------------------------------------- wide extract

def wide_rows(ws: Workspace) -> DataFrame:
    """The wide extract without a kept copy, for jobs that need few of its columns."""
    lookups = {name: ws.table(name) for name in LOOKUPS}
    return extract.wide_extract(ws.table("properties_2017"), ws.table("predictions_2017"),
                                lookups, ws.table("unique_properties"))


def wide(ws: Workspace) -> DataFrame:
    return ws.persisted("wide", lambda: wide_rows(ws))


def wide_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attribute of located single-family 2017 sales at each parcel's latest date."""
    return wide(workspace(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wide-extract column: type, non-null and missing counts, missing percent."""
    ws = workspace(spark, base_dir)
    return ws.persisted("wide_profile", lambda: column_null_profile(wide(ws)))


def column_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing share and tier of every wide-extract column; only 'low' is kept."""
    profile = null_profile(spark, base_dir)
    share = F.try_divide(F.col("missing").cast("double"),
                         (F.col("missing") + F.col("non_null")).cast("double"))
    tier = (F.when(share >= F.lit(HIGH_MISSING), F.lit("high"))
             .when(share >= F.lit(MODERATE_MISSING), F.lit("moderate"))
             .otherwise(F.lit("low")))
    return profile.select("column_name", share.alias("missing_share"), tier.alias("tier"),
                          (tier == F.lit("low")).alias("kept"))


def prune_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The missing-share tiers of the wide extract's columns (see ``pruned_wide_extract``)."""
    return column_tiers(spark, base_dir)


def pruned_wide_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide extract restricted to its low-missing columns, in original order."""
    rows = wide(workspace(spark, base_dir))
    kept = {r.column_name for r in column_tiers(spark, base_dir).where("kept").collect()}
    return rows.select(*[c for c in rows.columns if c in kept])


# --------------------------------------------------------------------------- CSV round trip

def extract_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The working extract written as keyed, headed CSV and read back with its schema.

    Each call writes a new folder in the shared store, so an earlier copy is
    never overwritten while someone reads it.
    """
    ws = workspace(spark, base_dir)
    folder = new_version(store_path(spark, "extract_csv", ws.source))
    schema = write_keyed_csv(prep.narrow_extract(spark, base_dir), folder)
    return read_csv(spark, folder, schema)


# --------------------------------------------------------------------------- stage counts

def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows after every stage of the preparation job, from sources to flags."""
    ws = workspace(spark, base_dir)
    narrow = prep.narrow_extract(spark, base_dir)
    flagged = prep.prepared(ws)

    def counted(name: str, df: DataFrame, expr=None) -> DataFrame:
        agg = F.count(F.lit(1)) if expr is None else expr
        return df.agg(agg.alias("rows")).select(F.lit(name).alias("stage"), "rows")

    parts = [
        counted("properties", ws.table("properties_2017")),
        counted("predictions", ws.table("predictions_2017")),
        counted("narrow_extract", narrow),
        counted("distinct_parcels", narrow, F.countDistinct("parcelid")),
        counted("latest_with_ties", latest_sale_per_parcel(spark, base_dir)),
        counted("complete_rows", prep.clean(ws)),
        counted("outlier_filtered", prep.outlier_passes(ws)[0]),
        counted("error_over", flagged, F.count_if(F.col(presets.TARGET) > presets.TAIL_THRESHOLD)),
        counted("error_under", flagged,
                F.count_if(F.col(presets.TARGET) < -presets.TAIL_THRESHOLD)),
        counted("coastal", flagged, F.count_if(F.col("is_coastal"))),
        counted("in_zone", flagged, F.count_if(F.col("in_zone"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------- equivalent SQL

_NARROW = f"WITH n AS ({prep.NARROW_EXTRACT_SQL})"

LATEST_SALE_PER_PARCEL_SQL = _NARROW + """
SELECT * FROM n WHERE transactiondate = (SELECT max(transactiondate) FROM n m WHERE m.parcelid = n.parcelid)
"""

REPEAT_SALE_PARCELS_SQL = """
WITH s AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017
           WHERE transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31')
SELECT parcelid, count(*) AS sales, count(DISTINCT transactiondate) AS sale_days,
       min(transactiondate) AS first_sale, max(transactiondate) AS last_sale
FROM s GROUP BY parcelid HAVING count(*) >= 2
"""

DUPLICATE_PARCEL_RECORDS_SQL = """
SELECT parcelid, count(*) AS records, count(DISTINCT id) AS ids,
       min(taxvaluedollarcnt) AS min_value, max(taxvaluedollarcnt) AS max_value
FROM properties_2017 GROUP BY parcelid HAVING count(*) >= 2
"""

UNMATCHED_LOOKUP_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS lookup, p.{key} AS code, count(*) AS records FROM properties_2017 p "
    f"WHERE p.{key} IS NOT NULL AND p.{key} NOT IN (SELECT {key} FROM {name}) GROUP BY p.{key}"
    for name, (key, _) in LOOKUPS.items())

_CANDIDATES = """
WITH c AS (
  SELECT s.id AS transaction_id, s.parcelid, s.transactiondate, p.propertylandusetypeid,
         l.propertylandusedesc, a.architecturalstyledesc
  FROM predictions_2017 s JOIN properties_2017 p ON s.parcelid = p.parcelid
  LEFT JOIN propertylandusetype l ON p.propertylandusetypeid = l.propertylandusetypeid
  LEFT JOIN architecturalstyletype a ON p.architecturalstyletypeid = a.architecturalstyletypeid
  WHERE s.transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
    AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL)"""

_ANY_OF = ("(coalesce(propertylandusedesc IN ('Single Family Residential', 'Mobile Home', "
           "'Manufactured Home'), false) OR coalesce(architecturalstyledesc IN ('Bungalow', "
           "'Ranch'), false))")

FILTER_ANY_OF_SQL = _CANDIDATES + f"""
SELECT * FROM c WHERE {_ANY_OF}
"""

FILTER_COVERAGE_SQL = _CANDIDATES + f"""
SELECT 'all' AS predicate, count(*) AS rows FROM c
UNION ALL SELECT 'single_family', count(*) FILTER (WHERE propertylandusedesc = 'Single Family Residential') FROM c
UNION ALL SELECT 'any_of', count(*) FILTER (WHERE {_ANY_OF}) FROM c
"""


def _wide_columns() -> list[tuple[str, str]]:
    """(name, type) of the wide extract's columns, in order."""
    names = [n for n, _ in PROPERTY_COLUMNS if n not in ("id", "parcelid")]
    kinds = {n: t.simpleString() for n, t in PROPERTY_COLUMNS}
    lead = [("parcelid", "bigint"), ("transactiondate", "date"), ("property_id", "bigint"),
            ("transaction_id", "bigint")]
    return (lead + [(n, kinds[n]) for n in names] + [("logerror", "double")]
            + [(desc, "string") for _, desc in LOOKUPS.values()])


_LOOKUP_JOINS = "\n".join(
    f"  LEFT JOIN {name} ON p.{key} = {name}.{key}" for name, (key, _) in LOOKUPS.items())

WIDE_EXTRACT_SQL = f"""
WITH j AS (
  SELECT s.parcelid, s.transactiondate, p.id AS property_id, s.id AS transaction_id,
         {", ".join(f"p.{n}" for n, _ in PROPERTY_COLUMNS if n not in ("id", "parcelid"))},
         s.logerror, {", ".join(f"{name}.{desc}" for name, (_, desc) in LOOKUPS.items())}
  FROM predictions_2017 s JOIN properties_2017 p ON s.parcelid = p.parcelid
{_LOOKUP_JOINS}
  LEFT JOIN unique_properties u ON s.parcelid = u.parcelid
  WHERE s.transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
    AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    AND propertylandusetype.propertylandusedesc = 'Single Family Residential')
SELECT * FROM j
WHERE transactiondate = (SELECT max(transactiondate) FROM j k WHERE k.parcelid = j.parcelid)
"""

NULL_PROFILE_SQL = f"WITH w AS ({WIDE_EXTRACT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count({name}) AS non_null, "
    f"count(*) - count({name}) AS missing, "
    f"CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count({name})) / count(*), 2) END "
    f"AS missing_pct FROM w"
    for name, kind in _wide_columns())

PRUNE_SPARSE_COLUMNS_SQL = f"WITH p AS ({NULL_PROFILE_SQL})" + """
SELECT column_name, CAST(missing AS DOUBLE) / (missing + non_null) AS missing_share,
       CASE WHEN CAST(missing AS DOUBLE) / (missing + non_null) >= 0.5 THEN 'high'
            WHEN CAST(missing AS DOUBLE) / (missing + non_null) >= 0.05 THEN 'moderate'
            ELSE 'low' END AS tier,
       CAST(missing AS DOUBLE) / (missing + non_null) < 0.05 AS kept
FROM p
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH n AS ({prep.NARROW_EXTRACT_SQL}),
c AS ({prep.CLEAN_EXTRACT_SQL}),
f AS ({prep.OUTLIER_FILTERED_EXTRACT_SQL}),
p AS ({prep.PREPARED_TABLE_SQL}),
l AS ({LATEST_SALE_PER_PARCEL_SQL})
SELECT 'properties' AS stage, count(*) AS rows FROM properties_2017
UNION ALL SELECT 'predictions', count(*) FROM predictions_2017
UNION ALL SELECT 'narrow_extract', count(*) FROM n
UNION ALL SELECT 'distinct_parcels', count(DISTINCT parcelid) FROM n
UNION ALL SELECT 'latest_with_ties', count(*) FROM l
UNION ALL SELECT 'complete_rows', count(*) FROM c
UNION ALL SELECT 'outlier_filtered', count(*) FROM f
UNION ALL SELECT 'error_over', count(*) FILTER (WHERE prediction_error > 0.3) FROM p
UNION ALL SELECT 'error_under', count(*) FILTER (WHERE prediction_error < -0.3) FROM p
UNION ALL SELECT 'coastal', count(*) FILTER (WHERE is_coastal) FROM p
UNION ALL SELECT 'in_zone', count(*) FILTER (WHERE in_zone) FROM p
"""
