"""The working extracts: property records joined to their sale transactions.

``narrow_extract`` is the nine-column population the analysis runs on:
located single-family 2017 sales.  ``wide_extract`` carries every property
attribute with its code descriptions and keeps each parcel's latest sale.
``candidate_sales`` is the located 2017 population before any land-use
filter, with the two descriptions the broader population filters use.

Filters are written on the raw columns so Catalyst pushes them into the
Parquet scans, and only the needed columns are read.  The sale/property
join is a plain equi-join on ``parcelid``: at scale Spark plans it as a
shuffle join, and adaptive execution splits a parcel with very many rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.functions.columns import any_of
from errorlens.operators.joins import check_many, join_dimension
from errorlens.sources.tables import LOOKUPS, PROPERTY_COLUMNS

def definition_key(*parts) -> str:
    """Text identifying an extract definition, part of the key of its stored copies."""
    return "|".join(str(p) for p in parts)


NARROW_COLUMNS = (
    "transaction_id", "transactiondate", "parcelid", "fips", "latitude", "longitude",
    "taxvaluedollarcnt", "logerror", "bathroomcnt", "bedroomcnt",
    "calculatedfinishedsquarefeet",
)


NARROW_DEFINITION = definition_key(
    "narrow", 1, NARROW_COLUMNS, presets.SINGLE_FAMILY_CODE, presets.SALE_START, presets.SALE_END)


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def sales_in_window(predictions: DataFrame, start: str = presets.SALE_START,
                    end: str = presets.SALE_END) -> DataFrame:
    """Transactions dated from ``start`` to ``end`` inclusive."""
    return predictions.where(
        (F.col("transactiondate") >= F.lit(_date(start)))
        & (F.col("transactiondate") <= F.lit(_date(end)))
    )


def located(properties: DataFrame) -> DataFrame:
    """Property records with both coordinates present."""
    return properties.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def narrow_extract(properties: DataFrame, predictions: DataFrame,
                   land_use: int = presets.SINGLE_FAMILY_CODE,
                   start: str = presets.SALE_START, end: str = presets.SALE_END) -> DataFrame:
    """Located sales of one land use in a date window, with the analysis columns.

    Every matching (sale, property record) pair gives a row: a parcel with two
    records doubles its sales and a repeated sale row stays repeated.
    """
    sales = sales_in_window(predictions, start, end).select(
        F.col("id").alias("transaction_id"), "transactiondate", "parcelid", "logerror")
    homes = located(properties).where(F.col("propertylandusetypeid") == F.lit(land_use)).select(
        "parcelid", "fips", "latitude", "longitude", "taxvaluedollarcnt",
        "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet")
    return sales.join(homes, "parcelid", "inner").select(*NARROW_COLUMNS)


def candidate_sales(properties: DataFrame, predictions: DataFrame,
                    land_use_lookup: DataFrame, style_lookup: DataFrame,
                    start: str = presets.SALE_START, end: str = presets.SALE_END) -> DataFrame:
    """Located sales in the window with land-use and style descriptions attached."""
    sales = sales_in_window(predictions, start, end).select(
        F.col("id").alias("transaction_id"), "parcelid", "transactiondate")
    homes = located(properties).select(
        "parcelid", "propertylandusetypeid", "architecturalstyletypeid")
    joined = sales.join(homes, "parcelid", "inner")
    joined = join_dimension(joined, land_use_lookup, "propertylandusetypeid")
    joined = join_dimension(joined, style_lookup, "architecturalstyletypeid")
    return joined.select("transaction_id", "parcelid", "transactiondate",
                         "propertylandusetypeid", "propertylandusedesc",
                         "architecturalstyledesc")


def matches_any_of(land_uses=presets.ANY_OF_LAND_USE, styles=presets.ANY_OF_STYLE):
    """Predicate of the broader population: any listed land use or style (exact text)."""
    return any_of({"propertylandusedesc": land_uses, "architecturalstyledesc": styles})


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows at each key's latest ``order`` value; rows tied at that value all stay.

    Computed as a grouped maximum joined back on (key, value) rather than a
    window, so a key holding a large share of the rows is aggregated
    map-side instead of being sorted inside one task.
    """
    latest = df.groupBy(key).agg(F.max(order).alias(order))
    return df.join(latest, [key, order], "left_semi").select(*df.columns)


def one_per_key(df: DataFrame, key: str, orders: list[str]) -> DataFrame:
    """Exactly one row per key: the greatest by ``orders`` (ties broken arbitrarily).

    ``max_by`` over a struct of the ordering columns is a partial aggregate,
    so a hot key is reduced map-side and never gathered into one task.
    """
    rest = [c for c in df.columns if c != key]
    ranked = F.struct(*[F.col(o) for o in orders])
    packed = F.struct(*[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max_by(packed, ranked).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


WIDE_LEAD = ("parcelid", "transactiondate", "property_id", "transaction_id")


def wide_extract(properties: DataFrame, predictions: DataFrame, lookups: dict[str, DataFrame],
                 parcel_list: DataFrame, start: str = presets.SALE_START,
                 end: str = presets.SALE_END,
                 land_use_desc: str = presets.SINGLE_FAMILY_DESC) -> DataFrame:
    """Every property attribute of located sales, with code descriptions.

    Sales in the window are joined to their property records, the seven code
    lookups are left-joined (land use becomes inner through its filter), the
    parcel list is left-joined as well (a parcel listed twice doubles its
    rows). Only sales at a parcel's latest date take part.  Columns:
    parcelid, transactiondate, property_id, transaction_id, the property
    attributes in file order, logerror, then the seven descriptions.
    """
    sales = sales_in_window(predictions, start, end).select(
        F.col("id").alias("transaction_id"), "parcelid", "transactiondate", "logerror")
    # Every kept record of a parcel meets all its sales, so its latest date can be found before the join.
    sales = latest_per_key(sales, "parcelid", "transactiondate")
    homes = located(properties).withColumnRenamed("id", "property_id")
    joined = sales.join(homes, "parcelid", "inner")
    check_many([lookups[name] for name in LOOKUPS])
    for name, (key, _) in LOOKUPS.items():
        joined = join_dimension(joined, lookups[name], key)
    joined = joined.where(F.col("propertylandusedesc") == F.lit(land_use_desc))
    joined = joined.join(parcel_list.select("parcelid"), "parcelid", "left")
    attributes = [n for n, _ in PROPERTY_COLUMNS if n not in ("id", "parcelid")]
    descriptions = [desc for _, desc in LOOKUPS.values()]
    return joined.select(*WIDE_LEAD, *attributes, "logerror", *descriptions)

