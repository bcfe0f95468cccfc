"""Declared schemas of the property-sale tables and a reader for them.

Every source is read with a declared ``StructType`` rather than an inferred
one, so a file with a missing or retyped column fails or reads as null
instead of silently changing the analysis.  Floating-point NaN is treated as
missing: doubles are read through ``nanvl(x, NULL)`` so that comparisons such
as ``x > 0.3`` never see NaN, which Spark orders above every number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

# Property records, one row per record, in file column order.
PROPERTY_COLUMNS = (
    ("id", _L), ("parcelid", _L), ("airconditioningtypeid", _L),
    ("architecturalstyletypeid", _L), ("basementsqft", _D), ("bathroomcnt", _D),
    ("bedroomcnt", _D), ("buildingclasstypeid", _L), ("buildingqualitytypeid", _L),
    ("calculatedbathnbr", _D), ("decktypeid", _L), ("finishedfloor1squarefeet", _D),
    ("calculatedfinishedsquarefeet", _D), ("finishedsquarefeet12", _D),
    ("finishedsquarefeet13", _D), ("finishedsquarefeet15", _D),
    ("finishedsquarefeet50", _D), ("finishedsquarefeet6", _D), ("fips", _D),
    ("fireplacecnt", _D), ("fullbathcnt", _D), ("garagecarcnt", _D),
    ("garagetotalsqft", _D), ("hashottuborspa", _S), ("heatingorsystemtypeid", _L),
    ("latitude", _D), ("longitude", _D), ("lotsizesquarefeet", _D), ("poolcnt", _D),
    ("poolsizesum", _D), ("pooltypeid10", _L), ("pooltypeid2", _L), ("pooltypeid7", _L),
    ("propertycountylandusecode", _S), ("propertylandusetypeid", _L),
    ("propertyzoningdesc", _S), ("rawcensustractandblock", _D), ("regionidcity", _L),
    ("regionidcounty", _L), ("regionidneighborhood", _L), ("regionidzip", _L),
    ("roomcnt", _D), ("storytypeid", _L), ("threequarterbathnbr", _D),
    ("typeconstructiontypeid", _L), ("unitcnt", _D), ("yardbuildingsqft17", _D),
    ("yardbuildingsqft26", _D), ("yearbuilt", _D), ("numberofstories", _D),
    ("fireplaceflag", _S), ("structuretaxvaluedollarcnt", _D), ("taxvaluedollarcnt", _D),
    ("assessmentyear", _D), ("landtaxvaluedollarcnt", _D), ("taxamount", _D),
    ("taxdelinquencyflag", _S), ("taxdelinquencyyear", _D), ("censustractandblock", _D),
)

# Sale transactions with the signed log error of the value prediction.
PREDICTION_COLUMNS = (
    ("id", _L), ("parcelid", _L), ("logerror", _D), ("transactiondate", T.DateType()),
)

# Code lookups: table name -> (id column, description column).
LOOKUPS = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}


def _struct(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


SCHEMAS = {
    "properties_2017": _struct(PROPERTY_COLUMNS),
    "predictions_2017": _struct(PREDICTION_COLUMNS),
    "unique_properties": _struct((("parcelid", _L),)),
}
SCHEMAS.update({name: _struct(((key, _L), (desc, _S))) for name, (key, desc) in LOOKUPS.items()})


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column, keeping names and order."""
    cols = [
        F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name)
        if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    return missing_as_null(df) if name in SCHEMAS else df


def absolute_source(base_dir: str) -> str:
    """A stable identity for a source folder, used to key stored results."""
    if "://" in base_dir:
        return base_dir.rstrip("/")
    return os.path.abspath(base_dir).rstrip("/")
