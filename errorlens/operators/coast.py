"""Coastlines read off a map of homes: the westmost of each band, and open water around the land."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from errorlens.functions.columns import snap_to_grid
from errorlens.operators.geo import extent
from errorlens.operators.joins import maybe_broadcast
from errorlens.presets import Grid

#: Turns in a row and a column that water takes between two looks at how far it has come.
TURNS = 3


def westmost_members(df: DataFrame, member: str, grid: Grid, most: int, lat_cell_max: int | None = None,
                     lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``lat_cell`` and ``is_coastal``: fewer than ``most`` other members lie further west in the band.

    Members at equal longitude count alike, and repeating a row changes nothing.
    A band's first ``most + 1`` members decide about all of its rows, so each task
    passes on no more than those of a band, and no band is sorted as a whole.
    """
    rows = df.withColumn("lat_cell", snap_to_grid(lat, grid))
    least = rows.groupBy("lat_cell", member).agg(F.min(lon).alias("_lon"))
    order = Window.partitionBy("lat_cell").orderBy("_lon", member)
    first = (least.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most + 1)
             .groupBy("lat_cell").agg(F.collect_list(F.struct("_lon", member)).alias("_first")))
    west = F.size(F.filter("_first", lambda x: (x["_lon"] < F.col(lon)) & (x[member] != F.col(member))))
    coastal = west < most
    if lat_cell_max is not None:
        coastal = coastal & (F.col("lat_cell") <= lat_cell_max)
    return rows.join(maybe_broadcast(first), "lat_cell", "left").select(
        *df.columns, "lat_cell", F.coalesce(coastal, F.lit(False)).alias("is_coastal"))


def land_cells(df: DataFrame, width: int, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """The map cells of ``width`` microdegrees that hold any row with both coordinates."""
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.floor(F.col(lat) / width).cast("long").alias("lat_cell"),
        F.floor(F.col(lon) / width).cast("long").alias("lon_cell")).distinct()


def sea_cells(land: DataFrame) -> DataFrame:
    """Cells of open water: those that the map's south-west corner reaches without crossing land.

    The map is the smallest rectangle around the land.  Water spreads over cells
    that share an edge; it takes a whole row or column of free cells at once, so
    the number of rounds is the number of turns around the land and not its size.
    No cell is water if the corner is land or the map is empty.  Tasks hold single
    rows or columns of the map.
    """
    spark = land.sparkSession
    box = extent(land, "lat_cell", "lon_cell")
    if box["lat_min"] is None:
        return land.limit(0)
    width = box["lon_max"] - box["lon_min"] + 1
    cells = spark.range((box["lat_max"] - box["lat_min"] + 1) * width).select(
        (F.floor(F.col("id") / width) + box["lat_min"]).alias("lat_cell"),
        (F.col("id") % width + box["lon_min"]).alias("lon_cell"))
    corner = (F.col("lat_cell") == box["lat_min"]) & (F.col("lon_cell") == box["lon_min"])
    place = {"_row": F.row_number().over(Window.partitionBy("lat_cell").orderBy("lon_cell")),
             "_column": F.row_number().over(Window.partitionBy("lon_cell").orderBy("lat_cell"))}
    water = cells.join(land, ["lat_cell", "lon_cell"], "left_anti").select(
        "lat_cell", "lon_cell", (F.col("lon_cell") - place["_row"]).alias("_row"),
        (F.col("lat_cell") - place["_column"]).alias("_column"), corner.alias("_sea")).persist(StorageLevel.MEMORY_AND_DISK)
    runs = [Window.partitionBy("lat_cell", "_row"), Window.partitionBy("lon_cell", "_column")]
    reached, before = water.where("_sea").count(), 0
    while reached > before:
        wider = water
        for run in runs * TURNS:
            wider = wider.withColumn("_sea", F.max("_sea").over(run))
        wider = wider.persist(StorageLevel.MEMORY_AND_DISK)
        reached, before = wider.where("_sea").count(), reached
        water.unpersist()
        water = wider
    return water.where("_sea").select("lat_cell", "lon_cell")


def shore_flags(df: DataFrame, sea: DataFrame, width: int, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``sea_west``, ``sea_south``, ``sea_east``, ``sea_north`` and ``by_the_sea`` from the cells next to a row's own."""
    sides = {"sea_west": (0, 1), "sea_south": (1, 0), "sea_east": (0, -1), "sea_north": (-1, 0)}
    near = sea.select(F.explode(F.array(*[
        F.struct((F.col("lat_cell") + up).alias("_lat_cell"), (F.col("lon_cell") + right).alias("_lon_cell"), F.lit(side).alias("side"))
        for side, (up, right) in sides.items()])).alias("c")).select("c.*")
    flags = near.groupBy("_lat_cell", "_lon_cell").agg(*[F.bool_or(F.col("side") == side).alias(side) for side in sides])
    cells = {"_lat_cell": F.floor(F.col(lat) / width).cast("long"), "_lon_cell": F.floor(F.col(lon) / width).cast("long")}
    flag = {side: F.coalesce(F.col(side), F.lit(False)) for side in sides}
    return (df.withColumns(cells).join(maybe_broadcast(flags), ["_lat_cell", "_lon_cell"], "left")
            .select(*df.columns, *[c.alias(side) for side, c in flag.items()])
            .withColumn("by_the_sea", F.expr(" or ".join(sides))))
