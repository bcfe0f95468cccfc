"""Statistics of the nearest points on a map, and of map cells with their neighbours."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from errorlens.operators.ranking import exclusive_prefix_sums

#: Cells of map level 0, in microdegrees; each level above doubles them, and the last is one cell.
#: Crowded maps have levels below 0, down to cells of a few microdegrees.
FINEST_CELL = 500
LEVELS = 14
LOWEST = -7


def _size(level) -> Column:
    """Width of a level's cells, in microdegrees."""
    return (F.lit(float(FINEST_CELL)) * F.pow(F.lit(2.0), level)).cast("long")


def _cell(level, lat="latitude", lon="longitude") -> tuple[Column, Column]:
    """The cell of a point on a level of the map."""
    size = _size(level)
    top = F.lit(LEVELS - 1) == level
    return tuple(F.when(top, F.lit(0)).otherwise(F.floor(F.col(c) / size)).cast("long") for c in (lat, lon))


def first_level(places: DataFrame, k: int, lat: str = "latitude", lon: str = "longitude") -> int:
    """The map level, 0 or below, at which even a crowded cell has only a few times k places."""
    most = places.groupBy(*_cell(F.lit(0), lat, lon)).count().agg(F.max("count")).first()[0] or 0
    return max(LOWEST, min(0, -math.ceil(math.log(max(most, 1) / (4 * k), 4))))


def nearest_mean(queries: DataFrame, points: DataFrame, member: str, value: str, k: int,
                 lat_weight: int, lon_weight: int, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Per distinct (member, place) of ``queries``: how many points are nearest, and their mean value.

    The nearest are all points of other members no farther away than the k-th
    nearest, so ties count; with fewer than k, all.  Distances compare by
    (lat_weight * dlat)**2 + (lon_weight * dlon)**2 in whole numbers.  Columns: the
    member, the place, ``neighbours`` and ``mean_value`` (null without any).

    A query first finds the smallest map cell around it that holds at least k
    points of others.  That bounds the distance of the k-th, and all cells within
    that distance are then searched.  Cells are finer where the map is crowded, so
    the points that a query meets don't grow with the table.  Points at one place
    are one row from the start, so neither crowded places nor repeated rows
    multiply the work.
    """
    places = points.groupBy(lat, lon).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    own = points.groupBy(member, lat, lon).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    levels = F.explode(F.sequence(F.lit(first_level(places, k, lat, lon)), F.lit(LEVELS - 1))).alias("level")
    celled = lambda df: df.select("*", levels).withColumns(dict(zip(("lat_cell", "lon_cell"), _cell(F.col("level"), lat, lon))))
    cell = ["level", "lat_cell", "lon_cell"]
    leveled = celled(places)
    counts = leveled.groupBy(*cell).agg(F.sum("n").alias("held"))
    asked = queries.select(member, lat, lon).distinct().join(
        own.groupBy(member).agg(F.sum("n").alias("own")), member, "left").na.fill(0, ["own"])
    found = (celled(asked).join(counts, cell).where((F.col("held") >= k + F.col("own")) | (F.col("level") == LEVELS - 1))
             .groupBy(member, lat, lon).agg(F.min("level").alias("level")))

    # Coarse cells hold most points, so a level takes part only where a query needs it.
    needed = [r["level"] for r in found.select("level").distinct().collect()]
    leveled = leveled.where(F.col("level").isin(needed))

    # The farthest corner of that cell bounds the distance of the k-th nearest.
    size = _size(F.col("level"))
    far = lambda c, weight: F.lit(weight) * F.greatest(F.pmod(F.col(c), size), size - F.pmod(F.col(c), size))
    reach = F.sqrt((far(lat, lat_weight) * far(lat, lat_weight) + far(lon, lon_weight) * far(lon, lon_weight)).cast("double"))
    top = F.col("level") == LEVELS - 1
    around = lambda c, weight: F.when(top, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(
        F.floor((F.col(c) - F.col("reach") / weight - 1) / size).cast("long"),
        F.floor((F.col(c) + F.col("reach") / weight + 1) / size).cast("long")))
    searched = (found.withColumn("reach", reach)
                .withColumn("lat_cell", F.explode(around(lat, lat_weight)))
                .withColumn("lon_cell", F.explode(around(lon, lon_weight))))
    name = lambda df: df.withColumnsRenamed({lat: "p_lat", lon: "p_lon"})
    away = lambda c, p, weight: F.lit(weight) * (F.col(c).cast("long") - F.col(p).cast("long"))
    ways = away(lat, "p_lat", lat_weight), away(lon, "p_lon", lon_weight)
    # Only a search of the whole map meets places so far apart that a long can't hold the square.
    wide = [w.cast("decimal(18,0)") for w in ways]
    distance = F.when(top, (wide[0] * wide[0] + wide[1] * wide[1]).cast("decimal(38,0)")).otherwise(
        (ways[0] * ways[0] + ways[1] * ways[1]).cast("decimal(38,0)"))
    query = [member, lat, lon]
    pairs = searched.join(name(leveled), cell).where(top | (distance <= F.col("reach") * F.col("reach") * 1.000001 + 1))
    pairs = pairs.select(*query, distance.alias("distance"), "n", "total")
    # The query's own points are taken away again, at their distance.
    near = lambda c, p, weight: F.abs(F.col(c) - F.col(p)) <= reach / weight + 1
    mine = found.join(name(own), member).where(
        top | near(lat, "p_lat", lat_weight) & near(lon, "p_lon", lon_weight)).where(top | (distance <= reach * reach * 1.000001 + 1)).select(
        *query, distance.alias("distance"), (-F.col("n")).alias("n"), (-F.col("total")).alias("total"))
    rings = pairs.unionByName(mine).groupBy(*query, "distance").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
    before = Window.partitionBy(*query).orderBy("distance").rowsBetween(Window.unboundedPreceding, -1)
    nearest = (rings.withColumn("closer", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("closer") < k)
               .groupBy(*query).agg(F.sum("n").alias("neighbours"), F.sum("total").alias("total")))
    return asked.drop("own").join(nearest, query, "left").select(
        *query, F.coalesce("neighbours", F.lit(0)).alias("neighbours"), (F.col("total") / F.col("neighbours")).alias("mean_value"))


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Probability of a standard normal value at least as far from 0 as z."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)), na_action="ignore").astype("float64")


def hot_spots(df: DataFrame, width: int, target: str, rate: float = 0.05,
              lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Map cells where the target, averaged with the eight cells around, departs from the overall mean.

    z compares a block of cells with a draw of as many rows from all rows without
    replacement.  Cells are 'hot' or 'cold' where the share of false finds stays
    within ``rate`` (Benjamini-Hochberg), else 'none'.  Rows are first reduced to
    cells, and only cells meet their neighbours.
    """
    n, mean, deviation = df.agg(F.count(target), F.avg(target), F.stddev_pop(target)).first()
    if not n:
        mean = deviation = 0.0
    cells = df.where(F.col(target).isNotNull()).groupBy(
        F.floor(F.col(lat) / width).cast("long").alias("lat_cell"),
        F.floor(F.col(lon) / width).cast("long").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(target) - F.lit(mean)).alias("excess"))
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    blocks = (cells.select("*", F.explode(steps).alias("step"))
              .groupBy((F.col("lat_cell") + F.col("step.a")).alias("lat_cell"), (F.col("lon_cell") + F.col("step.b")).alias("lon_cell"))
              .agg(F.sum("n").alias("sales"), F.sum("excess").alias("excess"))
              .join(cells.select("lat_cell", "lon_cell"), ["lat_cell", "lon_cell"], "left_semi"))
    spread = F.lit(deviation) * F.sqrt((F.lit(n) - F.col("sales")) / (F.col("sales") * F.lit(float(n - 1))))
    scored = (blocks.withColumn("z", F.when((F.lit(deviation) > 0) & (F.col("sales") < n), F.col("excess") / F.col("sales") / spread))
              .withColumn("p", two_sided_p("z")).persist())
    tested = scored.where("p is not null").groupBy("p").agg(F.count(F.lit(1)).alias("w"))
    ranked = exclusive_prefix_sums(tested, [], "p", ["w"])
    limit = ranked.where(F.col("p") <= rate * (F.col("w_below") + F.col("w")) / F.lit(max(scored.where("p is not null").count(), 1))
                         ).agg(F.max("p")).first()[0]
    found = F.col("p") <= F.lit(limit).cast("double")
    return scored.select("lat_cell", "lon_cell", "sales", (F.lit(mean) + F.col("excess") / F.col("sales")).alias("mean_error"), "z",
                         F.when(found & (F.col("z") > 0), "hot").when(found & (F.col("z") < 0), "cold").otherwise("none").alias("spot"))
