"""Location features: coastal-edge flags, preset zones, band extremes, grid sweeps.

A row is on the western edge of its latitude band when its longitude equals
the band's minimum longitude, and on the southern edge of its longitude band
when its latitude equals that band's minimum latitude.  Bands are integer
grid cells (:func:`errorlens.functions.snap_to_grid`).

The band minima are grouped aggregates (partial aggregation map-side, a tiny
shuffle) joined back to the rows.  The number of bands is bounded by the
data's extent divided by the cell width, measured once with a min/max
aggregate; when that bound is within the broadcast limit the minima are
broadcast and the join back needs no shuffle of the rows at all.  A window
partitioned by band would instead send every row of a dense band to a
single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errorlens.functions.columns import in_any_box, in_box, snap_to_grid
from errorlens.operators.joins import maybe_broadcast
from errorlens.presets import Grid


def extent(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> dict:
    """Minimum and maximum of both coordinates (one small aggregate)."""
    row = df.agg(F.min(lat).alias("lat_min"), F.max(lat).alias("lat_max"),
                 F.min(lon).alias("lon_min"), F.max(lon).alias("lon_max")).collect()[0]
    return row.asDict()


def _cell_bound(low, high, divisor: float, scale: float) -> int:
    """Upper bound on the number of distinct cells between two coordinates."""
    if low is None or high is None:
        return 1
    return int(math.floor(high / divisor * scale) - math.floor(low / divisor * scale)) + 3


def band_minima(df: DataFrame, grid: Grid, lat: str = "latitude", lon: str = "longitude") -> tuple[DataFrame, DataFrame]:
    """The least longitude of each latitude band, and the least latitude of each longitude band."""
    return (df.groupBy(snap_to_grid(lat, grid).alias("lat_cell")).agg(F.min(lon).alias("_band_min_lon")),
            df.groupBy(snap_to_grid(lon, grid).alias("lon_cell")).agg(F.min(lat).alias("_band_min_lat")))


def edge_flags(df: DataFrame, grid: Grid, lat_cell_max: int | None = None,
               lon_cell_min: int | None = None, lat: str = "latitude",
               lon: str = "longitude", keep_cells: bool = False,
               keep_parts: bool = False, box: dict | None = None,
               reference: DataFrame | None = None,
               minima: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Add ``is_coastal``: westmost in its latitude band and southmost in its longitude band.

    ``lat_cell_max`` bounds the latitude band (band cell at most this value) and
    ``lon_cell_min`` the longitude band (cell at least this value); ``None``
    means unbounded.  Minima are over all rows of ``df`` and ties all count.
    With ``reference`` the minima are those of its rows instead, and rows of
    ``df`` at or beyond them are on the edge; bands without any have no edge.
    ``minima`` gives such minima as they come from ``band_minima``.
    ``keep_cells`` keeps ``lat_cell``/``lon_cell``; ``keep_parts`` keeps the
    partial flags ``is_coastal_horizontal`` and ``is_coastal_vertical``.
    The input is read several times, so callers should persist it.
    """
    lat_bands = lon_bands = None  # measured before a broadcast
    if minima is None:
        source = df if reference is None else reference
        box = box or extent(source, lat, lon)
        lat_bands = _cell_bound(box["lat_min"], box["lat_max"], grid.divisor, grid.scale)
        lon_bands = _cell_bound(box["lon_min"], box["lon_max"], grid.divisor, grid.scale)
        minima = band_minima(source, grid, lat, lon)
    west, south = minima
    cells = df.withColumns({"lat_cell": snap_to_grid(lat, grid), "lon_cell": snap_to_grid(lon, grid)})
    joined = (cells.join(maybe_broadcast(west, rows=lat_bands), "lat_cell", "left")
                   .join(maybe_broadcast(south, rows=lon_bands), "lon_cell", "left"))
    horizontal = F.col(lon) <= F.col("_band_min_lon")
    if lat_cell_max is not None:
        horizontal = horizontal & (F.col("lat_cell") <= F.lit(lat_cell_max))
    vertical = F.col(lat) <= F.col("_band_min_lat")
    if lon_cell_min is not None:
        vertical = vertical & (F.col("lon_cell") >= F.lit(lon_cell_min))
    out = joined.withColumns({
        "is_coastal_horizontal": F.coalesce(horizontal, F.lit(False)),
        "is_coastal_vertical": F.coalesce(vertical, F.lit(False)),
    }).withColumn("is_coastal", F.col("is_coastal_horizontal") & F.col("is_coastal_vertical"))
    keep = list(df.columns)
    if keep_cells:
        keep += ["lat_cell", "lon_cell"]
    if keep_parts:
        keep += ["is_coastal_horizontal", "is_coastal_vertical"]
    return out.select(*keep, "is_coastal")


def zone_flag(df: DataFrame, zones: Sequence[tuple], coastal: str = "is_coastal",
              lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``in_zone``: coastal, or strictly inside any of the zones."""
    return df.withColumn("in_zone", F.col(coastal) | in_any_box(lat, lon, zones))


def zone_profile(df: DataFrame, zones: Sequence[tuple], target: str,
                 lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows and mean target inside each zone, on the coastal edge and outside all.

    One scan with a conditional count and mean per zone; a row inside two
    overlapping zones counts in both.
    """
    groups = [(name, in_box(lat, lon, a, b, c, d)) for name, a, b, c, d in zones]
    groups += [("coastal", F.col("is_coastal")), ("outside", ~F.col("in_zone"))]
    aggs = []
    for i, (_, cond) in enumerate(groups):
        aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"n{i}"),
                 F.avg(F.when(cond, F.col(target))).alias(f"m{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("zone"), F.col(f"n{i}").alias("rows"),
                 F.col(f"m{i}").alias("mean_error"))
        for i, (name, _) in enumerate(groups)
    ])).alias("_z")
    return wide.select(rows).select("_z.zone", "_z.rows", "_z.mean_error")


def band_extremes(df: DataFrame, grid: Grid, lat: str = "latitude",
                  lon: str = "longitude") -> DataFrame:
    """Per band: rows, the extreme (minimum) coordinate and rows at the extreme.

    Latitude bands report their minimum longitude, longitude bands their
    minimum latitude.  Two aggregations and no join: first (band, value)
    counts, then per band the minimum value and, with ``min_by``, the count
    carried by that minimum.
    """
    def one_axis(axis: str, cell_of: str, value: str) -> DataFrame:
        counted = df.where(F.col(cell_of).isNotNull() & F.col(value).isNotNull()).groupBy(
            snap_to_grid(cell_of, grid).alias("cell"), F.col(value).alias("value")
        ).agg(F.count(F.lit(1)).alias("c"))
        return counted.groupBy("cell").agg(
            F.sum("c").alias("rows"),
            F.min("value").cast("long").alias("extreme"),
            F.min_by("c", "value").alias("extreme_rows"),
        ).select(F.lit(axis).alias("axis"), "cell", "rows", "extreme", "extreme_rows")

    return one_axis("latitude", lat, lon).unionByName(one_axis("longitude", lon, lat))


def grid_sweep(df: DataFrame, multipliers: Sequence[int], digits: int, lat_limit: int,
               lon_limit: int, target: str, lat: str = "latitude",
               lon: str = "longitude") -> DataFrame:
    """Edge-flag counts and mean target for several grid sizes in one job.

    For multiplier m the cells are rint(x / (m*1e6) * 10**digits); the
    horizontal flag needs m*lat_cell <= lat_limit and the vertical one
    m*lon_cell >= lon_limit.  Rows are replicated once per multiplier and the
    per-(m, band) minima are joined back (broadcast when the extent-derived
    number of bands allows), then everything reduces to nine small groups.
    """
    box = extent(df, lat, lon)
    scale = float(10 ** digits)
    bound = sum(
        _cell_bound(box["lat_min"], box["lat_max"], m * 1e6, scale)
        + _cell_bound(box["lon_min"], box["lon_max"], m * 1e6, scale)
        for m in multipliers)
    rows = df.select(lat, lon, target).withColumn(
        "m", F.explode(F.array(*[F.lit(int(m)) for m in multipliers])))
    divisor = F.col("m").cast("double") * F.lit(1e6)
    rows = rows.withColumns({
        "lat_cell": F.rint(F.col(lat).cast("double") / divisor * F.lit(scale)).cast("long"),
        "lon_cell": F.rint(F.col(lon).cast("double") / divisor * F.lit(scale)).cast("long"),
    })
    west = rows.groupBy("m", "lat_cell").agg(F.min(lon).alias("_wmin"))
    south = rows.groupBy("m", "lon_cell").agg(F.min(lat).alias("_smin"))
    flagged = (rows.join(maybe_broadcast(west, rows=bound), ["m", "lat_cell"], "left")
                   .join(maybe_broadcast(south, rows=bound), ["m", "lon_cell"], "left"))
    h = F.coalesce((F.col(lon) == F.col("_wmin"))
                   & (F.col("m") * F.col("lat_cell") <= F.lit(lat_limit)), F.lit(False))
    v = F.coalesce((F.col(lat) == F.col("_smin"))
                   & (F.col("m") * F.col("lon_cell") >= F.lit(lon_limit)), F.lit(False))
    flagged = flagged.withColumns({"horizontal": h, "vertical": v, "combined": h & v})
    aggs = [F.count(F.lit(1)).alias("total")]
    names = ("horizontal", "vertical", "combined")
    for f in names:
        aggs += [F.count_if(F.col(f)).alias(f"{f}_n"),
                 F.avg(F.when(F.col(f), F.col(target))).alias(f"{f}_in"),
                 F.avg(F.when(~F.col(f), F.col(target))).alias(f"{f}_out")]
    per_m = flagged.groupBy("m").agg(*aggs)
    stacked = per_m.select("m", "total", F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"{f}_n").alias("n"),
                 F.col(f"{f}_in").alias("mi"), F.col(f"{f}_out").alias("mo"))
        for f in names])).alias("_f"))
    counted = stacked.select("m", "total", "_f.*")
    every = df.sparkSession.createDataFrame(
        [(int(m), f) for m in multipliers for f in names], "m int, flag string")
    return every.join(F.broadcast(counted), ["m", "flag"], "left").select(
        F.col("m").cast("int").alias("multiplier"), "flag",
        F.coalesce("n", F.lit(0)).alias("rows_flagged"),
        F.try_divide(F.col("n").cast("double"), F.col("total").cast("double")).alias("share_flagged"),
        F.col("mi").alias("mean_error_flagged"), F.col("mo").alias("mean_error_other"))


def grid_counts(df: DataFrame, width: int, counts: dict | None = None, target: str | None = None,
                by: Sequence[str] = (), lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows per map cell of ``width`` microdegrees (floor toward minus infinity).

    ``counts`` maps output names to predicates counted per cell, ``target``
    adds its mean as ``mean_error``, and ``by`` splits cells further (county,
    tail, flag or cluster).  One grouped aggregate, partial map-side.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
             for name, cond in (counts or {}).items()]
    if target:
        aggs.append(F.avg(target).alias("mean_error"))
    return df.groupBy(
        *by,
        F.floor(F.col(lat) / F.lit(width)).cast("long").alias("lat_cell"),
        F.floor(F.col(lon) / F.lit(width)).cast("long").alias("lon_cell"),
    ).agg(*aggs)


def strongest_boxes(cells: Sequence[tuple[int, int, int]], most: int) -> list[tuple[int, int, int, int]]:
    """Up to ``most`` boxes of whole map cells that share no cell, strongest first.

    ``cells`` has (lat_cell, lon_cell, weight) with integer weights; cells not
    named weigh nothing.  Each box (lowest and highest lat_cell, lowest and
    highest lon_cell) has the greatest sum, above 0, among those that avoid
    the boxes before it.  Equal sums: fewest cells, then the lowest lat_low,
    lon_low and lat_high.  For each pair of latitudes one running minimum
    finds the best span of longitudes, so time grows with lats**2 * lons.
    """
    if not cells:
        return []
    lats, row = np.unique([c[0] for c in cells], return_inverse=True)
    lons, column = np.unique([c[1] for c in cells], return_inverse=True)
    taken = sum(abs(c[2]) for c in cells) + 1  # outweighs everything
    exact = np.int64 if taken * (len(lats) * len(lons) + 1) < 2 ** 62 else object
    grid = np.zeros((len(lats), len(lons)), exact)
    np.add.at(grid, (row, column), np.array([c[2] for c in cells], exact))
    boxes = []
    while len(boxes) < most:
        found = []
        for low in range(len(lats)):
            sums = np.cumsum(np.cumsum(grid[low:], axis=0), axis=1)
            before = np.concatenate([np.zeros((len(sums), 1), exact), sums[:, :-1]], axis=1)
            least = np.minimum.accumulate(before, axis=1)
            start = np.maximum.accumulate(np.where(before == least, np.arange(len(lons)), 0), axis=1)
            gain = sums - least
            best = gain.max()
            if best <= 0 or found and best < -found[0]:
                continue
            for high, last in zip(*np.nonzero(gain == best)):
                first = start[high, last]
                box = (int(lats[low]), int(lats[low + high]), int(lons[first]), int(lons[last]))
                size = (box[1] - box[0] + 1) * (box[3] - box[2] + 1)
                entry = (-int(best), size, box[0], box[2], box[1], box[3])
                found = min(found, entry) if found else entry
        if not found:
            break
        _, _, lat_low, lon_low, lat_high, lon_high = found
        boxes.append((lat_low, lat_high, lon_low, lon_high))
        grid[np.ix_((lats >= lat_low) & (lats <= lat_high), (lons >= lon_low) & (lons <= lon_high))] = -taken
    return boxes
