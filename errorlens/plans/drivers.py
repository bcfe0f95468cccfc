"""Where prediction errors come from: property attributes, cities by cost, and zones on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from errorlens import presets
from errorlens.operators.geo import grid_counts, strongest_boxes
from errorlens.operators.outliers import quartiles
from errorlens.operators.quantiles import exact_quantiles
from errorlens.operators.ranking import exclusive_prefix_sums
from errorlens.operators.regression import LinearFit, linear_prediction, tweedie_fits
from errorlens.plans import preparation as prep
from errorlens.plans.audit import wide, wide_rows
from errorlens.plans.workspace import Workspace, workspace
from errorlens.sources import extract

#: Error zones are boxes of map cells this many microdegrees wide.
ZONE_CELL = 50_000
MAX_ZONES = 5
ZONE_SCHEMA = ("zone int, lat_low long, lat_high long, lon_low long, lon_high long, over_rows long, under_rows long, "
               "score double, train_mean_error double, validate_mean_error double")

NOT_ATTRIBUTES = ("parcelid", "transactiondate", "logerror", "property_id", "transaction_id")


def explained_share(df: DataFrame, columns: list[str], target: str, bins: int = 10) -> DataFrame:
    """Per column: groups, and the share of the target's variance between them.

    Values of double columns are grouped into ``bins`` by rank, where equal
    values share a bin; other values and nulls are groups of their own.
    ``adjusted`` allows for the number of groups.  Rows are first reduced to
    distinct values with their counts and sums, so one frequent value is one row.
    """
    known = df.where(F.col(target).isNotNull())
    n, mean, variance = known.agg(F.count(F.lit(1)), F.avg(target), F.var_pop(target)).first()
    numeric = {name for name, kind in df.dtypes if kind == "double"}
    values = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        (F.lit(None) if c in numeric else F.col(f"`{c}`")).cast("string").alias("text"),
        (F.col(f"`{c}`") if c in numeric else F.lit(None)).cast("double").alias("number"))
        for c in columns])).alias("_v")
    counted = (known.select((F.col(target) - F.lit(mean)).alias("_dev"), values)
               .groupBy("_v.column_name", "_v.text", "_v.number")
               .agg(F.count(F.lit(1)).alias("w"), F.sum("_dev").alias("dev")))
    numbers = counted.where(F.col("number").isNotNull())
    sizes = numbers.groupBy("column_name").agg(F.sum("w").alias("m"))
    binned = exclusive_prefix_sums(numbers, ["column_name"], "number", ["w"]).join(
        sizes, "column_name").select(
        "column_name", F.floor(F.lit(bins) * F.col("w_below") / F.col("m")).cast("string").alias("text"),
        "w", "dev")
    groups = (counted.where(F.col("number").isNull()).select("column_name", "text", "w", "dev")
              .unionByName(binned).groupBy("column_name", "text")
              .agg(F.sum("w").alias("w"), F.sum("dev").alias("dev")))
    figures = groups.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("dev") * F.col("dev") / F.col("w")).alias("between"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    share = F.try_divide("between", F.lit(n * (variance or 0.0)))
    explained = F.when(share > 1, 1.0).otherwise(share)  # rounding may pass 1 by a digit
    return (names.join(F.broadcast(figures), "column_name", "left")
            .select("column_name", F.coalesce("groups", F.lit(0)).alias("groups"), explained.alias("explained"))
            .withColumn("adjusted", 1 - (1 - F.col("explained")) * F.try_divide(
                F.lit(float(n - 1)), (F.lit(n) - F.col("groups")).cast("double"))))


def error_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the prediction error each property attribute explains."""
    rows = wide(workspace(spark, base_dir))
    return explained_share(rows, [c for c in rows.columns if c not in NOT_ATTRIBUTES], "logerror")


def cost_tiers(sales: DataFrame) -> DataFrame:
    """Per city: sales, mean value, tier (a third of the cities each) and mean error."""
    cities = sales.where("regionidcity is not null and taxvaluedollarcnt is not null").groupBy(
        "regionidcity").agg(F.count(F.lit(1)).alias("sales"), F.avg("taxvaluedollarcnt").alias("mean_value"),
                            F.avg("logerror").alias("mean_error"))
    ranked = exclusive_prefix_sums(
        cities.select("*", F.lit(1).alias("w"), F.struct("mean_value", "regionidcity").alias("_order")),
        [], "_order", ["w"], bucket_by="mean_value")
    cheaper = F.min("w_below").over(Window.partitionBy("mean_value"))  # equal means share a tier
    third = F.floor(3 * cheaper / F.lit(cities.count()))
    return ranked.select("regionidcity", "sales", "mean_value", F.when(third == 0, "low").when(third == 1, "medium")
                         .otherwise("high").alias("tier"), "mean_error")


def with_cost_tier(sales: DataFrame) -> DataFrame:
    """Every sale with the cost tier of its city, null where the city is unknown."""
    return sales.join(cost_tiers(sales).select("regionidcity", "tier"), "regionidcity", "left")


def city_cost_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities of low, medium and high cost by the average value of their sold homes."""
    return cost_tiers(wide(workspace(spark, base_dir)))


def error_zones(rows: DataFrame, threshold: float = presets.TAIL_THRESHOLD) -> DataFrame:
    """Map boxes where large positive errors most outweigh large negative ones.

    A box scores its share of all errors above ``threshold`` less its share of
    those below ``-threshold``, on train rows; a share of none is 0.  Validation
    rows confirm the zones with their mean error.  Only the cells that hold large
    errors reach the Spark driver, and their number is bounded by the mapped area.
    """
    error, train = F.col(presets.TARGET), F.col("split") == "train"
    tails = {"over": error > threshold, "under": error < -threshold}
    cells = grid_counts(rows.where(train & (tails["over"] | tails["under"])), ZONE_CELL, tails).collect()
    over, under = (sum(c[tail] for c in cells) for tail in tails)
    boxes = strongest_boxes([(c["lat_cell"], c["lon_cell"], c["over"] * max(under, 1) - c["under"] * max(over, 1))
                             for c in cells], MAX_ZONES)
    bounds = [(a * ZONE_CELL, (b + 1) * ZONE_CELL, c * ZONE_CELL, (d + 1) * ZONE_CELL) for a, b, c, d in boxes]
    if not bounds:
        return rows.sparkSession.createDataFrame([], ZONE_SCHEMA)
    means = []
    for lat_low, lat_high, lon_low, lon_high in bounds:
        inside = ((F.col("latitude") >= lat_low) & (F.col("latitude") < lat_high)
                  & (F.col("longitude") >= lon_low) & (F.col("longitude") < lon_high))
        means += [F.avg(F.when(inside & (F.col("split") == split), error)) for split in ("train", "validate")]
    found = list(rows.agg(*means).first())
    out = []
    for i, (a, b, c, d) in enumerate(boxes):
        own = [x for x in cells if a <= x["lat_cell"] <= b and c <= x["lon_cell"] <= d]
        n_over, n_under = (sum(x[tail] for x in own) for tail in tails)
        score = n_over / max(over, 1) - n_under / max(under, 1)
        out.append((i + 1, *bounds[i], n_over, n_under, score, *found[2 * i : 2 * i + 2]))
    return rows.sparkSession.createDataFrame(out, ZONE_SCHEMA)


def find_error_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five map boxes of too high predictions, chosen on train sales and confirmed on validation sales."""
    return error_zones(prep.dataset(workspace(spark, base_dir)))


VALUE_ATTRIBUTES = ("lotsizesquarefeet", "calculatedfinishedsquarefeet", "bathroomcnt", "bedroomcnt")


def value_model(ws: Workspace) -> tuple[DataFrame, LinearFit]:
    """Sales with the logarithms of what a home offers, and a gamma regression of its value on them."""
    def build():
        wanted = F.col("taxvaluedollarcnt") > 0
        for c in VALUE_ATTRIBUTES:
            wanted = wanted & (F.col(c) >= 0)
        sales = ws.keep(wide_rows(ws).where(wanted).select(
            "transaction_id", "property_id", F.col("taxvaluedollarcnt").alias("home_value"), "logerror",
            *[F.log1p(c).alias(c) for c in VALUE_ATTRIBUTES]))
        return sales, tweedie_fits(sales, VALUE_ATTRIBUTES, "home_value", [(2, 0.0)])[0]

    return ws.stage("value_model", build)


def home_value_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """What goes with home value: the weights of the logarithms of lot, area, baths and beds."""
    fit = value_model(workspace(spark, base_dir))[1]
    return spark.createDataFrame([("intercept", float(fit.intercept)), *zip(VALUE_ATTRIBUTES, map(float, fit.coef))],
                                 "term string, coefficient double")


def high_value_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Homes worth far more than their lot, area, beds and baths suggest.

    The bound lies 1.5 interquartile ranges above the upper quartile of the
    logarithm of value over expected value.
    """
    ws = workspace(spark, base_dir)
    sales, fit = value_model(ws)
    expected = F.exp(linear_prediction(fit, VALUE_ATTRIBUTES))
    rated = ws.persisted("rated_homes", lambda: sales.withColumn("expected_value", expected).withColumn(
        "value_ratio", F.col("home_value") / F.col("expected_value")).withColumn("_log_ratio", F.log("value_ratio")))
    q1, q3 = ws.stage("value_ratio_quartiles", lambda: quartiles(rated, "_log_ratio"))
    high = F.lit(None).cast("boolean") if q1 is None else F.col("_log_ratio") > q3 + presets.OUTLIER_K * (q3 - q1)
    return rated.select("transaction_id", "property_id", "home_value", "expected_value", "value_ratio",
                        high.alias("is_high_value"), "logerror")


DRIFT_SCHEMA = "month date, sales bigint, mean_error double, median_error double, shift double, drifted boolean"


def month_shifts(sales: DataFrame, known_year: int, level: float = 1.358) -> DataFrame:
    """Per month of ``sales`` (transactiondate, logerror): its errors against those of the known year's other months.

    ``shift`` is the greatest distance between the two distributions, ``drifted``
    whether it is significant at the 5 % level.  Rows are first reduced to
    distinct errors with a count for each month, and only figures of months reach
    the Spark driver.
    """
    spark = sales.sparkSession
    rows = sales.where("logerror is not null").select(F.trunc("transactiondate", "month").alias("month"), "logerror")
    months = {r["month"]: r for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean")).collect()}
    if not months:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    medians = {r["month"]: r["quantile"] for r in exact_quantiles(rows, ["logerror"], [0.5], ["month"]).collect()}
    order = sorted(months)
    names = {m: f"m{i}" for i, m in enumerate(order)}
    known = [m for m in order if m.year == known_year]
    year = sum(months[m]["n"] for m in known)
    counts = rows.groupBy("logerror").agg(
        *[F.count_if(F.col("month") == F.lit(m)).alias(c) for m, c in names.items()],
        F.count_if(F.year("month") == known_year).alias("year"))
    ranked = exclusive_prefix_sums(counts, [], "logerror", [*names.values(), "year"])
    reached = lambda c: F.col(f"{c}_below") + F.col(c)
    others = {m: year - (months[m]["n"] if m in known else 0) for m in order}
    gaps = [F.max(F.abs(reached(names[m]) / months[m]["n"]
                        - (reached("year") - (reached(names[m]) if m in known else 0)) / others[m])).alias(names[m])
            for m in order if others[m]]
    shifts = ranked.agg(*gaps).first().asDict() if gaps else {}
    out = []
    for m in order:
        n, k, shift = months[m]["n"], others[m], shifts.get(names[m])
        drifted = None if shift is None else shift > level * (1 / n + 1 / k) ** 0.5
        out.append((m, n, months[m]["mean"], medians[m], shift, drifted))
    return spark.createDataFrame(out, DRIFT_SCHEMA)


def monthly_error_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each month's prediction errors depart from those of 2017."""
    ws = workspace(spark, base_dir)
    sales = ws.persisted("sales_of_all_years", lambda: extract.narrow_extract(
        ws.table("properties_2017"), ws.table("predictions_2017"), start="1000-01-01", end="9999-12-31"))
    return month_shifts(sales, int(presets.SALE_START[:4]))
