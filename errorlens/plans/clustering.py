"""Clustering jobs: k-means segments of the training sales and the models built on them.

Sales are clustered on scaled value, baths, beds, area and the coastal flag
(1 for coastal, scaled like the others with train statistics).  The cluster
whose mean prediction error lies furthest from the overall train mean
becomes an extra 0/1 model feature, and the sixteen-model suite is refitted
with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from errorlens import presets
from errorlens.operators.cluster import KMeansFit, fit_kmeans
from errorlens.operators.metrics import held_out_score
from errorlens.operators.scaling import fit_standardizer
from errorlens.plans import modeling, preparation as prep
from errorlens.plans.workspace import Workspace, workspace

CLUSTER_FEATURES = ("home_value_scaled", "baths_scaled", "beds_scaled",
                    "finished_area_scaled", "coastal_scaled")
REGRESSION_FEATURES = CLUSTER_FEATURES + ("in_chosen",)
VALUE_AREA_COAST = ("home_value_scaled", "finished_area_scaled", "is_coastal_scaled")


def coastal_scaler(ws: Workspace):
    """Train mean and deviation of the coastal flag counted as 1 for coastal."""
    def build():
        rows = prep.dataset(ws).withColumn("_coastal", F.col("is_coastal").cast("double"))
        return fit_standardizer(rows.where(F.col("split") == "train"), ["coastal"],
                                {"coastal": "_coastal"})

    return ws.stage("coastal_scaler", build)


def clustering_features(ws: Workspace, sales: DataFrame) -> DataFrame:
    """The five scaled clustering features of prepared-format sales, with train statistics."""
    numeric = prep.scaler(ws).subset(["home_value", "baths", "beds", "finished_area"])
    scaled = numeric.apply(sales.withColumn("_coastal", F.col("is_coastal").cast("double")))
    return coastal_scaler(ws).apply(scaled, sources={"coastal": "_coastal"}).drop("_coastal")


def cluster_inputs(ws: Workspace) -> DataFrame:
    """Every prepared sale with its split and the five scaled clustering features."""
    def build():
        rows = prep.dataset(ws).select(*prep.PREPARED_COLUMNS, "split")
        return clustering_features(ws, rows).select(
            "transaction_id", "split", presets.TARGET, *CLUSTER_FEATURES)

    return ws.persisted("cluster_inputs", build)


def assign_clusters(spark: SparkSession, base_dir: str, sales: DataFrame) -> DataFrame:
    """Assign new sales (prepared-table columns) to the fitted clusters of ``base_dir``.

    The sales are scaled with the stored train statistics and labelled with
    the stored centres; nothing is refitted.
    """
    ws = workspace(spark, base_dir)
    return kmeans_model(ws).assign(clustering_features(ws, sales))


def kmeans_model(ws: Workspace) -> KMeansFit:
    def build():
        train = cluster_inputs(ws).where(F.col("split") == "train")
        return fit_kmeans(train, CLUSTER_FEATURES, presets.KMEANS_K, presets.KMEANS_SEED,
                          presets.KMEANS_STARTS)

    return ws.stage("kmeans", build)


def clustered(ws: Workspace) -> DataFrame:
    return ws.persisted("clustered", lambda: kmeans_model(ws).assign(cluster_inputs(ws)))


def profile(ws: Workspace) -> DataFrame:
    def build():
        train = clustered(ws).where(F.col("split") == "train")
        overall = train.agg(F.avg(presets.TARGET)).collect()[0][0]
        per = train.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("train_rows"),
            *[F.avg(c).alias(c) for c in CLUSTER_FEATURES],
            F.avg(presets.TARGET).alias("mean_error")).collect()
        ranked = sorted(per, key=lambda r: (-abs(r["mean_error"] - overall), r["cluster"]))
        chosen = ranked[0]["cluster"] if ranked else None
        rows = [(r["cluster"], r["train_rows"], *[r[c] for c in CLUSTER_FEATURES],
                 r["mean_error"], r["cluster"] == chosen) for r in sorted(per, key=lambda r: r["cluster"])]
        schema = ("cluster int, train_rows bigint, "
                  + ", ".join(f"{c} double" for c in CLUSTER_FEATURES)
                  + ", mean_error double, chosen boolean")
        return ws.spark.createDataFrame(rows, schema), chosen

    return ws.stage("cluster_profile", build)


def membership(df: DataFrame, cluster_id: int, cluster: str = "cluster",
               name: str = "in_chosen") -> DataFrame:
    """Add a 0/1 feature marking rows of one cluster (left unscaled)."""
    return df.withColumn(name, (F.col(cluster) == F.lit(cluster_id)).cast("double"))


def regression_rows(ws: Workspace, cluster_id: int | None = None) -> DataFrame:
    """Clustered sales with the membership flag of ``cluster_id`` (default: the chosen one)."""
    return membership(clustered(ws), profile(ws)[1] if cluster_id is None else cluster_id)


def cluster_suite(ws: Workspace) -> modeling.Suite:
    return ws.stage("suite_cluster", lambda: modeling.fit_suite(
        regression_rows(ws), REGRESSION_FEATURES, modeling.split_baselines(ws)))


def coastal_only_suite(ws: Workspace) -> modeling.Suite:
    return ws.stage("suite_coastal_only", lambda: modeling.fit_suite(
        prep.dataset(ws), presets.SCALED_FEATURES[:5], modeling.split_baselines(ws), modeling.main_suite(ws)))


def _board(rows: DataFrame, suite: modeling.Suite) -> DataFrame:
    return modeling.model_board(modeling.predictions(rows, suite))


def cluster_board(ws: Workspace) -> DataFrame:
    return ws.stage("board_cluster", lambda: _board(regression_rows(ws), cluster_suite(ws)))


def coastal_only_board(ws: Workspace) -> DataFrame:
    return ws.stage("board_coastal_only",
                    lambda: _board(prep.dataset(ws), coastal_only_suite(ws)))


# --------------------------------------------------------------------------- jobs

def kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with its split, five scaled features and nearest of five train centres."""
    rows = clustered(workspace(spark, base_dir))
    return rows.select("transaction_id", "split", *CLUSTER_FEATURES, "cluster")


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster: train rows, centre, mean error and whether it becomes a feature."""
    return profile(workspace(spark, base_dir))[0]


def cluster_then_regress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the sixteen models on the clustering features plus the chosen-cluster flag."""
    return cluster_board(workspace(spark, base_dir))


def compare_feature_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen-model scores for three feature sets, with the best model of each."""
    ws = workspace(spark, base_dir)
    sets = [
        ("coastal_cluster", cluster_board(ws)),
        ("coastal_zone", modeling.main_board(ws)),
        ("coastal_only", coastal_only_board(ws)),
    ]
    out = None
    for name, board in sets:
        labelled = board.select(F.lit(name).alias("feature_set"), "*")
        out = labelled if out is None else out.unionByName(labelled)
    # The window ranks 16 score rows per feature set, never data rows.
    best = Window.partitionBy("feature_set").orderBy(
        F.col("validate_rmse").asc_nulls_last(), F.col("model").asc())
    return out.withColumn("best", F.row_number().over(best) == 1)


def value_area_coast_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five clusters of train sales on value, area and coast: size, centre and mean error."""
    train = prep.dataset(workspace(spark, base_dir)).where(F.col("split") == "train")
    fit = fit_kmeans(train, VALUE_AREA_COAST, presets.KMEANS_K, presets.KMEANS_SEED,
                     presets.KMEANS_STARTS)
    return fit.assign(train).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("train_rows"), *[F.avg(c).alias(c) for c in VALUE_AREA_COAST],
        F.avg(presets.TARGET).alias("mean_error"))


def cluster_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train sales per cluster and cell of a tenth of a deviation of value and area."""
    train = clustered(workspace(spark, base_dir)).where(F.col("split") == "train")
    cell = lambda c: F.floor(F.col(c) * 10).cast("long")
    return train.groupBy(cell("home_value_scaled").alias("value_cell"),
                         cell("finished_area_scaled").alias("area_cell"), "cluster").agg(
        F.count(F.lit(1)).alias("rows"))


def best_fitted(boards: list[tuple]) -> tuple:
    """The (feature_set, model, validate_rmse) of least error; near-equal ones by name."""
    least = min((b[2] for b in boards if b[2] is not None), default=None)
    close = boards if least is None else [
        b for b in boards if b[2] is not None and b[2] <= least * (1 + 1e-9)]
    return min(close, key=lambda b: b[:2])


def final_test_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted model of least validation error, judged once on the untouched test sales."""
    ws = workspace(spark, base_dir)
    fitted = [m for m in modeling.MODELS if m not in ("mean_bl", "median_bl")]
    scores = compare_feature_sets(spark, base_dir).where(F.col("model").isin(fitted))
    name, model, error = best_fitted(
        [tuple(r) for r in scores.select("feature_set", "model", "validate_rmse").collect()])
    rows, suite = {
        "coastal_cluster": lambda: (regression_rows(ws), cluster_suite(ws)),
        "coastal_zone": lambda: (prep.dataset(ws), modeling.main_suite(ws)),
        "coastal_only": lambda: (prep.dataset(ws), coastal_only_suite(ws)),
    }[name]()
    test = held_out_score(modeling.predictions(rows, suite, splits=("test",)), model).first()
    n, rmse, r2, baseline = test[1:] if test else (0, None, None, None)
    return spark.createDataFrame(
        [(name, model, error, n, rmse, r2, baseline, rmse < baseline if test else None)],
        "feature_set string, model string, validate_rmse double, test_rows bigint, test_rmse double, "
        "test_r2 double, baseline_rmse double, beats_baseline boolean")
