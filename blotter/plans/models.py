"""Models over the reports: spatial hotspots, clearance prediction and monthly forecasts.

Training runs on Spark: k-means and logistic regression are Spark ML
estimators whose iterations are distributed jobs over cached features. The
forecast fits one small least-squares model per area with ``applyInPandas``
over the area's monthly counts, which are first aggregated by Spark (one row
per area and month, so every group is bounded by the calendar span).
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_cleared, valid_clock_hour
from blotter.functions.dates import month_index, report_date
from blotter.plans.offences import current_reports
from blotter.sources.tables import read_reports

HOTSPOTS_K = 12
SEED = 42
HORIZON_MONTHS = 12
OPEN_STATUS = "IC"
FOLDS = 2


def hotspot_kmeans(spark: SparkSession, tables_dir: str, k: int = HOTSPOTS_K, seed: int = SEED) -> DataFrame:
    """k spatial hotspots of located incidents: cluster id, centre and size.

    Positions with a zero coordinate are placeholders or off the map and are
    left out, as they would pull a centre into the ocean. The clustering uses
    degrees as coordinates, which at city scale is a near-uniform projection.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rows = read_reports(spark, tables_dir, ["lat", "lon"]).where((F.col("lat") != 0) & (F.col("lon") != 0))
    # A degree of longitude is shorter than one of latitude, so it counts for less.
    east = F.col("lon") * F.cos(F.radians(rows.agg(F.avg("lat")).scalar()))
    features = VectorAssembler(inputCols=["lat", "east"], outputCol="features").transform(rows.withColumn("east", east))
    cached = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-6, featuresCol="features").fit(cached)
    finally:
        cached.unpersist()
    assigned = model.transform(features)
    return assigned.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"), F.count("*").alias("incidents"))


CLASSIFIER_NUMERIC = ["vict_age", "hour", "part_1_2"]
CLASSIFIER_CATEGORICAL = ["crm_cd", "weapon_used_cd", "premis_cd", "area", "vict_sex", "vict_descent"]


def _clearance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["dr_no", "status", "time_occ", "vict_age", "part_1_2", *CLASSIFIER_CATEGORICAL]
    current = current_reports(spark, tables_dir, cols)
    return current.select(
        "dr_no", "status",
        is_cleared("status").cast("double").alias("label"),
        F.coalesce(valid_clock_hour("time_occ"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce("vict_age", F.lit(0)).cast("double").alias("vict_age"),
        F.col("part_1_2").cast("double").alias("part_1_2"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in CLASSIFIER_CATEGORICAL],
    )


def clearance_pipeline():
    """Indexing, one-hot encoding and logistic regression, as one Spark ML pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    indexed = [f"{c}_idx" for c in CLASSIFIER_CATEGORICAL]
    encoded = [f"{c}_vec" for c in CLASSIFIER_CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CLASSIFIER_CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*CLASSIFIER_NUMERIC, *encoded], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_clearance_model(features: DataFrame):
    cached = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return clearance_pipeline().fit(cached)
    finally:
        cached.unpersist()


def in_fold(fold: int, folds: int = FOLDS) -> Column:
    """Whether a report belongs to this one of ``folds`` parts, by its number."""
    return F.pmod(F.xxhash64("dr_no"), F.lit(folds)) == fold


def cleared_case_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each open report (status IC) gets cleared.

    Models learn from the current version of reports (cleared = AA, AO, JA,
    JO) by offence, weapon, premises, area, hour, class and victim fields. An
    open report counts as not cleared there, so each is scored by a model that
    learned from the other folds only.
    """
    from pyspark.ml.functions import vector_to_array

    features = _clearance_features(spark, tables_dir)
    parts = [train_clearance_model(features.where(~in_fold(k))).transform(features.where(in_fold(k) & (F.col("status") == OPEN_STATUS)))
             for k in range(FOLDS)]
    scored = reduce(DataFrame.unionByName, parts)
    return scored.select("dr_no", vector_to_array("probability")[1].alias("probability_cleared"),
                         (F.col("prediction") == 1.0).alias("predicted_cleared"))


def _fit_and_forecast(horizon: int, last_month: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        t = pdf["_m"].to_numpy(dtype=float)
        y = pdf["incidents"].to_numpy(dtype=float)
        future = np.arange(last_month + 1, last_month + 1 + horizon, dtype=float)

        def design(months: np.ndarray) -> np.ndarray:
            seasons = np.zeros((len(months), 12))
            seasons[np.arange(len(months)), months.astype(int) % 12] = 1.0
            return np.column_stack([months - last_month, seasons])

        if len(y) >= 24:
            coef, *_ = np.linalg.lstsq(design(t), y, rcond=None)
            pred = design(future) @ coef
        else:
            pred = np.full(horizon, y.mean() if len(y) else 0.0)
        return pd.DataFrame({
            "area": pdf["area"].iloc[0],
            "year_month": [f"{int(m) // 12:04d}-{int(m) % 12 + 1:02d}" for m in future],
            "forecast": np.maximum(pred, 0.0),
        })
    return fit


def monthly_count_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON_MONTHS,
                           history_end: str | None = None) -> DataFrame:
    """Forecast incident counts per area for the ``horizon`` months after the history.

    Per area: least squares on a linear trend plus one level per calendar
    month, over the area's monthly counts (months without reports count 0).
    ``history_end`` ('yyyy-MM') cuts the history, for back-testing.
    """
    rows = read_reports(spark, tables_dir, ["area", "date_occ"]).select(
        "area", month_index(report_date("date_occ")).alias("_m")).where(F.col("_m").isNotNull())
    if history_end:
        year, month = (int(x) for x in history_end.split("-"))
        rows = rows.where(F.col("_m") <= year * 12 + month - 1)
    monthly = rows.groupBy("area", "_m").agg(F.count("*").alias("incidents"))
    last = monthly.agg(F.max("_m")).first()[0]
    filled = (
        monthly.groupBy("area").agg(F.min("_m").alias("_first"))
        .select("area", F.explode(F.sequence("_first", F.lit(last))).alias("_m"))
        .join(monthly, ["area", "_m"], "left")
        .select("area", "_m", F.coalesce("incidents", F.lit(0)).alias("incidents"))
    )
    return filled.groupBy("area").applyInPandas(
        _fit_and_forecast(horizon, int(last)), "area string, year_month string, forecast double")
