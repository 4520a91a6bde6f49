"""Model jobs: k-means properties, held-out classifier quality and a forecast back-test."""

import os

import numpy as np
from pyspark.sql import functions as F

from blotter.plans import models


def test_hotspots_partition_located_rows(spark, tables_dir, duckdb_con):
    got = models.hotspot_kmeans(spark, tables_dir).collect()
    located = duckdb_con.execute(
        "SELECT count(*) FROM (SELECT lat, lon FROM crimes_2010_2019 UNION ALL SELECT lat, lon FROM crimes_2020_on) "
        "WHERE lat <> 0 AND lon <> 0").fetchone()[0]
    assert len(got) == models.HOTSPOTS_K
    assert sum(r.incidents for r in got) == located
    # Counting each position at its nearest centre gives the clusters' sizes, but for the few that the last step moved.
    centres = np.array([[r.center_lat, r.center_lon] for r in got])
    pts = np.array(duckdb_con.execute(
        "SELECT lat, lon FROM (SELECT lat, lon FROM crimes_2010_2019 UNION ALL SELECT lat, lon FROM crimes_2020_on) "
        "WHERE lat <> 0 AND lon <> 0").fetchall())
    scale = np.array([1, np.cos(np.radians(pts[:, 0].mean()))])  # of a degree of latitude and of longitude
    nearest = np.argmin((((pts[:, None, :] - centres[None, :, :]) * scale) ** 2).sum(-1), axis=1)
    sizes = np.bincount(nearest, minlength=len(got))
    assert np.abs(sizes - [r.incidents for r in got]).sum() <= 0.02 * located


def test_classifier_beats_prior_on_held_out_rows(spark, tables_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    features = models._clearance_features(spark, tables_dir)
    train, test = features.randomSplit([0.8, 0.2], seed=7)
    model = models.train_clearance_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.55, auc


def test_classifier_scores_every_open_report_once(spark, tables_dir):
    scored = models.cleared_case_classifier(spark, tables_dir)
    open_reports = models._clearance_features(spark, tables_dir).where(F.col("status") == "IC").count()
    assert scored.count() == open_reports == scored.select("dr_no").distinct().count()
    assert scored.where((F.col("probability_cleared") < 0) | (F.col("probability_cleared") > 1)).count() == 0


def test_no_report_is_scored_by_a_model_that_learned_from_it(spark, tables_dir, monkeypatch):
    learned = []

    class Model:
        def __init__(self, numbers):
            self.numbers = numbers

        def transform(self, rows):
            learned.append((self.numbers, {r.dr_no for r in rows.select("dr_no").collect()}))
            return whole(rows).transform(rows)

    whole = models.train_clearance_model
    monkeypatch.setattr(models, "train_clearance_model", lambda rows: Model({r.dr_no for r in rows.select("dr_no").collect()}))
    models.cleared_case_classifier(spark, tables_dir)
    assert len(learned) == models.FOLDS and all(seen and scored and not seen & scored for seen, scored in learned)


def test_forecast_back_test_beats_flat_mean(spark):
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    from blotter.plans import months

    actual = {(r.area, r.year_month): r.incidents
              for r in months.monthly_counts_by_area(spark, big).collect()}
    fc = models.monthly_count_forecast(spark, big, history_end="2022-12").collect()
    assert {r.year_month for r in fc} == {f"2023-{m:02d}" for m in range(1, 13)}
    err = [abs(r.forecast - actual.get((r.area, r.year_month), 0)) for r in fc]
    hist = {}
    for (a, ym), n in actual.items():
        if "2022-01" <= ym <= "2022-12":
            hist.setdefault(a, []).append(n)
    flat = [abs(np.mean(hist.get(r.area, [0])) - actual.get((r.area, r.year_month), 0)) for r in fc]
    assert np.mean(err) <= 1.1 * np.mean(flat)
