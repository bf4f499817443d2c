"""Climate clusters form a converged k-means partition; the rain classifier beats always predicting the commonest class."""

from datetime import date

import numpy as np

from aerolith import jobs
from aerolith.operators import learning


def test_clusters_are_a_converged_partition(spark, data_dir):
    d = str(data_dir / "sf0.1")
    report = jobs.daily_general_report(spark, d)
    feats = {r.location: np.array(r.x) for r in learning.climate_features(report).collect()}
    out = {r.location: (r.cluster, r.distance) for r in learning.climate_clusters(report, k=4).collect()}
    assert set(out) == set(feats)
    clusters = sorted({c for c, _ in out.values()})
    assert clusters == list(range(len(clusters))) and len(clusters) == min(4, len({tuple(v) for v in
                                                                                  feats.values()}))
    centres = {c: np.mean([feats[p] for p, (cc, _) in out.items() if cc == c], axis=0) for c in clusters}
    for p, (c, dist) in out.items():
        own = np.linalg.norm(feats[p] - centres[c])
        assert abs(own - dist) < 1e-6
        assert all(own <= np.linalg.norm(feats[p] - centres[o]) + 1e-6 for o in clusters)


def test_rain_classifier_beats_majority_and_recalls_both_sides(spark, data_dir, scratch):
    d = str(data_dir / "sf0.01")
    scored = jobs.rain_class_model(spark, d, model_root=str(scratch)).toPandas()
    truth = jobs.rain_prediction(spark, d).toPandas()
    m = scored.merge(truth, on=["location", "recorded_day"])
    assert len(m) == len(scored)
    majority = truth[truth.recorded_day < date(2025, 12, 1)].rain_prediction.value_counts().idxmax()
    assert (m.predicted == m.rain_prediction).mean() >= (m.rain_prediction == majority).mean()
    dry = m[m.rain_prediction == "dry"]
    wet = m[m.rain_prediction != "dry"]
    assert (dry.predicted == "dry").mean() >= 0.5
    assert (wet.predicted != "dry").mean() >= 0.5
    assert (scratch / "ml" / "rain_class_model" / "model").exists()


def test_an_emptied_cluster_starts_at_the_farthest_place(spark):
    points = spark.createDataFrame([([0.0] * 5,), ([1.0] * 5,), ([9.0] * 5,)], "x array<double>")
    centres = learning._refilled(points, {0: [0.5] * 5, 2: [0.4] * 5}, 3)
    assert centres == [[0.5] * 5, [9.0] * 5, [0.4] * 5]
