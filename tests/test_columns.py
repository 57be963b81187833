"""Regions and patterns of profiles against exact solutions of small cases and laws."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from mantlegrid.operators import columns as cols
from mantlegrid.plans import columns as plans
from mantlegrid.session import output_path

SCHEMA = "model_id long, lat double, lon double, profile array<double>"


def best_division(points: np.ndarray, regions: int) -> float:
    """Smallest sum of squared distances over all divisions into that many regions."""
    best = np.inf
    for rest in itertools.product(range(regions), repeat=len(points) - 1):
        label = np.array((0, *rest))
        if len(set(label)) == regions:
            best = min(best, sum(((points[label == k] - points[label == k].mean(axis=0)) ** 2).sum() for k in range(regions)))
    return best


def frame(spark, models: dict[int, np.ndarray]):
    rows = [(m, float(i % 90), float(i), list(map(float, p))) for m, points in models.items() for i, p in enumerate(points)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_regions_are_near_the_best_division(spark, tmp_path):
    rng = np.random.default_rng(4)
    models = {m: rng.normal(size=(9, 2)) for m in range(1, 6)}
    members, _ = cols.profile_regions(frame(spark, models), 3, str(tmp_path))
    found = {r.model_id: r.total for r in members.groupBy("model_id").agg(F.sum(F.col("distance") ** 2).alias("total")).collect()}
    for m, points in models.items():
        assert found[m] <= 1.2 * best_division(points, 3) + 1e-12


def test_rare_profiles_get_their_region(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cols, "SEED_COLUMNS", 40)  # so that the first centres miss the rare ones
    common, rare = np.tile([1.0, 2.0, 3.0], (3000, 1)), np.array([[9.0, 0.0, 0.0], [0.0, 9.0, 0.0], [0.0, 9.0, 0.0]])
    members, means = cols.profile_regions(frame(spark, {1: np.vstack([common, rare]), 2: common[:4]}), 6, str(tmp_path))
    sizes = sorted((r.model_id, r["count"]) for r in members.groupBy("model_id", "region").count().collect())
    assert sizes == [(1, 1), (1, 2), (1, 3000), (2, 4)]
    assert members.agg(F.max("distance")).first()[0] < 1e-9
    assert sorted((r.model_id, r.n_columns) for r in means.collect()) == sizes


def test_regions_of_the_delivered_models(spark, sf001):
    rows = plans.mantle_regions(spark, sf001).toPandas()
    assert len(rows) and not rows.duplicated(["model_id", "lat", "lon"]).any()
    assert (rows.groupby("model_id")["region"].nunique() == 6).all()
    means = spark.read.parquet(output_path(spark, "region_profiles", sf001)).toPandas()
    assert means.groupby(["model_id", "region"])["n_columns"].first().sum() == len(rows)


def test_patterns_equal_a_direct_solution(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4)) + 5
    profiles = frame(spark, {3: points, 4: np.ones((5, 2))})
    patterns = cols.profile_patterns(profiles)
    found = patterns.orderBy("pattern").collect()
    area = np.cos(np.radians(np.arange(200) % 90))
    covariance = np.cov(points.T, aweights=area, ddof=0)
    variance, vectors = np.linalg.eigh(covariance)
    assert {r.model_id for r in found} == {3} and [r.pattern for r in found] == [1, 2, 3, 4]
    assert np.allclose([r.variance for r in found], variance[::-1]) and sum(r.share for r in found) == pytest.approx(1)
    for r, vector in zip(found, vectors.T[::-1], strict=True):
        assert abs(np.dot(r.loadings, vector)) == pytest.approx(1)
    strengths = cols.pattern_strengths(profiles, patterns).toPandas().merge(profiles.toPandas()[["model_id", "lat", "lon"]])
    assert len(strengths) == 4 * 200
    for r in found:
        mine = strengths[strengths["pattern"] == r.pattern]
        assert np.average(mine["strength"] ** 2, weights=np.cos(np.radians(mine["lat"]))) == pytest.approx(r.variance)


def test_patterns_of_the_delivered_models(spark, sf001):
    rows = plans.profile_patterns(spark, sf001).toPandas()
    assert len(rows) and not rows.duplicated(["model_id", "pattern", "depth_km"]).any()
    assert np.allclose(rows.groupby(["model_id", "pattern"])["loading"].apply(lambda x: (x**2).sum()), 1)
