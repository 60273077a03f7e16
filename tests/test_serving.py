"""The model in service: served scores, retraining and regional groups, with small models."""

import os

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import models as M
from shelfcast.plans import models as jobs
from shelfcast.plans.regional import split_by_fraction

SMALL = (M.Candidate("small", "boost", {"maxIter": 12, "maxDepth": 4, "stepSize": 0.3}),
         M.Candidate("tiny", "forest", {"numTrees": 2, "maxDepth": 2}))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scores_are_served_and_the_better_model_stays(spark, data_dir):
    before = jobs.served_demand(spark, data_dir)
    assert {r.source for r in before.select("source").distinct().collect()} == {"features"}
    table = jobs.train_demand_models(spark, data_dir, SMALL).collect()
    assert [r.winner for r in sorted(table, key=lambda r: r.wmape)] == [True, False]
    jobs.score_demand_history(spark, data_dir)
    after = jobs.served_demand(spark, data_dir)
    assert after.count() == before.count() and after.where("predicted_units is null or source <> 'scored'").isEmpty()
    report = {r.model: r for r in jobs.retrain_demand_model(spark, data_dir, SMALL).collect()}
    assert report["new"].n == report["serving"].n > 0
    assert report["new"].in_service == (report["new"].wmape < report["serving"].wmape) != report["serving"].in_service
    manifest = jobs.demand_winner(spark, data_dir)[1]
    assert ("trained_to" in manifest) == report["new"].in_service


def test_every_held_out_row_counts_in_its_groups(spark, data_dir):
    jobs.train_regional_model(spark, data_dir, M.Candidate("small", "boost", {"maxIter": 5, "maxDepth": 3}))
    rows = jobs.regional_group_accuracy(spark, data_dir).collect()
    held_out = split_by_fraction(spark, data_dir).where("role = 'test'")
    cities = {r.city: r.n for r in held_out.groupBy("city").agg(F.count("*").alias("n")).collect()}
    assert {r.value: r.n for r in rows if r.dimension == "city"} == cities
    assert sum(r.n for r in rows if r.dimension == "category") == sum(cities.values())
    assert all(0 <= r.mean_predicted <= 50 for r in rows)
