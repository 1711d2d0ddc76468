"""Served errors worked out by hand, and exact medians and distances against plain Python."""

import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from trendlens.operators.ranks import exact_medians
from trendlens.plans.monitoring import compare_features, served_error
from trendlens.sources.tables import table_path


def test_served_error_by_hand(spark, tmp_path):
    """Made-up answers: copies, failures, two counts at one time, and a later zero."""
    base = str(tmp_path)
    answers = [(1, "m-1", 99.0), (1, "m-1", 99.0), (2, "m-1", None), (3, "m-1", float("nan")),
               (4, "m-1", 0.0), (5, "m-1", math.e), (6, "m-1", 50.0), (7, "m-2", float("inf"))]
    spark.createDataFrame(answers, "request_id long, version_key string, prediction double").withColumn(
        "served_at", F.lit("2025-05-01T23:00:00Z").cast("timestamp")).write.parquet(
        table_path(base, "served_predictions"))
    observed = [(1, 1, 5), (1, 2, 98), (1, 2, 40), (1, 3, None), (2, 1, 9), (5, 1, 7), (5, 9, 0)]
    spark.createDataFrame(observed, "request_id long, day long, view_count long").select(
        "request_id", F.timestamp_seconds(F.col("day") * 86400).alias("observed_at"),
        "view_count").write.parquet(table_path(base, "observed_views"))
    spark.createDataFrame([("m-1", 0.5)], "version_key string, val_rmse double").write.parquet(
        table_path(base, "model_versions"))
    first, second = served_error(spark, base).orderBy("version_key").collect()
    assert (first.n_answers, first.n_failed, first.n_scored, first.val_rmse) == (6, 3, 2, 0.5)
    assert first.mae == pytest.approx(0.5) and first.rmse == pytest.approx(math.sqrt(0.5))
    assert (second.n_answers, second.n_failed, second.mae, second.val_rmse) == (1, 1, None, None)


def test_exact_medians(spark):
    draw = random.Random(2)
    rows = [(draw.choice("aab"), draw.choice([None, *range(9)]), draw.random()) for _ in range(501)]
    rows += [("none", None, 1.0)]
    found = exact_medians(spark.createDataFrame(rows, "key string, x int, y double"), "key", ["x", "y"])
    for row in found.collect():
        own = [r for r in rows if r[0] == row.key]
        values = [r[1] for r in own if r[1] is not None]
        assert row.x == (median(values) if values else None)
        assert row.y == pytest.approx(median(r[2] for r in own))
    assert found.count() == 3


def test_feature_distances(spark):
    draw = random.Random(4)
    sides = {"trained": [[draw.gauss(0, 1), 1.0] for _ in range(300)],
             "served": [[draw.gauss(1, 2), 1.0] for _ in range(200)]}
    frames = [spark.createDataFrame([(v,) for v in rows], "features array<double>")
              for rows in sides.values()]
    first, second = compare_features(*frames, ["x", "constant"]).orderBy("position").collect()
    trained, served = ([round(r[0], 6) for r in rows] for rows in sides.values())
    distance = max(abs(sum(t <= x for t in trained) / 300 - sum(s <= x for s in served) / 200)
                   for x in trained + served)
    assert first.feature == "x" and first.distance == pytest.approx(distance)
    assert first.outside == sum(not min(trained) <= s <= max(trained) for s in served) / 200
    assert (second.distance, second.outside, second.served_mean) == (0, 0, 1)
    empty = compare_features(frames[0], frames[1].where("false"), ["x", "constant"]).first()
    assert (empty.served_mean, empty.outside, empty.distance) == (None, None, None)
