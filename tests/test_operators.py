"""Single-operator edge cases on rows built in the test."""

import math

import pytest
from pyspark.sql import functions as F

from trendlens.functions.numeric import format_whole, ieee_divide
from trendlens.functions.payload import amount_map_summary
from trendlens.functions.time import calendar_columns, parse_utc_timestamp
from trendlens.operators import cleaning, encoding, imputation, registry, scaling, upsert
from trendlens.operators.rolling import rolling_features

INF = float("inf")
NAN = float("nan")


def _impute(spark, train, valid):
    rows = [("train", v) for v in train] + [("validation", v) for v in valid]
    df = spark.createDataFrame(rows, "split string, x double")
    stats = imputation.collect_stats(imputation.finite_stats(df, ["x"], "split"), "split")
    fit = imputation.fit_imputation(stats, ["x"], ("train", "validation"))
    out = imputation.replace_non_finite(df, fit).collect()
    return ([r["x"] for r in out if r["split"] == "train"],
            [r["x"] for r in out if r["split"] == "validation"])


def test_imputation_without_infinity_in_validation(spark):
    train, valid = _impute(spark, [2.0, 4.0, INF, NAN], [10.0, NAN])
    assert sorted(train) == [2.0, 3.0, 3.0, 4.0]
    assert valid == [10.0, 10.0]


def test_imputation_with_infinity_in_validation(spark):
    _, valid = _impute(spark, [2.0, 4.0, INF, NAN], [10.0, NAN, INF])
    assert sorted(valid) == [3.0, 3.0, 10.0]


def test_imputation_fails_without_finite_training_values(spark):
    df = spark.createDataFrame([("train", INF), ("validation", 1.0)], "split string, x double")
    stats = imputation.collect_stats(imputation.finite_stats(df, ["x"], "split"), "split")
    with pytest.raises(imputation.NoFiniteValuesError, match="x"):
        imputation.fit_imputation(stats, ["x"], ("train", "validation"))
    fit = imputation.fit_imputation(stats, ["x"], ("train", "validation"), need_basis=False)
    assert imputation.fill_nan(df, fit).count() == df.count()


def test_minmax_constant_column_scales_to_zero_unclipped(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (5.0,)], "x double")
    out = [r[0] for r in df.select(scaling.minmax_expr(F.col("x"), 3.0, 3.0)).collect()]
    assert out == [0.0, 0.0, 2.0]
    wider = [r[0] for r in df.select(scaling.minmax_expr(F.col("x"), 3.0, 4.0)).collect()]
    assert wider == [0.0, 0.0, 2.0]


def test_indicator_collision_raises():
    with pytest.raises(encoding.VocabularyError):
        encoding.check_indicator_collisions(["a_b", "a_c"], "category")
    with pytest.raises(encoding.VocabularyError):
        encoding.check_indicator_collisions(["News", "news"], "category")
    encoding.check_indicator_collisions(["News & Politics", "Science_Tech"], "category")
    assert encoding.indicator_names(["News & Politics", "Science_Tech"], "category") == [
        "category_News&Politics", "category_Science"]


def test_vocabulary_bound_is_checked(spark):
    df = spark.createDataFrame([(str(i),) for i in range(5)], "category string")
    with pytest.raises(encoding.VocabularyError):
        encoding.fit_vocabulary(df, "category", 4)
    assert encoding.fit_vocabulary(df, "category", 5) == ["0", "1", "2", "3", "4"]


def test_onehot_unseen_value_is_all_zeros(spark):
    df = spark.createDataFrame([("b",), ("z",), (None,)], "c string")
    out = [r[0] for r in df.select(encoding.onehot_array(F.col("c"), ["a", "b"])).collect()]
    assert out == [[0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_null_and_unk_channel_both_survive_cleaning(spark):
    # A null channel and a literal 'unk' channel, otherwise equal, stay two rows.
    rows = [(None, "2024-01-01T00:00:00Z", 1, "Music", 1, 1, 10),
            ("unk", "2024-01-01T00:00:00Z", 1, "Music", 1, 1, 10)]
    joined = spark.createDataFrame(
        rows, "channelTitle string, d string, categoryId long, category string, likes long, "
              "comment_count long, view_count long").withColumn(
        "trending_ts", parse_utc_timestamp("d"))
    out = cleaning.clean_facts(joined).collect()
    assert [r["channelTitle"] for r in out] == ["unk", "unk"]


def test_rows_of_one_day_share_features(spark):
    rows = [("A", "2024-01-01T01:00:00Z", "Music", 1, 1, 10),
            ("A", "2024-01-01T23:00:00Z", "Music", 1, 1, 30)]
    df = spark.createDataFrame(rows, "channelTitle string, d string, category string, "
                                     "likes long, comment_count long, view_count long")
    facts = df.withColumn("trending_ts", parse_utc_timestamp("d")).drop("d")
    out = rolling_features(facts).collect()
    assert [r["channel_trending_videos_last_7D"] for r in out] == [2, 2]
    assert {r["channel_avg_n_views_7D"] for r in out} == {20.0}


def test_timestamp_parsing_is_strict(spark):
    texts = ["2024-12-31T23:59:59Z", "2025-02-30T00:00:00Z", "31/12/2024",
             " 2024-12-31T00:00:00Z", "2024-12-31T24:00:00Z", "", None, "2024-02-29T10:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(F.unix_micros(parse_utc_timestamp("t"))).collect()]
    assert out[0] == 1735689599000000
    assert out[1:7] == [None] * 6
    assert out[7] is not None


def test_calendar_is_utc_and_monday_first(spark):
    df = spark.createDataFrame([("2025-06-30T23:30:00Z",), ("2025-06-29T00:00:00Z",)], "t string")
    out = df.select(*calendar_columns(parse_utc_timestamp("t"))).collect()
    assert (out[0]["is_weekday"], out[0]["year"], out[0]["month"]) == (1, 2025, 6)
    assert out[1]["is_weekday"] == 0


def test_ieee_division(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (3.0, 2.0)], "a double, b double")
    out = [r[0] for r in df.select(ieee_divide(F.col("a"), F.col("b"))).collect()]
    assert out[0] == INF and math.isnan(out[1]) and out[2] == -INF and out[3] == 1.5


def test_display_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1234567.5,), (999.4,), (2.5,), (0.0,)], "x double")
    assert [r[0] for r in df.select(format_whole(F.col("x"))).collect()] == [
        "1,234,568", "999", "2", "0"]


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    old = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "k string, v double")
    new = spark.createDataFrame([("B", 3.0), ("C", 4.0)], "k string, v double")
    merged = upsert.upsert(old, new, "k")
    assert sorted(map(tuple, merged.collect())) == [("A", 1.0), ("B", 3.0), ("C", 4.0)]
    again = upsert.upsert(merged, new, "k")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_promotion_leaves_one_production_version(spark):
    versions = spark.createDataFrame(
        [("M-1", "M", 1, "r1", "archived"), ("M-2", "M", 2, "r2", "production"),
         ("X-1", "X", 1, "x1", "production")],
        "version_key string, model string, version long, run_id string, stage string")
    out = {r["version_key"]: r for r in registry.promote(versions, "M", "r3").collect()}
    assert out["M-3"]["stage"] == "production" and out["M-3"]["run_id"] == "r3"
    assert out["M-2"]["stage"] == "archived" and out["X-1"]["stage"] == "production"
    first = registry.promote(versions.limit(0), "N", "n1").collect()
    assert [(r["version_key"], r["version"]) for r in first] == [("N-1", 1)]


def test_best_trial_ties_and_non_finite(spark):
    rows = [("r", 0, "COMPLETE", 1.0), ("r", 1, "COMPLETE", 0.5), ("r", 2, "COMPLETE", 0.5),
            ("r", 3, "FAIL", 0.1), ("r", 4, "COMPLETE", NAN), ("s", 0, "RUNNING", None)]
    df = spark.createDataFrame(rows, "run_id string, trial int, state string, rmse double") \
        .withColumn("params", F.struct(F.lit(1.0).alias("a")))
    out = registry.best_trials(df).collect()
    assert [(r["run_id"], r["trial"], r["rmse"]) for r in out] == [("r", 1, 0.5)]


def test_payload_last_key_wins_and_invalid_text(spark):
    # Payloads are made up for the test.
    rows = [(1, '{"a": 1, "a": 3, "b": null}'), (2, "{}"), (3, '{"a": "1"}'), (4, '{"a": 1'),
            (5, "[1, 2]"), (6, '{"a": -2.5, "b": 1}'), (7, '{"a": 1} x'), (8, "{'a': 1}"),
            (9, '{"a": NaN}'), (10, '{"a": 1}{"b": 2}'), (11, ' {"a": 2} '), (12, "")]
    df = spark.createDataFrame(rows, "id long, p string")
    valid, n, total = amount_map_summary(F.col("p"))
    out = {r[0]: tuple(r[1:]) for r in df.select("id", valid, n, total).collect()}
    invalid = (False, None, None)
    assert out == {1: (True, 1, 3.0), 2: (True, 0, 0.0), 3: invalid, 4: invalid, 5: invalid,
                   6: (True, 2, -1.5), 7: invalid, 8: invalid, 9: invalid, 10: invalid,
                   11: (True, 1, 2.0), 12: invalid}


def test_window_can_exclude_the_current_day(spark):
    from trendlens.config import FeatureConfig

    rows = [("A", "2024-01-01T00:00:00Z", "Music", 1, 1, 10),
            ("A", "2024-01-02T00:00:00Z", "Music", 1, 1, 30)]
    df = spark.createDataFrame(rows, "channelTitle string, d string, category string, "
                                     "likes long, comment_count long, view_count long")
    facts = df.withColumn("trending_ts", parse_utc_timestamp("d")).drop("d")
    out = {r["trending_ts"].day: r for r in
           rolling_features(facts, FeatureConfig(include_current_day=False)).collect()}
    assert out[1]["channel_trending_videos_last_7D"] == 0
    assert math.isnan(out[1]["channel_avg_n_views_7D"])
    assert out[2]["channel_trending_videos_last_7D"] == 1
    assert out[2]["channel_avg_n_views_7D"] == 10.0


def test_padding_can_stay_out_of_counts(spark):
    from trendlens.operators.rolling import daily_totals

    df = spark.createDataFrame([("A", 5, False), ("A", 0, True)],
                               "channelTitle string, day_num int, is_pad boolean") \
        .withColumn("likes", F.lit(0)).withColumn("view_count", F.lit(0)) \
        .withColumn("comment_count", F.lit(0))
    every = {r["day_num"]: r["n_rows"] for r in daily_totals(df, "channelTitle").collect()}
    assert every == {5: 1, 0: 1}
    counted = {r["day_num"]: r["n_rows"] for r in daily_totals(df, "channelTitle", False).collect()}
    assert counted == {5: 1, 0: 0}


def test_column_families(spark):
    from trendlens.operators.projection import columns_containing, numeric_columns

    df = spark.createDataFrame([("k", 1.0, 2, "x")], "key string, channel_a double, "
                                                     "channel_b int, category_c string")
    assert columns_containing(df, "channel", ("key",)).columns == ["key", "channel_a", "channel_b"]
    assert numeric_columns(df) == ["channel_a", "channel_b"]


def test_missing_columns_stop_before_rows_are_read(spark, tmp_path):
    from trendlens.plans.feed import Feed
    from trendlens.sources.validate import MissingColumnsError

    folder = tmp_path / "tables"
    spark.createDataFrame([("A", "2024-01-01T00:00:00Z")], "channelTitle string, trending_date string") \
        .write.parquet(str(folder / "trending.parquet"))
    with pytest.raises(MissingColumnsError, match="categoryId, likes, comment_count, view_count"):
        _ = Feed(spark, str(folder)).trending


def test_loaded_feed_splits_into_typed_and_quarantine(spark, data_dir):
    import os

    from trendlens.plans.facts import loaded_trending

    base = os.path.join(data_dir, "odd")
    out = loaded_trending(spark, base)
    raw = spark.read.parquet(os.path.join(base, "trending.parquet"))
    assert out.count() == raw.count()
    reasons = {r["reason"]: r["count"] for r in out.groupBy("reason").count().collect()}
    assert reasons.get("bad_date", 0) > 0 and None in reasons


def test_patterns_reject_a_trailing_newline(spark):
    from trendlens.sources.categories import category_dimension

    df = spark.createDataFrame([("2024-01-01T00:00:00Z\n",), ("2024-01-01T00:00:00Z",)], "t string")
    out = [r[0] for r in df.select(parse_utc_timestamp("t")).collect()]
    assert out[0] is None and out[1] is not None
    docs = spark.createDataFrame(
        [("e", 1, [("7\n", ("Seven",)), ("8", ("Eight",))])],
        "etag string, fetched_at long, items array<struct<id string, snippet struct<title string>>>")
    assert [tuple(r) for r in category_dimension(docs).collect()] == [(8, "Eight")]
