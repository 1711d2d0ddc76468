"""End-to-end checks on a hand-sized feed whose results are worked out by hand.

The feed is made up for the test. It covers a duplicate once projected, a window edge,
two rows of one channel on one day, zero likes (infinite ratio), zero views and likes
(NaN ratio), a quoted field with a line break, a null channel and null likes, an unknown
category id, null views and a null date.
"""

import math
import os

import pytest
from pyspark.sql import functions as F

from trendlens.config import FeatureConfig
from trendlens.plans import baselines, facts, snapshot, training
from trendlens.sources.files import read_category_document, read_feed_csv

CATEGORIES_JSON = """{"items": [{"id": "10", "snippet": {"title": "Music"}},
           {"id": "17", "snippet": {"title": "Sports"}},
           {"id": "25", "snippet": {"title": "News & Politics"}}]}"""

FEED_CSV = '''channelTitle,trending_date,categoryId,likes,comment_count,view_count,note
A,2023-01-01T00:00:00Z,10,10,1,100,first
A,2023-01-01T00:00:00Z,10,10,1,100,duplicate once projected
A,2023-01-07T00:00:00Z,10,30,3,300,01-01 is still in the window
A,2023-01-08T00:00:00Z,10,20,2,500,01-01 has left the window
A,2023-01-08T00:00:00Z,17,0,0,200,second row on the same day
B,2023-01-08T00:00:00Z,17,0,0,50,infinite ratio
C,2023-01-01T00:00:00Z,17,0,0,0,NaN ratio and dormant later
D,2023-01-08T00:00:00Z,10,50,5,200,"a ""quoted""
line break"
,2023-01-07T00:00:00Z,25,,4,40,null channel and null likes
A,2023-01-08T00:00:00Z,99,1,1,1,dropped: unknown category
B,2023-01-07T00:00:00Z,17,5,5,,dropped: null views
B,,17,5,5,5,dropped: null date
'''

CONFIG = FeatureConfig(train_days=6, validation_days=1)
INF = float("inf")
NAN = float("nan")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("fixture")
    (root / "feed.csv").write_text(FEED_CSV)
    (root / "categories.json").write_text(CATEGORIES_JSON)
    folder = root / "tables"
    read_feed_csv(spark, str(root / "feed.csv")).write.parquet(str(folder / "trending.parquet"))
    read_category_document(spark, str(root / "categories.json")).write.parquet(
        str(folder / "category_docs.parquet"))
    return str(folder)


def same(a, b):
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    if isinstance(b, float) and math.isinf(b):
        return a == b
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_csv_reader_keeps_quoted_line_breaks_and_nulls(spark, base):
    feed = spark.read.parquet(os.path.join(base, "trending.parquet"))
    assert feed.count() == 12
    notes = {r["note"] for r in feed.collect()}
    assert 'a "quoted"\nline break' in notes
    row = feed.where(F.col("note") == "null channel and null likes").first()
    assert row["channelTitle"] is None and row["likes"] is None and row["comment_count"] == 4


def test_rolling_features(spark, base):
    rows = facts.featured_facts(spark, base, CONFIG).collect()
    assert len(rows) == 8
    expected = {
        ("A", "2023-01-01", "Music"): ((1, 100, 1, 10), (1, 100, 1, 10)),
        ("A", "2023-01-07", "Music"): ((2, 200, 2, 10), (2, 200, 2, 10)),
        ("A", "2023-01-08", "Music"): ((3, 1000 / 3, 5 / 3, 20), (3, 1000 / 3, 10 / 3, 10)),
        ("A", "2023-01-08", "Sports"): ((3, 1000 / 3, 5 / 3, 20), (2, 125, 0, INF)),
        ("B", "2023-01-08", "Sports"): ((1, 50, 0, INF), (2, 125, 0, INF)),
        ("C", "2023-01-01", "Sports"): ((1, 0, 0, NAN), (1, 0, 0, NAN)),
        ("D", "2023-01-08", "Music"): ((1, 200, 5, 4), (3, 1000 / 3, 10 / 3, 10)),
        ("unk", "2023-01-07", "News & Politics"): ((1, 40, 4, INF), (1, 40, 4, INF)),
    }
    for r in rows:
        key = (r["channelTitle"], r["trending_ts"].strftime("%Y-%m-%d"), r["category"])
        ch, ca = expected[key]
        got_ch = (r["channel_trending_videos_last_7D"], r["channel_avg_n_views_7D"],
                  r["channel_avg_n_comments_7D"], r["channel_view_like_ratio_7D"])
        got_ca = (r["category_trending_videos_last_7D"], r["category_avg_n_views_7D"],
                  r["category_avg_n_comments_7D"], r["category_view_like_ratio_7D"])
        assert all(same(a, b) for a, b in zip(got_ch, ch)), (key, got_ch)
        assert all(same(a, b) for a, b in zip(got_ca, ca)), (key, got_ca)


def test_split_and_imputation(spark, base):
    td = training.TrainingData(spark, base, CONFIG)
    rows = td.imputed().collect()
    train = [r for r in rows if r["split"] == "train"]
    assert sorted((r["channelTitle"], r["category"]) for r in train) == [("A", "Music"),
                                                                          ("C", "Sports")]
    assert len(rows) - len(train) == 6
    # Every non-finite ratio takes the finite training mean, 10.
    assert all(r["category_view_like_ratio_7D"] == 10.0 for r in rows)
    channel_ratio = {(r["channelTitle"], r["trending_ts"].day, r["category"]):
                     r["channel_view_like_ratio_7D"] for r in rows}
    assert channel_ratio == {("A", 1, "Music"): 10.0, ("C", 1, "Sports"): 10.0,
                             ("A", 7, "Music"): 10.0, ("A", 8, "Music"): 20.0,
                             ("A", 8, "Sports"): 20.0, ("B", 8, "Sports"): 10.0,
                             ("D", 8, "Music"): 4.0, ("unk", 7, "News & Politics"): 10.0}
    assert td.params.bounds["category_avg_n_views_7D"] == (0.0, 100.0)
    assert td.params.vocabulary == ["Music", "Sports"]
    onehots = {(r["channelTitle"], r["trending_ts"].day, tuple(r["category_onehot"]))
               for r in td.encoded().collect()}
    assert ("D", 8, (1.0, 0.0)) in onehots and ("B", 8, (0.0, 1.0)) in onehots
    assert ("unk", 7, (0.0, 0.0)) in onehots
    scaled = {r["channelTitle"] + str(r["trending_ts"].day): r["category_avg_n_views_7D"]
              for r in td.encoded().collect()}
    assert scaled["A7"] == pytest.approx(2.0)


def test_baselines(spark, base):
    got = {r["baseline"]: r for r in baselines.baselines_report(spark, base, CONFIG).collect()}
    expected = {"global": (2.721727, 2.869427, 0), "category": (2.337134, 2.880740, 1),
                "channel": (1.567947, 1.723388, 3)}
    for name, (mae, rmse, unmatched) in expected.items():
        assert got[name]["mae"] == pytest.approx(mae, abs=1e-6)
        assert got[name]["rmse"] == pytest.approx(rmse, abs=1e-6)
        assert got[name]["n_unmatched"] == unmatched


def test_snapshot_tables(spark, base):
    snap = snapshot.Snapshot(spark, base, CONFIG)
    assert snap.slice_rows.count() == 12
    ch = {r["channelTitle"]: r for r in snap.channels.collect()}
    ln = math.log
    expected_ch = {"A": (4, ln(251), ln(2.25), ln(21)), "B": (2, ln(26), 0, ln(14.6)),
                   "C": (1, 0, 0, ln(14.6)), "D": (2, ln(101), ln(3.5), ln(5))}
    for key, values in expected_ch.items():
        r = ch[key]
        got = (r["channel_trending_videos_last_7D"], r["log_channel_avg_n_views_7D"],
               r["log_channel_avg_n_comments_7D"], r["log_channel_view_like_ratio_7D"])
        assert all(same(a, b) for a, b in zip(got, values)), (key, got)
    unk = ch["unk"]
    for col, idx in (("channel_trending_videos_last_7D", 0), ("log_channel_avg_n_views_7D", 1)):
        assert same(unk[col], sum(v[idx] for v in expected_ch.values()) / 4)

    ca = {r["category"]: r for r in snap.categories.collect()}
    expected_ca = {"Music": (4, 2.5, 2.5, 10, [1.0, 0.0]),
                   "Sports": (3, 5 / 6, 0, 10, [0.0, 1.0]),
                   "News & Politics": (2, 0.2, 2, 10, [0.0, 0.0]),
                   "unk": (3, 53 / 45, 1.5, 10, [1 / 3, 1 / 3])}
    for key, (n, views, comments, ratio, onehot) in expected_ca.items():
        r = ca[key]
        got = (r["category_trending_videos_last_7D"], r["category_avg_n_views_7D"],
               r["category_avg_n_comments_7D"], r["category_view_like_ratio_7D"])
        assert all(same(a, b) for a, b in zip(got, (n, views, comments, ratio))), (key, got)
        assert all(same(a, b) for a, b in zip(r["category_onehot"], onehot)), key
