"""Rolling features against a brute-force computation on random small inputs."""

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlens.operators.rolling import rolling_features

EPOCH = datetime(2024, 3, 1, tzinfo=timezone.utc)

fact = st.tuples(
    st.sampled_from(["A", "B", "unk", "B "]),
    st.sampled_from(["Music", "Sports", "unk"]),
    st.integers(0, 20), st.integers(0, 23),
    st.one_of(st.none(), st.integers(0, 50)),
    st.one_of(st.none(), st.integers(0, 9)),
    st.integers(0, 1000),
)


def expected(rows, n=7):
    """Per row: (channel count, views/count, comments/count, views/likes), then category."""
    out = []
    for ch, cat, day, _, _, _, _ in rows:
        per_entity = []
        for idx, key in ((0, ch), (1, cat)):
            window = [r for r in rows if r[idx] == key and day - (n - 1) <= r[2] <= day]
            cnt = len(window)
            views = sum(r[6] for r in window)
            likes = sum(r[4] or 0 for r in window)
            comments = sum(r[5] or 0 for r in window)
            if likes:
                ratio = views / likes
            else:
                ratio = math.inf if views > 0 else math.nan
            per_entity.append((cnt, views / cnt, comments / cnt, ratio))
        out.append((ch, cat, day, per_entity[0], per_entity[1]))
    return out


def close(a, b):
    if isinstance(b, float) and math.isnan(b):
        return math.isnan(a)
    if isinstance(b, float) and math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fact, min_size=1, max_size=25))
def test_rolling_features_match_brute_force(spark, rows):
    data = [(ch, EPOCH + timedelta(days=day, hours=hour), cat, likes, comments, views)
            for ch, cat, day, hour, likes, comments, views in rows]
    df = spark.createDataFrame(data, "channelTitle string, trending_ts timestamp, category string, "
                                     "likes long, comment_count long, view_count long")
    got = rolling_features(df).collect()
    want = expected(rows)
    assert len(got) == len(want)

    def day_of(ts):
        # Collected timestamps are naive local times; .timestamp() reads them as such.
        return int((ts.timestamp() - EPOCH.timestamp()) // 86400)

    got_keyed = sorted(
        ((r["channelTitle"], r["category"], day_of(r["trending_ts"]),
          (r["channel_trending_videos_last_7D"], r["channel_avg_n_views_7D"],
           r["channel_avg_n_comments_7D"], r["channel_view_like_ratio_7D"]),
          (r["category_trending_videos_last_7D"], r["category_avg_n_views_7D"],
           r["category_avg_n_comments_7D"], r["category_view_like_ratio_7D"]))
         for r in got), key=lambda t: (t[0], t[1], t[2], str(t[3]), str(t[4])))
    want_keyed = sorted(want, key=lambda t: (t[0], t[1], t[2], str(t[3]), str(t[4])))
    for g, w in zip(got_keyed, want_keyed):
        assert g[:3] == w[:3]
        assert all(close(a, b) for a, b in zip(g[3], w[3])), (g, w)
        assert all(close(a, b) for a, b in zip(g[4], w[4])), (g, w)
