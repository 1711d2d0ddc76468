"""File readers: exact round trips and the choice of the newest category document."""

import os
import time

import pytest

from trendlens.sources.categories import category_dimension
from trendlens.sources.files import csv_to_parquet, read_category_document, read_feed_csv


def test_feed_csv_round_trip(spark, tmp_path):
    # Made-up rows for the test, with quotes, commas, line breaks and empty cells.
    rows = [("Chan, One", "2024-01-01T00:00:00Z", 3, 10, 1, 100, 'say "hi"\nbye'),
            (None, "2024-01-02T00:00:00Z", 5, None, 2, 50, ""),
            ("Ünïcode ✓", None, None, 0, 0, 0, "plain")]
    schema = ("channelTitle string, trending_date string, categoryId long, likes long, "
              "comment_count long, view_count long, note string")
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "feed_csv")
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    back = read_feed_csv(spark, path)
    assert back.columns == df.columns
    expected = {tuple(None if v == "" else v for v in r) for r in df.collect()}
    assert {tuple(r) for r in back.collect()} == expected
    csv_to_parquet(spark, path, str(tmp_path / "feed_parquet"))
    assert spark.read.parquet(str(tmp_path / "feed_parquet")).count() == 3


def test_newest_category_document_wins(spark, tmp_path):
    old = '{"items": [{"id": "1", "snippet": {"title": "Old name"}}]}'
    new = ('{"items": [{"id": "1", "snippet": {"title": "New name"}}, '
           '{"id": "2", "snippet": {"title": "Added"}}, {"id": "x", "snippet": {"title": "Bad"}}]}')
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.json").write_text(old)
    past = time.time() - 3600
    os.utime(folder / "a.json", (past, past))
    (folder / "b.json").write_text(new)
    docs = read_category_document(spark, str(folder))
    assert docs.count() == 2
    assert sorted(map(tuple, category_dimension(docs).collect())) == [(1, "New name"), (2, "Added")]


def test_whole_numbers_may_have_a_zero_fraction(spark, tmp_path):
    from trendlens.sources.trending import TRENDING_REQUIRED

    names = list(TRENDING_REQUIRED)
    values = ["100.0" if n in ("view_count", "likes", "comment_count", "categoryId") else "x"
              for n in names]
    path = tmp_path / "feed.csv"
    path.write_text(",".join(names) + "\n" + ",".join(values) + "\n", encoding="utf-8")
    assert read_feed_csv(spark, str(path)).first()["view_count"] == 100


def test_damaged_version_log_is_an_error(spark, tmp_path):
    from trendlens.sources import publish

    root = str(tmp_path / "root")
    assert publish.latest_version_path(spark, root, "a") is None
    publish.publish_all({n: spark.range(2) for n in "abcdef"}, root)
    assert len(list((tmp_path / "root" / "_versions").glob("part-*"))) == 1
    (tmp_path / "root" / "_versions").joinpath("part-damaged.parquet").write_text("made up")
    with pytest.raises(Exception):
        publish.latest_version_path(spark, root, "a")


def test_raw_files_stand_in_for_tables(spark, tmp_path):
    """Made-up files: every missing-value token, exact text, and columns in any order."""
    from trendlens.plans.facts import listed_videos
    from trendlens.sources.files import DEFAULT_NULL_TOKENS

    (tmp_path / "categories.json").write_text(
        '{"items": [\n {"id": "1", "snippet": {"title": " Music "}}\n]}')
    header = "view_count,title,tags,video_id,likes,comment_count,categoryId,trending_date,channelTitle,description"
    rows = [f'7.0,"{token}",t,v{i},1.0,,1.0,2025-01-01T00:00:00Z,{token},NAN'
            for i, token in enumerate(DEFAULT_NULL_TOKENS)]
    rows += ['7,"  a ""b""\r\nc, ",None ,v,1,2,1,bad,  x  ,"\n"']
    with pytest.raises(FileNotFoundError, match="trending.csv"):
        listed_videos(spark, str(tmp_path))
    (tmp_path / "trending.csv").write_text("\n".join([header, *rows]) + "\n", newline="")
    found = {r.video_id: r for r in listed_videos(spark, str(tmp_path)).collect()}
    exact = found.pop("v")
    assert len(found) == 19
    assert {(r.title, r.channelTitle, r.description, r.view_count, r.comment_count, r.category)
            for r in found.values()} == {(None, None, "NAN", 7, None, " Music ")}
    assert exact.title == '  a "b"\r\nc, ' and exact.channelTitle == "  x  "
    assert exact.tags == "None " and exact.description == "\n" and exact.trending_ts is None
    (tmp_path / "trending.csv").write_text("video_id,title\nv,t\n")
    with pytest.raises(ValueError, match="channelTitle"):
        listed_videos(spark, str(tmp_path))
