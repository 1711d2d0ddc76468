"""Physical-plan checks: built-in expressions only, partitioned windows, pruned scans."""

import os
import re

import pytest

from trendlens.plans import facts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_feature_scan_reads_only_needed_columns(spark, base):
    text = plan_text(facts.featured_facts(spark, base))
    schemas = re.findall(r"FileScan parquet [^\n]*trending\.parquet[^\n]*ReadSchema: (struct<[^>]*>)",
                         text)
    assert schemas
    for schema in schemas:
        names = set(re.findall(r"(\w+):", schema))
        assert names <= {"channelTitle", "categoryId", "trending_date", "view_count", "likes",
                         "comment_count"}, names
