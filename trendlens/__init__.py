"""trendlens: Spark jobs that turn a daily video-trending feed into view-count features,
training sets, published feature tables, mean baselines, tuned boosted-tree models and
predictions, in batch or as a stream.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL functions,
windows, joins and RDDs, so Catalyst plans it and the work spreads over the cluster.
"""

from trendlens.config import FeatureConfig

__all__ = ["FeatureConfig"]
