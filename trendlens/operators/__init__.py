"""DataFrame operators of the feature, training, snapshot and scoring jobs."""
