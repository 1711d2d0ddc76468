"""Settings shared by the training, snapshot and scoring jobs."""

from __future__ import annotations

from dataclasses import dataclass

UNKNOWN = "unk"
"""Key that stands for a missing channel or category, and names the fallback feature row."""


@dataclass(frozen=True)
class FeatureConfig:
    """Window lengths, horizons and model budgets of one pipeline run.

    The defaults describe the weekly job: one 7-day window, 150 training days, 21
    validation days, 20 tuning trials of 100 boosting rounds and a 50-round final fit.

    Variants of the default behaviour are opt-in: ``include_current_day=False`` makes
    a window end the day before the row's day (so features no longer contain the row's
    own views); ``count_padding=False`` keeps the snapshot's zero rows out of the counts;
    ``impute_with_train_stats=True`` fills validation NaN with training means.
    """

    window_days: tuple[int, ...] = (7,)
    train_days: int = 150
    validation_days: int = 21
    snapshot_days: int | None = None
    n_trials: int = 20
    tuning_rounds: int = 100
    final_rounds: int = 50
    tuning_seconds: float = 7200.0
    tuning_parallelism: int | None = None
    max_broadcast_rows: int = 1_000_000
    seed: int = 42
    include_current_day: bool = True
    count_padding: bool = True
    impute_with_train_stats: bool = False

    @property
    def longest_window(self) -> int:
        return max(self.window_days)

    @property
    def horizon_days(self) -> int:
        """Days loaded for training: both splits plus one longest window of warm-up."""
        return self.train_days + self.validation_days + self.longest_window

    @property
    def featured_days(self) -> int:
        """Days kept after the rolling features are computed: both splits."""
        return self.train_days + self.validation_days

    @property
    def snapshot_horizon_days(self) -> int:
        """History the snapshot needs: the longest window plus one day."""
        if self.snapshot_days is not None:
            return self.snapshot_days
        return self.longest_window + 1

    # Feature names -------------------------------------------------------------------

    def count_col(self, entity: str, n: int) -> str:
        return f"{entity}_trending_videos_last_{n}D"

    def avg_views_col(self, entity: str, n: int) -> str:
        return f"{entity}_avg_n_views_{n}D"

    def avg_comments_col(self, entity: str, n: int) -> str:
        return f"{entity}_avg_n_comments_{n}D"

    def ratio_col(self, entity: str, n: int) -> str:
        return f"{entity}_view_like_ratio_{n}D"

    def entity_features(self, entity: str) -> list[str]:
        """Raw rolling feature names of one entity, window by window."""
        out: list[str] = []
        for n in self.window_days:
            out += [self.count_col(entity, n), self.avg_views_col(entity, n),
                    self.avg_comments_col(entity, n), self.ratio_col(entity, n)]
        return out

    def ratio_features(self) -> list[str]:
        """The average and ratio columns that imputation covers (counts are never missing)."""
        out: list[str] = []
        for entity in ("channel", "category"):
            for n in self.window_days:
                out += [self.avg_views_col(entity, n), self.avg_comments_col(entity, n),
                        self.ratio_col(entity, n)]
        return out

    def log_columns(self) -> list[str]:
        """Columns replaced by ln(x + 1): channel averages and ratio, and the label."""
        out: list[str] = []
        for n in self.window_days:
            out += [self.avg_views_col("channel", n), self.avg_comments_col("channel", n),
                    self.ratio_col("channel", n)]
        return out + ["view_count"]

    def minmax_columns(self) -> list[str]:
        """Columns scaled with training min-max bounds."""
        return [self.avg_views_col("category", n) for n in self.window_days]

    def written_feature_columns(self) -> list[str]:
        """Scalar model inputs in written order, before the one-hot columns."""
        logged = set(self.log_columns())
        out = ["is_weekday", "year", "month"]
        for entity in ("category", "channel"):
            for c in self.entity_features(entity):
                out.append(f"log_{c}" if c in logged else c)
        return out
