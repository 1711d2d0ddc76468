"""Finite-value statistics and the imputation of NaN and infinite features.

Statistics are one grouped aggregate whose result is tiny (groups x columns), so it is
collected and the fills are applied as literals in a projection: the data never moves.

Rules (per column, with ``m`` the mean of the finite training values):
* NaN first takes the mean of its own split's non-NaN values; that mean is infinite when
  the split holds an infinity.
* Every infinity left, in any split, then takes ``m``.
So in training every non-finite value becomes ``m``; in validation an infinity becomes
``m`` and NaN the validation mean, unless validation holds an infinity, when it is ``m``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numeric import NAN, NEG_INF, POS_INF, is_finite

def finite_stats(df: DataFrame, columns: list[str], group: str | None = "split",
                 extra: list[Column] | None = None) -> DataFrame:
    """Long table: ``[group,] column, n_finite, finite_mean, finite_min, finite_max,
    n_pos_inf, n_neg_inf, n_nan``. Repeated rows count each time. ``extra`` aggregates are
    computed in the same pass and repeated on every row of their group."""
    aggs = []
    for c in columns:
        x = F.col(c)
        fin = is_finite(x)
        aggs.append(F.struct(
            F.lit(c).alias("column"),
            F.count(F.when(fin, 1)).alias("n_finite"),
            F.avg(F.when(fin, x)).alias("finite_mean"),
            F.min(F.when(fin, x)).alias("finite_min"),
            F.max(F.when(fin, x)).alias("finite_max"),
            F.count(F.when(x == F.lit(POS_INF), 1)).alias("n_pos_inf"),
            F.count(F.when(x == F.lit(NEG_INF), 1)).alias("n_neg_inf"),
            F.count(F.when(F.isnan(x), 1)).alias("n_nan"),
        ).alias(f"s_{len(aggs)}"))
    keys = [group] if group else []
    extras = extra or []
    wide = df.groupBy(*keys).agg(*aggs, *extras)
    extra_names = wide.columns[len(keys) + len(aggs):]
    stacked = wide.select(*keys, *extra_names,
                          F.explode(F.array(*[F.col(f"s_{i}") for i in range(len(aggs))]))
                          .alias("s"))
    return stacked.select(*keys, "s.*", *extra_names)


@dataclass(frozen=True)
class ColumnStats:
    n_finite: int
    finite_mean: float | None
    finite_min: float | None
    finite_max: float | None
    n_pos_inf: int
    n_neg_inf: int
    n_nan: int

    @property
    def n_inf(self) -> int:
        return self.n_pos_inf + self.n_neg_inf

    @property
    def non_nan_mean(self) -> float:
        """Mean of the non-NaN values: infinite when infinities of one sign are present."""
        if self.n_pos_inf and self.n_neg_inf:
            return NAN
        if self.n_pos_inf:
            return POS_INF
        if self.n_neg_inf:
            return NEG_INF
        return NAN if self.finite_mean is None else self.finite_mean


def collect_stats(stats: DataFrame, group: str | None = "split") -> dict:
    """``{(group value, column): ColumnStats}`` from :func:`finite_stats` output."""
    return collect_stats_rows(stats.collect(), group)


def collect_stats_rows(rows: list, group: str | None = "split") -> dict:
    """:func:`collect_stats` over rows already collected.

    Means are rounded to 12 digits: their last bits depend on the order in which tasks
    finish, and models fitted on imputed rows should not.
    """
    out = {}
    for r in rows:
        key = (r[group] if group else None, r["column"])
        mean = None if r["finite_mean"] is None else float(f"{r['finite_mean']:.12g}")
        out[key] = ColumnStats(r["n_finite"], mean, r["finite_min"], r["finite_max"],
                               r["n_pos_inf"], r["n_neg_inf"], r["n_nan"])
    return out


class NoFiniteValuesError(ValueError):
    """A column has no finite basis value to impute with."""


@dataclass(frozen=True)
class ImputationFit:
    """Per column: the basis mean ``m`` for infinities and, per group, the NaN fill."""

    columns: tuple[str, ...]
    basis_mean: dict[str, float]
    nan_fill: dict[tuple[str, str], float]
    groups: tuple[str, ...]
    group: str | None


def fit_imputation(stats: dict, columns: list[str], groups: list[str] | tuple[str, ...],
                   basis: str | None = "train", group: str | None = "split",
                   need_basis: bool = True) -> ImputationFit:
    """Fit the rules above from collected statistics. ``basis`` names the group whose
    finite mean replaces infinities (None when there are no groups). A column without such
    a mean is an error unless ``need_basis`` is false, which is enough for
    :func:`fill_nan`."""
    missing = [c for c in columns
               if (basis, c) not in stats or stats[(basis, c)].n_finite == 0]
    if missing and need_basis:
        raise NoFiniteValuesError("no finite basis values in: " + ", ".join(missing))
    ref = {c: stats[(basis, c)].finite_mean for c in columns if c not in missing}
    nan_fill = {}
    for g in groups:
        for c in columns:
            s = stats.get((g, c))
            nan_fill[(g, c)] = NAN if s is None else s.non_nan_mean
    return ImputationFit(tuple(columns), ref, nan_fill, tuple(groups), group)


def _per_group(fit: ImputationFit, column: str, values: dict[str, float]) -> Column:
    if fit.group is None:
        return F.lit(values[None])
    expr = None
    for g in fit.groups:
        cond = F.col(fit.group) == F.lit(g)
        expr = F.when(cond, F.lit(values[g])) if expr is None else expr.when(cond, F.lit(values[g]))
    return expr.otherwise(F.lit(NAN))


def fill_nan(df: DataFrame, fit: ImputationFit) -> DataFrame:
    """NaN takes its group's non-NaN mean (which may be infinite); other values stay."""
    cols = {}
    for c in fit.columns:
        fill = _per_group(fit, c, {g: fit.nan_fill[(g, c)] for g in fit.groups})
        cols[c] = F.when(F.isnan(F.col(c)), fill).otherwise(F.col(c))
    return df.withColumns(cols)


def replace_non_finite(df: DataFrame, fit: ImputationFit) -> DataFrame:
    """Both steps: NaN as in :func:`fill_nan`, then every infinity (and any NaN a group could
    not fill) takes the basis mean. The result has no NaN or infinity."""
    filled = fill_nan(df, fit)
    cols = {}
    for c in fit.columns:
        x = F.col(c)
        cols[c] = F.when(is_finite(x) | x.isNull(), x).otherwise(F.lit(fit.basis_mean[c]))
    return filled.withColumns(cols)


def imputed_bounds(stats: dict, fit: ImputationFit, column: str,
                   group_value: str | None = "train") -> tuple[float, float]:
    """Min and max of a column after :func:`replace_non_finite` in one group, derived from
    the statistics without another pass: the finite values plus, when any value was not
    finite, the basis mean."""
    s = stats[(group_value, column)]
    values = [v for v in (s.finite_min, s.finite_max) if v is not None]
    if s.n_inf or s.n_nan:
        fill = fit.basis_mean[column]
        if s.n_nan and not s.n_inf and group_value in fit.groups:
            fill_nan_value = fit.nan_fill[(group_value, column)]
            if math.isfinite(fill_nan_value):
                values.append(fill_nan_value)
        values.append(fill)
    return min(values), max(values)
