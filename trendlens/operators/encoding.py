"""One-hot encoding against a vocabulary learnt from training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import indicator_name_py


class VocabularyError(ValueError):
    """The vocabulary is too large or its indicator names collide."""


def fit_vocabulary(df: DataFrame, column: str, max_size: int) -> list[str]:
    """Distinct values of ``column``, sorted by Unicode code points (case-sensitive).

    At most ``max_size + 1`` values reach the driver; a larger vocabulary is an error rather
    than an unbounded collect. Null values are not levels.
    """
    values = (df.select(column).where(F.col(column).isNotNull()).distinct()
              .limit(max_size + 1).collect())
    if len(values) > max_size:
        raise VocabularyError(f"{column} has more than {max_size} distinct values")
    vocab = sorted(r[0] for r in values)
    check_indicator_collisions(vocab, column)
    return vocab


def vocabulary_from_levels(levels: list[str], column: str) -> list[str]:
    """Sorted vocabulary from distinct levels already gathered, with the same checks as
    :func:`fit_vocabulary`."""
    values = sorted(v for v in set(levels) if v is not None)
    check_indicator_collisions(values, column)
    return values


def check_indicator_collisions(vocab: list[str], column: str) -> None:
    """Raise when two values give indicator names that are equal ignoring case."""
    seen: dict[str, str] = {}
    for v in vocab:
        name = indicator_name_py(v, column).lower()
        if name in seen:
            raise VocabularyError(
                f"values {seen[name]!r} and {v!r} of {column} give the same indicator name")
        seen[name] = v


def indicator_names(vocab: list[str], column: str) -> list[str]:
    return [indicator_name_py(v, column) for v in vocab]


def onehot_array(col: Column, vocab: list[str]) -> Column:
    """Array of doubles, one per vocabulary entry in order: 1.0 where the value equals the
    entry exactly, else 0.0. Unseen values give all zeros."""
    if not vocab:
        return F.array().cast("array<double>")
    return F.transform(F.array(*[F.lit(v) for v in vocab]),
                       lambda level: F.when(level == col, F.lit(1.0)).otherwise(F.lit(0.0)))


def onehot_columns(array_col: str, vocab: list[str], column: str) -> list[Column]:
    """The array spread into one named column per entry, as the written sets hold them."""
    return [F.col(array_col)[i].alias(name)
            for i, name in enumerate(indicator_names(vocab, column))]
