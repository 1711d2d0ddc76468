"""Key-replacing merges into published feature stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.encoding import onehot_array
from trendlens.operators.scaling import minmax_expr, unscaled_expr

def upsert(store: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Every update row, plus every store row whose key the updates lack, unchanged.

    A left anti join keeps the old rows; both sides shuffle on the key only, so the merge
    scales with the store. Columns are the union; missing ones are null. Running it again
    with the same updates gives the same rows.
    """
    kept = store.join(updates.select(key).distinct(), key, "left_anti")
    return updates.unionByName(kept, allowMissingColumns=True)


def stamp(df: DataFrame, updated_at_micros: int) -> DataFrame:
    return df.withColumn("updated_at", F.timestamp_micros(F.lit(updated_at_micros)))


def rescaled_categories(store: DataFrame, old, new) -> DataFrame:
    """A category store written with the fitted parameters ``old`` as ``new`` would have
    written it, so that kept rows match a newly trained model. Rows without indicators come
    from elsewhere, with scaling unknown, and stay as they are."""
    encoded = F.col("category_onehot").isNotNull()
    columns = {c: F.when(encoded, minmax_expr(unscaled_expr(F.col(c), *old.bounds[c]), *bounds))
               .otherwise(F.col(c)) for c, bounds in new.bounds.items() if c in old.bounds}
    onehot = F.when(encoded, onehot_array(F.col("category"), new.vocabulary))
    return store.withColumns({**columns, "category_onehot": onehot})
