"""Near-duplicates among texts whose shingle sets are columns, with column functions only.

The method is that of :mod:`trendlens.llm.near_dedup`. It suits a part of a corpus whose sets
are at hand in a DataFrame; no text leaves the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.near_dedup import BAND, KEYS, group_alike, with_both
from trendlens.llm.storage import saved


def word_pairs(text: Column) -> Column:
    """The distinct 2-word shingles of a text, as 64-bit hashes. A single word is one shingle;
    no words, none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit("[^\\x20\\x09-\\x0D]+"), F.lit(0))
    n = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n),
                       lambda one, two: F.xxhash64(one, two))
    return F.array_distinct(F.when(F.size(words) == 1, F.transform(
        words, lambda word: F.xxhash64(word))).otherwise(pairs))


def sketch_sets(sets: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two checksums of the set, and its band keys."""
    each = sets.select("doc_id", F.explode_outer("shingles").alias("shingle"))
    least = [F.min(F.xxhash64("shingle", F.lit(i))).alias(f"least{i}") for i in range(2 * KEYS * BAND)]
    bands = [F.xxhash64(F.lit(key), *[f"least{key * BAND + i}" for i in range(BAND)])
             for key in range(2 * KEYS)]
    return each.groupBy("doc_id").agg(
        F.count("shingle").alias("n_shingles"), F.bit_xor("shingle").alias("sum1"),
        F.bit_xor(F.xxhash64("shingle")).alias("sum2"), *least).select(
        "doc_id", "n_shingles", "sum1", "sum2", F.array(*bands).alias("bands"))


def alike(percent: int) -> Column:
    """Whether shingles_a and shingles_b share ``percent`` of their union or more."""
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return 100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both)


def similar_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b whose sets share ``percent`` of their union or more."""
    return saved(with_both(pairs, sets).where(alike(percent)).select("a", "b"), "similar")


def set_deviations(around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How the set of each text b differs from that of its hub a, with the columns and bounds
    of :func:`trendlens.llm.near_dedup.deviations`."""
    apart = F.concat(F.array_except("shingles_a", "shingles_b"),
                     F.array_except("shingles_b", "shingles_a"))
    compared = with_both(around, sets).select(
        "a", "b", "component", F.size("shingles_b").cast("long").alias("size"),
        F.size("shingles_a").alias("hub"), alike(percent).alias("linked"), apart.alias("apart")
    ).withColumn("n", F.size("apart").cast("long"))

    def least(size: Column) -> Column:
        lacking = (100 + percent) * F.col("n") - (100 - percent) * (F.col("size") + size)
        return F.greatest(F.lit(1), F.ceil(lacking / (2 * (100 + percent))))

    return saved(compared.select(
        "a", "b", "component", "size", "linked", "n", "apart",
        F.when(F.col("linked"), 0).otherwise(F.col("n") - least(F.col("hub")) + 1).alias("seek"),
        (F.col("n") - least(-F.col("hub")) + 1).alias("show")), "deviations")


def find_near_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among ``sets`` (doc_id, each once, and shingles, an array of
    distinct hashes), as :func:`trendlens.llm.near_dedup.find_near_copies` returns them."""
    return group_alike(saved(sketch_sets(sets), "sketches"), sets, percent, similar_sets,
                       set_deviations)
