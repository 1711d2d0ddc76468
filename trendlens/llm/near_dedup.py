"""Near-duplicates by MinHash with tensored banding.

A text is the set of its word shingles. Two small collections of band keys are drawn from
its minhashes, and every pair of keys, one of each collection, is a key of a hash table:
as many tables as the product of the collections for the hashes of their sum. Texts that
meet in a table are candidates; only their full sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.components import connected
from trendlens.llm.storage import saved
from trendlens.llm.words import WHITE_SPACE, as_bytes, find_words, mixed, text_groups
from trendlens.sources.tables import read_table

#: Band keys per collection, and minhashes per band key. Texts of similarity 0.8 miss all
#: KEYS * KEYS tables once in 850,000 pairs, those of 0.9 once in 10^11.
KEYS, BAND = 20, 3

#: Parts into which the texts around one hub are split to find it.
SHARES = 32

_random = np.random.default_rng(12)
MASKS = _random.integers(0, 2**32, (2 * KEYS * BAND, 1), np.uint32)
SCALES = _random.integers(0, 2**32, (2 * KEYS * BAND, 1), np.uint32) | np.uint32(1)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. Fewer words than ``width``
    are one shingle; no words, none."""
    for part in text_groups(texts):
        words = find_words(texts[part], WHITE_SPACE)
        rolled = words.hashes
        for i in range(1, min(width, len(rolled))):
            rolled = mixed(rolled[:-1] * np.uint64(3) + words.hashes[i:])
        for first, end in zip(words.bounds, words.bounds[1:]):
            if end - first >= width:
                yield np.unique(rolled[first:end - width + 1])
            else:
                whole = words.hashes[first:end]
                for i in range(1, len(whole)):
                    whole[i] = mixed(whole[i - 1:i] * np.uint64(3) + whole[i:i + 1])[0]
                yield whole[-1:] ^ np.uint64(end - first)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The 2 * KEYS band keys of a set, the first collection before the second."""
    short = shingles.astype(np.uint32)
    least = np.full(len(MASKS), 2**32 - 1, np.uint32)
    for i in range(0, len(short), 4096):
        least = np.minimum(least, ((short[i:i + 4096] ^ MASKS) * SCALES).min(1))
    keys = np.arange(2 * KEYS, dtype=np.uint64)
    for column in least.reshape(2 * KEYS, BAND).T.astype(np.uint64):
        keys = mixed(keys * np.uint64(5) + column)
    return keys.view(np.int64)


def sketch(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, two checksums of the set, and its band keys."""

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), int(s.sum().view(np.int64)), int(mixed(s).sum().view(np.int64)),
                     band_keys(s) if len(s) else None)
                    for s in shingle_sets(as_bytes(batch["text"]), width)]
            out = pd.DataFrame(rows, columns=["n_shingles", "sum1", "sum2", "bands"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        sketches, f"doc_id {kind}, n_shingles long, sum1 long, sum2 long, bands array<long>")


def table_members(sketches: DataFrame) -> DataFrame:
    """Documents that meet others: key of the table's entry, doc_id and n_shingles.

    Two texts meet only if they share a band key of each collection, so keys that no
    other text has are left out before the pairs are formed.
    """
    bands = sketches.select("doc_id", "n_shingles", F.posexplode("bands").alias("place", "band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias(
        "high")).where("low < high").select("band")
    mine = saved(bands.join(shared, "band"), "bands")
    left = F.collect_list(F.when(F.col("place") < KEYS, F.col("band")))
    right = F.collect_list(F.when(F.col("place") >= KEYS, F.col("band")))
    keys = (mine.groupBy("doc_id", "n_shingles").agg(left.alias("left"), right.alias("right"))
            .select("doc_id", "n_shingles", "right", F.explode("left").alias("one"))
            .select("doc_id", "n_shingles", F.explode(F.transform(
                "right", lambda two: F.xxhash64("one", two))).alias("key")))
    return saved(several(keys, "doc_id"), "members")


def several(members: DataFrame, column: str) -> DataFrame:
    """Members of those entries that hold more than one value of ``column``, with the
    number of members (``met``)."""
    mixed_keys = members.groupBy("key").agg(
        F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("met")
    ).where("low < high").select("key", "met")
    return members.join(mixed_keys, "key")


def with_both(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Pairs a, b with what ``contents`` (doc_id and one column) has of both, as text_a and
    text_b where that column is the text."""
    for side in "ab":
        pairs = pairs.join(contents.toDF(side, f"{contents.columns[1]}_{side}"), side)
    return pairs


def paired_sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple]:
    """Some pairs at a time, with the shingle sets of their texts by id."""
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.iloc[i:i + 256]
            unique = {**dict(zip(part["a"], part["text_a"])), **dict(zip(part["b"], part["text_b"]))}
            yield part, dict(zip(unique, shingle_sets(as_bytes(unique.values()), width)))


def similar(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs a, b whose shingle sets share ``percent`` of their union or more."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in paired_sets(batches, width):
            yield part.loc[[alike(sets[a], sets[b], percent)
                            for a, b in zip(part["a"], part["b"])], ["a", "b"]]

    kind = texts.schema["doc_id"].dataType.simpleString()
    return saved(with_both(pairs, texts).mapInPandas(confirm, f"a {kind}, b {kind}"), "similar")


def alike(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
        return False
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def like_sizes(percent: int) -> Column:
    """Whether sets of size_a and size_b can be similar."""
    return 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")


def deviations(around: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """How the set of each text b differs from that of its hub a.

    Adds linked (whether the two are similar), n (shingles that only one of them has), those
    shingles, and how many of them, in any order that is the same for all texts of the hub,
    hold one that a similar text shares: ``seek`` for a text that is not linked with the
    hub, ``show`` for any text that such a one may be similar to.

    With d shingles only in x or y, x and y are similar if (100 + p) d <= (100 - p)(|x| + |y|),
    and d is n(x) + n(y) less twice the shingles that both deviations share. Not being linked
    bounds n(x) from below, so a least number of shared ones follows from each side alone.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in paired_sets(batches, width):
            rows = []
            for a, b in zip(part["a"], part["b"]):
                hub, own = sets[a], sets[b]
                apart = np.setxor1d(hub, own, assume_unique=True)
                n, linked = len(apart), alike(hub, own, percent)
                least = [max(1, -(((100 - percent) * (len(own) + size) - (100 + percent) * n)
                                  // (2 * (100 + percent)))) for size in (len(hub), -len(hub))]
                rows.append((len(own), linked, n, apart.view(np.int64),
                             0 if linked else n - least[0] + 1, n - least[1] + 1))
            out = pd.DataFrame(rows, columns=["size", "linked", "n", "apart", "seek", "show"])
            for name in ("component", "b", "a"):
                out.insert(0, name, part[name].to_numpy())
            yield out

    kind = texts.schema["doc_id"].dataType.simpleString()
    return saved(with_both(around, texts).mapInPandas(
        compare, f"a {kind}, b {kind}, component {kind}, size long, linked boolean, n long, "
                 "apart array<long>, seek long, show long"), "deviations")


def deviating_alike(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts in different components that deviate from their hub in a same way.

    Shingles in which few texts deviate come first, so those in which many do, because the
    hub itself is odd there, seldom bring two texts together. At the first shingle that two
    texts share, what is left of both lists bounds how many they can share.
    """
    each = apart.select("a", "b", "linked", F.explode("apart").alias("shingle"))
    common = each.groupBy("a", "shingle").agg(
        F.count("*").alias("held"), F.min("linked").alias("linked")).where("held > 1 AND NOT linked")
    ordered = saved(
        each.drop("linked").join(common.drop("linked"), ["a", "shingle"]).groupBy("a", "b").agg(
            F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("common"))
        .join(apart.drop("apart"), ["a", "b"]), "ordered")

    def first(quota: str, side: str) -> DataFrame:
        rare = F.col("n") - F.size("common")
        listed = F.slice("common", F.lit(1), F.greatest(F.lit(0), F.col(quota) - rare).cast("int"))
        return ordered.select(
            F.col("a").alias("hub"), F.col("b").alias(side), F.col("component").alias(f"in_{side}"),
            F.col("size").alias(f"size_{side}"), F.col("n").alias(f"n_{side}"),
            F.posexplode(listed["shingle"]).alias("place", "shingle"),
            F.size("common").alias("common")).withColumn(
            f"left_{side}", F.col("common") - F.col("place")).drop("common", "place")

    together = F.col("n_a") + F.col("n_b") - 2 * F.least("left_a", "left_b")
    return first("seek", "a").join(first("show", "b"), ["hub", "shingle"]).where(
        (F.col("in_a") != F.col("in_b")) & like_sizes(percent)
        & ((100 + percent) * together <= (100 - percent) * (F.col("size_a") + F.col("size_b")))).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def link_groups(contents: DataFrame, members: DataFrame, percent: int,
                confirm: Callable[..., DataFrame], compare: Callable[..., DataFrame]) -> DataFrame:
    """Components of similar documents among the members of all table entries.

    ``contents`` has doc_id and what ``confirm`` and ``compare`` judge documents by: the first
    does what :func:`similar` does, the second what :func:`deviations` does.

    Every entry compares its members with one leader, the text that meets most others.
    Where members other than the leader are still in different components, all of them are
    compared with one hub, the leading text of one of their components. Two texts of
    which one is not similar to the hub can only be similar if they deviate from the hub in
    a same way, so only such pairs are compared: no entry forms all pairs of its members.
    """
    contents = saved(contents.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"), "contents")
    ranks = members.groupBy("doc_id").agg(F.sum("met").alias("rank"))
    ranked = saved(members.drop("met").join(ranks, "doc_id"), "ranked")
    leaders = ranked.groupBy("key").agg(F.max(F.struct("rank", "doc_id", "n_shingles")).alias("top"))
    led = saved(ranked.join(leaders, "key").where("doc_id <> top.doc_id").select(
        "key", "doc_id", "rank", F.col("top.doc_id").alias("a"), F.col("doc_id").alias("b"),
        F.col("top.n_shingles").alias("size_a"), F.col("n_shingles").alias("size_b")), "led")
    links = confirm(led.where(like_sizes(percent)).select("a", "b").distinct(), contents, percent)
    groups = saved(connected(links), "groups")

    placed = led.select("key", "doc_id", "rank").join(
        groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    rest = saved(several(placed, "component"), "rest")
    homes = rest.groupBy("key").agg(F.max(F.struct("rank", "component"))["component"].alias("home"))
    around = saved(rest.join(homes, "key").select("home", "doc_id", "component").distinct(), "around")
    hubs = placed.groupBy(F.col("component").alias("home")).agg(
        F.max(F.struct("rank", "doc_id"))["doc_id"].alias("a")).join(
        around.select("home").distinct(), "home")
    around = around.withColumn("share", F.pmod(F.hash("doc_id"), F.lit(SHARES))).join(
        hubs.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))),
        ["home", "share"]).where("a <> doc_id").select("a", F.col("doc_id").alias("b"), "component")
    apart = compare(around, contents, percent)
    found = confirm(deviating_alike(apart, percent), contents, percent)
    return saved(connected(links.unionByName(found).unionByName(
        apart.where("linked").select("a", "b"))), "groups")


def group_alike(sketches: DataFrame, contents: DataFrame, percent: int,
                confirm: Callable[..., DataFrame], compare: Callable[..., DataFrame]) -> DataFrame:
    """Groups of near-duplicates among sketched documents, as :func:`find_near_copies` returns
    them. The other parameters are those of :func:`link_groups`."""
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "sum1", "sum2"]
    copies = saved(known.groupBy(same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias(
        "last")).where("first < last").drop("last"), "copies")
    listed = saved(sketches.join(copies, same, "left").select(
        "doc_id", "n_shingles", "bands", F.coalesce("first", "doc_id").alias("first")), "listed")
    members = table_members(listed.where("doc_id = first AND n_shingles > 0"))
    groups = link_groups(contents, members, percent, confirm, compare)
    component = F.coalesce("component", "first")
    return listed.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def find_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Returns doc_id, n_shingles (distinct), component_id (the smallest doc_id it is linked
    with, directly or through others) and kept (whether that is its own). Texts link when
    their sets of ``width``-word shingles share ``percent`` of their union. Null and empty
    texts and rows without doc_id link with nothing. Rows that repeat a doc_id are one
    document.
    """
    return group_alike(saved(sketch(documents, width), "sketches"), documents.select("doc_id", "text"),
                       percent, partial(similar, width=width), partial(deviations, width=width))


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near-duplicates, all columns unchanged."""
    dropped = find_near_copies(documents, width, percent).where(~F.col("kept"))
    return documents.join(dropped.select("doc_id"), "doc_id", "left_anti").select(documents.columns)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return find_near_copies(read_table(spark, base, "documents"), width=2)
