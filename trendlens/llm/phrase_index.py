"""Passages of test items in a corpus, by a positional inverted index.

Test items are cut into windows of consecutive words. For the rarest words of each window the
index lists every place in the corpus; shifted back by the word's place in the item, the lists
of one passage name the same start. Where the lists of a window's rarest words meet, all its
words are compared. Lists that nearly meet are edited passages, which are returned apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.storage import saved
from trendlens.operators.joins import broadcast_if_small
from trendlens.sources.tables import read_table

#: Words of a window, and how many of them, the rarest, are looked up in the index.
WINDOW, LISTS = 10, 2

#: An edited passage has this share of an item's looked-up places, three at least, each
#: shifted by up to SLACK words against the one before.
NEAR_SHARE, NEAR_PLACES, SLACK = 0.5, 3, 5

#: Rows of terms or row numbers that are sent to all tasks at most; more are shuffled.
BROADCAST_ROWS = 1_000_000

SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of a text: ASCII letters and digits and all other characters beyond ASCII, only
    A-Z in lower case. None for a null."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def small(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, BROADCAST_ROWS)


def item_windows(items: DataFrame, corpus: DataFrame) -> DataFrame:
    """Windows of all items: item, first (word of the item, from 0), words, and rarest, the
    LISTS places with the fewest occurrences in the corpus (uses, place, word).

    An item shorter than a window is one window.
    """
    terms = saved(items.select(F.explode("words").alias("word")).distinct(), "item-terms")
    uses = saved(corpus.select(F.explode("words").alias("word")).join(small(terms), "word")
                 .groupBy("word").agg(F.count("*").alias("uses")), "term-uses")
    places = items.select("item", F.posexplode("words").alias("place", "word")).join(
        uses, "word", "left").select("item", F.struct(
            F.coalesce("uses", F.lit(0)).alias("uses"), "place", "word").alias("at"))
    in_order = F.array_sort(F.collect_list("at"), lambda a, b: a["place"] - b["place"])

    def window(first: Column) -> Column:
        part = F.slice("places", first + 1, F.lit(WINDOW))
        return F.struct(first.alias("first"), F.transform(part, lambda p: p["word"]).alias("words"),
                        F.slice(F.array_sort(part), 1, LISTS).alias("rarest"))

    firsts = F.sequence(F.lit(0), F.greatest(F.size("places") - WINDOW, F.lit(0)))
    return (places.groupBy("item").agg(in_order.alias("places"))
            .select("item", F.inline(F.transform(firsts, window))))


def postings(corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: every place of ``terms`` (word) in the corpus, as word, row and position."""
    listed = corpus.select("row", F.posexplode("words").alias("position", "word"))
    return listed.join(small(terms), "word").select("word", "row", "position")


def exact_matches(hits: DataFrame, windows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per row the windows that stand there word by word: matches of start, length, item."""
    meeting = hits.groupBy("row", "item", "shift").agg(F.collect_set("place").alias("places"))
    wanted = F.transform("rarest", lambda r: r["place"])
    possible = (meeting.select("*", F.explode("places").alias("rare")).join(
        small(windows.withColumn("rare", wanted[0])), ["item", "rare"])
        .where(F.size(F.array_except(wanted, "places")) == 0)
        .select("row", F.struct((F.col("shift") + F.col("first")).alias("start"),
                                F.size("words").alias("length"), "item", "words").alias("window"))
        .groupBy("row").agg(F.collect_list("window").alias("windows")))
    possible = saved(possible, "possible-matches")
    texts = corpus.select("row", "words").join(small(possible.select("row")), "row", "left_semi")
    stands = F.filter("windows", lambda w: (w["start"] >= 0) & (
        F.slice("words", F.greatest(w["start"], F.lit(0)) + 1, w["length"]) == w["words"]))
    matches = F.array_sort(F.transform(stands, lambda w: F.struct(w["start"], w["length"], w["item"])))
    return texts.join(possible, "row").select("row", matches.alias("matches"))


def near_matches(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Per row the edited passages: near, with start, length and item."""
    order = Window.partitionBy("row", "item").orderBy("shift", "position")
    jump = F.col("shift") - F.lag("shift").over(order) > SLACK
    needed = windows.select("item", F.explode("rarest.place").alias("place")).groupBy("item").agg(
        F.greatest(F.ceil(NEAR_SHARE * F.count_distinct("place")), F.lit(NEAR_PLACES))
        .alias("needed"))
    passages = (hits.withColumn("jump", F.coalesce(jump, F.lit(False)).cast("int"))
                .withColumn("passage", F.sum("jump").over(order))
                .groupBy("row", "item", "passage").agg(
                    F.count_distinct("place").alias("places"), F.min("position").alias("start"),
                    (F.max("position") + 1 - F.min("position")).alias("length")))
    return (passages.join(small(needed), "item").where("places >= needed").groupBy("row")
            .agg(F.array_sort(F.collect_list(F.struct("start", "length", "item"))).alias("near")))


def find_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Passages of ``items`` (item_id, text) in every document.

    Returns doc_id, n_words, matches (every occurrence of a window: start and length in words,
    item_id; by start) and near (the same for stretches that hold most of an item's rare
    words about where the item has them, exact passages included). Null and empty texts have
    no words and match nothing. Repeated documents are judged one by one, equal items once;
    items without id are found too. Texts of any length are read whole, and other columns
    are ignored.
    """
    corpus = saved(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words").cast("long")), "corpus-words")
    numbered = saved(items.select("item_id", words_of(F.col("text")).alias("words"))
                     .where(F.size("words") > 0).distinct()
                     .withColumn("item", F.monotonically_increasing_id()), "items")
    windows = saved(item_windows(numbered, corpus), "item-windows")
    places = windows.select("item", F.explode("rarest").alias("at")).select(
        "item", "at.place", "at.word").distinct()
    index = saved(postings(corpus, places.select("word").distinct()), "postings")
    hits = index.join(small(places), "word").select(
        "row", "item", "place", "position", (F.col("position") - F.col("place")).alias("shift"))
    names = numbered.select("item", "item_id")
    found = corpus.select("row", "doc_id", "n_words")
    for name, matches in (("matches", exact_matches(hits, windows, corpus)),
                          ("near", near_matches(hits, windows))):
        named = (matches.select("row", F.inline(name)).join(small(names), "item").groupBy("row")
                 .agg(F.array_sort(F.collect_list(F.struct("start", "length", "item_id")))
                      .alias(name)))
        found = found.join(named, "row", "left").withColumn(
            name, F.coalesce(name, F.array().cast(named.schema[name].dataType)))
    return found.drop("row")


def covered_words(matches: Column) -> Column:
    """Words inside any match; ``matches`` is sorted by start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(acc: Column, m: Column) -> Column:
        end = F.greatest(acc["end"], m["start"] + m["length"])
        return F.struct(end.alias("end"), (acc["words"] + end - F.greatest(
            acc["end"], m["start"])).alias("words"))

    return F.aggregate(matches, start, add, lambda acc: acc["words"])


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is passages of the benchmark, and of which items."""
    found = find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))

    def ids(name: str) -> Column:
        return F.array_distinct(F.transform(name, lambda m: m["item_id"].cast("string")))

    return found.select(
        "doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"),
        F.size(ids("matches")).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(ids("matches")), ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"), F.size(ids("near")).cast("long").alias("n_near"))
