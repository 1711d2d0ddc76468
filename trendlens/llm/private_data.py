"""Personal data and the words that give it away.

Emails, IP addresses, card and phone numbers are found by pattern. The words of documents
that hold them are judged by information theory: over all documents of the corpus, the
pointwise mutual information of a word and a value, divided by the information of the value
itself, is the share of the value that the word reveals. Words above a threshold are personal
data too, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.near_sets import find_near_sets, word_pairs
from trendlens.llm.storage import saved
from trendlens.operators.joins import broadcast_if_small
from trendlens.sources.tables import read_table

#: Kinds in the order that breaks ties. The patterns find the leftmost longest matches;
#: possessive repeats and the checks before a match keep them linear on any text.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": f"(?:\\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9](?:[ -]?[0-9])++",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
SPAN = "struct<start:int,kind_no:int,end:int,value:string>"

#: Terms that reveal a value before near copies are looked for, and rows that are sent to all
#: tasks at most.
MOST_TERMS, BROADCAST_ROWS = 4, 200_000

#: A judged word: letters with no letter or digit beside them.
BEFORE, AFTER = "(?<![\\p{L}\\p{N}])", "(?![\\p{L}\\p{N}])"
TERM = f"{BEFORE}\\p{{L}}++{AFTER}"


def found(text: Column, pattern: str | Column) -> Column:
    """All matches in order: an array of start (from 0), end (exclusive) and value."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(acc["spans"], F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"))).alias("spans"))

    pairs = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"))
    return F.aggregate(pairs, empty, add)["spans"]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether a number's digits, every second from the right doubled, add up to tens."""
    backwards = F.reverse(digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(backwards, place, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(backwards))
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        short = F.transform(F.split(value, "\\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(short, lambda p: (F.length(p) < 4) & (
            F.coalesce(F.substr(p, F.lit(1), F.lit(3)).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(digits(value)).between(14, 19), passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def matches_of(kind: str, number: int, text: Column) -> Column:
    valid = F.filter(found(text, PATTERNS[kind]), lambda s: is_valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind_no"), s["end"].alias("end"),
        s["value"].alias("value")))


def pattern_spans(text: Column) -> Column:
    """Valid matches of all patterns, sorted by start and kind."""
    kinds = [matches_of(kind, number, text) for number, kind in enumerate(PATTERNS)]
    possible = text.rlike("[0-9@]")
    return F.when(possible, F.array_sort(F.concat(*kinds))).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of all spans, so that other words keep their places."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(acc: Column, s: Column) -> Column:
        begin, end = F.greatest(acc["at"], s["start"]), F.greatest(acc["at"], s["end"])
        gap = F.substr(text, acc["at"] + 1, begin - acc["at"])
        return F.struct(end.alias("at"), F.concat(
            acc["text"], gap, F.repeat(F.lit(" "), end - begin)).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, add, lambda acc: F.concat(acc["text"], F.substr(text, acc["at"] + 1))))


def revealed(pairs: DataFrame, terms: DataFrame, total: DataFrame, share: float,
             support: int) -> DataFrame:
    """Values with the terms that reveal ``share`` or more of them: value, terms.

    ``pairs`` counts the texts of a value (n_value) and those with a term too (both), ``terms``
    those of every term (n_term), ``total`` all (n). ``support`` texts have to agree, and a term
    has to stand in half of a value's texts. The chance of finding the value beside the term is
    taken one standard error too low, so that few texts prove less than many.
    """
    information = F.log(F.col("n") / F.col("n_value"))
    chance = F.col("both") / F.col("n_term") * F.col("both") / (F.col("both") + 1)
    mutual = F.log(chance * F.col("n") / F.col("n_value"))
    enough = pairs.where((F.col("both") >= support) & (2 * F.col("both") >= F.col("n_value")))
    return enough.join(terms, "term").join(F.broadcast(total)).where(
        (information > 0) & (mutual >= share * information)).groupBy("value").agg(
        F.collect_set("term").alias("terms"))


def revealing_terms(values: DataFrame, words: DataFrame, share: float, support: int) -> DataFrame:
    """Terms that reveal ``share`` or more of some value.

    ``values`` has each document's distinct values beside its terms (row, value, terms) and
    ``words`` every document's text without values and its distinct terms (row, rest, terms),
    each text once. Where more than MOST_TERMS terms reveal a value, it may stand in near copies
    of one text, whose words say nothing about it: such values are judged again, with near
    copies as one text.
    """
    known = values.groupBy("value").agg(F.count("*").alias("n_value")).where(
        F.col("n_value") >= support)
    pairs = (values.join(known, "value")
             .select("value", "n_value", F.explode_outer("terms").alias("term"))
             .groupBy("value", "n_value", "term").agg(F.count("*").alias("both")))
    # A plain explode would search every text twice, first for whether it has any word.
    terms = saved(words.select(F.explode_outer("terms").alias("term")).where(
        "term IS NOT NULL").groupBy("term").agg(F.count("*").alias("n_term")), "counts")
    total = saved(words.agg(F.count("*").alias("n")), "total")
    found = saved(revealed(pairs, terms, total, share, support), "revealed")
    many = found.where(F.size("terms") > MOST_TERMS).select("value")
    if not many.isEmpty():
        held = saved(values.join(many, "value", "left_semi").select("row", "value"), "held")
        found = found.join(many, "value", "left_anti").unionByName(
            revealed(*without_near_copies(held, words, terms, total), share, support))
    return found.select(F.explode("terms").alias("term")).distinct()


def without_near_copies(held: DataFrame, words: DataFrame, terms: DataFrame,
                        total: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What :func:`revealed` counts, for the values in ``held`` (row, value), with near copies
    among their documents as one text that has the terms of all."""
    texts = saved(words.join(held.select("row").distinct(), "row", "left_semi"), "texts")
    copies = find_near_sets(saved(texts.select(
        F.col("row").alias("doc_id"), word_pairs(F.col("rest")).alias("shingles")), "sets"))
    groups = saved(copies.select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("one")), "groups")
    each = saved(texts.join(groups, "row").select("one", F.explode("terms").alias("term"))
                 .groupBy("one", "term").agg(F.count("*").alias("copies")), "each")
    surplus = each.groupBy("term").agg(F.sum(F.col("copies") - 1).alias("surplus"))
    fewer = terms.join(surplus, "term", "left").select(
        "term", (F.col("n_term") - F.coalesce("surplus", F.lit(0))).alias("n_term"))
    dropped = groups.agg((F.count("*") - F.count_distinct("one")).alias("dropped"))
    mentions = held.join(groups, "row").select("value", "one").distinct()
    known = mentions.groupBy("value").agg(F.count("*").alias("n_value"))
    pairs = mentions.join(known, "value").join(each, "one").groupBy("value", "n_value", "term").agg(
        F.count("*").alias("both"))
    return pairs, fewer, total.crossJoin(dropped).select((F.col("n") - F.col("dropped")).alias("n"))


def repeated_rows(marked: DataFrame) -> DataFrame:
    """Rows whose text stands in an earlier row too."""
    digests = marked.select("row", F.xxhash64("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    return digests.join(first.where("n > 1"), "digest").where("row > first").select("row")


def find_private_data(documents: DataFrame, share: float = 0.8, support: int = 2) -> DataFrame:
    """Spans of personal data per row, and the text without them: doc_id, row, spans (start,
    kind_no, end, value) and sanitised.

    Starts count code points from 0, ends are exclusive, kind_no is a place in KINDS. Null
    and empty texts have no spans. Patterns are found row by row, in repeated rows too; as
    evidence for revealing terms, equal texts count once. A revealing term is marked in every
    document, also where the value itself is missing.
    """
    text = F.coalesce("text", F.lit(""))
    marked = saved(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"),
        pattern_spans(text).alias("base")), "mentions")
    rest = blanked(F.col("text"), F.col("base"))
    words = F.array_distinct(F.regexp_extract_all(rest, F.lit(TERM), F.lit(0)))
    copies = broadcast_if_small(saved(repeated_rows(marked), "copies"), BROADCAST_ROWS)
    once = marked.join(copies, "row", "left_anti").select(
        "row", "base", rest.alias("rest"),
        F.array_distinct(F.transform(words, F.lower)).alias("terms"))
    values = once.where(F.size("base") > 0).select("row", "terms", F.explode(F.array_distinct(
        F.transform("base", lambda s: F.lower(s["value"])))).alias("value"))
    flagged = saved(revealing_terms(values, once.drop("base"), share, support), "terms")
    held = saved(marked.select("row", F.explode_outer(words).alias("word"))
                 .withColumn("term", F.lower("word"))
                 .join(broadcast_if_small(flagged, BROADCAST_ROWS), "term")
                 .groupBy("row").agg(F.array_join(F.collect_list("word"), "|").alias("held")), "held")
    pattern = F.concat(F.lit(f"{BEFORE}(?:"), "held", F.lit(f"){AFTER}"))
    extra = F.transform(found(rest, pattern), lambda t: F.struct(
        t["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind_no"),
        t["end"].alias("end"), F.lower(t["value"]).alias("value")))
    return marked.join(broadcast_if_small(held, BROADCAST_ROWS), "row", "left").select(
        "doc_id", "row", "text", F.when(F.col("held").isNull(), F.col("base")).otherwise(
            F.array_sort(F.concat("base", extra))).alias("spans")).select(
        "doc_id", "row", "spans", sanitise(F.col("text"), F.col("spans")).alias("sanitised"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each value generalised to its kind and revealing words removed.
    Where spans overlap, the first one names them all."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    names = F.array(*[F.lit(f"[{k}]") for k in PATTERNS], F.lit(""))

    def add(acc: Column, s: Column) -> Column:
        begin = F.greatest(acc["at"], s["start"])
        gap = F.substr(text, acc["at"] + 1, begin - acc["at"])
        name = F.when(s["start"] == begin, F.element_at(names, s["kind_no"] + 1)).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.concat(acc["text"], gap, name).alias("text"))

    return F.aggregate(spans, start, add, lambda acc: F.concat(
        acc["text"], F.substr(text, acc["at"] + 1)))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")


def spans_of(number: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind_no"] == number)).cast("long")


def private_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the pattern matches
    and all spans."""
    spans = find_private_data(read_table(spark, base, "documents"))
    counts = [spans_of(number).alias(f"n_{kind}") for number, kind in enumerate(PATTERNS)]
    matched = F.filter("spans", lambda s: s["kind_no"] < len(PATTERNS))
    return spans.select("doc_id", *counts,
                        F.sha2(joined_spans(matched), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
