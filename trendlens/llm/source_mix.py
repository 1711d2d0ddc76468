"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of fixed length. A source gets
a quota of slots for its target; the slots are dealt to output shards at random, so a
shard's counts are multinomial draws that add up to the quotas. A slot's number leads
through a pseudorandom permutation, one per pass over the source, to the block it holds, and
a place drawn within the shard sets the order in which the mixture is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.running_totals import hash_bucket, with_start
from trendlens.llm.storage import saved
from trendlens.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
#: Slots that one row unfolds to.
RUN_SLOTS = 4096
#: Rounds of a permutation. Each can move an index to one of two places, so this many reach
#: every place among a billion blocks with nearly the same chance.
ROUNDS = 36


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source, from one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn. ``share`` of all
    words is split by weight; no target exceeds ``most`` times its source, and the excess
    goes to the others by weight. Adds source_no and target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(everything)
    return (
        sizes.withColumn("source_no", (F.row_number().over(by_name) - 1).cast("long"))
        .withColumn("_weight", weight)
        .withColumn("_most", most * F.col("source_size"))
        .withColumn("_level", (total - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
                    / F.sum("_weight").over(onwards))
        .withColumn("_full", F.col("_level") >= F.col("_most") / F.col("_weight"))
        .withColumn("_rest", total - F.sum(F.when(F.col("_full"), F.col("_most"))
                                           .otherwise(0.0)).over(everything))
        .withColumn("_open", F.sum(F.when(~F.col("_full"), F.col("_weight"))
                                   .otherwise(0)).over(everything))
        .withColumn("target", F.when(F.col("_full"), F.col("_most"))
                    .otherwise(F.col("_rest") * F.col("_weight") / F.col("_open")))
        .select("source", "source_no", "source_size", "target"))


def permuted(index: Column, n: Column, *seeds: Column) -> Column:
    """Where ``index`` of 0..n-1 goes in a permutation that the seeds choose.

    Every round pairs each place with its mirror image around a random centre and swaps the
    pairs that a hash picks, so no two places ever meet.
    """

    def swapped(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*seeds, turn), n) - at, n)
        picked = F.xxhash64(*seeds, -turn, F.greatest(at, mirror)).bitwiseAND(F.lit(1)) == 1
        return F.when(picked, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swapped)


def draw_slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """Slots of the mixture: shard, place, source_no, pass, block and the words it takes.

    Full passes take every block once. The last pass takes blocks up to the words still
    missing; the source's short last block comes last in every pass.
    """
    quota = (targets.withColumn("_words", F.round("target").cast("long"))
             .where("_words > 0 AND source_size > 0")
             .withColumn("_blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
             .withColumn("_whole", F.expr(f"source_size div {BLOCK_WORDS}"))
             .withColumn("_passes", F.expr("_words div source_size"))
             .withColumn("_left", F.expr("_words % source_size"))
             .withColumn("_slots", F.col("_passes") * F.col("_blocks")
                         + F.ceil(F.col("_left") / BLOCK_WORDS)))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("_slots").over(Window.partitionBy())
                                         / SHARD_SLOTS))
    runs = (quota.withColumn("_shards", shards)
            .withColumn("_run", F.explode(F.expr(f"sequence(0L, (_slots - 1) div {RUN_SLOTS})")))
            .repartition(tasks, "source_no", "_run"))
    each = F.expr(f"sequence(_run * {RUN_SLOTS}, "
                  f"least(_slots, (_run + 1) * {RUN_SLOTS}) - 1)")
    drawn = runs.select("source_no", F.explode(F.transform(each, lambda slot: F.pmod(
        F.xxhash64(F.lit(seed), F.col("source_no"), slot), F.col("_shards")))).alias("shard"))
    counts = (drawn.groupBy("source_no", "shard").agg(F.count("*").alias("n"))
              .withColumn("_bucket", F.expr("shard div 4096")))
    placed = with_start(counts, "n", ["source_no"], "_bucket", ["shard"])
    slots = (placed.repartition(tasks, "source_no", "shard")
             .select("shard", "source_no",
                     F.explode(F.expr("sequence(start, start + n - 1)")).alias("slot"))
             .join(quota.select("source_no", "_blocks", "_whole", "_passes", "_left"),
                   "source_no"))
    index = F.col("slot") % F.col("_blocks")
    last = F.col("slot") >= F.col("_passes") * F.col("_blocks")
    return slots.withColumn("pass", F.expr("slot div _blocks")).select(
        "shard", F.xxhash64(F.lit(seed), "slot", "source_no").alias("place"), "source_no", "pass",
        F.when(index < F.col("_whole"),
               permuted(index, F.greatest(F.col("_whole"), F.lit(1)),
                        F.lit(seed), F.col("source_no"), F.col("pass")))
        .otherwise(index).alias("block"),
        F.when(last, F.least(F.lit(BLOCK_WORDS), F.col("_left") - index * BLOCK_WORDS))
        .otherwise(BLOCK_WORDS).alias("words"))


def lay_out(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts per row of ``documents`` (columns row, doc_id, source, size) with the
    source's targets, and the blocks each row's words fall into."""
    sized = saved(documents.select("row", "doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"))), "targets")
    near = targets.withColumnRenamed("source", "_source")
    counted = sized.join(near, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    streamed = with_start(
        counted.where("size > 0").select("row", "doc_id", "source_no", "size")
        .withColumn("_bucket", hash_bucket(sized.count(), "doc_id")),
        "size", ["source_no"], "_bucket", ["doc_id", "row"])
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    pieces = streamed.withColumn("block", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))).select(
        "row", "source_no", "block", (begin - F.col("start")).alias("first"),
        (begin - F.col("block") * BLOCK_WORDS).alias("at"), (end - begin).alias("length"))
    return counted, pieces


def taken_pieces(pieces: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Pieces of documents in the mixture: row, shard, place, pass, first (word) and taken."""
    taken = F.least(F.col("length"), F.col("words") - F.col("at"))
    return (draw_slots(targets, seed).join(pieces, ["source_no", "block"])
            .select("row", "shard", "place", "pass", "first", taken.alias("taken")).where("taken > 0"))


def mixture_shares(documents: DataFrame, seed: int = 0) -> DataFrame:
    """How many words the mixture takes of each document.

    Returns doc_id, size, source_size, target and taken for every row. Null and empty
    texts have size 0 and nothing taken. A null source is a source of its own. Rows that
    repeat a doc_id are documents of their own. No document is taken more than twice.
    """
    counted, pieces = lay_out(documents.select(
        "doc_id", "source", "text", F.monotonically_increasing_id().alias("row")))
    targets = counted.select("source_no", "source_size", "target").distinct()
    sums = taken_pieces(pieces, targets, seed).groupBy("row").agg(F.sum("taken").alias("taken"))
    return counted.join(sums, "row", "left").select(
        "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def unbroken_runs(pieces: DataFrame) -> DataFrame:
    """Pieces of one pass that follow each other in their document, put together: row, first,
    taken, and the shard and place of the first piece."""
    earlier = Window.partitionBy("row", "pass").orderBy("first").rowsBetween(
        Window.unboundedPreceding, -1)
    skipped = F.col("first") - F.coalesce(F.sum("taken").over(earlier), F.lit(0))
    return (pieces.withColumn("skipped", skipped).groupBy("row", "pass", "skipped")
            .agg(F.min(F.struct("first", "shard", "place")).alias("head"),
                 F.sum("taken").alias("taken"))
            .select("row", "head.*", "taken"))


def mix_shards(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture itself: shard, place and doc, a struct of the columns of ``documents``.

    Reading shard by shard in the order of place gives the mixture's order. Each row is an
    unbroken run of words that one pass takes of a document, with the text unchanged when
    that is all of it; n_chars, if there, is counted anew. Documents without words are left
    out.
    """
    numbered = saved(documents.select(F.monotonically_increasing_id().alias("row"),
                                      F.struct(*documents.columns).alias("doc")), "numbered")
    counted, pieces = lay_out(numbered.select("row", "doc.doc_id", "doc.source", "doc.text"))
    targets = counted.select("source_no", "source_size", "target").distinct()
    runs = (unbroken_runs(taken_pieces(pieces, targets, seed)).groupBy("row")
            .agg(F.collect_list(F.struct("shard", "place", "first", "taken")).alias("runs"))
            .join(counted.select("row", "size"), "row"))
    whole = F.forall("runs", lambda r: r["taken"] == F.col("size"))
    words = F.when(~whole, F.regexp_extract_all(
        "doc.text", F.lit(f"[\\x20\\x09-\\x0D]*{WORD}"), F.lit(0)))

    def with_text(run: Column, found: Column) -> Column:
        part = F.array_join(F.slice(found, (run["first"] + 1).cast("int"),
                                    run["taken"].cast("int")), "")
        return F.struct(run["shard"].alias("shard"), run["place"].alias("place"), F.when(
            run["taken"] == F.col("size"), F.col("doc.text")).otherwise(part).alias("text"))

    # The array of one list keeps the words from being found again for every run.
    texts = F.transform(F.array(words), lambda found: F.transform(
        "runs", lambda run: with_text(run, found)))[0]
    mixed = numbered.join(runs, "row").select("doc", F.explode(texts).alias("run"))
    new = {"text": F.col("run.text")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("run.text").cast(documents.schema["n_chars"].dataType)
    return mixed.select("run.shard", "run.place", F.struct(*[
        new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in documents.columns]).alias("doc"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture in its order, with the columns of ``documents``: every shard lies in one
    partition, sorted by place."""
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (mix_shards(documents, seed).repartition(tasks, "shard")
            .sortWithinPartitions("shard", "place").select("doc.*"))


def document_shares(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mixture with weights 3, 1, 2 takes of every document."""
    return mixture_shares(read_table(spark, base, "documents"))
