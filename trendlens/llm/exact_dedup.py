"""Exact duplicates by content-defined chunk recipes.

A text is cut after the first line end or full stop past a minimum length, so the cuts
depend on the content alone and equal passages give equal chunks. Equal chunks are brought
together once and compared in full, which verifies that their digest identifies them. A
document is then the ordered list of its chunks' identifiers, and only these lists are
compared: a passage moves once, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.storage import saved
from trendlens.sources.tables import read_table

#: Characters before a cut may fall, and after which it falls anywhere.
MIN_CHUNK, MAX_CHUNK = 512, 4096

#: What ``document_copies`` returns for a table named documents.
DOCUMENT_COPIES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
groups AS (SELECT text, max(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts JOIN groups USING (text)
"""


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined together they are the text again."""
    pattern = f"(?s).{{{MIN_CHUNK - 1},{MAX_CHUNK - 1}}}?[.\\n]|.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def sha256(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def chunk_store(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each distinct chunk once: digest, text and uses. With the recipes it rebuilds every
    document."""
    pieces = documents.select(F.explode(chunks(F.coalesce("text", F.lit("")))).alias("text"))
    return pieces.groupBy(digest(F.col("text")).alias("digest"), "text").agg(
        F.count("*").alias("uses"))


def ambiguous_digests(store: DataFrame) -> list[bytes]:
    """Digests that different chunks share. No two texts with the same SHA-256 are known, so
    this list is empty unless a weaker digest is chosen."""
    shared = store.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    return [bytes(row["digest"]) for row in shared.select("digest").collect()]


def recipe(text: Column, ambiguous: Sequence[bytes] = (),
           digest: Callable[[Column], Column] = sha256) -> Column:
    """Ordered identifiers of a text's chunks: their digests, followed by the chunk itself
    where the digest is ambiguous."""

    def identifier(chunk: Column) -> Column:
        if not ambiguous:
            return digest(chunk)
        return F.when(digest(chunk).isin(ambiguous), F.concat(
            digest(chunk), F.encode(chunk, "utf-8"))).otherwise(digest(chunk))

    return F.transform(chunks(text), identifier)


def find_copies(documents: DataFrame,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document with its group of equal texts.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept and
    text_sha256. A null text counts as empty, and empty texts are equal. A null doc_id
    is below all others; a group of null ids only keeps them all. Rows that repeat a
    doc_id count one by one and share their mark. Other columns are ignored. ``digest`` gives
    chunks identifiers of one length; any will do, since clashes are found and resolved.
    """
    ambiguous = ambiguous_digests(chunk_store(documents, digest))
    text = F.coalesce("text", F.lit(""))
    listed = saved(documents.select("doc_id", recipe(text, ambiguous, digest).alias("recipe"),
                                    F.sha2(text, 256).alias("text_sha256")), "recipes")
    groups = saved(listed.groupBy("recipe")
                   .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                   .where("group_size > 1"), "copies")
    return listed.join(groups, "recipe", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of equal texts, all columns unchanged."""
    dropped = find_copies(documents).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    return find_copies(read_table(spark, base, "documents"))
