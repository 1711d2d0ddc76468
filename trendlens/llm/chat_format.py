"""Chat turns as one training string per conversation.

A turn holds typed parts. Text parts are escaped and kept; image, audio and document
parts become placeholders in their place, and what they refer to is listed beside the
string with the number of tokens that each placeholder expands to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template. All begin with "<|", which no escaped text contains.
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PART_TYPE = "array<struct<kind:string,text:string,ref:string,n_tokens:bigint>>"


def escape(text: Column) -> Column:
    """One more backslash between "<" and "|", so the text holds no control string."""
    return F.regexp_replace(text, "<(\\\\*+)\\|", "<\\\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "<\\\\(\\\\*+)\\|", "<$1|")


def text_parts(conversations: DataFrame) -> DataFrame:
    """Conversations of plain texts with their text as the only part of each turn."""
    part = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"),
                    F.lit(0).cast("long").alias("n_tokens"))
    return conversations.select("conv_id", "turn", "role",
                                F.array(part).cast(PART_TYPE).alias("parts"))


def flatten_part(part: Column) -> Column:
    """A part's place in the string: escaped text, or the placeholder of its kind."""
    text = escape(F.coalesce(part["text"], F.lit("")))
    return reduce(lambda rest, kind: F.when(part["kind"] == kind[0], F.lit(kind[1]))
                  .otherwise(rest), PLACEHOLDERS.items(), text)


def turn_head(role: Column) -> Column:
    return F.concat(F.lit(TURN), escape(role), F.lit(BODY))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and parts.

    Returns conv_id, formatted, loss_spans (start from 0 and length of each text of
    ``trained_role`` in ``formatted``), attachments (kind, ref and n_tokens in order of
    their placeholders) and expanded_tokens. Turns go by number, null first, then by
    role and content; repeated rows are turns of their own. Null roles, texts and parts
    are empty; parts of unknown kind count as text. Null conv_ids form one conversation.
    A conversation is one training example and has to fit one string.
    """
    listed = F.coalesce("parts", F.array().cast(PART_TYPE))
    rows = turns.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.transform(listed, flatten_part).alias("texts"),
                            listed.alias("parts")).alias("turn"))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: F.concat(
        F.array(F.struct(turn_head(t["role"]).alias("text"), F.lit(False).alias("loss"))),
        F.transform(t["texts"], lambda x: F.struct(
            x.alias("text"), ((t["role"] == trained_role)
                              & ~x.isin(*PLACEHOLDERS.values())).alias("loss"))),
        F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("pieces", start, lambda acc, p: F.struct(
        (acc["at"] + F.length(p["text"])).alias("at"),
        F.when(p["loss"], F.array_append(acc["spans"], F.struct(
            acc["at"].alias("start"), F.length(p["text"]).alias("length"))))
        .otherwise(acc["spans"]).alias("spans")))["spans"]
    attached = F.filter(F.flatten("turns.parts"), lambda p: p["kind"].isin(*PLACEHOLDERS))
    return ordered.withColumn("pieces", pieces).withColumn("attachments", attached).select(
        "conv_id", F.array_join("pieces.text", "").alias("formatted"), spans.alias("loss_spans"),
        F.transform("attachments", lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"), p["n_tokens"].alias("n_tokens")))
        .alias("attachments"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, p: n + F.coalesce(
            p["n_tokens"], F.lit(0))).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string again: an array of role and text."""
    ended = F.filter(F.split(formatted, "<\\|end\\|>", -1), lambda t: t != "")
    return F.transform(ended, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), BODY, 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, BODY) + len(BODY))).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end per turn),
    loss_chars and loss_sha256 (all text under the loss spans, unescaped) and
    formatted_chars.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr(
        F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return (formatted.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
