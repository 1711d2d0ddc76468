"""Removal of long passages that stand in more than one place.

Passages are found by suffix sorting. To spread it over tasks, the places of each text are
dealt out by the smallest hash of a few bytes within reach, which equal passages share.
Where all stretches dealt to one hash are the same, nothing is left to sort; of the others,
one copy of each goes to the suffix sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.storage import saved
from trendlens.llm.suffixes import DEPTH, repeated_starts
from trendlens.llm.words import as_bytes, mixed
from trendlens.sources.tables import read_table

#: Bytes that are hashed, and places of such hashes within DEPTH bytes.
GRAM = 16
REACH = DEPTH - GRAM + 1
#: Stretches that one task sorts together, about 300 bytes each.
SORTED_TOGETHER = 8000

STRETCH = "key long, digest long, start long, places long, periodic boolean"
BASE = np.uint64(0x9E3779B97F4A7C15)


def stretches(data: np.ndarray) -> tuple:
    """Columns of STRETCH: runs of places whose DEPTH bytes have the same smallest hash.
    ``periodic`` tells that a passage may repeat within the run."""
    words = data.astype(np.uint64) + np.uint64(1)
    size = len(data) - GRAM + 1
    grams, have = words, 1
    while have < GRAM:
        grams = mixed(grams[:-have] * BASE + grams[have:])
        have *= 2
    blocks = -(-size // REACH) + 1
    padded = np.full(blocks * REACH, np.uint64(2**64 - 1))
    padded[:size] = grams
    square = padded.reshape(blocks, REACH)
    forward = np.minimum.accumulate(square, 1).ravel()
    backward = np.minimum.accumulate(square[:, ::-1], 1)[:, ::-1].ravel()
    places = len(data) - DEPTH + 1
    least = np.minimum(backward[:places], forward[REACH - 1:REACH - 1 + places])
    start = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    length = np.diff(np.append(start, places))
    key = least[start]
    known, runs = np.unique(key, return_counts=True)
    near = np.zeros(1 << 16, bool)
    near[known & np.uint64(0xFFFF)] = True
    seen = grams[near[grams & np.uint64(0xFFFF)]]
    at = np.minimum(np.searchsorted(known, seen), len(known) - 1)
    times = np.bincount(at[known[at] == seen], minlength=len(known))
    periodic = (times > runs)[np.searchsorted(known, key)]
    return key.view(np.int64), start, length, periodic


def find_stretches(documents: DataFrame) -> DataFrame:
    """doc_id and STRETCH for every text of DEPTH bytes or more."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], as_bytes(batch["text"])):
                if len(text) < DEPTH:
                    continue
                key, start, length, periodic = stretches(np.frombuffer(text, np.uint8))
                digest = [int.from_bytes(hashlib.blake2b(
                    text[a:a + n + DEPTH - 1], digest_size=8).digest(), "little", signed=True)
                    for a, n in zip(start.tolist(), length.tolist())]
                yield pd.DataFrame({"doc_id": doc_id, "key": key, "digest": digest, "start": start,
                                    "places": length, "periodic": periodic})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(gathered(find), f"doc_id {kind}, {STRETCH}")


def gathered(rows):
    """``rows`` with its small frames joined into larger ones."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for frame in rows(batches):
            waiting.append(frame)
            size += len(frame)
            if size > 50_000:
                yield pd.concat(waiting)
                waiting, size = [], 0
        if waiting:
            yield pd.concat(waiting)

    return join


def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bytes of the wanted stretches of each text."""
    for batch in batches:
        rows = [(w["key"], w["digest"], w["copies"], text[w["start"]:w["start"] + w["places"] + DEPTH - 1])
                for text, wanted in zip(as_bytes(batch["text"]), batch["wanted"]) for w in wanted]
        yield pd.DataFrame(rows, columns=["key", "digest", "copies", "bytes"])


def sort_stretches(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated places in each stretch: key, digest, first and end."""
    sizes = rows["bytes"].str.len().to_numpy()
    text = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    which = np.repeat(np.arange(len(rows)), sizes)
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(text)) - begin[which]
    valid = place <= sizes[which] - DEPTH
    repeated = valid & (repeated_starts(text, valid) | (rows["copies"].to_numpy() > 1)[which])
    edge = np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8))
    first, end = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
    row = which[first]
    return pd.DataFrame({"key": rows["key"].to_numpy()[row], "digest": rows["digest"].to_numpy()[row],
                         "first": place[first], "end": end - begin[row]})


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id and spans: where DEPTH bytes begin that also begin elsewhere (first, end)."""
    found = saved(find_stretches(documents), "stretches")
    keys = found.groupBy("key").agg(
        F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"),
        F.max("periodic").alias("periodic")).where("n > 1 OR periodic")
    keys = saved(keys.select("key", (F.col("periodic") | (F.col("low") < F.col("high")))
                             .alias("sort")), "keys")
    shared = saved(found.join(keys, "key"), "shared")
    one = (shared.where("sort").groupBy("key", "digest")
           .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "places")).alias("at"))
           .select("at.doc_id", F.struct("key", "digest", "copies", "at.start", "at.places").alias("w"))
           .groupBy("doc_id").agg(F.collect_list("w").alias("wanted")))
    pieces = saved(documents.select("doc_id", "text").join(one, "doc_id").mapInPandas(
        cut_out, "key long, digest long, copies long, bytes binary"), "pieces")
    groups = max(1, pieces.count() // SORTED_TOGETHER)
    ranges = pieces.groupBy(F.pmod("key", F.lit(groups))).applyInPandas(
        sort_stretches, "key long, digest long, first long, end long")
    sorted_out = shared.where("sort").join(ranges, ["key", "digest"]).select(
        "doc_id", (F.col("start") + F.col("first")).alias("first"),
        (F.col("start") + F.col("end")).alias("end"))
    whole = shared.where("NOT sort").select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("places")).alias("end"))
    return whole.unionByName(sorted_out).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "end")).alias("spans"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Texts without the bytes of passages that stand in several places.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the other bytes,
    joined). A byte goes if DEPTH bytes around it also start anywhere else, in the same text
    or another; every copy goes. Null and empty texts stay empty. Rows that repeat a doc_id
    have to repeat its text. Rows without doc_id keep all bytes.
    """

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(as_bytes(batch["text"]), batch["spans"]):
                step = np.zeros(len(text) + 1, np.int64)
                for span in spans if spans is not None else ():
                    step[span["first"]] += 1
                    step[span["end"] + DEPTH - 1] -= 1
                gone = np.cumsum(step)[:-1] > 0
                runs = np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1])))
                rows.append((len(text), int(gone.sum()), int(runs),
                             np.frombuffer(text, np.uint8)[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").join(repeated_spans(documents), "doc_id", "left").mapInPandas(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as counts and a digest."""
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
