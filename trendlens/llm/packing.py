"""Packing token streams into training sequences under a target mixture.

Each source is a queue of tokenised documents. In every window a source may send its
share of the window's tokens; a document goes once the shares saved up cover it, and what
remains is carried over (deficit round-robin). The window of a document therefore follows
from the tokens before it in its queue, so all documents are placed at once: deficits
carry over windows and partitions without any task waiting for another. The windows, laid
end to end, are cut into sequences.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.running_totals import hash_bucket, with_start
from trendlens.llm.storage import saved
from trendlens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
#: Windows whose documents are put in order together.
BUCKET_WINDOWS = 16
END_ID = 0

#: Where byte-level BPE splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


#: White space that tiktoken may run out of stack on.
LONG_SPACE = 100_000
SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE},}}")


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the byte-level BPE tokenizer of a ``tokenizers`` JSON file.

    tiktoken gives the same ids several times faster, except where a text holds a special
    token or very long white space; such texts go to ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): number
             for token, number in model["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if any(s in text for s in special) or len(text) >= LONG_SPACE and SPACES.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def tokenise(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Rows of doc_id, source, n_tokens and ids (little-endian 16-bit, END_ID last).
    The string of a special token inside a text gives that token's id."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text = load_encoder(tokenizer)
        for batch in batches:
            ids = [np.array([*encode_text(t or ""), END_ID], "<u2")
                   for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"],
                                "n_tokens": [len(i) for i in ids],
                                "ids": [i.tobytes() for i in ids]})

    kinds = {c: documents.schema[c].dataType.simpleString() for c in ("doc_id", "source")}
    return documents.select("doc_id", "source", "text").mapInPandas(
        encode, f"doc_id {kinds['doc_id']}, source {kinds['source']}, n_tokens long, ids binary")


def place_documents(counts: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    """Where each document begins in the packed stream: row and position.

    ``counts`` has row, doc_id, source and n_tokens; ``shares`` optionally source and
    share (above 0) of a window's tokens for every source, else each source has its share
    of all tokens, so all queues end together. Sources that end early leave the later
    windows to the others, in proportion.
    """
    queues = counts.groupBy("source").agg(F.sum("n_tokens").alias("share"))
    if shares is not None:
        queues = shares.select("source", "share")
    quanta = queues.select(
        F.col("source").alias("_source"),
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
        (F.col("share") * WINDOW_TOKENS / F.sum("share").over(Window.partitionBy()))
        .alias("quantum"))
    queued = with_start(
        counts.join(quanta, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_bucket", hash_bucket(counts.count(), "doc_id")),
        "n_tokens", ["source_no"], "_bucket", ["doc_id", "row"], "queued")
    window = F.ceil((F.col("queued") + F.col("n_tokens")) / F.col("quantum")) - 1
    ordered = (queued.select("row", "n_tokens", "source_no", "queued", window.alias("window"))
               .withColumn("_bucket", F.expr(f"window div {BUCKET_WINDOWS}")))
    return with_start(ordered, "n_tokens", [], "_bucket", ["window", "source_no", "queued"],
                      "position").select("row", "position")


def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut each document's ids where a sequence ends."""
    for batch in batches:
        rows = []
        for doc_id, ids, position in zip(batch["doc_id"], batch["ids"], batch["position"]):
            wide = np.frombuffer(ids, "<u2").astype("<u4")
            first = SEQUENCE_TOKENS - position % SEQUENCE_TOKENS
            cuts = [0, *range(first, len(wide), SEQUENCE_TOKENS), len(wide)]
            rows += [(doc_id, a, b - a, len(wide), (position + a) // SEQUENCE_TOKENS,
                      (position + a) % SEQUENCE_TOKENS, wide[a:b].tobytes())
                     for a, b in zip(cuts, cuts[1:])]
        yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens",
                                          "sequence_id", "offset", "ids"])


def pack(documents: DataFrame, tokenizer: str, shares: DataFrame | None = None) -> DataFrame:
    """All documents in sequences of SEQUENCE_TOKENS; only the last one may be shorter.

    One row per piece of a document: doc_id, start and length in its ids, doc_tokens,
    sequence_id, offset in the sequence and ids (little-endian 32-bit). Null and empty
    texts give the end id alone. A null source is a source of its own. Rows that repeat a
    doc_id are packed one by one. An empty table gives no rows.
    """
    tokens = saved(tokenise(documents, tokenizer)
                   .withColumn("row", F.monotonically_increasing_id()), "tokens")
    places = place_documents(tokens.select("row", "doc_id", "source", "n_tokens"), shares)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (tokens.select("row", "doc_id", "ids").join(places, "row")
            .select("doc_id", "ids", "position").mapInPandas(
                cut_pieces, f"doc_id {kind}, start long, length long, doc_tokens long, "
                            "sequence_id long, offset long, ids binary"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and ids, joined in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.concat_ws("", F.transform(parts, lambda p: F.hex(p["ids"]))).alias("_hex")).select(
        "sequence_id", "length", F.unhex("_hex").alias("ids"))


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each
    piece. ``tokenizer`` defaults to the byte-level file in the folder TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, base, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
