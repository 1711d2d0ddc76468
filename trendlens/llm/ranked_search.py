"""Ranked retrieval with K2-treaps over grids of terms and documents.

The corpus is cut into stripes of documents. In a stripe every document that holds a term is a
point of a grid, and its impact is what one occurrence weight of the term adds to the
document's score. A quadtree over the grid keeps the highest impact of every cell. A query
follows the rows of its terms down the tree together, one range of documents after another:
the cells' maxima bound the score of every document in a range, so ranges that cannot reach
the best documents found so far are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.storage import saved
from trendlens.llm.words import PUNCTUATION, as_bytes, find_words, text_groups
from trendlens.operators.joins import broadcast_if_small
from trendlens.sources.tables import read_table

#: Share of a document's length in its impacts, in hundredths, and how fast repeats saturate.
LENGTH_SHARE, SATURATION = 50, 20

#: Words of one stripe, stripes of one file, and document ranges that are opened together.
STRIPE_WORDS, STRIPES_A_FILE, RANGES = 1 << 20, 2, 256

#: Query terms that one pass over the index handles; more take further passes.
PASS_TERMS = 1 << 21

#: Number of set bits below each place of a four-bit mask.
RANK = np.array([[bin(mask & ((1 << place) - 1)).count("1") for place in range(5)]
                 for mask in range(16)])


class Treap(NamedTuple):
    """Nodes of a quadtree level by level: a mask with a bit for each quadrant with points (2
    for the lower rows, 1 for the right columns), the highest impact, and the first child. A
    single point has mask 0, its row in place of a child, and its column."""

    height: int
    masks: np.ndarray
    tops: np.ndarray
    children: np.ndarray
    columns: np.ndarray


def spread(numbers: np.ndarray) -> np.ndarray:
    """A free bit before every bit of 32-bit numbers."""
    numbers = numbers.astype(np.uint64)
    for step in (16, 8, 4, 2, 1):
        numbers = (numbers | (numbers << np.uint64(step))) & np.uint64((1 << 64) // ((1 << step) + 1))
    return numbers


def build_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> dict:
    """The tree's masks and tops, and the points of its leaves, from distinct points."""
    height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
    codes = (spread(rows) << np.uint64(1)) | spread(columns)
    order = np.argsort(codes)
    codes, rows, columns, impacts = codes[order], rows[order], columns[order], impacts[order]
    masks, tops, leaves = [], [], []
    for level in range(height + 1):
        if not len(codes):
            break
        cells = codes >> np.uint64(2 * (height - level))
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        sizes = np.diff(np.append(starts, len(cells)))
        tops.append(np.maximum.reduceat(impacts, starts))
        single = starts[sizes == 1]
        leaves.append(np.column_stack((rows[single], columns[single])))
        shared = np.repeat(sizes > 1, sizes)
        mask = np.zeros(len(starts), np.uint8)
        if level < height:
            quarters = codes >> np.uint64(2 * (height - level - 1))
            first = shared & np.append(True, quarters[1:] != quarters[:-1])
            parent = np.repeat(np.arange(len(starts)), sizes)[first]
            np.bitwise_or.at(mask, parent, np.uint8(1) << (quarters[first] & np.uint64(3)).astype(np.uint8))
        masks.append(mask)
        codes, rows, columns, impacts = (x[shared] for x in (codes, rows, columns, impacts))
    places = np.concatenate([np.zeros((0, 2), np.int64), *leaves]).astype(np.int32)
    return {"height": height, "masks": np.concatenate([np.zeros(0, np.uint8), *masks]).tobytes(),
            "tops": np.concatenate([np.zeros(0, np.int64), *tops]).astype(np.int32).tobytes(),
            "places": places.tobytes()}


def open_treap(stored: dict) -> Treap:
    masks = np.frombuffer(stored["masks"], np.uint8)
    counts = RANK[masks, 4]
    children, columns = 1 + np.cumsum(counts) - counts, np.zeros(len(masks), np.int32)
    points = np.frombuffer(stored["places"], np.int32).reshape(-1, 2)
    children[masks == 0], columns[masks == 0] = points.T
    return Treap(stored["height"], masks, np.frombuffer(stored["tops"], np.int32), children, columns)


def best_columns(treap: Treap, rows: np.ndarray, weights: np.ndarray, k: int,
                 floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and sums of weighted impacts in ``rows``: all that reach both ``floor`` and
    the k-th best sum, and perhaps some others. Every row holds a point."""
    top = int(treap.tops[0] * weights.sum()) if len(rows) else 0
    # Ranges of columns: the node of each row there (or -1), level, place, bound of the sums.
    ranges = [np.zeros((1, len(rows)), np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64),
              np.array([top])]
    columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while True:
        alive = ranges[3] >= floor
        single = alive & (ranges[1] == treap.height)
        if single.any():
            columns = np.append(columns, ranges[2][single])
            sums = np.append(sums, ranges[3][single])
            if len(sums) >= k:
                floor = max(floor, np.partition(sums, -k)[-k])
                alive &= ranges[3] >= floor
        ranges = [x[alive & ~single] for x in ranges]
        if not len(ranges[0]):
            return columns, sums
        order = (np.argpartition(-ranges[3], RANGES - 1) if len(ranges[3]) > RANGES
                 else np.arange(len(ranges[3])))
        opened = [[x[order[RANGES:]]] for x in ranges]
        nodes, level, column, _ = (x[order[:RANGES]] for x in ranges)
        place, term = np.nonzero(nodes >= 0)
        node, shift, row = nodes[place, term], (treap.height - 1 - level)[place], rows[term]
        mask, child = treap.masks[node], treap.children[node]
        quarter, side = 2 * ((row >> shift) & 1), (treap.columns[node] >> shift) & 1
        for half in (0, 1):
            kept = np.flatnonzero(np.where(mask == 0, side == half, mask >> (quarter + half) & 1))
            inner = mask[kept]
            below = np.where(inner == 0, node[kept],
                             child[kept] + RANK[inner, quarter[kept] + half])
            right = (treap.masks[below] > 0) | (treap.children[below] == row[kept])
            kept, below = kept[right], below[right]
            nodes = np.full(nodes.shape, -1, np.int32)
            nodes[place[kept], term[kept]] = below
            bound = np.bincount(place[kept], treap.tops[below] * weights[term[kept]], len(nodes))
            for whole, part in zip(opened, (nodes, level + 1, 2 * column + half,
                                            bound.astype(np.int64))):
                whole.append(part)
        ranges = [np.concatenate(x) for x in opened]


def index_stripe(ids: np.ndarray, lengths: np.ndarray, hashes: np.ndarray, n: int,
                 total: int) -> dict:
    """A row of the index: documents ``ids`` with ``lengths`` terms each, hashed in a row.
    ``n`` and ``total`` are the documents and terms of the whole corpus."""
    terms, term = np.unique(hashes.view(np.int64), return_inverse=True)
    pairs, uses = np.unique(term * len(ids) + np.repeat(np.arange(len(ids)), lengths),
                            return_counts=True)
    term, document = np.divmod(pairs, max(len(ids), 1))
    spread_length = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n // max(total, 1)
    impacts = 10**9 * uses // (1000 * uses + SATURATION * spread_length[document])
    # Rows of like impacts lie together, so that a cell's maximum is close to each row's.
    highest = np.maximum.reduceat(impacts, np.searchsorted(term, np.arange(len(terms)))) \
        if len(terms) else impacts
    rows = np.empty(len(terms), np.int32)
    rows[np.argsort(-highest, kind="stable")] = np.arange(len(terms))
    return {"ids": ids, "terms": terms, "holders": np.bincount(term, minlength=len(terms)),
            "rows": rows.tobytes(), **build_treap(rows[term].astype(np.int64), document, impacts)}


def corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Documents with any term, and terms of all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for group in text_groups(texts):
                outside = PUNCTUATION[np.frombuffer(b" ".join([b"", *texts[group]]), np.uint8)]
                starts = np.flatnonzero(outside[:-1] & ~outside[1:])
                ends = np.cumsum([len(t) + 1 for t in texts[group]])
                held = np.diff(np.searchsorted(starts, ends), prepend=0)
                yield pd.DataFrame({"n": [np.count_nonzero(held)], "total": [len(starts)]})

    size = documents.select("text").mapInPandas(count, "n long, total long").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    return size["n"] or 0, size["total"] or 0


def build_index(documents: DataFrame) -> tuple[DataFrame, int]:
    """The stripes of an index over ``documents`` (doc_id, text), written once, and how many
    documents hold any term. Terms are known by 64-bit hashes."""
    n, total = corpus_size(documents)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, words = [], 0
        for batch in batches:
            texts = as_bytes(batch["text"])
            for group in text_groups(texts):
                found = find_words(texts[group], PUNCTUATION)
                held.append((batch["doc_id"].to_numpy()[group], np.diff(found.bounds), found.hashes))
                words += len(found.hashes)
                if words >= STRIPE_WORDS:
                    yield pd.DataFrame([index_stripe(*map(np.concatenate, zip(*held)), n, total)])
                    held, words = [], 0
        if held:
            yield pd.DataFrame([index_stripe(*map(np.concatenate, zip(*held)), n, total)])

    kind = documents.schema["doc_id"].dataType.simpleString()
    stripes = documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(
        index, f"ids array<{kind}>, terms array<long>, holders array<long>, rows binary, "
               "height int, masks binary, tops binary, places binary")
    return saved(stripes, "search-index", maxRecordsPerFile=STRIPES_A_FILE), n


def weighted_terms(items: DataFrame, index: DataFrame, n: int) -> DataFrame:
    """Distinct terms of each item that any document holds: item_id, term, weight."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for group in text_groups(texts):
                found = find_words(texts[group], PUNCTUATION)
                yield pd.DataFrame({
                    "item_id": batch["item_id"].iloc[group].repeat(np.diff(found.bounds)),
                    "term": found.hashes.view(np.int64)})

    kind = items.schema["item_id"].dataType.simpleString()
    terms = saved(items.select("item_id", "text").mapInPandas(
        hashed, f"item_id {kind}, term long").distinct(), "query-terms")
    asked = broadcast_if_small(terms.select("term").distinct(), PASS_TERMS)
    holders = (index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), "holders")))
               .join(asked, "term").groupBy("term").agg(F.sum("holders").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1)))
    return saved(terms.join(holders, "term").select("item_id", "term", weight.alias("weight"))
                 .where("weight > 0"), "weighted-terms")


def search_stripes(index: DataFrame, queries: list[tuple], k: int, kinds: tuple[str, str]) -> DataFrame:
    """The k best documents of each task for each query (item_id, terms, weights)."""
    known = np.unique(np.concatenate([terms for _, terms, _ in queries]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64),) * 2] * len(queries)
        for batch in batches:
            for stored in batch.to_dict("records"):
                treap, terms = open_treap(stored), np.asarray(stored["terms"])
                at = np.minimum(np.searchsorted(terms, known), len(terms) - 1)
                row = np.where(terms[at] == known, np.frombuffer(stored["rows"], np.int32)[at], -1) \
                    if len(terms) else np.full(len(known), -1)
                for q, (_, asked, weights) in enumerate(queries):
                    rows = row[np.searchsorted(known, asked)]
                    ids, scores = best[q]
                    floor = scores[-1] if len(scores) == k else 1
                    columns, sums = best_columns(treap, rows[rows >= 0], weights[rows >= 0], k, floor)
                    ids = np.append(ids, np.asarray(stored["ids"])[columns])
                    scores = np.append(scores, sums)
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        for (item, _, _), (ids, scores) in zip(queries, best):
            if len(ids):
                yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    return index.mapInPandas(search, f"item_id {kinds[0]}, doc_id {kinds[1]}, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents with the highest score above 0 for the text of each item.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by doc_id. A term counts
    once for each item, more if few documents hold it, and in a document more with every
    repeat and less with the document's length. Ids are whole numbers; rows without one take
    no part, and texts that share an item_id are one item. Repeated documents are ranked one
    by one. Null and empty texts are never found and find nothing. Other columns are ignored.
    """
    index, n = build_index(documents)
    terms = weighted_terms(items.where("item_id IS NOT NULL"), index, n)
    kinds = tuple(df.schema[c].dataType.simpleString()
                  for df, c in ((items, "item_id"), (documents, "doc_id")))
    passes = terms.count() // PASS_TERMS + 1
    found = documents.sparkSession.createDataFrame(
        [], f"item_id {kinds[0]}, doc_id {kinds[1]}, score long")
    for number in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        queries = [(item, rows["term"].to_numpy(), rows["weight"].to_numpy())
                   for item, rows in part.groupby("item_id")]
        if queries:
            found = found.unionByName(search_stripes(index, queries, k, kinds))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return search_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
