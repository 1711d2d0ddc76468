"""Stretches of words that repeat with a fixed period, such as looping boilerplate.

A dictionary of basic factors names every stretch of 1, 2, 4, 8... words, so that equal
stretches of one text share a name. A stretch and its next occurrence that lie within twice
its length propose their distance as a period; neighbours that propose the same distance are
one run, which ends where the repetition does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import as_bytes, text_groups

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_TIMES = 6, 4

RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(words: np.ndarray, text_no: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs, by start and period.

    ``words`` has equal numbers for equal words, all texts in a row, and ``text_no`` each
    word's text; runs never leave a text. A period is the smallest one of its run. It is found
    among stretches at least as long and less than twice as long, whose next occurrence in a
    run is exactly one period away; so each period belongs to one length of stretches.
    """
    total = len(words)
    longest = np.bincount(text_no).max(initial=0)
    places, keys = np.arange(total), text_no * (words.max(initial=0) + 1) + words
    found, length = [], 1
    while len(places) and 2 * length <= max(longest, 2):
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        same = keys[1:] == keys[:-1]
        gaps = np.diff(places)
        near = same & (gaps <= length) & (2 * gaps > length)
        found.append(joined_stretches(places[:-1][near], gaps[near], length))
        # A longer stretch can only occur again if both its halves do.
        again = np.append(same, False) | np.append(False, same)
        names = np.full(total + length, -1)
        names[places[again]] = np.cumsum(np.append(True, ~same))[again]
        places = np.flatnonzero((names[:total] >= 0) & (names[length:] >= 0))
        keys = names[places] * (total + 1) + names[places + length]
        length *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def joined_stretches(places: np.ndarray, periods: np.ndarray, length: int) -> np.ndarray:
    """Runs from the places of stretches of ``length`` words that occur again ``periods`` on."""
    order = np.argsort(places)
    places, periods = places[order], periods[order]
    starts = np.flatnonzero(np.append(True, (np.diff(places) != 1) | (np.diff(periods) != 0))
                            [:len(places)])
    counts = np.diff(np.append(starts, len(places)))
    first, period = places[starts], periods[starts]
    runs = np.column_stack((first, counts - 1 + length + period, period))
    return runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_TIMES * period)]


def repeated_words(runs: np.ndarray, total: int) -> np.ndarray:
    """Whether each word stands in some run after that run's first period."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def scan_texts(texts: list[bytes]) -> tuple[list[list[dict]], list[str]]:
    """Runs of each text, and each text's other words joined by single spaces."""
    split = [t.split() for t in texts]
    bounds = np.cumsum([0, *map(len, split)])
    words = np.empty(bounds[-1], object)
    words[:] = [w for text in split for w in text]
    runs = find_runs(pd.factorize(words)[0], np.repeat(np.arange(len(texts)), np.diff(bounds)))
    owners = np.searchsorted(bounds, runs[:, 0], "right") - 1
    listed = [[] for _ in texts]
    for owner, (start, length, period) in zip(owners.tolist(), runs.tolist()):
        listed[owner].append(
            {"start": start - int(bounds[owner]), "length": length, "period": period})
    kept = ~repeated_words(runs, len(words))
    for owner in set(owners.tolist()):
        own = slice(bounds[owner], bounds[owner + 1])
        split[owner] = words[own][kept[own]].tolist()
    return listed, [b" ".join(text).decode() for text in split]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every document, and the text with one period of each left.

    Returns doc_id, runs (start in words from 0, length, period; by start, then period) and
    collapsed, the remaining words joined by single spaces. Words are what stands
    between ASCII white space. Null, empty and blank texts have no words, no runs and an empty
    collapsed text. Each row is judged by itself, repeated ones too; texts of any length are
    read whole, and other columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for group in text_groups(texts):
                runs, collapsed = scan_texts(texts[group])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[group], "runs": runs,
                                    "collapsed": collapsed})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, runs {RUNS}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often (length by period), then the first, then the shortest
    period; null without runs."""
    def order(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(left != right, F.when(left > right, -1).otherwise(1))
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.signum(a["period"] - b["period"]).cast("int")))

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, its strongest run, and digests of all runs and of the
    collapsed text."""
    best = strongest_run(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
