"""Licence notices by a positional index of rare words.

The index maps licence words to the templates and places that hold them. Only the rarest
words of each template are looked up, but so many that no notice can differ in nearly all of
them and still match; where several of them stand as far apart as in the template, it is laid
over the file there and its key phrases are verified. How rare a word is comes from the
scanned files themselves.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.tables import read_table

#: Runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that name a licence by themselves, with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Opening words of common licence notices, as published by their stewards: label, text
#: and the phrases that have to stand in it.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("mit-permission", "permission is hereby granted free of charge to any person obtaining a "
     "copy of this software and associated documentation files the software to deal in the "
     "software without restriction", ["permission is hereby granted free of charge"]),
    ("mit-short", "released under the mit license", ["mit license"]),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under "
     "the terms of the gnu general public license as published by the free software foundation",
     ["gnu general public license", "free software foundation"]),
    ("lgpl", "gnu lesser general public license", ["lesser general public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met",
     ["redistribution and use in source and binary forms"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with "
     "or without fee is hereby granted", ["with or without fee is hereby granted"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
]

#: Share of a template's words that have to stand in place, and how many of its looked-up
#: words do so in every match.
MIN_SHARE, VOTES = 0.75, 3

RESULT = ("n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; none for a null."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def split_words(text: str) -> tuple[bytes, ...]:
    return tuple(text.encode().split())


class LicenseIndex:
    """Postings of the rarest words of phrases and templates."""

    def __init__(self, frequency: dict[bytes, int]):
        self.phrases = defaultdict(list)
        for phrase, label in PHRASES.items():
            words = split_words(phrase)
            rarest = min(range(len(words)), key=lambda i: frequency.get(words[i], 0))
            self.phrases[words[rarest]].append((words, rarest, label))
        self.templates = [(label, split_words(text), [split_words(k) for k in keys])
                          for label, text, keys in TEMPLATES]
        self.postings = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            may_differ = int(len(words) * (1 - MIN_SHARE))
            rarest = sorted(range(len(words)), key=lambda i: (frequency.get(words[i], 0), i))
            for place in rarest[:may_differ + VOTES]:
                self.postings[words[place]].append((number, place))
        self.key_words = [{w for key in keys for w in key} for _, _, keys in self.templates]

    def scan(self, words: list[bytes]) -> tuple:
        """A row of RESULT for the words of one file."""
        present = set(words)
        possible = {n for n, needed in enumerate(self.key_words) if needed <= present}
        wanted = self.phrases.keys() & present
        wanted |= {w for w, at in self.postings.items() if any(n in possible for n, _ in at)}
        places = [(i, w) for i, w in enumerate(words) if w in wanted] if wanted else []
        starts, base = [], set()
        for i, word in places:
            for phrase, at, label in self.phrases.get(word, ()):
                if i >= at and tuple(words[i - at:i - at + len(phrase)]) == phrase:
                    starts.append(i - at)
                    base.add(label)
        labels, score = set(base), 1.0 if base else 0.0
        aligned = Counter((number, i - place) for i, word in places
                          for number, place in self.postings.get(word, ()) if number in possible)
        for (number, start), votes in aligned.items():
            label, template, keys = self.templates[number]
            if votes < VOTES or start < 0:
                continue
            there = words[start:start + len(template)]
            share = sum(a == b for a, b in zip(there, template)) / len(template)
            if share >= MIN_SHARE and all(contains(there, key) for key in keys):
                labels.add(label)
                score = max(score, share)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score)


def contains(words: list[bytes], phrase: tuple[bytes, ...]) -> bool:
    return any(tuple(words[i:i + len(phrase)]) == phrase
               for i in range(len(words) - len(phrase) + 1))


def word_frequency(documents: DataFrame) -> dict[bytes, int]:
    """Number of documents that hold each licence word. At most the licence words of this
    module reach the driver."""
    known = {w for text in (*PHRASES, *(t for _, t, _ in TEMPLATES)) for w in split_words(text)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(known.intersection(words_of(text)))
        yield pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})

    parts = documents.select("text").mapInPandas(count, "word string, n long")
    return {r["word"].encode(): r["n"]
            for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence labels of every document.

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word (their
    smallest and largest start in words from 0, else null), base_labels, labels (those of
    the templates too; both sorted and comma-joined) and score, the best match from 0 to 1.
    Null and empty texts have no words and no labels. Rows are scanned one by one.
    """
    index = LicenseIndex(word_frequency(documents))
    names = [c.split()[0] for c in RESULT.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([index.scan(words_of(t)) for t in batch["text"]], columns=names)
            for place in ("first_word", "last_word"):
                found[place] = found[place].astype("Int64")
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, {RESULT}")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of every document of the table."""
    return scan_licenses(read_table(spark, base, "documents"))
