"""Benchmark passages found by the positional index, against a search of every window."""

import hashlib
import random
import re

from trendlens.llm import phrase_index

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def made_up_tables():
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abÉéö1", k=draw.randint(1, 4))) for _ in range(60)]

    def text(n):
        return draw.choice([" ", ", ", "\n"]).join(draw.choices(vocabulary, k=n))

    items = [(i, text(draw.choice([3, 9, 10, 11, 30]))) for i in range(12)]
    items += [(12, None), (13, "..."), (14, "solo"), (15, "again " * 14), (3, items[4][1]), items[5]]
    documents = [text(draw.choice([0, 5, 40, 200])) for _ in range(40)]
    for i in range(30):
        passage = items[draw.randrange(12)][1]
        documents[i] = f"{documents[i]} {passage.upper() if i % 5 == 0 else passage} {text(5)}"
    documents += [None, "", "?!", "Solo", "again " * 3000, documents[0], items[2][1]]
    return list(enumerate(documents)), items


def test_matches_equal_search_of_every_window(spark):
    documents, items = made_up_tables()
    frame = spark.createDataFrame([(i, t, -i) for i, t in documents], "doc_id long, text string, row int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = phrase_index.find_passages(frame, tests).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in documents]
    texts, windows = dict(documents), set()
    for item, text in items:
        words = words_of(text)
        windows |= {(item, *words[i:i + 10]) for i in range(max(len(words) - 9, 1)) if words}
    for row in found:
        words = words_of(texts[row.doc_id])
        expected = {(start, len(window) - 1, window[0]) for window in windows
                    for start in range(len(words)) if words[start:start + len(window) - 1] == [*window[1:]]}
        assert row.n_words == len(words)
        assert {tuple(m) for m in row.matches} == expected


def test_edited_passages_are_near_matches(spark):
    draw = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    passage = draw.sample(words, 40)
    edited = [w for i, w in enumerate(passage) if i % 8]
    documents = spark.createDataFrame(
        [(1, " ".join(["start"] * 20 + edited)), (2, " ".join(draw.sample(words, 100)))],
        "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    first, other = sorted(phrase_index.find_passages(documents, items).collect(), key=lambda r: r.doc_id)
    assert first.matches == [] and [m.item_id for m in first.near] == [7]
    assert first.near[0].start >= 20
    assert other.matches == [] and other.near == []


def test_report_counts_covered_words(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, f"x {passage} y {passage}"), (2, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, passage), (9, f"{passage} z")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    first, second = sorted(phrase_index.contamination_report(spark, str(tmp_path)).collect(),
                           key=lambda r: r.doc_id)
    assert (first.n_words, first.n_hit, first.n_items, first.contaminated) == (26, 24, 2, True)
    assert first.items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert (second.n_words, second.n_hit, second.contaminated) == (0, 0, False)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert phrase_index.find_passages(documents.where("false"), items).count() == 0
    assert phrase_index.find_passages(documents, items.where("false")).first().matches == []
