"""Runs of repeated words against a search over all periods, on small made-up rows."""

import random

from trendlens.llm.periodic_runs import MIN_TIMES, MIN_WORDS, collapse_runs, run_report


def runs_by_search(words):
    """Every run by its definition: (start, length, period), tried period by period."""
    runs = []
    for period in range(1, len(words) // MIN_TIMES + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and len(run) >= max(MIN_WORDS, MIN_TIMES * period) and not smaller:
                runs.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts():
    draw = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "A a A a A a A a",
             "ab ab " * 7, "x " * 30_000, "no run here"]
    for _ in range(150):
        words = []
        for _ in range(draw.randint(1, 4)):
            unit = draw.choices("abc", k=draw.randint(1, 9))
            words += unit * draw.randint(1, 6) + unit[:draw.randint(0, len(unit))]
        texts.append(draw.choice([" ", "\n ", "\t"]).join(words))
    return texts + texts[-3:]


def test_runs_equal_search_over_all_periods(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame(
        [(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = collapse_runs(documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        if len(words) > 1000:
            assert [tuple(r) for r in row.runs] == [(0, len(words), 1)]
            assert row.collapsed == words[0]
            continue
        runs = runs_by_search(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_takes_the_strongest_run(spark):
    text = "a b a b a b a b c d d d d d d d d e e e e e e e e"
    documents = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, empty = run_report(documents).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period) == (3, 9, 8, 1)
    assert first.exponent_milli == 8000
    assert (empty.n_runs, empty.start, empty.exponent_milli) == (0, None, None)
    assert run_report(documents.where("false")).count() == 0
