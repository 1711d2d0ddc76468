"""Corpus operators against brute-force versions, on small made-up rows with odd cases."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import (chat_format, exact_dedup, license_scan, near_dedup, near_sets, nearest,
                           packing, private_data, repeated_text, source_mix, suffixes, toxicity)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, personal data, odd ones."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abdeginorstuéß", k=draw.randint(2, 7))) for _ in range(900)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 4, 60, 300]))) for _ in range(60)]
    texts += texts[:6]
    for text in texts[10:20]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        texts.append(" ".join(parts))
    shared = " ".join(draw.choices(words, k=80))
    texts += [f"{t[:150]} {shared} {t[150:400]}" for t in texts[20:25]]
    texts += [None, "", " \n", "x" * 5000, "ab" * 300, "one", "One", "word " * 3000,
              "Mail a@b.com_x@y.org or +1 (234) 555-0100, 4111 1111 1111 1111; 1.2.3.4 256.1.1.1",
              "Released under the MIT License. Apache License. gnu general public license v3"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"src{i % 3}", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row int")


@pytest.fixture(scope="module")
def none(documents):
    return documents.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(documents, texts, none):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    for i, r in by_id(exact_dedup.find_copies(documents)).items():
        group = groups[texts[i] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), i == max(group))
    assert exact_dedup.drop_copies(documents).columns == documents.columns
    assert exact_dedup.find_copies(none).count() == 0


def test_chunks_rebuild_the_text(documents, texts):
    joined = documents.select("doc_id", F.array_join(exact_dedup.chunks(
        F.coalesce("text", F.lit(""))), "").alias("text"))
    assert all(r.text == (texts[i] or "") for i, r in by_id(joined).items())


def test_clashing_digests_keep_different_chunks_apart(documents, texts, none):
    def weak(chunk):
        return F.encode(F.substr(F.sha2(chunk, 256), F.lit(1), F.lit(1)), "utf-8")

    assert by_id(exact_dedup.find_copies(documents, weak)) == by_id(exact_dedup.find_copies(documents))
    store = exact_dedup.chunk_store(documents, weak)
    assert exact_dedup.ambiguous_digests(store)
    held = {(bytes(r.digest), r.text): r.uses for r in store.collect()}
    assert sum(len(text) * uses for (_, text), uses in held.items()) == sum(
        len(t or "") for t in texts.values())
    assert exact_dedup.ambiguous_digests(exact_dedup.chunk_store(documents)) == []
    assert exact_dedup.chunk_store(none).count() == 0


def expected_targets(sizes, weights=(3, 1, 2)):
    """Words per source: shares by weight, sources above twice their size held there, until
    none is above."""
    weight = {s: weights[i % len(weights)]
              for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest, open_ = total - sum(full.values()), sum(weight[s] for s in sizes if s not in full)
        targets = {s: full.get(s, rest * weight[s] / (open_ or 1)) for s in sizes}
        above = {s: 2.0 * sizes[s] for s in sizes if targets[s] > 2 * sizes[s]}
        if not above:
            return targets
        full.update(above)


def test_targets_follow_weights_up_to_twice_the_source(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 20, None: 400}, {"a": 5000, "b": 30, "c": 40},
                  {"x": 7}, {"a": 100, "b": 100, "c": 100, "d": 1, "é": 0}):
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_mix.source_targets(frame).collect()}
        assert found == pytest.approx(expected_targets(sizes))


def test_permutations_meet_every_index_once_and_differ_by_seed(spark):
    for n in (1, 2, 7, 1000):
        orders = [[r[0] for r in spark.range(n).select(source_mix.permuted(
            F.col("id"), F.lit(n).cast("long"), F.lit(seed))).collect()] for seed in (1, 2)]
        assert all(sorted(order) == list(range(n)) for order in orders)
    steps = [{(b - a) % 1000 for a, b in zip(order, order[1:])} for order in orders]
    assert orders[0] != orders[1] and all(len(s) > 500 for s in steps)


def test_mixture_is_dealt_to_shards_in_unbroken_runs(documents, texts, none, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_SLOTS", 20)
    rows = source_mix.mix_shards(documents, seed=1).collect()
    assert len({r.shard for r in rows}) > 3
    assert all(r.doc.text in texts[r.doc.doc_id] for r in rows)
    order = [r.doc.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.place))]
    other = source_mix.mix_shards(documents, seed=2).collect()
    assert order != [r.doc.doc_id for r in sorted(other, key=lambda r: (r.shard, r.place))]
    assert source_mix.mix_shards(none).count() == 0


def test_mixture_meets_targets(documents, texts, none):
    rows = by_id(source_mix.mixture_shares(documents))
    assert rows == by_id(source_mix.mixture_shares(documents.repartition(3)))
    taken, target = {}, {}
    for i, r in rows.items():
        source = None if i % 7 == 0 else i % 3
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", texts[i] or ""))
        assert r.taken <= 2 * r["size"]
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert source_mix.mixture_shares(none).count() == 0
    words = source_mix.mixed_documents(documents).select(F.sum(F.regexp_count(
        "text", F.lit(source_mix.WORD)))).first()[0]
    assert words == sum(taken.values())


def similar_components(texts):
    """Sets of word pairs, and the smallest document that each is linked with."""
    sets = {}
    for i, t in texts.items():
        w = re.findall("[^\x20\x09-\x0d]+", (t or "").translate(LOWER))
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {(x,) for x in w}
    top = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items()
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    before = None
    while before != top:
        before = dict(top)
        for i, j in links:
            top[i] = min(top[i], top[j])
    return sets, top


def test_near_copies_are_components_of_similar_sets(documents, texts, none):
    sets, top = similar_components(texts)
    for i, r in by_id(near_dedup.find_near_copies(documents, width=2)).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), top[i], top[i] == i)
    assert near_dedup.find_near_copies(none).count() == 0


def test_near_copies_that_only_link_through_others(spark):
    """Made-up variants of one text: many are too far from the original, some of which are
    close to one another."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(40)]

    def edited(text, times):
        text = list(text)
        for _ in range(times):
            text[draw.randrange(len(text))] = draw.choice(words)
        return text

    original = draw.choices(words, k=150)
    variants = [edited(original, draw.randint(1, 25)) for _ in range(150)]
    variants += [edited(draw.choice(variants), draw.randint(1, 8)) for _ in range(100)]
    draw.shuffle(variants)
    texts = {i: " ".join(v) for i, v in enumerate(variants)}
    _, top = similar_components(texts)
    assert 10 < len(set(top.values())) < 200
    found = near_dedup.find_near_copies(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=2)
    assert {i: r.component_id for i, r in by_id(found).items()} == top


def test_pairs_at_the_threshold_are_found(spark):
    """Made-up pairs that share exactly 80 of the 100 word pairs that either of them has."""
    rows = []
    for i in range(400):
        shared = [f"p{i}w{j}" for j in range(81)]
        rows += [(2 * i + k, " ".join(shared + [f"p{i}s{k}w{j}" for j in range(10)])) for k in (0, 1)]
    found = near_dedup.find_near_copies(
        spark.createDataFrame(rows, "doc_id long, text string"), width=2)
    assert all(r.component_id == i - i % 2 for i, r in by_id(found).items())


def test_near_copies_by_column_functions(spark):
    """Made-up variants of one text, copies, single words and texts without any: the same groups
    as found from the texts."""
    draw = random.Random(4)
    words = [f"W{i}" for i in range(40)]
    original = draw.choices(words, k=120)
    variants = []
    for _ in range(120):
        text = list(draw.choice([original, *variants]))
        for _ in range(draw.randint(1, 14)):
            text[draw.randrange(len(text))] = draw.choice(words)
        variants.append(text)
    texts = [" ".join(v) for v in variants] + ["one", " ONE\n", "two", "", " \t", "Two three", "two  three"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_sets.find_near_sets(
        rows.select("doc_id", near_sets.word_pairs(F.col("text")).alias("shingles"))))
    sets, top = similar_components(dict(enumerate(texts)))
    assert 10 < len(set(top.values())) < 120
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), top[i], top[i] == i) for i in top}


def test_suffix_order():
    draw = random.Random(2)
    data = bytes(draw.choices(b"ab\x00\xff", k=2000)) + b"z" * 500 + b"xy" * 200
    order = suffixes.sort_suffixes(np.frombuffer(data + data[:700], np.uint8))
    starts = [(data + data[:700])[i:i + suffixes.DEPTH] for i in order]
    assert sorted(order) == list(range(len(starts))) and starts == sorted(starts)


def test_repeated_passages_go(documents, texts, none):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for t in data.values():
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    for i, r in by_id(repeated_text.remove_repeats(documents)).items():
        t, gone = data[i], np.zeros(len(data[i]), bool)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert r.n_removed == gone.sum()
        assert bytes(r.kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()
    assert repeated_text.remove_repeats(none).count() == 0


def test_personal_data(spark, documents, texts):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for i, r in by_id(private_data.find_private_data(documents)).items():
        found = {(private_data.KINDS[s.kind_no], s.start, s.end) for s in r.spans}
        for kind, pattern in plain.items():
            expected = {(kind, m.start(), m.end()) for m in re.finditer(pattern, texts[i] or "")
                        if m.group() != "256.1.1.1"}
            assert {f for f in found if f[0] == kind} == expected
    # Made-up people: a name that always stands by one address gives it away.
    rows = [(i, f"so Zebulon wrote to z@q.org today {i}") for i in range(3)]
    rows += [(i, f"so somebody wrote to p{i}@q.org today") for i in range(3, 40)]
    spans = private_data.find_private_data(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {s.value for r in spans.collect() for s in r.spans if s.kind_no == 4} == {"zebulon"}


def test_revealing_names_are_marked_wherever_they_stand(spark):
    # Made-up people: a short name on another line than the address, and without it.
    filler = "and so on " * 30
    rows = [(i, f"Bo Zebulon\n{filler}\nwrote to z@q.org {filler} as Zebulon {i}") for i in range(3)]
    rows += [(3, "so zebulon wrote")]
    rows += [(i, f"so somebody wrote to p{i}@q.org as on and") for i in range(4, 60)]
    found = by_id(private_data.find_private_data(
        spark.createDataFrame(rows, "doc_id int, text string")))
    for i, text in rows:
        names = [(m.start(), m.end()) for m in re.finditer(r"\b(bo|zebulon)\b", text.lower())]
        assert [(s.start, s.end) for s in found[i].spans if s.kind_no == 4] == names


def test_copies_keep_their_ordinary_words(spark):
    # Made-up letters with made-up addresses: exact copies, near copies and other texts.
    letter = "Dear gardeners please order tulips and daffodils from {} before winter"
    rows = [letter.format("a@b.org")] * 4
    rows += [letter.format("c@d.org").replace("winter", w) for w in ("autumn", "easter", "frost")]
    rows += [f"so somebody wrote to p{i}@q.org about number {i}" for i in range(60)]
    found = private_data.find_private_data(
        spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"))
    assert {r.sanitised for r in found.collect() if r.doc_id < 4} == {letter.format("[email]")}
    assert all(s.kind_no != 4 for r in found.collect() for s in r.spans)


def test_all_names_beside_one_address_are_marked(spark):
    # Made-up people who share one made-up address: six names in texts of different words, and
    # near copies of one letter with another address.
    names = "Zebulon Ottokar Philippa Quirin Ursula Xaver"
    draw = random.Random(3)
    common = ["".join(draw.choices("abdeginorst", k=6)) for _ in range(40)]
    prose = [" ".join(draw.choices(common, k=60)) for _ in range(70)]
    letter = "Dear gardeners please order tulips and daffodils from c@d.org before "
    rows = [f"{text} {names} z@q.org" for text in prose[:6]]
    rows += [letter + season for season in ("winter", "autumn", "easter", "frost")]
    rows += [f"{text} p{i}@q.org" for i, text in enumerate(prose[6:])]
    found = private_data.find_private_data(
        spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"))
    marked = {s.value for r in found.collect() for s in r.spans if s.kind_no == 4}
    assert marked == set(names.lower().split())


def test_personal_data_is_found_by_column_functions_only(spark, monkeypatch):
    # Made-up letters with a made-up address: their near copies are looked for, without Python.
    letter = "Dear gardeners please order tulips and daffodils from c@d.org before "
    rows = [letter + season for season in ("winter", "autumn", "easter", "frost")]
    rows += [f"so somebody wrote to p{i}@q.org about number {i}" for i in range(60)]
    texts = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")

    def refuse(*_):
        raise AssertionError("Python in a task")

    for name in ("mapInPandas", "mapInArrow"):
        monkeypatch.setattr(type(texts), name, refuse)
    assert all(s.kind_no == 0 for r in private_data.find_private_data(texts).collect() for s in r.spans)


def test_private_data_report(spark, tmp_path):
    # Made-up numbers: the first card passes the Luhn check, the second doesn't.
    text = "é 4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (234) 555-0100 at 1.2.3.4"
    frame = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    frame.where("false").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    first, second = private_data.private_data_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    spans = [f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in (
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-0100"), ("ip", "1.2.3.4"))]
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (0, 1, 1, 1)
    assert first.spans == ",".join(spans)
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert second.spans == "" and second.base_sha256 == hashlib.sha256(b"").hexdigest()
    assert private_data.private_data_report(spark, str(tmp_path / "none")).count() == 0


def test_sanitised_texts_keep_nothing_of_overlapping_values(spark):
    # Made-up address and made-up spans that overlap.
    docs = spark.createDataFrame([(1, "Mail a@b.org now")], "doc_id int, text string")
    assert private_data.find_private_data(docs).first().sanitised == "Mail [email] now"
    spans = spark.createDataFrame([("abcdefghij", [(1, 0, 5, "bcde"), (3, 1, 8, "defgh")])],
                                  f"text string, spans array<{private_data.SPAN}>")
    assert spans.select(private_data.sanitise(F.col("text"), F.col("spans"))).first()[0] == "a[email]ij"


def test_licences(documents, texts, none):
    rows = by_id(license_scan.scan_licenses(documents))
    last = rows[max(texts)]
    assert (last.n_base, last.first_word, last.last_word) == (3, 3, 8)
    assert last.base_labels == "apache,gpl,mit" and 0 <= last.score <= 1
    assert sum(r.n_base for r in rows.values()) == 3
    assert license_scan.scan_licenses(none).count() == 0


def test_licences_of_files_with_several_notices(spark):
    """Made-up files of altered notices, against every template laid over every place."""
    draw = random.Random(5)
    templates = [(label, text.split(), keys) for label, text, keys in license_scan.TEMPLATES]
    apache, mit = (" ".join(templates[i][1]) for i in (0, 1))
    files = [f"{apache} {mit}"] + [f"{apache} file{i}" for i in range(30)]
    for _ in range(100):
        words = []
        for _, notice, _ in draw.choices(templates, k=3):
            words += [draw.choice(["x", "the", w]) if draw.random() < 0.15 else w for w in notice]
            words += draw.choices(["software", "or", "code"], k=4)
        files.append(" ".join(words))
    rows = by_id(license_scan.scan_licenses(
        spark.createDataFrame(list(enumerate(files)), "doc_id long, text string")))
    assert {"apache-2.0", "mit-permission"} <= set(rows[0].labels.split(","))
    for i, text in enumerate(files):
        words, labels = text.split(), set(filter(None, rows[i].base_labels.split(",")))
        for label, notice, keys in templates:
            for k in range(len(words)):
                there = words[k:k + len(notice)]
                if (sum(a == b for a, b in zip(there, notice)) >= 0.75 * len(notice)
                        and all(f" {key} " in f" {' '.join(there)} " for key in keys)):
                    labels.add(label)
        assert rows[i].labels == ",".join(sorted(labels))


def test_packing_keeps_every_id_once(documents, texts, none):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(documents, path).collect()
    for i, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
        assert zlib.crc32(b"".join(o[1] for o in own)) == zlib.crc32(ids.tobytes())
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n == 1024 for s, n in filled.items() if s < max(filled))
    assert packing.pack(none, path).count() == 0


def test_special_tokens_and_long_white_space_have_the_tokenizers_ids():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, tokenizer = packing.load_encoder(path), Tokenizer.from_file(path)
    assert encode("<|endoftext|>") == [50256]
    # Made-up texts with a special token inside and with a million white-space characters.
    for text in ("one  <|endoftext|> two<|endoftext|>", " " * 1_000_000, "a" + "\n" * 1_000_000 + "b"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_chat_round_trip(spark):
    # Made-up turns, with the template's own marks inside the texts.
    turns = [(1, 0, "user", "<|end|> <\\|text|><"), (1, 1, "assistant", "|<|turn|>\n"),
             (1, 2, None, None), (None, 0, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat_format.conversation_digests(
        chat_format.format_conversations(chat_format.text_parts(df))).collect()}
    whole = "user\n<|end|> <\\|text|><\nassistant\n|<|turn|>\n\n\n\n"
    assert rows[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256(b"|<|turn|>\n").hexdigest()
    assert rows[None].n_turns == 1


def test_chat_parts_become_placeholders_in_their_place(spark):
    # Made-up turns with attachments, one of them without a size, and repeated rows.
    user = [("text", "see <|image|>", None, 0), ("image", None, "a.png", 576), ("document", None, "b.pdf", None)]
    reply = [("text", "one", None, 0), ("audio", None, "c.wav", 90), ("text", "two", None, 0)]
    turns = [(1, 0, "user", user), (1, 1, "assistant", reply), (2, 0, "user", None),
             (2, 0, "user", None)]
    df = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat_format.PART_TYPE}")
    rows = {r.conv_id: r for r in chat_format.format_conversations(df).collect()}
    text = rows[1].formatted
    assert text == ("<|turn|>user<|text|>see <\\|image|><|image|><|document|><|end|>"
                    "<|turn|>assistant<|text|>one<|audio|>two<|end|>")
    assert [text[s.start:s.start + s.length] for s in rows[1].loss_spans] == ["one", "two"]
    assert [(a.kind, a.ref, a.n_tokens) for a in rows[1].attachments] == [
        ("image", "a.png", 576), ("document", "b.pdf", None), ("audio", "c.wav", 90)]
    assert rows[1].expanded_tokens == 666
    assert rows[2].formatted == "<|turn|>user<|text|><|end|>" * 2
    assert chat_format.format_conversations(df.where("false")).count() == 0


def test_neighbours(spark):
    draw = np.random.default_rng(1)
    vectors = np.round(draw.normal(size=(300, 8)), 2)
    vectors[50:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [])]
    found = nearest.find_nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    near = {}
    for r in found.orderBy("query_id", "rank").collect():
        near.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(near) == list(range(0, 300, 20))
    for i, own in near.items():
        score = [float(np.einsum("i,i->", vectors[i], v)) for v in vectors]
        order = sorted((j for j in range(300) if j != i), key=lambda j: (-round(score[j], 9), j))
        assert own == order[:20]


def test_vectors_meet_those_of_their_own_length(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=8 if i < 60 else 4) for i in range(101)}
    found = nearest.find_nearest(spark.createDataFrame(
        [(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>"), k=5)
    near = {}
    for row in found.orderBy("query_id", "rank").collect():
        near.setdefault(row.query_id, []).append(row.vec_id)
    assert near == {q: sorted((i for i in vectors if i != q and len(vectors[i]) == len(vectors[q])),
                              key=lambda i: -vectors[q] @ vectors[i])[:5] for q in range(0, 101, 20)}
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, score string")
    assert nearest.find_nearest(none).count() == 0


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abdeginorst", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(500):
        bad = i % 4 == 0
        # Made-up insults stand for toxic words.
        text = draw.choices(words, k=80) + (["grumblefoot", "snarkwit"] if bad else [])
        draw.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(bad)))
    rows.append((900, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, known).withColumn("held", toxicity.held_out(F.col("doc_id")))
    unseen = [r for r in scored.collect() if r.held and r.doc_id < 500]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen]) > 0.95
    assert by_id(toxicity.score_toxicity(docs, known.where("false")))[900].score == 0
