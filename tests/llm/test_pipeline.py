"""All stages of the corpus pipeline on small made-up tables."""

import random

import corpus_pipeline


def test_stages_take_out_toxic_texts_and_copies(spark, tmp_path):
    draw = random.Random(7)
    words = ["".join(draw.choices("abdeginorst", k=5)) for _ in range(400)]
    texts, toxic = [], []
    for i in range(400):
        # Made-up insults stand for toxic words.
        bad = i % 4 == 0
        text = draw.choices(words, k=80) + (["grumblefoot", "snarkwit"] if bad else [])
        draw.shuffle(text)
        texts.append(" ".join(text))
        toxic.append((i, 1, int(bad)))
    clean = [i for i in range(400) if i % 4]
    near = texts[clean[1]].split(" ")
    near[-1] = "changed"
    texts += [texts[clean[0]]] * 3 + [" ".join(near), None, ""]
    rows = [(i, t, "en", None if i % 9 == 1 else f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(toxic, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    base = str(tmp_path)

    documents = spark.read.parquet(f"{base}/documents.parquet")
    kept = documents
    ids = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.saved(stage(spark, kept, base), "test")
        assert kept.columns == documents.columns, name
        ids.append({r["doc_id"] for r in kept.select("doc_id").collect()})
    after_toxic, after_copies, after_near = ids
    assert len(after_toxic & set(clean)) > 0.97 * len(clean)
    assert len(after_toxic - set(clean)) <= 10
    assert len(after_copies & {clean[0], 400, 401, 402}) == 1
    assert len(after_near & {clean[1], 403}) == 1
    assert len(after_near & set(clean)) >= len(after_toxic & set(clean)) - 2

    packed = corpus_pipeline.run(spark, base)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= after_near
    assert packed.count() > 0
