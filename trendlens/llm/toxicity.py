"""Toxicity scores from a small recurrent network.

Each word enters as numbers learnt from labelled texts: how much the word itself and its
groups of four characters speak for toxicity. A bidirectional gated recurrent network
reads windows of words that overlap by half, attention pools its states, and a text is as
toxic as its worst window. Training runs in numpy on a bounded sample of labels; scoring
covers every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.words import PUNCTUATION, as_bytes, find_words, text_groups
from trendlens.sources.tables import read_table

#: Labelled texts of either kind that training uses at most.
SAMPLE_PER_LABEL = 2000
WINDOW, STRIDE = 32, 16
HIDDEN = 4
EPOCHS, BATCH, RATE = 24, 256, 0.02
TABLE_BITS = 20
FEATURES = 4


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by checksum of the id, whose labels stay unseen."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def slots(numbers: np.ndarray) -> np.ndarray:
    return (numbers >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def word_slots(words) -> tuple[np.ndarray, np.ndarray]:
    """Table places of each word, and of the four characters that end at each letter (the
    first four of a word are told apart; place 0 where there are fewer)."""
    n = len(words.letters)
    place = np.arange(n) - np.repeat(words.begins, np.diff(np.append(words.begins, n)))
    wide = np.concatenate((np.zeros(3, np.uint64), words.letters.astype(np.uint64)))
    gram = sum(wide[i:i + n] << np.uint64(8 * i) for i in range(4))
    gram = (gram + (np.uint64(1) << np.uint64(40)) * (place == 3)) * np.uint64(0x9E3779B97F4A7C15)
    return slots(words.hashes), np.where(place >= 3, slots(gram), 0)


def inputs(words, tables: np.ndarray) -> np.ndarray:
    """FEATURES numbers per word: its own weight, its characters' largest and mean, and 1."""
    if not len(words.begins):
        return np.zeros((0, FEATURES), np.float32)
    own, grams = word_slots(words)
    chars = tables[1][grams]
    size = np.diff(np.append(words.begins, len(words.letters)))
    return np.stack([tables[0][own], np.maximum.reduceat(chars, words.begins),
                     np.add.reduceat(chars, words.begins) / size,
                     np.ones(len(own))], 1).astype(np.float32)


def evidence(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """Tables of log odds that a text is toxic given a word or four characters in it."""
    counts = np.zeros((2, 2, 1 << TABLE_BITS), np.float32)
    for text, label in zip(texts, toxic):
        for kind, found in enumerate(word_slots(find_words([text], PUNCTUATION))):
            counts[kind, int(label), np.unique(found)] += 1
    prior = toxic.mean()
    share = (counts[:, 1] + 4 * prior) / (counts.sum(1) + 4)
    tables = np.log(share / (1 - share)) - np.log(prior / (1 - prior))
    tables[:, 0] = 0
    return tables.astype(np.float32)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of each window, and the number of windows of each text."""
    size = np.diff(bounds)
    number = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(size)), number)
    first = bounds[text] + STRIDE * (np.arange(len(text)) - np.repeat(
        np.cumsum(number) - number, number))
    return first, np.minimum(WINDOW, bounds[text + 1] - first), number


def gathered(x: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple:
    """Inputs by step, direction and window, and which of them exist."""
    steps = np.arange(WINDOW)[:, None]
    real = steps < length
    values = x[np.where(real, first + steps, 0)] * real[..., None]
    return np.stack([values, values[::-1]], 1), np.stack([real, real[::-1]], 1)[..., None]


def start_weights() -> dict[str, np.ndarray]:
    random = np.random.default_rng(5)
    shapes = {"w": (2, FEATURES, 3 * HIDDEN), "u": (2, HIDDEN, 3 * HIDDEN), "b": (2, 1, 3 * HIDDEN),
              "focus": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    return {k: (random.normal(0, 0.3, s) * (k not in ("b", "bias"))).astype(np.float32)
            for k, s in shapes.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def forward(p: dict, x: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Logit of each window. ``keep`` collects what ``gradients`` needs."""
    h = np.zeros((2, x.shape[2], HIDDEN), np.float32)
    states = []
    for value, exists in zip(x, real):
        a = value @ p["w"] + p["b"]
        gates = sigmoid(a[..., :2 * HIDDEN] + h @ p["u"][..., :2 * HIDDEN])
        update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        new = np.tanh(a[..., 2 * HIDDEN:] + (reset * h) @ p["u"][..., 2 * HIDDEN:])
        step = exists * update
        if keep is not None:
            keep.append((value, exists, h, update, reset, new))
        h = h + step * (new - h)
        states.append(h)
    both = np.stack(states)
    both = np.concatenate([both[:, 0], both[::-1, 1]], -1)
    focus = np.where(real[:, 0, :, 0], both @ p["focus"], -np.inf)
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = np.einsum("tn,tnh->nh", focus, both)
    if keep is not None:
        keep.append((both, focus, pooled))
    return pooled @ p["out"] + p["bias"][0]


def gradients(p: dict, keep: list, error: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the loss from the error of each window's logit."""
    both, focus, pooled = keep.pop()
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["out"], g["bias"] = error @ pooled, error.sum(keepdims=True)
    inner = error[:, None] * p["out"]
    at_focus = focus * (both @ p["out"] - pooled @ p["out"]) * error
    g["focus"] = np.einsum("tn,tnh->h", at_focus, both)
    at_state = focus[..., None] * inner + at_focus[..., None] * p["focus"]
    at_state = np.stack([at_state[..., :HIDDEN], at_state[::-1, :, HIDDEN:]], 1)
    flow = np.zeros_like(at_state[0])
    u = p["u"].transpose(0, 2, 1)
    for (value, exists, h, update, reset, new), own in zip(keep[::-1], at_state[::-1]):
        flow = flow + own
        at_new = flow * exists * update * (1 - new * new)
        at_update = flow * exists * (new - h) * update * (1 - update)
        through = at_new @ u[:, 2 * HIDDEN:]
        at_reset = through * h * reset * (1 - reset)
        gates = np.concatenate([at_update, at_reset], -1)
        at_all = np.concatenate([gates, at_new], -1)
        g["w"] += value.transpose(0, 2, 1) @ at_all
        g["b"] += at_all.sum(1, keepdims=True)
        g["u"][..., :2 * HIDDEN] += h.transpose(0, 2, 1) @ gates
        g["u"][..., 2 * HIDDEN:] += (reset * h).transpose(0, 2, 1) @ at_new
        flow = flow * (1 - exists * update) + through * reset + gates @ u[:, :2 * HIDDEN]
    return g


def logits(p: dict, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's worst window: its logit (minus infinity without words) and number."""
    first, length, number = windows(bounds)
    scores = np.concatenate([np.zeros(0, np.float32), *(
        forward(p, *gathered(x, first[i:i + 8192], length[i:i + 8192]))
        for i in range(0, len(first), 8192))])
    begins = np.cumsum(number) - number
    worst = np.full(len(number), -1)
    top = np.full(len(number), -np.inf)
    some = number > 0
    if some.any():
        top[some] = np.maximum.reduceat(scores, begins[some])
        order = np.lexsort((-scores, np.repeat(np.arange(len(number)), number)))
        worst[some] = order[begins[some]]
    return top, worst


def train(texts: list[bytes], toxic: np.ndarray, prior: float) -> tuple[dict, np.ndarray]:
    """Weights and tables from labelled texts, of which ``prior`` are toxic in the corpus.

    Each half of the texts gets its inputs from tables of the other half, so the network
    learns how far to trust them. The bias is set so that 0.5 separates the labels best.
    """
    half = np.arange(len(texts)) % 2
    x, bounds, labels = [], [0], []
    for side in (0, 1):
        tables = evidence([t for t, s in zip(texts, half) if s != side], toxic[half != side])
        own = [t for t, s in zip(texts, half) if s == side]
        for part in text_groups(own):
            words = find_words(own[part], PUNCTUATION)
            x.append(inputs(words, tables))
            bounds += [*(words.bounds[1:] + bounds[-1])]
        labels.append(toxic[half == side])
    x, bounds, labels = np.concatenate(x), np.array(bounds), np.concatenate(labels)
    first, length, number = windows(bounds)
    p, random = start_weights(), np.random.default_rng(7)
    p["w"][:, :3] = np.abs(p["w"][:, :3])
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    steps = 0
    heaviest = np.array([x[a:a + n, :2].max() if n else 0 for a, n in zip(first, length)])
    for epoch in range(EPOCHS):
        if epoch == 0:
            order = np.lexsort((-heaviest, np.repeat(np.arange(len(number)), number)))
            worst = np.where(number > 0, np.append(order, -1)[np.cumsum(number) - number], -1)
        elif epoch % 4 == 0:
            worst = logits(p, x, bounds)[1]
        rows = random.permutation(np.flatnonzero(worst >= 0))
        for i in range(0, len(rows), BATCH):
            some, keep = rows[i:i + BATCH], []
            at = worst[some]
            out = forward(p, *gathered(x, first[at], length[at]), keep)
            steps += 1
            for k, g in gradients(p, keep, (sigmoid(out) - labels[some]) / len(some)).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                p[k] = (p[k] - RATE * (mean[k] / (1 - 0.9 ** steps)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** steps)) + 1e-6)).astype(np.float32)
    p["bias"] = (p["bias"] - best_cut(logits(p, x, bounds)[0], labels, prior)).astype(np.float32)
    return p, evidence(texts, toxic)


def best_cut(scores: np.ndarray, toxic: np.ndarray, prior: float) -> float:
    """The logit above which calling a text toxic is wrong least often."""
    order = np.argsort(-scores)
    ranked, label = scores[order], toxic[order]
    right = np.cumsum(np.where(label, prior / toxic.sum(), -(1 - prior) / (~toxic).sum()))
    best = int(np.argmax(right))
    below = ranked[min(best + 1, len(ranked) - 1)]
    return float((ranked[best] + max(below, ranked[best] - 4)) / 2)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[dict, np.ndarray] | None:
    """Train on at most SAMPLE_PER_LABEL labelled texts of either kind, none held out.
    None if the labels lack one of the two kinds."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        "doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    sample = None
    for kind in (0, 1):
        some = (known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(SAMPLE_PER_LABEL))
        sample = some if sample is None else sample.unionByName(some)
    rows = sorted(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").collect(),
                  key=lambda r: str(r["doc_id"])[::-1])
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    if toxic.sum() < 2 or (~toxic).sum() < 2:
        return None
    return train(as_bytes(r["text"] for r in rows), toxic, counts[1] / sum(counts.values()))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) of the text to the documents' doc_id.

    Texts without words, null or empty, score 0. So do all texts if ``labels`` lack toxic or clean
    examples. Rows are scored one by one, repeated ones alike.
    """
    model = fit_toxicity(documents, labels)
    kind = documents.schema["doc_id"].dataType.simpleString()
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, tables = model
        for batch in batches:
            texts = as_bytes(batch["text"])
            scores = [np.zeros(0)]
            for part in text_groups(texts):
                words = find_words(texts[part], PUNCTUATION)
                scores.append(sigmoid(logits(weights, inputs(words, tables), words.bounds)[0]))
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": np.concatenate(scores).astype(float)})

    return documents.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    scored = score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
