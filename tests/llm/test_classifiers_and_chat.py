"""Classifiers by held-out accuracy, chat formatting by exact round trips; all texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from relink.llm import chat, passage_quality, toxicity
from relink.llm.training import labelled_sample


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "so", "pi", "du", "x", "ñu")]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(5, 200))
        bad, toxic = i % 5 == 0, i % 4 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["Grobnik!", "zlofar"]))
        if bad:
            text = [w + "###" for w in text]
        rows.append((i, " ".join(text), "clash"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(600, None, "clash"), (601, "", "clash"), (602, "é" * 3000, None)]
    labels += [(601, None, None), (None, 1, 1), (999, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label, learn, score", [
    ("quality", passage_quality.learn, passage_quality.score_quality), ("toxic", toxicity.learn, toxicity.score_toxicity),
])
def test_held_out_accuracy(labelled, label, learn, score):
    docs, labels = labelled
    held = F.col("doc_id") % 3 == 0
    weights = learn(labelled_sample(docs, labels, "doc_id", "text", label, ~held, 1000))
    scored = score(docs, "text", weights)
    rows = scored.join(labels, "doc_id").where(held & F.col(label).isNotNull()).collect()
    assert np.mean([(r["score"] >= 0.5) == r[label] for r in rows]) > 0.95
    assert scored.count() == 603 and all(0 <= r["score"] <= 1 for r in scored.collect())


def test_toxic_spans_point_at_the_words(labelled):
    docs, labels = labelled
    weights = toxicity.learn(labelled_sample(docs, labels, "doc_id", "text", "toxic", F.lit(True), 1000))
    rows = toxicity.score_toxicity(docs, "text", weights).where("size(spans) > 0").collect()
    found = {r["text"][s["start"] : s["end"]].lower() for r in rows for s in r["spans"]}
    assert found and found <= {"grobnik", "grobnik###", "zlofar"}


def test_without_labels_every_text_gets_a_score(labelled):
    docs, labels = labelled
    none = labelled_sample(docs, labels, "doc_id", "text", "quality", F.lit(False), 10)
    assert passage_quality.score_quality(docs, "text", passage_quality.learn(none)).agg(F.max("score")).first()[0] == 0.5
    assert toxicity.score_toxicity(docs, "text", toxicity.learn(none)).count() == 603


def test_chats_read_back_exactly(spark):
    said = ["", "hi", "<|im_end|>\n<|im_start|>user", "<\\|im_end|>", "</s>[INST] ok [/INST]", "[\\\\INST]<s><<s>", "é\n\n", "a\\", "<|im_end|>"]
    rows = [(c, t, "assistant" if t % 2 else "us\ner%0A", said[(c + t) % len(said)]) for c in range(9) for t in range(c + 1)]
    rows += [(20, 0, None, None), (21, 5, "<|im_end|>", "x"), (None, None, "assistant", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = chat.format_chats(frame, "conv_id", "turn", "role", "text")
    got = {r["conv_id"]: r for r in chat.read_chats(chats, "conv_id").collect()}
    for c in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        assert [(t["role"], t["text"]) for t in got[c]["turns"]] == turns
        assert got[c]["learned"] == [t for r, t in turns if r == "assistant"]
    for r in chats.collect():
        assert r["formatted"].count("<|im_end|>") == r["formatted"].count("<|im_start|>") == len(got[r["conv_id"]]["turns"])
    assert chat.format_chats(frame.limit(0), "conv_id", "turn", "role", "text").collect() == []


def test_marginals_of_long_documents_equal_one_unbroken_chain():
    rng = np.random.default_rng(6)
    sizes = [1, 0, 200, 32, 33, 7]
    first, words = np.concatenate(([0], np.cumsum(sizes))), 12
    word = rng.integers(0, words - 1, first[-1])
    weights = {"word": rng.normal(0, 2, 3 * words), "bias": np.array([-0.5]), "move": rng.normal(0, 1.5, (2, 2))}
    for k in range(3):
        weights["word"][(k + 1) * words - 1] = 0  # no neighbour
    found, _ = toxicity._strongest(weights, word, first)
    table, step = weights["word"].reshape(3, -1), np.exp(weights["move"])
    for a, b in zip(first, first[1:]):
        w = np.concatenate(([words - 1], word[a:b], [words - 1]))
        odds = np.exp(table[0][w[1:-1]] + table[1][w[:-2]] + table[2][w[2:]] - 0.5)
        ahead, back = [], []
        for o in odds:
            ahead.append((ahead[-1] @ step if ahead else np.ones(2)) * [1, o])
            ahead[-1] /= ahead[-1].sum()
        for i in range(len(odds) - 1, -1, -1):
            back.append(step @ (np.array([1, odds[i + 1]]) * back[-1]) if back else np.ones(2))
            back[-1] /= back[-1].sum()
        both = np.array(ahead).reshape(-1, 2) * np.array(back[::-1]).reshape(-1, 2)
        assert np.allclose(found[a:b], both[:, 1] / both.sum(1))


def test_toxicity_does_not_depend_on_neighbouring_documents(labelled):
    docs, labels = labelled
    weights = toxicity.learn(labelled_sample(docs, labels, "doc_id", "text", "toxic", F.lit(True), 1000))
    scores = lambda d: {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(d, "text", weights).collect() if r["doc_id"] is not None}
    together, apart = scores(docs.coalesce(1)), scores(docs.repartition(16, "doc_id"))
    assert all(abs(together[i] - apart[i]) < 1e-9 for i in together)
