"""The network's gradients are right, and scores tell held-out toxic texts from clean ones."""

from __future__ import annotations

import os

import numpy as np

from cellwright.llm import toxicity
from cellwright.llm.recurrent import gradients, new_weights
from cellwright.llm.toxicity import corpus_toxicity, drop_toxic, fit_toxicity, score_toxicity, telling_windows


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(5, 4, 2)), np.array([0, 1, 1, 0])
    w = {k: v.astype(np.float64) for k, v in new_weights(2, 3).items()}
    _, grads = gradients(w, x, y)
    for name, value in w.items():
        at = tuple(rng.integers(0, n) for n in value.shape)
        losses = []
        for step in (1e-3, -1e-3):
            moved = value.copy()
            moved[at] += step
            losses.append(gradients(w | {name: moved}, x, y)[0])
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][at]) < 1e-4, name


def test_windows_cover_every_marked_word():
    for n in (1, 31, 32, 33, 48, 49, 100):
        for at in range(n):
            inputs = np.zeros((n, 2), np.float32)
            inputs[at] = 1
            windows = telling_windows(inputs)
            assert windows and all(w.shape == (32, 2) and w.any() for w in windows)
    assert telling_windows(np.zeros((50, 2), np.float32)) == []


def made_up(n, rng):
    """Made-up texts: every other one holds an invented insult in one of many endings."""
    texts = []
    for i in range(n):
        words = ["".join(rng.choice(list("abcdefg"), 4)) for _ in range(rng.integers(5, 200))]
        if i % 2:
            words[rng.integers(len(words))] = "zonkel" + "".join(rng.choice(list("aeiou"), 3))
        texts.append(" ".join(words))
    return texts, [i % 2 for i in range(n)]


def test_unseen_endings_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    model = fit_toxicity(*made_up(600, rng))
    texts, toxic = made_up(200, rng)
    assert ((model.score(texts) >= 0.7) == np.array(toxic, dtype=bool)).mean() > 0.97
    df = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, texts[1], 0.5), (3, texts[1], 0.5), (None, "abcd " * 50000, 0.5)],
                               "doc_id long, text string, score double")
    scores = score_toxicity(df, "doc_id", "text", model).collect()
    assert [r.score >= 0.7 for r in sorted(scores, key=lambda r: r.doc_id or 9)] == [False, False, True, True, False]
    assert sorted(str(r.doc_id) for r in drop_toxic(df, model).collect()) == ["1", "2", "None"]
    assert score_toxicity(df.limit(0), "doc_id", "text", model).count() == 0


def test_no_labels():
    assert (fit_toxicity([], []).score(["a", None]) < 0.5).all()
    assert (fit_toxicity(["a b"], [1]).score(["a b"]) < 0.5).all()


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = corpus_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").select("score", "toxic").toPandas()
    toxic = rows["score"][rows["toxic"] == 1].to_numpy()
    clean = rows["score"][rows["toxic"] == 0].to_numpy()
    assert (toxic >= toxicity.THRESHOLD).mean() > 0.8
    assert (clean >= toxicity.THRESHOLD).mean() < 0.01
